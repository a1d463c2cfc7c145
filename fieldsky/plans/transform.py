"""Entry points for scheduled jobs: the silver and gold transform, and the daily refresh that ingests sheets first."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from fieldsky.operators.conform import Bronze
from fieldsky.plans import silver
from fieldsky.plans.bronze import ingest
from fieldsky.plans.lakehouse import Lakehouse
from fieldsky.plans.marts import CROPS, MARTS, SILVER, GoldLayer, Marts, find_mart
from fieldsky.sources.seeds import default_crops
from fieldsky.sources.sheets import SEMICOLON_TEXT_FORMAT, Downloads, SheetFormat

BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"

_log = logging.getLogger(__name__)


@dataclass
class RunReport:
    """The build status of each table in a run. Failed and skipped tables keep their previous contents.

    ``tables`` is the post-run snapshot. Its views reuse the daily summary computed during the run.
    """

    statuses: dict[str, str] = field(default_factory=dict)
    errors: dict[str, Exception] = field(default_factory=dict)
    tables: Marts | None = None

    def attempt(
        self, name: str, build: Callable[[], None], dependencies: Iterable[str] = ()
    ) -> None:
        """Build a table and record its status. Skip it if any dependency failed or was skipped in this run."""
        if any(
            self.statuses.get(dependency, BUILT) != BUILT for dependency in dependencies
        ):
            self.statuses[name] = SKIPPED
            return
        try:
            build()
        except Exception as error:
            _log.error("%s failed: %s", name, error)
            self.statuses[name], self.errors[name] = FAILED, error
        else:
            self.statuses[name] = BUILT

    def raise_on_failure(self) -> None:
        """Raise ``RuntimeError`` if any table failed to build."""
        if self.errors:
            raise RuntimeError(f"Could not build {', '.join(self.errors)}") from next(
                iter(self.errors.values())
            )


def build_gold(
    gold: GoldLayer,
    crops: DataFrame | None = None,
    kinds: Mapping[str, str] | None = None,
    report: RunReport | None = None,
) -> RunReport:
    """Load the crop dimension and publish all marts. ``kinds`` overrides the materialization (view or table) per mart.

    If ``crops`` is omitted, the stored dimension is kept, or the default seed is loaded if none exists yet.
    """
    report = report or RunReport()
    kinds = {find_mart(name).name: kind for name, kind in (kinds or {}).items()}
    if crops is None and not gold.crops.exists():
        crops = default_crops(gold.spark)
    if crops is not None:
        report.attempt(CROPS, partial(gold.crops.overwrite, crops))
    recomputed_marts = gold.from_silver()
    for mart in MARTS:
        report.attempt(
            mart.name,
            partial(gold.publish, mart.name, kinds.get(mart.name), recomputed_marts),
            mart.needs,
        )
    report.tables = gold.current().with_days_computed_once(like=recomputed_marts)
    return report


def transform(
    lake: Lakehouse,
    *,
    bronze: Bronze | None = None,
    crops: DataFrame | None = None,
    kinds: Mapping[str, str] | None = None,
    strict: bool = False,
) -> RunReport:
    """Rebuild silver and publish gold from ``bronze``, which defaults to the stored bronze rows."""
    report = RunReport()
    report.attempt(
        SILVER, lambda: silver.rebuild(lake, bronze or lake.bronze(), strict)
    )
    return build_gold(lake.gold, crops, kinds, report)


def refresh(
    lake: Lakehouse,
    files: Downloads,
    *,
    crops: DataFrame | None = None,
    kinds: Mapping[str, str] | None = None,
    current_year: int | None = None,
    force: bool = False,
    sheet_format: SheetFormat = SEMICOLON_TEXT_FORMAT,
) -> tuple[DataFrame, RunReport]:
    """Ingest pending sheets, run the transform, and return the load outcomes and the run report.

    On empty storage every sheet is pending, so this also performs the initial backfill. Rerunning it completes
    an interrupted run.
    """
    outcomes = ingest(
        lake, files, current_year=current_year, force=force, sheet_format=sheet_format
    )
    return outcomes, transform(lake, crops=crops, kinds=kinds)
