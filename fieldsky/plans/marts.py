"""Definitions, dependencies and publishing of the six gold marts."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsky.functions.clock import STATION_TIMEZONE
from fieldsky.operators.climatology import daily_climatology
from fieldsky.operators.degree_days import growing_degree_days
from fieldsky.operators.drought import drought_index
from fieldsky.operators.evapotranspiration import reference_et
from fieldsky.operators.extremes import extreme_events
from fieldsky.operators.summaries import daily_summary
from fieldsky.schema import CROP_SEED
from fieldsky.session import checkpoint
from fieldsky.sources.table import Manifest, Table

SILVER = "weather_data"
CROPS = "crops"
DAILY = "daily_summary"
VIEW, TABLE = "view", "table"
# Published name of the crop dimension table.
CROP_DIMENSION = "crop_base_temperatures"


@dataclass(frozen=True)
class Mart:
    """A gold mart definition. ``key`` is unique per station, and ``control_column`` is summed to validate a build."""

    name: str
    needs: tuple[str, ...]
    define: Callable[["Marts"], DataFrame]
    key: tuple[str, ...]
    control_column: str
    default_kind: str = VIEW


# Topologically ordered: each mart is listed after its dependencies.
MARTS = (
    Mart(
        DAILY,
        (SILVER,),
        lambda m: daily_summary(m[SILVER], m.zone),
        ("obs_date",),
        "tar_max",
    ),
    Mart(
        "daily_climatology",
        (DAILY,),
        lambda m: daily_climatology(m[DAILY]),
        ("doy",),
        "tar_avg_p50",
    ),
    Mart(
        "extreme_events",
        (SILVER, DAILY),
        lambda m: extreme_events(m[SILVER], m[DAILY], m.zone),
        ("category", "rank"),
        "value",
        default_kind=TABLE,
    ),
    Mart(
        "growing_degree_days",
        (DAILY, CROPS),
        lambda m: growing_degree_days(m[DAILY], m[CROPS]),
        ("obs_date", "crop"),
        "gdd_cumulative_year",
    ),
    Mart(
        "reference_et",
        (DAILY,),
        lambda m: reference_et(m[DAILY]),
        ("obs_date",),
        "et0_mm_day",
    ),
    Mart(
        "drought_index",
        (DAILY,),
        lambda m: drought_index(m[DAILY]),
        ("obs_month", "window_months"),
        "precip_window_mm",
    ),
)
MART_NAMES = tuple(mart.name for mart in MARTS)


def find_mart(name: str) -> Mart:
    """Return the mart with the given name, or raise ``ValueError`` if it is unknown."""
    if name not in MART_NAMES:
        raise ValueError(
            f"There is no mart {name!r}; choose from {', '.join(MART_NAMES)}"
        )
    return MARTS[MART_NAMES.index(name)]


class Marts(Mapping[str, DataFrame]):
    """A mapping from name to DataFrame for silver, the crop dimension and the marts, all on the same snapshot.

    ``readers`` supply silver, the crop dimension and any materialized marts. Other marts are defined on first access.
    """

    def __init__(
        self,
        readers: Mapping[str, Callable[[], DataFrame]],
        zone: str = STATION_TIMEZONE,
    ) -> None:
        self.zone = zone
        self._readers = readers
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = (
                self._readers[name]()
                if name in self._readers
                else find_mart(name).define(self)
            )
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter((SILVER, CROPS, *MART_NAMES))

    def __len__(self) -> int:
        return len(MART_NAMES) + 2

    def with_days_computed_once(self, like: "Marts | None" = None) -> "Marts":
        """Return a copy that checkpoints the daily summary on first access, if it is a view, for reuse across marts.

        Pass ``like`` to reuse the checkpointed daily summary of another instance built on the same silver rows.
        """
        read_daily = (
            (lambda: checkpoint(self[DAILY])) if like is None else (lambda: like[DAILY])
        )
        return Marts({DAILY: read_daily, **self._readers}, self.zone)


class GoldLayer:
    """The published marts derived from a silver table.

    A mart published as a table is materialized and keeps its rows until it is republished. A view stores
    nothing and is computed from the current silver table on every read. Each mart's materialization type is
    recorded in the layer's manifest, so other sessions see the same marts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        read_silver: Callable[[], DataFrame],
        zone: str = STATION_TIMEZONE,
        sql_prefix: str = "gold_",
    ) -> None:
        self.spark = spark
        self.path = path
        self.zone = zone
        self.sql_prefix = sql_prefix
        self.crops = Table(
            spark,
            f"{path}/{CROPS}",
            CROP_SEED,
            required=("crop", "base_temp_c"),
            on_change=self.refresh,
        )
        self._read_silver = read_silver
        self._manifest = Manifest(spark, path)
        self._attached = False

    def table(self, name: str) -> Table:
        """Return a mart's backing table. Daily marts are partitioned by year to keep incremental updates cheap."""
        mart = find_mart(name)
        return Table(
            self.spark,
            f"{self.path}/{name}",
            partition_by="obs_year" if "obs_date" in mart.key else None,
            sort_by=("station_id", *mart.key),
            on_change=self.refresh,
        )

    def published(self) -> dict[str, str]:
        """Return the materialization type (view or table) of each published mart, by name."""
        return self._manifest.load().get("marts", {})

    def current(self) -> Marts:
        """Return the current snapshot of the layer's tables."""
        table_readers = {
            name: partial(self._read_stored, name)
            for name, kind in self.published().items()
            if kind == TABLE
        }
        return Marts(
            {SILVER: self._read_silver, CROPS: self.crops.read, **table_readers},
            self.zone,
        )

    def from_silver(self) -> Marts:
        """Return the marts recomputed from silver, ignoring stored marts. The daily summary is computed only once."""
        return Marts(
            {SILVER: self._read_silver, CROPS: self.crops.read}, self.zone
        ).with_days_computed_once()

    def tables(self) -> dict[str, DataFrame]:
        """Return the published marts and the crop dimension, by name."""
        marts = self.current()
        crops = {CROP_DIMENSION: marts[CROPS]} if self.crops.exists() else {}
        return {name: marts[name] for name in self.published()} | crops

    def read(self, name: str) -> DataFrame:
        """Read a published mart."""
        if find_mart(name).name not in self.published():
            raise LookupError(f"{name} has not been published")
        return self.current()[name]

    def publish(
        self, name: str, kind: str | None = None, source: Marts | None = None
    ) -> None:
        """Publish a mart, replacing any previous version. Its upstream marts must already be published.

        ``kind`` defaults to the mart's existing materialization type, or to its ``default_kind`` on first publish.
        A table is built from ``source``, which defaults to the layer's current snapshot.
        """
        mart = find_mart(name)
        state = self._manifest.load()
        published = state.get("marts", {})
        kind = kind or published.get(name, mart.default_kind)
        if kind not in (VIEW, TABLE):
            raise ValueError(
                f"A mart is published as {VIEW!r} or {TABLE!r}, not as {kind!r}"
            )
        if missing := [
            dependency
            for dependency in mart.needs
            if dependency in MART_NAMES and dependency not in published
        ]:
            raise LookupError(f"Publish {', '.join(missing)} before {name}")
        if kind == TABLE:
            df = mart.define(self.current()) if source is None else source[name]
            table = self.table(name)
            if table.partition_by:
                df = df.withColumn("obs_year", F.year("obs_date")).hint(
                    "rebalance", "obs_year"
                )
            table.overwrite(df)
        self._manifest.update(state, marts={**published, name: kind})
        self.refresh()

    def attach(self) -> dict[str, DataFrame]:
        """Register the layer's tables as temp views and return them. This instance's writes refresh the views."""
        self._attached = True
        tables = self.tables()
        for name, df in tables.items():
            df.createOrReplaceTempView(self.sql_prefix + name)
        return tables

    def refresh(self) -> None:
        """Re-register the temp views against the current data, if the layer is attached."""
        if self._attached:
            self.attach()

    def _read_stored(self, name: str) -> DataFrame:
        return self.table(name).read().drop("obs_year")
