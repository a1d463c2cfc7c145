"""Command-line interface for batch jobs, streaming jobs, data quality checks and table browsing."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsky import schema
from fieldsky.functions.clock import STATION_TIMEZONE, to_zoned_datetime
from fieldsky.layouts import ERA3
from fieldsky.operators import checks, inventory, paging
from fieldsky.operators.relational import union_by_name
from fieldsky.operators.sheets import LOADED
from fieldsky.plans import bronze, silver, transform, verify
from fieldsky.plans.lakehouse import ENVIRONMENTS, LAYERS, Lakehouse
from fieldsky.plans.marts import CROPS, MART_NAMES, SILVER, TABLE, VIEW, find_mart
from fieldsky.queries import (
    browse,
    climate,
    conform,
    exploration,
    marts,
    models,
    quality,
    runs,
    sheets,
    streams,
)
from fieldsky.session import build_session, cached
from fieldsky.sources.seeds import read_crop_seed
from fieldsky.sources.sheets import (
    SheetFiles,
    delimited_text_format,
    excel_format,
    read_sheet_folder,
    read_sheet_table,
)
from fieldsky.streaming.feed import FeedIntake, LatestConditions, LiveDailySummary
from fieldsky.streaming.layers import BronzeToSilver, SheetIngest
from fieldsky.streaming.rain import RainAlerts, RainEvents
from fieldsky.streaming.records import RecordAlerts

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        browse,
        climate,
        conform,
        exploration,
        marts,
        models,
        quality,
        runs,
        sheets,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
_FEED_JOBS = (
    FeedIntake,
    LiveDailySummary,
    LatestConditions,
    RainAlerts,
    RainEvents,
    RecordAlerts,
)
_LIVE_JOBS = {
    SheetIngest.name: (SheetIngest, schema.SHEET_FILES),
    BronzeToSilver.name: (BronzeToSilver, ERA3.schema),
    **{job.name: (job, schema.LOGGER_FEED) for job in _FEED_JOBS},
}
_SHOWN_ROWS = 50


def _show_rows(df: DataFrame, limit: int = _SHOWN_ROWS) -> None:
    df.show(limit, truncate=False)


def _print_all_rows(df: DataFrame) -> None:
    """Print all rows as tab-separated text, holding only one partition on the driver at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _create_lakehouse(spark: SparkSession, args: argparse.Namespace) -> Lakehouse:
    return Lakehouse(spark, args.root, args.env, args.zone)


def _read_sheet_files(spark: SparkSession, args: argparse.Namespace) -> SheetFiles:
    if args.sheet_table:
        return read_sheet_table(spark, args.sheet_table)
    return read_sheet_folder(spark, args.sheet_folder, args.station)


def _read_stations(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return (
        spark.read.schema(schema.STATIONS).parquet(args.stations)
        if args.stations
        else None
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load pending sheets into bronze and report each year's outcome. Invalid or missing sheets do not fail the run."""
    report = bronze.ingest_and_report(
        _create_lakehouse(spark, args),
        _read_sheet_files(spark, args),
        _read_stations(spark, args),
        current_year=args.current_year,
        year=args.year,
        force=args.force,
        sheet_format=(
            excel_format() if args.excel else delimited_text_format(args.delimiter)
        ),
    )
    with cached(report):
        if args.report:
            report.write.parquet(args.report)
        else:
            _print_all_rows(report.orderBy(*inventory.STATION_YEAR_KEY, "source_url"))
        _show_rows(
            report.groupBy("outcome").agg(
                F.count("*").alias("years"), F.sum("rows_written").alias("rows")
            )
        )
    return 0


def _pending(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the years pending ingestion, with the reason and whether a sheet is available. Nothing is loaded."""
    catalog = _create_lakehouse(spark, args).catalog.read()
    files = _read_sheet_files(spark, args).listing
    station_id_dfs = (
        df.select("station_id")
        for df in (_read_stations(spark, args), catalog, files)
        if df is not None
    )
    current_year = (
        args.current_year or to_zoned_datetime(datetime.now(UTC), args.zone).year
    )
    pending_df = inventory.pending_sources(
        union_by_name(station_id_dfs).dropna().distinct(),
        catalog,
        files,
        current_year,
        args.force,
    )
    _print_all_rows(pending_df.orderBy(*inventory.STATION_YEAR_KEY))
    return 0


def _bad_sheets(spark: SparkSession, args: argparse.Namespace) -> int:
    """List every sheet that failed to load in a batch or streaming run."""
    failed_df = (
        _create_lakehouse(spark, args).load_log.read().filter(F.col("status") != LOADED)
    )
    columns = ["ingested_at", "station_id", "table_name", "status", "source_url"]
    _print_all_rows(failed_df.select(*columns).orderBy(*columns))
    return 0


def _transform(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild silver from bronze and publish the gold marts."""
    report = transform.transform(
        _create_lakehouse(spark, args),
        crops=read_crop_seed(spark, args.crops) if args.crops else None,
        kinds=dict.fromkeys(args.as_view, VIEW) | dict.fromkeys(args.as_table, TABLE),
        strict=args.strict,
    )
    for name, status in report.statuses.items():
        print(f"{name}: {status}")
    return 1 if report.errors else 0


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run ingest, then transform. Used for the daily run and for the initial backfill on empty storage."""
    return _ingest(spark, args) or _transform(spark, args)


def _merge_feed(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge late-arriving and corrected logger messages into silver."""
    feed_df = spark.read.schema(schema.LOGGER_FEED).parquet(args.feed)
    _show_rows(
        silver.merge_feed(_create_lakehouse(spark, args), feed_df)
        .groupBy("merge_action")
        .count()
    )
    return 0


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> int:
    """Quarantine the bronze rows excluded from silver because they have no valid timestamp."""
    lakehouse = _create_lakehouse(spark, args)
    silver.quarantine(lakehouse, lakehouse.bronze())
    _show_rows(lakehouse.rejects.read().groupBy("layout", "reason").count())
    return 0


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming job that watches a folder for new Parquet files."""
    job_class, source_schema = _LIVE_JOBS[args.job]
    stream_df = spark.readStream.schema(source_schema).parquet(args.source)
    job_class(_create_lakehouse(spark, args)).start(
        stream_df, args.every
    ).awaitTermination()
    return 0


def _test(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the declared data tests on silver and the marts. The exit status is 1 if any test fails."""
    tables = _create_lakehouse(spark, args).gold.current().with_days_computed_once()
    results = checks.run_checks(tables, verify.DECLARED_TESTS).collect()
    for result in sorted(results):
        status = "passed" if result.passed else f"{result.failures} failures"
        print(f"{result.table_name}.{result.column_name} {result.check_name}: {status}")
    return 0 if all(result.passed for result in results) else 1


def _spot_check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show sample metrics from every mart for one station."""
    metrics_df = verify.spot_checks(_create_lakehouse(spark, args).gold.current())
    _show_rows(
        metrics_df.filter(F.col("station_id") == args.station).orderBy(
            "check_name", "item"
        )
    )
    return 0


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the stations whose stored marts are out of sync with silver. The exit status is 1 if there are any."""
    with cached(
        verify.reconcile_marts(_create_lakehouse(spark, args).gold).filter(
            ~F.col("in_step")
        )
    ) as out_of_sync_df:
        _print_all_rows(out_of_sync_df.orderBy("station_id", "table_name"))
        return 0 if out_of_sync_df.isEmpty() else 1


def _control(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the quality-controlled archive, and count the values that it withholds."""
    flags_df = silver.publish_quality_controlled(_create_lakehouse(spark, args)).select(
        F.explode("flags").alias("flag")
    )
    _print_all_rows(flags_df.groupBy("flag").count().orderBy("flag"))
    return 0


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a SQL statement against the tables of all layers, which are named <env>_<layer>_<table>."""
    _create_lakehouse(spark, args).attach()
    _print_all_rows(spark.sql(args.statement))
    return 0


def _tables(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the tables in a layer. Bronze is summarized by year, by station and by table."""
    lakehouse = _create_lakehouse(spark, args)
    if args.counts:
        tables = {
            (args.layer, name): df
            for name, df in lakehouse.tables_of(args.layer).items()
        }
        _print_all_rows(verify.table_sizes(spark, tables).orderBy("table_name"))
        return 0
    if args.layer == "bronze":
        with cached(
            inventory.table_row_counts(lakehouse.catalog.read(), lakehouse.bronze())
        ) as counts_df:
            _print_all_rows(inventory.rows_per_year(counts_df).orderBy("source_year"))
            _print_all_rows(inventory.load_overview(counts_df).orderBy("station_id"))
            _print_all_rows(counts_df.orderBy("station_id", "table_name"))
        return 0
    name, table = (
        (SILVER, lakehouse.silver)
        if args.layer == "silver"
        else (CROPS, lakehouse.gold.crops)
    )
    materializations = ({name: TABLE} if table.exists() else {}) | (
        lakehouse.gold.published() if args.layer == "gold" else {}
    )
    for name, materialization in sorted(materializations.items()):
        print(f"{name}: {materialization}")
    return 0


def _page(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show one page of the silver table or a mart, in deterministic order."""
    lakehouse = _create_lakehouse(spark, args)
    if args.table == SILVER:
        df = lakehouse.silver.read()
        sort_columns = ("recorded_at", "station_id")
    else:
        df = lakehouse.gold.read(args.table)
        sort_columns = ("station_id", *find_mart(args.table).key)
    if args.station is not None:
        df = df.filter(F.col("station_id") == args.station)
    _show_rows(paging.page(df, sort_columns, args.limit, args.offset), args.limit)
    return 0


def _preview(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the first raw rows of one of a station's bronze tables."""
    _show_rows(
        bronze.read_table(
            _create_lakehouse(spark, args), args.station, args.table
        ).orderBy("row_no"),
        args.limit,
    )
    return 0


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a predefined query on a folder of input tables."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show_rows(result_df)
    return 0


def _build_lakehouse_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--root",
        required=True,
        help="the folder that holds the layers of every environment",
    )
    options.add_argument("--env", choices=ENVIRONMENTS, default="dev")
    options.add_argument(
        "--zone", default=STATION_TIMEZONE, help="the time zone of the stations' clocks"
    )
    return options


def _build_sheet_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    source_group = options.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--sheet-folder", help="sheet files as <station id>/<name with the year>"
    )
    source_group.add_argument("--sheet-table", help="a Parquet table of downloads")
    options.add_argument(
        "--station", type=int, help="take all files of the folder as this station's"
    )
    options.add_argument(
        "--stations", help="a Parquet table of the stations that should have sheets"
    )
    options.add_argument(
        "--current-year",
        type=int,
        help="the year that is always reloaded (default: by the clock)",
    )
    options.add_argument(
        "--force", action="store_true", help="reload finished years too"
    )
    return options


def _build_ingest_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False, parents=[_build_sheet_options()])
    options.add_argument(
        "--delimiter", default=";", help="what separates the cells of a line"
    )
    options.add_argument(
        "--excel", action="store_true", help="the sheets are Excel workbooks, not text"
    )
    options.add_argument("--year", type=int, help="load this year only")
    options.add_argument(
        "--report",
        help="write the report to this new Parquet folder instead of printing it",
    )
    return options


def _build_transform_options() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--crops",
        help="a CSV file of crop,base_temp_c,notes (default: keep the stored crops)",
    )
    options.add_argument(
        "--as-table", nargs="+", default=[], choices=MART_NAMES, metavar="MART"
    )
    options.add_argument(
        "--as-view", nargs="+", default=[], choices=MART_NAMES, metavar="MART"
    )
    options.add_argument(
        "--strict",
        action="store_true",
        help="fail on junk cells instead of storing null",
    )
    return options


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler function."""
    parser = argparse.ArgumentParser(prog="fieldsky", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    lakehouse_options = _build_lakehouse_options()
    add_command(
        "refresh",
        _refresh,
        lakehouse_options,
        _build_ingest_options(),
        _build_transform_options(),
    )
    add_command("ingest", _ingest, lakehouse_options, _build_ingest_options())
    add_command("transform", _transform, lakehouse_options, _build_transform_options())
    add_command("merge-feed", _merge_feed, lakehouse_options).add_argument(
        "feed", help="a Parquet table of logger messages"
    )
    add_command("quarantine", _quarantine, lakehouse_options)
    add_command("test", _test, lakehouse_options)
    add_command("spot-check", _spot_check, lakehouse_options).add_argument(
        "--station", type=int, required=True
    )
    add_command("pending", _pending, lakehouse_options, _build_sheet_options())
    add_command("bad-sheets", _bad_sheets, lakehouse_options)
    add_command("reconcile", _reconcile, lakehouse_options)
    add_command("quality-control", _control, lakehouse_options)
    add_command("sql", _sql, lakehouse_options).add_argument("statement")

    tables_parser = add_command("tables", _tables, lakehouse_options)
    tables_parser.add_argument("layer", choices=LAYERS)
    tables_parser.add_argument(
        "--counts",
        action="store_true",
        help="read every table and count its rows and stations",
    )

    stream_parser = add_command("stream", _stream, lakehouse_options)
    stream_parser.add_argument("job", choices=_LIVE_JOBS)
    stream_parser.add_argument("--source", required=True)
    stream_parser.add_argument(
        "--every",
        help="a trigger interval such as '5 minutes' (default: stop when caught up)",
    )

    page_parser = add_command("page", _page, lakehouse_options)
    page_parser.add_argument("table", choices=(SILVER, *MART_NAMES))
    page_parser.add_argument("--station", type=int)
    page_parser.add_argument("--limit", type=int, default=100)
    page_parser.add_argument("--offset", type=int, default=0)

    preview_parser = add_command("preview", _preview, lakehouse_options)
    preview_parser.add_argument("table", help="such as raw_2019")
    preview_parser.add_argument("--station", type=int, required=True)
    preview_parser.add_argument("--limit", type=int, default=500)

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of <table>.parquet inputs"
    )
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("fieldsky").setLevel(logging.INFO)
    return args.run(build_session(), args)
