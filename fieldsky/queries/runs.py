"""End-to-end pipeline runs that write to a lakehouse and report its resulting state."""

from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsky.layouts import get_layouts_for_year
from fieldsky.operators.feed import READING_KEY, feed_to_observations, apply_corrections
from fieldsky.operators.relational import union_by_name
from fieldsky.plans import bronze, silver, transform, verify
from fieldsky.plans.lakehouse import Lakehouse
from fieldsky.plans.marts import DAILY, MART_NAMES, TABLE, GoldLayer
from fieldsky.queries.browse import CURRENT_YEAR
from fieldsky.schema import OBSERVATION_COLUMNS
from fieldsky.session import checkpoint, new_scratch_path
from fieldsky.sources.dataset import Dataset


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each station's latest sheets into an empty bronze layer, and report each expected table's outcome."""
    lake = Lakehouse.scratch(spark)
    return bronze.verify_outcomes(
        lake, bronze.ingest(lake, Dataset(spark, folder).downloads())
    )


def write_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each station's latest sheets into an empty bronze layer, and return the resulting table catalog."""
    lake = Lakehouse.scratch(spark)
    bronze.ingest(lake, Dataset(spark, folder).downloads())
    return lake.catalog.read().select(
        "station_id", "table_name", "file_id", "row_count", "column_names"
    )


def bronze_ingest_incremental(
    spark: SparkSession, folder: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Run the daily incremental load against the existing catalog, and report the changes to each table."""
    data = Dataset(spark, folder)
    lake = Lakehouse.scratch(spark)
    bronze.import_catalog(lake, data.bronze_catalog())
    previous_catalog = lake.catalog.read()
    outcomes = bronze.ingest(lake, data.downloads(), current_year=current_year)
    return bronze.diff_catalog(previous_catalog, lake.catalog.read(), outcomes)


def bronze_load_report(
    spark: SparkSession, folder: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Run the daily load, and report the status of every expected station and year, including those with no sheet."""
    data = Dataset(spark, folder)
    lake = Lakehouse.scratch(spark)
    bronze.import_catalog(lake, data.bronze_catalog())
    report = bronze.ingest_and_report(
        lake, data.downloads(), data.stations(), current_year=current_year
    )
    return report.drop("source_url")


def bronze_reload_year(spark: SparkSession, folder: str, year: int = 2016) -> DataFrame:
    """Seed bronze with the layouts used in ``year``, force a reload of that year, and return row counts per table."""
    data = Dataset(spark, folder)
    lake = Lakehouse.scratch(spark)
    now = datetime.now(UTC)
    bronze.import_rows(lake, data.bronze(*get_layouts_for_year(year)))
    bronze.ingest(lake, data.downloads(), year=year, force=True, now=now)
    return bronze.list_stored_tables(lake, run_at=now)


def bronze_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine bronze rows without a valid timestamp, and return them with their raw date and time values."""
    lake = Lakehouse.scratch(spark)
    silver.quarantine(lake, Dataset(spark, folder).bronze())
    return lake.rejects.read().select(
        "layout",
        "station_id",
        "source_year",
        "row_no",
        "reason",
        "day_text",
        "hhmm_text",
        "timestamp_text",
    )


def _read_silver(lake: Lakehouse) -> DataFrame:
    return lake.silver.read().select(*OBSERVATION_COLUMNS, "obs_year")


def weather_data(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the silver table from all four layouts and read it back."""
    lake = Lakehouse.scratch(spark)
    silver.rebuild(lake, Dataset(spark, folder).bronze())
    return _read_silver(lake)


def _create_lakehouse_with_archive(data: Dataset) -> Lakehouse:
    lake = Lakehouse.scratch(data.spark)
    silver.import_observations(lake, data.observations())
    return lake


def write_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Write the archive partitioned by local year, and report each partition's row count and timestamp range."""
    silver_df = _create_lakehouse_with_archive(Dataset(spark, folder)).silver.read()
    return silver_df.groupBy("obs_year").agg(
        F.count("*").alias("row_count"),
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
    )


def read_time_range(
    spark: SparkSession,
    folder: str,
    start: date = date(2016, 10, 1),
    end: date = date(2017, 2, 1),
) -> DataFrame:
    """Write the archive and read back local dates from ``start`` up to ``end``, using partition pruning on year."""
    return silver.read_time_range(
        _create_lakehouse_with_archive(Dataset(spark, folder)), start, end
    )


def _reload_sources(lake: Lakehouse, data: Dataset, year: int) -> None:
    is_target_year = F.col("source_year") == str(year)
    bronze_dfs = data.bronze(*get_layouts_for_year(year))
    silver.replace_sources(
        lake, {layout: df.filter(is_target_year) for layout, df in bronze_dfs.items()}
    )


def silver_replace_sources(
    spark: SparkSession, folder: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Replace silver rows with one year's reloaded sheets, and return aggregates per station and year."""
    data = Dataset(spark, folder)
    lake = _create_lakehouse_with_archive(data)
    is_target_year = F.col("source_year") == str(year)
    _reload_sources(lake, data, year)
    return (
        lake.silver.read()
        .groupBy("station_id", "obs_year")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_target_year).alias("inserted_rows"),
            F.avg("tar_avg").alias("tar_avg"),
            F.sum("chuva_mm").alias("chuva_mm_sum"),
        )
    )


def silver_upsert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the logger feed into silver; return all rows with their ``merge_action`` (kept, updated or inserted)."""
    data = Dataset(spark, folder)
    lake = _create_lakehouse_with_archive(data)
    actions = silver.merge_feed(lake, data.logger_feed())
    silver_df = lake.silver.read()
    is_from_feed = F.col("message_id").isNotNull()
    unchanged_df = silver_df.filter(~is_from_feed).withColumn(
        "merge_action", F.lit("kept")
    )
    return union_by_name(
        [unchanged_df, silver_df.filter(is_from_feed).join(actions, READING_KEY)]
    ).select(*OBSERVATION_COLUMNS, "merge_action")


def daily_summary_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the daily summary, then recompute only the days affected by the logger feed."""
    data = Dataset(spark, folder)
    gold = GoldLayer(spark, new_scratch_path(spark, "gold"), data.observations)
    gold.publish(DAILY, TABLE)
    corrections = checkpoint(feed_to_observations(data.logger_feed()))
    refreshed_days = silver.refresh_daily_summary(
        gold, apply_corrections(data.observations(), corrections), corrections
    )
    flagged_df = gold.read(DAILY).join(
        refreshed_days.withColumn("refreshed", F.lit(True)),
        refreshed_days.columns,
        "left",
    )
    return flagged_df.fillna({"refreshed": False})


def gold_build(
    spark: SparkSession, folder: str, kinds: Mapping[str, str] | None = None
) -> DataFrame:
    """Publish the six marts, register them as ``gold_<mart>`` in Spark SQL, and report control totals."""
    data = Dataset(spark, folder)
    gold = GoldLayer(spark, new_scratch_path(spark, "gold"), data.observations)
    report = transform.build_gold(gold, data.crops(), kinds)
    report.raise_on_failure()
    gold.attach()
    return verify.control_totals(report.tables, MART_NAMES).drop("layer")


def silver_gold_reconciliation(
    spark: SparkSession, folder: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Materialize all marts, reload one year's sheets into silver only, and report where the marts are stale."""
    data = Dataset(spark, folder)
    lake = _create_lakehouse_with_archive(data)
    transform.build_gold(
        lake.gold, data.crops(), dict.fromkeys(MART_NAMES, TABLE)
    ).raise_on_failure()
    _reload_sources(lake, data, year)
    return verify.reconcile_marts(lake.gold)


def quality_controlled_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write readings deduplicated by station and timestamp, masking and flagging conflicts, spikes and stuck values."""
    return silver.publish_quality_controlled(
        Lakehouse.scratch(spark), Dataset(spark, folder).observations()
    )


def transform_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and gold from the bronze tables, and report control totals."""
    data = Dataset(spark, folder)
    lake = Lakehouse.scratch(spark)
    report = transform.transform(lake, bronze=data.bronze(), crops=data.crops())
    report.raise_on_failure()
    return verify.control_totals(report.tables)


def _import_bronze(lake: Lakehouse, data: Dataset) -> None:
    bronze.import_rows(lake, data.bronze())
    bronze.import_catalog(lake, data.bronze_catalog())


def _run_refresh(
    lake: Lakehouse, data: Dataset, current_year: int | None = None
) -> None:
    _, report = transform.refresh(
        lake, data.downloads(), crops=data.crops(), current_year=current_year
    )
    report.raise_on_failure()


def initial_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all layers of an empty lakehouse from the source sheets, and return the silver table."""
    lake = Lakehouse.scratch(spark)
    _run_refresh(lake, Dataset(spark, folder))
    return _read_silver(lake)


def daily_refresh(
    spark: SparkSession, folder: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Run the daily refresh on top of the existing bronze layer, and return the published daily summary."""
    data = Dataset(spark, folder)
    lake = Lakehouse.scratch(spark)
    _import_bronze(lake, data)
    _run_refresh(lake, data, current_year)
    return lake.gold.read(DAILY)


def refresh_with_feed(
    spark: SparkSession, folder: str, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Refresh, upsert the logger feed and refresh again; return silver with each row's ``origin`` (sheet or feed)."""
    data = Dataset(spark, folder)
    lake = Lakehouse.scratch(spark)
    _import_bronze(lake, data)
    _run_refresh(lake, data, current_year)
    silver.merge_feed(lake, data.logger_feed())
    _run_refresh(lake, data, current_year)
    origin = F.when(F.col("message_id").isNull(), "sheet").otherwise("feed")
    return lake.silver.read().select(
        *OBSERVATION_COLUMNS, "obs_year", origin.alias("origin")
    )


def lakehouse_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write all three layers, register their tables as ``dev_<layer>_<table>`` in Spark SQL, and report table sizes."""
    data = Dataset(spark, folder)
    lake = _create_lakehouse_with_archive(data)
    _import_bronze(lake, data)
    transform.build_gold(lake.gold, data.crops()).raise_on_failure()
    return verify.table_sizes(
        spark, {table: spark.table(lake.sql_name(*table)) for table in lake.attach()}
    )
