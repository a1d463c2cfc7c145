"""Build verification: declared data tests, control totals, table sizes, spot checks and reconciliation with silver."""

from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsky.layouts import EQUIPMENT_ERAS
from fieldsky.operators.checks import AcceptedValues, Check, NotNull, Unique
from fieldsky.operators.drought import DROUGHT_CLASSES, WINDOW_MONTHS
from fieldsky.operators.extremes import CATEGORIES, HOTTEST_DAY
from fieldsky.operators.relational import top_n_per_key, explode_records, union_by_name
from fieldsky.plans.marts import DAILY, MART_NAMES, SILVER, TABLE, GoldLayer, find_mart

_TOLERANCE = 1e-6
_NOT_NULL_COLUMNS = {
    SILVER: ("recorded_at", "equipment_era"),
    DAILY: ("obs_date", "obs_count"),
    "daily_climatology": ("doy", "n_years"),
    "extreme_events": ("category", "rank", "event_at", "unit"),
    "growing_degree_days": ("obs_date", "crop", "base_temp_c"),
    "reference_et": ("obs_date", "inputs_complete"),
    "drought_index": ("obs_month", "window_months"),
}

DECLARED_TESTS: tuple[Check, ...] = (
    *[
        NotNull(table, column)
        for table, columns in _NOT_NULL_COLUMNS.items()
        for column in columns
    ],
    Unique(DAILY, "obs_date"),
    Unique("daily_climatology", "doy"),
    Unique("reference_et", "obs_date"),
    AcceptedValues(SILVER, "equipment_era", EQUIPMENT_ERAS),
    AcceptedValues(
        "extreme_events", "category", tuple(category.name for category in CATEGORIES)
    ),
    AcceptedValues("drought_index", "window_months", WINDOW_MONTHS),
    AcceptedValues("drought_index", "category", DROUGHT_CLASSES),
)


def control_totals(
    tables: Mapping[str, DataFrame], names: Sequence[str] = (SILVER, *MART_NAMES)
) -> DataFrame:
    """Return the row count and control column sum per station and table, for comparing builds."""

    def compute_totals(name: str) -> DataFrame:
        layer, column = (
            ("silver", "tar_avg")
            if name == SILVER
            else ("gold", find_mart(name).control_column)
        )
        return (
            tables[name]
            .groupBy(
                "station_id",
                F.lit(name).alias("table_name"),
                F.lit(layer).alias("layer"),
            )
            .agg(F.count("*").alias("row_count"), F.sum(column).alias("control_total"))
        )

    return union_by_name(map(compute_totals, names))


def table_sizes(
    spark: SparkSession, tables: Mapping[tuple[str, str], DataFrame]
) -> DataFrame:
    """Return ``row_count`` and ``n_stations`` for tables keyed by layer and name.

    ``n_stations`` is null for tables without a ``station_id`` column.
    """

    def select_station_ids(table_no: int, df: DataFrame) -> DataFrame:
        station_expr = (
            "station_id" if "station_id" in df.columns else "bigint(NULL) station_id"
        )
        return df.selectExpr(f"{table_no} table_no", "1 weight", station_expr)

    def lookup_by_table_no(values: list, data_type: str) -> Column:
        return F.get(F.lit(values).cast(f"array<{data_type}>"), "table_no")

    # Add a zero-weight placeholder row per table so that empty tables appear in the result.
    table_numbers_df = spark.range(len(tables), numPartitions=1)
    placeholders_df = table_numbers_df.selectExpr(
        "int(id) table_no", "0 weight", "bigint(NULL) station_id"
    )
    sizes_df = (
        union_by_name(
            [placeholders_df, *starmap(select_station_ids, enumerate(tables.values()))]
        )
        .groupBy("table_no")
        .agg(
            F.sum("weight").alias("row_count"),
            F.count_distinct("station_id").alias("stations"),
        )
    )
    has_station_id = lookup_by_table_no(
        ["station_id" in df.columns for df in tables.values()], "boolean"
    )
    return sizes_df.select(
        lookup_by_table_no([layer for layer, _ in tables], "string").alias("layer"),
        lookup_by_table_no([name for _, name in tables], "string").alias("table_name"),
        "row_count",
        F.when(has_station_id, F.col("stations")).alias("n_stations"),
    )


def reconcile_marts(gold: GoldLayer) -> DataFrame:
    """Compare each materialized mart with its rows recomputed from the current silver table, per station.

    Rows are joined on the mart's key. A matched pair counts as ``differing`` if the control values or event
    timestamps differ. The check is read-only, and views are skipped because they always reflect silver.
    """
    stored_marts = gold.current()
    expected_marts = gold.from_silver()
    stored = F.col("stored")
    expected = F.col("expected")

    def join_stored_to_expected(name: str) -> DataFrame:
        mart = find_mart(name)
        event_at = (
            F.col("event_at")
            if "event_at" in stored_marts[name].columns
            else F.lit(None)
        )
        values = F.struct(
            F.col(mart.control_column).alias("control"),
            event_at.cast("timestamp_ntz").alias("event"),
        )
        join_keys = ["station_id", *mart.key]
        return (
            stored_marts[name]
            .select(*join_keys, values.alias("stored"))
            .join(
                expected_marts[name].select(*join_keys, values.alias("expected")),
                join_keys,
                "full",
            )
            .select("station_id", F.lit(name).alias("table_name"), stored, expected)
        )

    table_names = [
        name
        for name, materialization in gold.published().items()
        if materialization == TABLE
    ]
    if not table_names:
        raise LookupError("No mart is stored as a table")
    is_matched = stored.isNotNull() & expected.isNotNull()
    null_mismatch = stored.control.isNull() != expected.control.isNull()
    control_differs = F.coalesce(
        F.abs(stored.control - expected.control) > _TOLERANCE, null_mismatch
    )
    return (
        union_by_name(map(join_stored_to_expected, table_names))
        .groupBy("station_id", "table_name")
        .agg(
            F.count_if(expected.isNull()).alias("gold_only"),
            F.count_if(stored.isNull()).alias("silver_only"),
            F.count_if(is_matched).alias("in_both"),
            F.count_if(
                is_matched
                & (control_differs | ~stored.event.eqNullSafe(expected.event))
            ).alias("differing"),
        )
        .withColumn(
            "in_step",
            F.col("gold_only") + F.col("silver_only") + F.col("differing") == 0,
        )
    )


def spot_checks(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return a few metrics per station from each mart for manually sanity-checking a build."""

    def format_check(
        name: str, df: DataFrame, item_col: Column | str, value_col: str
    ) -> DataFrame:
        items_df = df.select("station_id", item_col, value_col).toDF(
            "station_id", "item", "value"
        )
        return items_df.selectExpr(
            "station_id",
            f"'{name}' AS check_name",
            "string(item) item",
            "double(value) value",
        )

    def get_latest_rows(df: DataFrame, date_col: str, n: int) -> DataFrame:
        return top_n_per_key(df, ["station_id"], [F.desc(date_col)], n)

    date_range = F.concat_ws("/", F.min("obs_date"), F.max("obs_date"))
    coverage_df = (
        marts[DAILY]
        .groupBy("station_id")
        .agg(date_range.alias("span"), F.count("*").alias("days"))
    )
    percentiles = explode_records(
        {"name": c, "normal": F.col(c)}
        for c in ("tar_avg_p10", "tar_avg_p50", "tar_avg_p90")
    )
    normals_df = (
        marts["daily_climatology"]
        .filter(F.col("doy") == 1)
        .select("station_id", percentiles)
    )
    hottest_df = marts["extreme_events"].filter(
        (F.col("category") == HOTTEST_DAY.name) & (F.col("rank") <= 3)
    )
    peaks_df = (
        marts["growing_degree_days"]
        .groupBy("station_id", "crop")
        .agg(F.max("gdd_cumulative_year").alias("peak"))
    )
    drought_12m_df = marts["drought_index"].filter(F.col("window_months") == 12)
    return union_by_name(
        [
            format_check("coverage", coverage_df, "span", "days"),
            format_check("first_day_normal", normals_df, "name", "normal"),
            format_check("hottest", hottest_df, "rank", "value"),
            format_check("peak_gdd", peaks_df, "crop", "peak"),
            format_check(
                "latest_et0",
                get_latest_rows(marts["reference_et"], "obs_date", 5),
                "obs_date",
                "et0_mm_day",
            ),
            format_check(
                "latest_drought",
                get_latest_rows(drought_12m_df, "obs_month", 6),
                "obs_month",
                "z_score",
            ),
        ]
    )
