"""Storage locations and Spark SQL view names for an environment's bronze, silver and gold layers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsky.functions.clock import STATION_TIMEZONE
from fieldsky.layouts import KNOWN_COLUMNS, LAYOUTS, Layout, get_layouts_for_year
from fieldsky.operators.relational import broadcast_if_small
from fieldsky.operators.sheets import TABLE_PREFIX
from fieldsky.plans.marts import SILVER, GoldLayer
from fieldsky.schema import BRONZE_CATALOG, OBSERVATIONS, columns_ddl
from fieldsky.session import new_scratch_path
from fieldsky.sources.table import Table

ENVIRONMENTS = ("dev", "prod")
LAYERS = ("bronze", "silver", "gold")

_BRONZE_TABLE_PATTERN = rf"^{TABLE_PREFIX}([0-9]{{4}})(_s[12])?\z"
_LINEAGE_SCHEMA = "source_year string, source_url string, ingested_at string"
# One physical table holds the logical bronze tables of all stations and layouts, identified by station_id and
# table_name. Columns from other layouts are null, which adds negligible overhead in Parquet.
_BRONZE_ROWS_SCHEMA = (
    f"station_id bigint, table_name string, layout string, row_no bigint, {columns_ddl(KNOWN_COLUMNS, 'string')}, "
    f"other_cells map<string,string>, {_LINEAGE_SCHEMA}"
)
_CATALOG_SCHEMA = (
    f"{BRONZE_CATALOG}, source_year int, file_id bigint, fetched_at timestamp_ntz, row_count bigint, "
    "column_names array<string>"
)
_LOAD_LOG_SCHEMA = (
    "station_id bigint, table_name string, file_id bigint, status string, row_count bigint, source_year int, "
    "source_url string, fetched_at timestamp_ntz, ingested_at string"
)
_REJECTS_SCHEMA = (
    "layout string, station_id bigint, row_no bigint, reason string, day_text string, hhmm_text string, "
    f"timestamp_text string, cells map<string,string>, {_LINEAGE_SCHEMA}"
)
# A silver row originates from either a sheet row or a logger message.
_SILVER_SCHEMA = f"{OBSERVATIONS}, source_year string, row_no bigint, message_id bigint, obs_year int"
_MERGED_FEED_SCHEMA = (
    f"{OBSERVATIONS}, received_at timestamp_ntz, message_id bigint, obs_year int"
)


class Lakehouse:
    """The bronze, silver and gold layers under ``<root>/<env>``. Tables are created on first write."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        env: str = "dev",
        zone: str = STATION_TIMEZONE,
    ) -> None:
        if env not in ENVIRONMENTS:
            raise ValueError(
                f"The environment must be one of {', '.join(ENVIRONMENTS)}, not {env!r}"
            )
        self.spark, self.env, self.zone = spark, env, zone
        self.path = f"{root.rstrip('/')}/{env}"
        self._attached = False

        self.bronze_rows = self.table(
            "bronze/rows", _BRONZE_ROWS_SCHEMA, "source_year", self._bronze_changed
        )
        self.catalog = self.table(
            "bronze/catalog", _CATALOG_SCHEMA, on_change=self._bronze_changed
        )
        self.load_log = self.table("bronze/load_log", _LOAD_LOG_SCHEMA)
        self.rejects = self.table("bronze/rejects", _REJECTS_SCHEMA)
        self.gold = GoldLayer(
            spark, f"{self.path}/gold", lambda: self.silver.read(), zone, f"{env}_gold_"
        )
        self.silver = Table(
            spark,
            f"{self.path}/silver/{SILVER}",
            _SILVER_SCHEMA,
            partition_by="obs_year",
            sort_by=("recorded_at", "station_id"),
            required=("station_id", "recorded_at"),
            on_change=self._silver_changed,
        )
        # Logger messages merged into silver. They are not in bronze, so every rebuild reapplies them from this table.
        self.merged_feed = self.table(
            "silver/merged_feed", _MERGED_FEED_SCHEMA, "obs_year"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lakehouse"))

    def table(
        self,
        name: str,
        schema: str | None = None,
        partition_by: str | None = None,
        on_change: Callable[[], None] | None = None,
    ) -> Table:
        """Return the table at the relative path ``name``, given as ``<layer>/<table>``."""
        return Table(
            self.spark, f"{self.path}/{name}", schema, partition_by, on_change=on_change
        )

    def bronze(self, *layouts: Layout) -> dict[Layout, DataFrame]:
        """Read bronze rows for the given layouts (default: all), pruned to each one's columns and year partitions."""
        years = self.bronze_rows.partitions()

        def read_layout(layout: Layout) -> DataFrame:
            df = self.bronze_rows.read(
                year for year in years if layout in get_layouts_for_year(int(year))
            )
            return df.filter(F.col("layout") == layout.name).select(*layout.columns)

        return {layout: read_layout(layout) for layout in layouts or LAYOUTS}

    def tables_of(self, layer: str) -> dict[str, DataFrame]:
        """Return a layer's tables by name. A bronze table, e.g. ``raw_2019``, spans all stations catalogued for it."""
        if layer not in LAYERS:
            raise ValueError(
                f"The layer must be one of {', '.join(LAYERS)}, not {layer!r}"
            )
        if layer == "silver":
            return {SILVER: self.silver.read()} if self.silver.exists() else {}
        return self._bronze_tables() if layer == "bronze" else self.gold.tables()

    def sql_name(self, layer: str, name: str) -> str:
        """Return the temp view name that :meth:`attach` registers for a table."""
        return f"{self.env}_{layer}_{name}"

    def attach(self) -> list[tuple[str, str]]:
        """Register all tables as temp views and return (layer, name) pairs. This instance's writes refresh them."""
        self._attached = True
        names_by_layer = (
            self._name_tables("bronze"),
            self._name_tables("silver"),
            self.gold.attach(),
        )
        return [
            (layer, name)
            for layer, names in zip(LAYERS, names_by_layer)
            for name in names
        ]

    def _bronze_tables(self) -> dict[str, DataFrame]:
        join_keys = ["station_id", "table_name"]
        catalog_entries = (
            self.catalog.read()
            .select(*join_keys)
            .filter(F.col("table_name").rlike(_BRONZE_TABLE_PATTERN))
        )
        table_years = (
            catalog_entries.select(
                "table_name", F.regexp_extract("table_name", _BRONZE_TABLE_PATTERN, 1)
            )
            .distinct()
            .collect()
        )
        catalog_entries = broadcast_if_small(catalog_entries)

        def read_bronze_table(name: str, year: str) -> DataFrame:
            columns = dict.fromkeys(
                column
                for layout in get_layouts_for_year(int(year))
                for column in layout.columns
            )
            df = self.bronze_rows.read([year]).filter(F.col("table_name") == name)
            return df.join(catalog_entries, join_keys, "left_semi").selectExpr(
                *columns, "other_cells"
            )

        return {
            name: read_bronze_table(name, year) for name, year in sorted(table_years)
        }

    def _name_tables(self, layer: str) -> list[str]:
        tables = self.tables_of(layer) if self._attached else {}
        for name, df in tables.items():
            df.createOrReplaceTempView(self.sql_name(layer, name))
        return list(tables)

    def _bronze_changed(self) -> None:
        self._name_tables("bronze")

    def _silver_changed(self) -> None:
        self._name_tables("silver")
        self.gold.refresh()
