"""Builders for small synthetic test datasets. Columns omitted from a row are null."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldsky import schema
from fieldsky.layouts import SECTIONS_BY_END_YEAR, Layout

at = datetime.fromisoformat
parse_date = date.fromisoformat

_DAILY_METRICS = (
    "tar_min tar_avg tar_max ur_avg vvento_avg rn_sum_mj_m2 chuva_mm_sum patm_kpa_avg"
)
DAILY_SCHEMA = f"station_id bigint, obs_date date, {schema.columns_ddl(tuple(_DAILY_METRICS.split()), 'double')}"


def make_arrow_table(ddl: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given DDL schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


def table(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping], **defaults: object
) -> DataFrame:
    """Build a DataFrame with the given DDL schema, filling omitted columns from ``defaults``."""
    return spark.createDataFrame(
        make_arrow_table(ddl, ({**defaults, **row} for row in rows)),
        StructType.fromDDL(ddl),
    )


def observations(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build silver observations, defaulting to station 1."""
    return table(spark, schema.OBSERVATIONS, rows, station_id=1, equipment_era="Era 3")


def make_regular_readings(
    spark: SparkSession, num_stations: int, rows_per_station: int, hours_apart: int = 1
) -> DataFrame:
    """Build evenly spaced readings starting in 2020, in a single partition. Every measure cycles through 0 to 4."""
    return spark.range(num_stations * rows_per_station, numPartitions=1).selectExpr(
        f"id div {rows_per_station} AS station_id",
        f"TIMESTAMP_NTZ '2020-01-01 12:00:00' + INTERVAL {hours_apart} HOURS * (id % {rows_per_station}) AS recorded_at",
        *[f"double(id % 5) AS {measure}" for measure in schema.MEASURES],
    )


def days(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build daily summary rows, defaulting to station 1."""
    return table(spark, DAILY_SCHEMA, rows, station_id=1)


def make_stations_at(
    spark: SparkSession, coordinates: Mapping[int, tuple]
) -> DataFrame:
    """Build stations from a mapping of station ID to ``(latitude, longitude)``."""
    rows = (
        {"station_id": station_id, "latitude": lat, "longitude": lon}
        for station_id, (lat, lon) in coordinates.items()
    )
    return table(spark, schema.STATIONS, rows)


def bronze(
    spark: SparkSession, layout: Layout, year: int, rows: Iterable[Mapping]
) -> dict[Layout, DataFrame]:
    """Build bronze rows for one layout, with sequential row numbers."""
    numbered_rows = ({"row_no": row_no, **row} for row_no, row in enumerate(rows))
    lineage = {
        "source_year": str(year),
        "source_url": f"sheet-{year}",
        "ingested_at": "2025-01-01T00:00:00+00:00",
    }
    return {layout: table(spark, layout.schema, numbered_rows, station_id=1, **lineage)}


def sheet(year: int, *sections: Sequence[str]) -> bytes:
    """Build a sheet file in the given year's layout. Each section is a header line followed by its data lines."""
    section_specs = next(
        specs
        for end_year, specs in SECTIONS_BY_END_YEAR.items()
        if end_year is None or year <= end_year
    )
    lines: list[str] = []
    for spec, (header, *data) in zip(section_specs, sections):
        lines += [""] * (spec.header_row - len(lines)) + [
            header,
            "units",
            "statistics",
            *data,
        ]
    return "\n".join(["title", *lines, ""]).encode()


def downloads(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build sheet downloads with file IDs starting at 1, defaulting to station 1 and the same fetch time."""
    numbered_rows = (
        {"file_id": file_id, "source_url": f"sheet-{row['source_year']}", **row}
        for file_id, row in enumerate(rows, 1)
    )
    return table(
        spark,
        schema.SHEET_FILES,
        numbered_rows,
        station_id=1,
        fetched_at=at("2025-01-01"),
    )


def values(df: DataFrame, *columns: str, by: Sequence[str] = ()) -> list:
    """Collect ``columns`` as tuples, or scalars for a single column, sorted by ``by`` (default: ``columns``)."""
    sorted_rows = df.orderBy(*(by or columns)).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in sorted_rows]
