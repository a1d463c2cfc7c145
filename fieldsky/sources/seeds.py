"""Seed data for the crop dimension, from a manually maintained CSV file or built-in defaults."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsky.schema import CROP_SEED

# The temperature in °C below which each crop does not grow.
DEFAULT_BASE_TEMPERATURES = {
    "sugarcane": 18.0,
    "corn": 10.0,
    "soybean": 10.0,
    "coffee": 10.0,
    "citrus": 12.5,
    "cotton": 15.0,
    "rice": 10.0,
    "wheat": 5.0,
    "sorghum": 10.0,
    "beans": 10.0,
    "eucalyptus": 13.0,
}

# RFC 4180: quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def default_crops(spark: SparkSession) -> DataFrame:
    """Return the default crops, used when no seed file is specified."""
    return spark.createDataFrame(
        [
            (crop, base_temp, None)
            for crop, base_temp in DEFAULT_BASE_TEMPERATURES.items()
        ],
        CROP_SEED,
    )


def read_crop_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read ``crop,base_temp_c,notes`` from CSV. Empty fields are null; an invalid header or number fails the read."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(CROP_SEED).csv(path)


def write_crop_seed(crops: DataFrame, path: str) -> None:
    """Export the crop dimension as CSV to a new directory, for manual editing."""
    seed_df = crops.select(
        "crop", "base_temp_c", F.nullif("notes", F.lit("")).alias("notes")
    )
    seed_df.write.options(**_CSV_OPTIONS).csv(path)
