"""Readers for input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from curbflow import schemas

TABLE_SCHEMAS = {
    "trips": schemas.TRIP_TEXT_SCHEMA,
    "zones": schemas.ZONE_SCHEMA,
    "zone_revisions": schemas.ZONE_REVISION_SCHEMA,
    "trip_feed": schemas.FEED_SCHEMA,
    "trip_lines": schemas.FILE_LINE_SCHEMA,
    "raw_lines": schemas.RAW_LINE_SCHEMA,
}

BATCH_BYTES_PER_CORE = 256 * 2**20
# By default, the file stream source ignores files modified over a week before the newest file.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips table."""
    return read_table(spark, data_dir, "trips")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table."""
    return read_table(spark, data_dir, "zones")


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, scaling the micro-batch size with cluster parallelism.

    The path is passed as a glob because Spark treats any other streaming path as a directory, and a
    table may be a single file.
    """
    escaped_dir = re.sub(r"([\\{}\[\]*?])", r"\\\1", str(data_dir))
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        .option("maxFileAge", _MAX_FILE_AGE)
        .parquet(f"{escaped_dir}/{{{name}}}.parquet")
    )
