"""Read and write CSV files with headers using Spark's built-in CSV data source."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbflow.functions.csv_text import ends_inside_quotes
from curbflow.schemas import TRIP_COLUMNS, ZONE_SCHEMA

# Embedded quotes are escaped by doubling, there are no other escapes, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _read_csv(spark: SparkSession, path: str, whole_files: bool) -> DataFrame:
    return spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, multiLine=whole_files
    ).csv(path)


def _align_columns(df: DataFrame, path: str, columns: Sequence[str]) -> DataFrame:
    present = set(df.columns)
    if present and present.isdisjoint(columns):
        raise ValueError(
            f"the header of {path} names none of the columns {list(columns)}"
        )
    null_col = F.lit(None).cast("string")
    return df.select(
        *(name if name in present else null_col.alias(name) for name in columns)
    )


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the given CSV columns as strings, matching them to the header by name.

    Empty fields and missing columns are null. All files must have the same header; a mismatch fails
    the read rather than misaligning columns. Use ``csv_lines`` for files with different headers.

    Files are read in parallel splits. A quick first pass detects files with line breaks inside
    quoted fields. Only those are unsplittable, and each is read by a single task.
    """
    file_path = F.col("_metadata.file_path")
    open_quote_lines = spark.read.text(path).filter(ends_inside_quotes(F.col("value")))
    unsplittable = [
        row[0] for row in open_quote_lines.select(file_path).distinct().collect()
    ]
    split_df = _read_csv(spark, path, whole_files=False)
    if not unsplittable:
        return _align_columns(split_df, path, columns)
    multiline_df = _read_csv(spark, path, whole_files=True).filter(
        file_path.isin(unsplittable)
    )
    other_df = split_df.filter(~file_path.isin(unsplittable))
    return _align_columns(multiline_df, path, columns).union(
        _align_columns(other_df, path, columns)
    )


def read_trips_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the fifteen trip columns from CSV files as strings."""
    return read_text_csv(spark, path, TRIP_COLUMNS)


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup table as strings. It is small enough to read without splitting."""
    return _align_columns(
        _read_csv(spark, path, whole_files=True), path, ZONE_SCHEMA.names
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files with headers. Fails if the path exists."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the output of ``write_csv`` back into typed columns.

    If a schema is given, it is validated against the header, values round-trip exactly, and empty
    strings stay distinct from nulls. Otherwise, Spark infers the schema in an extra pass.
    """
    # Spark reads quoted empty strings as null unless nullValue is a sentinel absent from the data.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        multiLine=True,
        enforceSchema=False,
        nullValue=uuid.uuid4().hex,
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.schema(schema).csv(path)
