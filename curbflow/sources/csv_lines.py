"""Parse CSV files with different headers by loading them as a table of lines.

The table has the columns ``file_id``, ``line_no`` and ``line_text``. A file's lowest-numbered line
is its header. Multiline records are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.functions.csv_text import matches_field_layout, split_fields
from curbflow.operators.lineage import checkpoint, write_intermediate
from curbflow.operators.skew import join_lookup
from curbflow.schemas import TRIP_COLUMNS


def read_lines(
    spark: SparkSession, path: str, skip: DataFrame | None = None
) -> DataFrame:
    """Read text files into a table of lines, numbered from 1 within each file.

    ``file_id`` is the ``xxhash64`` of the file path, and IDs in ``skip`` are excluded. Large files
    are read in parallel splits, with line offsets derived from per-split line counts. The lines are
    materialized first, because recomputing them after executor loss could produce different splits.
    """
    keys = ["file_id", "split_start"]
    lines = spark.read.text(path).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line_text"),
    )
    if skip is not None:
        lines = lines.join(skip, "file_id", "left_anti")
    lines = write_intermediate(lines, "lines")
    preceding_splits = (
        Window.partitionBy("file_id")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines_before = F.zeroifnull(F.sum("line_count").over(preceding_splits))
    offsets = checkpoint(
        lines.groupBy(*keys)
        .agg(F.count("*").alias("line_count"), F.min("row_id").alias("first_row"))
        .select(*keys, (lines_before + 1 - F.col("first_row")).alias("shift"))
    )
    return join_lookup(
        lines, offsets.rows, keys, ["row_id"], byte_count=offsets.byte_count
    ).select(
        "file_id", (F.col("row_id") + F.col("shift")).alias("line_no"), "line_text"
    )


def _parse_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's header line number, field count and column positions (``at_<i>``)."""
    # Filtering by line number first lets the scan skip the text of nearly all non-header lines.
    last_header = (
        lines.groupBy("file_id")
        .agg(F.min("line_no").alias("first"))
        .agg(F.max("first"))
    )
    header = F.regexp_replace(
        F.min_by("line_text", "line_no"), "^\N{BYTE ORDER MARK}", ""
    )
    header_names = F.coalesce(split_fields(F.col("header")), F.array())
    positions = [
        F.expr(f"CAST(array_position(names, '{column}') - 1 AS INT) AS at_{index}")
        for index, column in enumerate(columns)
    ]
    return (
        lines.filter(F.col("line_no") <= last_header.scalar())
        .groupBy("file_id")
        .agg(F.min("line_no").alias("header_no"), header.alias("header"))
        .withColumn("names", header_names)
        .select(
            "file_id", "header_no", F.size("names").alias("header_width"), *positions
        )
    )


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into trip columns using its file's header.

    ``fault`` is ``blank``, ``bad_quotes``, ``field_count`` or null, and ``line_text`` is retained.
    Only one header row per file is transferred, so very large files do not cause skew.
    """
    headers = checkpoint(_parse_headers(lines, TRIP_COLUMNS))
    parse_error = (
        F.when(F.trim("line_text") == "", "blank")
        .when(F.col("fields").isNull(), "bad_quotes")
        .when(F.size("fields") != F.col("header_width"), "field_count")
    )
    trip_cols = [
        F.expr(f"get(fields, at_{i}) AS {name}") for i, name in enumerate(TRIP_COLUMNS)
    ]
    return (
        join_lookup(
            lines, headers.rows, ["file_id"], ["line_no"], byte_count=headers.byte_count
        )
        .filter("line_no > header_no")
        .withColumn("fields", split_fields(F.col("line_text")))
        .select(
            "file_id", "line_no", "line_text", parse_error.alias("fault"), *trip_cols
        )
    )


def scan_trip_lines(lines: DataFrame) -> DataFrame:
    """Return the trip columns as strings, skipping headers and blank lines.

    Empty and missing fields are null, and extra fields are ignored. Malformed quoting makes all of
    a line's trip columns null.
    """
    parsed_df = parse_trip_lines(lines).filter(F.trim("line_text") != "")
    return parsed_df.select("file_id", "line_no", *TRIP_COLUMNS)


def valid_lines(
    lines: DataFrame, field_count: int = 9, numeric_fields: Sequence[int] = (6, 7)
) -> DataFrame:
    """Keep rows whose ``line_text`` has the expected field count and valid numeric fields."""
    return lines.filter(
        matches_field_layout(F.col("line_text"), field_count, numeric_fields)
    )
