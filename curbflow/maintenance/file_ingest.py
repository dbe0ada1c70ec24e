"""Ingest raw trip files into a typed table, with a quarantine and control totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.measures import sum_money
from curbflow.maintenance.compaction import append_with_compaction
from curbflow.operators.conform import with_typed
from curbflow.operators.lineage import broadcast_if_small
from curbflow.schemas import TRIP_COLUMNS, TRIP_MEASURES
from curbflow.sources.csv_lines import parse_trip_lines, read_lines
from curbflow.sources.store import Store, Table

# Valid and quarantined rows are two partitions of a single write, so lines are parsed only once.
_LINES = Table("lines", partition_by=("quarantined",))
_CONTROL_TOTALS = Table("control_totals")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into typed columns and assign the first matching ``status``.

    In order: ``blank``, ``bad_quotes``, ``field_count``, ``bad_date``, ``bad_amount``, ``loaded``.
    """
    status = """coalesce(fault, CASE
        WHEN date IS NULL THEN 'bad_date'
        WHEN passenger_fare IS NULL OR driver_total_pay IS NULL THEN 'bad_amount'
        ELSE 'loaded' END)"""
    typed = with_typed(parse_trip_lines(lines), "date", *TRIP_MEASURES)
    return typed.withColumn("status", F.expr(status)).drop("fault")


def _count_lines(classified: DataFrame) -> DataFrame:
    return classified.groupBy("file_id", "status").agg(
        F.count("*").alias("line_count"),
        sum_money(F.expr("if(status = 'loaded', driver_total_pay, NULL)")).alias(
            "total_pay"
        ),
    )


def _read_loaded_file_ids(store: Store) -> DataFrame | None:
    if not store.has(_CONTROL_TOTALS):
        return None
    return broadcast_if_small(control_totals(store).select("file_id"))


def ingest_lines(store: Store, lines: DataFrame) -> None:
    """Ingest a DataFrame of lines from complete files, skipping files that are already loaded.

    Trips, quarantined lines and control totals are committed atomically, so an interrupted run
    never leaves a file partially loaded.
    """
    if (loaded_file_ids := _read_loaded_file_ids(store)) is not None:
        lines = lines.join(loaded_file_ids, "file_id", "left_anti")
    classified = classify_lines(lines).withColumns(
        {
            "line_text": F.expr("if(status = 'loaded', NULL, line_text)"),
            "quarantined": F.expr("int(status != 'loaded')"),
        }
    )
    with store.transaction():
        written = append_with_compaction(store, _LINES, classified)
        append_with_compaction(store, _CONTROL_TOTALS, _count_lines(written))


def ingest_files(store: Store, path: str) -> None:
    """Run ``ingest_lines`` on CSV files. Files are identified by path and must be immutable."""
    ingest_lines(
        store, read_lines(store.spark, path, skip=_read_loaded_file_ids(store))
    )


def read_loaded_trips(store: Store) -> DataFrame:
    """Read the typed trips with their source file and line number."""
    return store.read(_LINES, [(0,)]).select("file_id", "line_no", *TRIP_COLUMNS)


def quarantine(store: Store) -> DataFrame:
    """Read the quarantined lines with their raw text and rejection reason."""
    return store.read(_LINES, [(1,)]).select(
        "file_id", "line_no", "line_text", "status"
    )


def control_totals(store: Store) -> DataFrame:
    """Read line counts and loaded driver pay by file and status, computed from the written rows."""
    return store.read(_CONTROL_TOTALS)
