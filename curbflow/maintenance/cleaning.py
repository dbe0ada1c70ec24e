"""Clean raw trips, routing every row to either the clean table or the quarantine table."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.measures import sum_money
from curbflow.functions.parsing import number
from curbflow.operators.conform import conform_trips, with_typed
from curbflow.operators.lineage import checkpoint, write_intermediate
from curbflow.operators.skew import join_lookup
from curbflow.schemas import (
    DAY_PERIODS,
    MAIN_BUSINESSES,
    ROUTE_KEY,
    TRIP_COLUMNS,
    TRIP_LABELS,
    ZONE_KEY,
)
from curbflow.sources.store import Store, Table

_CLEAN_TRIPS = Table("clean_trips")
_QUARANTINE = Table("quarantine")
_WHITE_SPACE = " \t\n\v\f\r"
_POSITIVE_COLUMNS = (
    "trip_length",
    "total_ride_time",
    "passenger_fare",
    "driver_total_pay",
)
_COPIES_PER_CHUNK = 10_000
_RAW_COLUMN_NAMES = {name: f"raw_{name}" for name in TRIP_COLUMNS}


def _normalise_label(name: str, canonical_labels: Sequence[str]) -> Column:
    """Trim a label and map it to its canonical spelling if it differs only in ASCII case."""
    label = F.btrim(name, F.lit(_WHITE_SPACE))
    matches = (
        F.when(label.rlike(rf"(?i)\A{re.escape(value)}\z"), value)
        for value in canonical_labels
    )
    return F.coalesce(F.when(label.isin(*canonical_labels), label), *matches, label)


def _with_repaired_labels(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``repaired_<label>`` for each label. It is null for a location that matches no zone."""
    zone_ids = checkpoint(zones.select(ZONE_KEY, number(ZONE_KEY).alias("value")))
    text_lookup = zone_ids.rows.select(ZONE_KEY, F.col(ZONE_KEY).alias("by_text"))
    unambiguous_id = F.when(F.count("*") == 1, F.min(ZONE_KEY))
    numeric_lookup = zone_ids.rows.groupBy("value").agg(
        unambiguous_id.alias("by_value")
    )
    options = {"spread": TRIP_COLUMNS, "how": "left", "byte_count": zone_ids.byte_count}
    for key in ROUTE_KEY:
        records = join_lookup(
            records, text_lookup.withColumnRenamed(ZONE_KEY, key), [key], **options
        )
        records = records.withColumn("value", number(key))
        records = join_lookup(records, numeric_lookup, ["value"], **options)
        records = records.withColumn(
            f"repaired_{key}", F.coalesce("by_text", "by_value")
        )
        records = records.drop("value", "by_text", "by_value")
    return records.withColumns(
        {
            "repaired_business": _normalise_label("business", MAIN_BUSINESSES),
            "repaired_time_of_day": _normalise_label("time_of_day", DAY_PERIODS),
        }
    )


def _status_column() -> Column:
    """Derive the validation status of a repaired, typed record. Requires its ``raw_*`` columns."""
    has_unknown_zone = " OR ".join(f"{key} IS NULL" for key in ROUTE_KEY)
    min_measure = F.least(*map(F.zeroifnull, _POSITIVE_COLUMNS))
    is_repaired = " OR ".join(
        f"{name} != {_RAW_COLUMN_NAMES[name]}" for name in TRIP_LABELS
    )
    return (
        F.when(F.col("date").isNull(), "bad_date")
        .when(F.expr(has_unknown_zone), "unknown_zone")
        .when(min_measure <= 0, "bad_measure")
        .when(F.expr(is_repaired), "repaired")
        .otherwise("clean")
    )


def _judged(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Repair, cast and validate records, adding ``status``, ``usable`` and ``repeated``.

    Raw values are retained in ``raw_<column>`` only for invalid or duplicated records, which need
    them for the quarantine table.
    """
    repaired = (
        _with_repaired_labels(records, zones)
        .withColumns({raw: F.col(name) for name, raw in _RAW_COLUMN_NAMES.items()})
        .withColumns({name: F.col(f"repaired_{name}") for name in TRIP_LABELS})
    )
    needs_quarantine = F.expr("repeated OR NOT usable")
    return (
        conform_trips(repaired, "copies", *_RAW_COLUMN_NAMES.values())
        .withColumn("status", _status_column())
        .withColumn("usable", F.col("status").isin("clean", "repaired"))
        .withColumn("repeated", F.col("copies") > 1)
        .withColumns(
            {
                raw: F.when(needs_quarantine, F.col(raw))
                for raw in _RAW_COLUMN_NAMES.values()
            }
        )
    )


def _expand_duplicates(records: DataFrame) -> DataFrame:
    """Explode each record into ``copies - 1`` duplicates, in chunks distributed across tasks."""
    chunks = records.filter("repeated").selectExpr(
        *TRIP_COLUMNS,
        "copies",
        f"explode(sequence(2, copies, {_COPIES_PER_CHUNK})) AS first_copy",
    )
    chunk_size = f"int(least(copies - first_copy + 1, {_COPIES_PER_CHUNK}))"
    num_partitions = records.sparkSession.sparkContext.defaultParallelism
    return chunks.repartition(num_partitions, "date", "first_copy").selectExpr(
        *TRIP_COLUMNS, f"explode(array_repeat('repeat', {chunk_size})) AS status"
    )


def clean_trips(store: Store, raw_trips: DataFrame, zones: DataFrame) -> None:
    """Atomically rebuild the clean and quarantine tables from all raw trips.

    Labels are trimmed and normalised to their canonical spelling, and a location such as ``012``
    resolves to the zone with the same numeric ID if exactly one exists. Each row gets the first
    matching status: ``repeat``, ``bad_date``, ``unknown_zone`` or ``bad_measure`` (quarantined with
    its raw values), then ``repaired`` or ``clean`` (cast and written to the clean table).
    """
    deduplicated = raw_trips.groupBy(*TRIP_COLUMNS).agg(F.count("*").alias("copies"))
    records = write_intermediate(
        _judged(deduplicated, zones), "judged-trips", ["usable", "repeated"]
    )
    raw_records = records.withColumns(
        {name: F.col(raw) for name, raw in _RAW_COLUMN_NAMES.items()}
    )
    invalid_records = raw_records.filter("NOT usable").select(*TRIP_COLUMNS, "status")
    with store.transaction():
        store.replace(
            _CLEAN_TRIPS, records.filter("usable").select("status", *TRIP_COLUMNS)
        )
        store.replace(
            _QUARANTINE, invalid_records.unionByName(_expand_duplicates(raw_records))
        )


def read_cleaned_trips(store: Store) -> DataFrame:
    """Read the typed, repaired trips with their ``status``. Every report accepts them as input."""
    return store.read(_CLEAN_TRIPS)


def read_quarantined_trips(store: Store) -> DataFrame:
    """Read the quarantined rows with their raw values and ``status``."""
    return store.read(_QUARANTINE)


def compute_cleaning_totals(store: Store) -> DataFrame:
    """Compute row counts and driver pay by normalised business and status from the stored tables."""
    columns = ("business", "status", "driver_total_pay")
    quarantined = with_typed(
        read_quarantined_trips(store), "driver_total_pay"
    ).withColumn("business", _normalise_label("business", MAIN_BUSINESSES))
    return (
        read_cleaned_trips(store)
        .select(*columns)
        .union(quarantined.select(*columns))
        .groupBy("business", "status")
        .agg(
            F.count("*").alias("trip_count"),
            sum_money("driver_total_pay").alias("total_earnings"),
        )
    )
