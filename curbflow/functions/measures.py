"""Aggregate and label expressions shared across reports."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.parsing import quoted

# Column holding each row's trip count in pre-aggregated data.
SUMMED_TRIPS = "summed_trips"


def trip_count(trips: DataFrame) -> Column:
    """Return an aggregate that counts trips in either raw or pre-aggregated data."""
    is_aggregated = SUMMED_TRIPS in trips.columns
    return (F.zeroifnull(F.sum(SUMMED_TRIPS)) if is_aggregated else F.count("*")).alias(
        "trip_count"
    )


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places, with halves rounded away from zero."""
    return F.round(amount, 2)


def sum_money(amount: Column | str) -> Column:
    """Sum an amount and round to cents. Return null for a group with no numeric values."""
    return round_to_cents(F.sum(amount))


def ratio_of_means(numerator: str, denominator: str) -> Column:
    """Divide two column means, ignoring nulls per column. Return null on division by zero."""
    return F.try_divide(F.avg(numerator), F.avg(denominator))


def count_column_name(label: str) -> str:
    """Return the count column name for a label, such as ``uber_count``."""
    return f"{label.lower()}_count"


def label_counts(column: str, labels: Sequence[str]) -> list[Column]:
    """Return one count aggregate per label. Unlike a pivot, a label not in ``column`` yields 0."""
    return [
        F.count_if(F.col(column) == label).alias(count_column_name(label))
        for label in labels
    ]


def sum_of_label_counts(labels: Sequence[str]) -> Column:
    """Return the row-wise sum of the columns produced by ``label_counts``."""
    return reduce(add, (F.col(quoted(count_column_name(label))) for label in labels))


def route_label(attribute: str) -> Column:
    """Build ``<pickup> to <dropoff>`` from an enriched zone attribute; null if either is null."""
    return F.concat(f"Pickup_{attribute}", F.lit(" to "), f"Dropoff_{attribute}").alias(
        "Route"
    )
