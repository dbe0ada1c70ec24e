"""Run the month-end close from the feed and track restatements caused by later messages.

A month's closed view includes messages sent through the first UTC day of the next month. Its final
view includes all messages. Each view uses the latest message it includes for each trip.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.dates import date_from_epoch, year_month
from curbflow.functions.measures import sum_money
from curbflow.maintenance.feed import deciding_messages, filter_upserts
from curbflow.operators.conform import with_typed
from curbflow.operators.lineage import write_intermediate
from curbflow.sources.store import Store, Table

_CLOSED_MONTHS = Table("closed_months")
_LEDGER = Table("restatement_ledger")
_GROUP_KEYS = ("business", "year", "month")
_VIEWS = ("closed", "final")
_AMOUNT_COLUMNS = {"profit": "rideshare_profit", "earnings": "driver_total_pay"}


def classify_trip_movements(feed: DataFrame) -> DataFrame:
    """Return the amounts and ``movement`` for each trip, business and month in either view.

    The movement is ``unchanged``, ``corrected``, ``added`` or ``removed``. Only a trip's latest
    message before each close can affect the result, so the others are dropped before the shuffle.
    """
    close_period = year_month(
        F.date_sub(date_from_epoch(F.unix_seconds("sent_at")), 1)
    ).alias("closing")
    payload_columns = ("change_type", "business", "date", *_AMOUNT_COLUMNS.values())
    messages = feed.select(
        "trip_id", "message_id", "sent_at", *payload_columns, close_period
    )
    next_close_period = F.lead("closing").over(
        Window.partitionBy("trip_id").orderBy("closing")
    )
    latest = deciding_messages(messages, "closing").withColumn(
        "next_closing", next_close_period
    )
    trip_month = year_month("date")
    is_final = F.col("next_closing").isNull()
    is_closed = (F.col("closing") <= trip_month) & (
        is_final | (F.col("next_closing") > trip_month)
    )
    view_aggregates = [
        F.max(F.when(is_in_view, F.col(source))).alias(f"{view}_{name}")
        for name, source in {"message_id": "message_id", **_AMOUNT_COLUMNS}.items()
        for view, is_in_view in zip(_VIEWS, (is_closed, is_final))
    ]
    movement = """CASE
        WHEN closed_message_id IS NULL THEN 'added'
        WHEN final_message_id IS NULL THEN 'removed'
        WHEN closed_message_id = final_message_id THEN 'unchanged'
        ELSE 'corrected' END"""
    return (
        with_typed(filter_upserts(latest), "date", *_AMOUNT_COLUMNS.values())
        .filter(F.col("date").isNotNull() & (is_closed | is_final))
        .withColumns({"year": F.year("date"), "month": F.month("date")})
        .groupBy("trip_id", *_GROUP_KEYS)
        .agg(*view_aggregates)
        .withColumn("movement", F.expr(movement))
    )


def close_months(store: Store, feed: DataFrame) -> DataFrame:
    """Atomically overwrite the closed totals and restatement ledger; return totals by movement."""
    movements = write_intermediate(classify_trip_movements(feed), "movements")

    def aggregate_totals(
        df: DataFrame, views: tuple[str, ...], *extra_keys: str
    ) -> DataFrame:
        columns = [f"{view}_{amount}" for amount in _AMOUNT_COLUMNS for view in views]
        sums = (sum_money(name).alias(name) for name in columns)
        return df.groupBy(*_GROUP_KEYS, *extra_keys).agg(
            F.count("*").alias("trip_count"), *sums
        )

    with store.transaction():
        store.replace(
            _CLOSED_MONTHS,
            aggregate_totals(movements.filter("movement != 'added'"), ("closed",)),
        )
        store.replace(_LEDGER, movements.filter("movement != 'unchanged'"))
    return aggregate_totals(movements, _VIEWS, "movement")


def closed_months(store: Store) -> DataFrame:
    """Read trip counts, profit and driver pay by business and month, as of each month's close."""
    return store.read(_CLOSED_MONTHS)


def restatement_ledger(store: Store) -> DataFrame:
    """Read the trips that were corrected, added or removed after their month closed."""
    return store.read(_LEDGER)
