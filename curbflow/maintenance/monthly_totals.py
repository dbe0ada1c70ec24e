"""Incrementally maintain the monthly report from the feed by adding and retracting trips.

A retraction must exactly cancel the original addition, so amounts are summed as decimals. Amounts
too large for a decimal are scaled and summed separately by order of magnitude, so an outlier that
is later corrected causes no precision loss in the other amounts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.measures import sum_money
from curbflow.maintenance.feed import stage_merge
from curbflow.operators.conform import with_typed
from curbflow.sources.store import Store, Table

_REPORT = Table("monthly_totals")
_GROUP_KEYS = ("business", "month")
_AMOUNT_COLUMNS = {"profit": "rideshare_profit", "earnings": "driver_total_pay"}
_POWER_COLUMNS = tuple(f"{name}_power" for name in _AMOUNT_COLUMNS)
_SUM_COLUMNS = (
    "trips",
    *(f"{name}_{suffix}" for name in _AMOUNT_COLUMNS for suffix in ("sum", "count")),
)


def _build_signed_entries(trips: DataFrame, sign: int) -> DataFrame:
    """Build each trip's contribution to its group totals. A ``sign`` of -1 retracts the trip."""
    columns = [*_GROUP_KEYS, f"{sign}L AS trips"]
    for name, amount in _AMOUNT_COLUMNS.items():
        exponent = f"if(abs({amount}) >= 1e12, int(log10(abs({amount}))), 0)"
        columns += [
            f"{exponent} AS {name}_power",
            f"CAST({sign} * {amount} / pow(10, {exponent}) AS DECIMAL(38, 10)) AS {name}_sum",
            f"if({amount} IS NULL, 0L, {sign}L) AS {name}_count",
        ]
    return trips.selectExpr(*columns)


def _build_report(entries: DataFrame) -> DataFrame:
    """Aggregate entries into report rows, with exact ``balances`` as state for the next update."""
    totals = [
        sum_money(
            F.expr(f"if({name}_count > 0, {name}_sum * pow(10, {name}_power), NULL)")
        )
        for name in _AMOUNT_COLUMNS
    ]
    return (
        entries.groupBy(*_GROUP_KEYS, *_POWER_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .filter("trips > 0")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("trips").alias("trip_count"),
            *(
                total.alias(f"total_{name}")
                for name, total in zip(_AMOUNT_COLUMNS, totals)
            ),
            F.collect_list(F.struct(*_POWER_COLUMNS, *_SUM_COLUMNS)).alias("balances"),
        )
    )


def update_monthly_totals(store: Store, delivery: DataFrame) -> None:
    """Apply one feed delivery to the stored report.

    Changed trips are retracted from their old groups and added to their new ones. The report and
    its source records are committed atomically, so retries are idempotent, even after a failure.
    """
    messages = (
        with_typed(delivery, "date", *_AMOUNT_COLUMNS.values())
        .withColumn("month", F.month("date"))
        .select(
            "trip_id",
            "message_id",
            "sent_at",
            "change_type",
            *_GROUP_KEYS,
            *_AMOUNT_COLUMNS.values(),
        )
    )
    with store.transaction():
        changes = stage_merge(store, messages)
        entries = _build_signed_entries(changes.after, 1).unionByName(
            _build_signed_entries(changes.before, -1)
        )
        if store.has(_REPORT):
            entries = entries.unionByName(
                store.read(_REPORT).select(*_GROUP_KEYS, F.inline("balances"))
            )
        store.replace(_REPORT, _build_report(entries))


def stored_monthly_totals(store: Store) -> DataFrame:
    """Read trip counts, profit and driver pay by business and month, as of the latest delivery."""
    return store.read(_REPORT).drop("balances")
