"""Reports on month-over-month changes in each business's trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.measures import sum_money
from curbflow.operators.conform import with_typed
from curbflow.operators.lineage import checkpoint
from curbflow.operators.places import sum_by_place
from curbflow.operators.ranking import with_running_totals
from curbflow.operators.skew import join_lookup
from curbflow.schemas import TRIP_MEASURES

# A period is a sequential month index, so consecutive months differ by one even across years.
_PERIOD = "year(date) * 12 + month(date) - 1 AS period"
_YEAR_AND_MONTH = ("int(period DIV 12) AS year", "period % 12 + 1 AS month")


def _with_period(trips: DataFrame, *measures: str) -> DataFrame:
    return (
        with_typed(trips, "date", *measures)
        .filter("date IS NOT NULL")
        .selectExpr("*", _PERIOD)
    )


def _with_previous_period(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the prior period's totals as ``previous_<name>``, keeping keys found in either period."""
    value_cols = [name for name in totals.columns if name not in (*keys, "period")]
    return (
        totals.selectExpr("*", "explode(array(0, 1)) AS lag")
        .groupBy(*keys, F.expr("period + lag AS period"))
        .agg(
            *(
                F.expr(f"sum({name}) FILTER (WHERE lag = 0) AS {name}")
                for name in value_cols
            ),
            *(
                F.expr(f"sum({name}) FILTER (WHERE lag = 1) AS previous_{name}")
                for name in value_cols
            ),
        )
    )


def profit_change_bridge(trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Decompose each business's monthly profit change into additive volume, rate and mix effects.

    ``volume_effect`` is the change in trip count times the previous month's mean profit.
    ``rate_effect`` is the current trip count times the change in mean profit, summed over borough
    routes. ``mix_effect`` is the residual, caused by trips shifting between routes.
    """
    route_keys = ["business", "Pickup_Borough", "Dropoff_Borough"]
    valid_trips = _with_period(trips, "rideshare_profit").filter(
        "rideshare_profit IS NOT NULL"
    )
    aggs = (F.count("*").alias("trips"), F.sum("rideshare_profit").alias("profit"))
    rate_effect_sql = "profit - trips * (previous_profit / previous_trips)"
    return (
        _with_previous_period(
            sum_by_place(valid_trips, zones, [*route_keys, "period"], *aggs), route_keys
        )
        .groupBy("business", "period")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("previous_trips").alias("previous_count"),
            sum_money("profit").alias("total_profit"),
            sum_money("previous_profit").alias("previous_total"),
            F.expr("sum(profit) - sum(previous_profit) AS change"),
            F.expr("sum(previous_profit) / sum(previous_trips) AS previous_mean"),
            F.expr(f"coalesce(sum({rate_effect_sql}), 0) AS rate_effect"),
        )
        .filter("trip_count > 0 AND previous_count > 0")
        .selectExpr(
            "business",
            *_YEAR_AND_MONTH,
            "trip_count",
            "previous_count",
            "total_profit",
            "previous_total AS previous_profit",
            "(trip_count - previous_count) * previous_mean AS volume_effect",
            "rate_effect",
            "change - volume_effect - rate_effect AS mix_effect",
        )
    )


def monthly_measure_drift(
    trips: DataFrame, measures: Sequence[str] = TRIP_MEASURES
) -> DataFrame:
    """Compute the exact month-over-month Kolmogorov-Smirnov distance per business and measure.

    ``drift`` is 0 for identical distributions and 1 if their ranges do not overlap. Value counts
    are pre-aggregated before the shuffle, and the cumulative difference is summed in chunks using
    whole numbers.
    """
    group_keys = ["business", "measure", "period"]
    frequencies = (
        _with_period(trips, *measures)
        .unpivot(["business", "period"], list(measures), "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("n"))
    )
    paired_counts = checkpoint(
        _with_previous_period(frequencies, ["business", "measure", "value"])
    ).rows
    sample_sizes = checkpoint(
        paired_counts.groupBy(*group_keys)
        .agg(
            F.sum("n").alias("value_count"), F.sum("previous_n").alias("previous_count")
        )
        .filter("value_count > 0 AND previous_count > 0")
        .withColumn("pair", F.monotonically_increasing_id())
    )
    scaled_diff_sql = "coalesce(n, 0D) * previous_count - coalesce(previous_n, 0D) * value_count AS lead"
    joined_df = join_lookup(
        paired_counts,
        sample_sizes.rows,
        group_keys,
        byte_count=sample_sizes.byte_count,
        null_safe=True,
    )
    return (
        with_running_totals(
            joined_df.selectExpr("pair", "value", scaled_diff_sql),
            ["pair"],
            ["value"],
            "lead",
        )
        .groupBy("pair")
        .agg(F.max(F.abs("running_total")).alias("widest"))
        .join(sample_sizes.sized(), "pair")
        .selectExpr(
            "business",
            "measure",
            *_YEAR_AND_MONTH,
            "value_count",
            "previous_count",
            "widest / (double(value_count) * previous_count) AS drift",
        )
    )
