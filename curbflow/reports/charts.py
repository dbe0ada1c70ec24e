"""Bar chart datasets with one row per bar, ready for any plotting tool."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.measures import round_to_cents
from curbflow.schemas import MAIN_BUSINESSES


def _to_chart_rows(
    report: DataFrame, chart_name: str, period_col: str, label: Column, value: Column
) -> DataFrame:
    return report.select(
        F.lit(chart_name).alias("chart"),
        "business",
        F.col(period_col).alias("period"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
    )


def _business_month_label() -> Column:
    return F.concat("business", F.lit("-"), F.col("month").cast("string"))


def market_chart(monthly_df: DataFrame, chart_name: str, measure: str) -> DataFrame:
    """Return one bar per monthly report row, labelled ``<business>-<month>``, rounded to cents."""
    return _to_chart_rows(
        monthly_df,
        chart_name,
        "month",
        _business_month_label(),
        round_to_cents(F.col(measure).cast("double")),
    )


def business_chart(
    monthly_df: DataFrame,
    chart_name: str,
    measure: str,
    businesses: Sequence[str] = MAIN_BUSINESSES,
    label: Column | None = None,
) -> DataFrame:
    """Return unrounded monthly series for the given businesses, labelled by month by default."""
    filtered_df = monthly_df.filter(F.col("business").isin(*businesses))
    return _to_chart_rows(
        filtered_df,
        chart_name,
        "month",
        F.col("month") if label is None else label,
        F.col(measure),
    )


def wait_chart(daily_wait: DataFrame) -> DataFrame:
    """Return one bar per day of the daily wait report."""
    daily_df = daily_wait.withColumn("business", F.lit(None).cast("string"))
    return _to_chart_rows(
        daily_df, "daily_wait", "day", F.col("day"), F.col("average_waiting_time")
    )


def chart_data(
    trip_counts: DataFrame,
    profit: DataFrame,
    earnings: DataFrame,
    daily_wait: DataFrame,
) -> DataFrame:
    """Build and union all seven chart datasets from the monthly and daily wait reports."""
    charts = [
        market_chart(trip_counts, "trip_counts", "trip_count"),
        business_chart(
            trip_counts,
            "trip_counts_by_business",
            "trip_count",
            label=_business_month_label(),
        ),
        market_chart(profit, "profit", "total_profit"),
        business_chart(profit, "profit_by_business", "total_profit"),
        market_chart(earnings, "earnings", "total_earnings"),
        business_chart(earnings, "earnings_by_business", "total_earnings"),
        wait_chart(daily_wait),
    ]
    return reduce(DataFrame.unionByName, charts)
