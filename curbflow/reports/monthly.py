"""Trip counts, profit and driver earnings by business and month.

Unless a report has a ``year`` column, it groups by month number (1 to 12) across all years, and
trips without a date are grouped under a null month.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from curbflow.functions.measures import sum_money, trip_count
from curbflow.operators.conform import with_typed


def _group_by_business_and_month(trips: DataFrame, *measures: str) -> GroupedData:
    return with_typed(trips, "date", *measures).groupBy(
        "business", F.month("date").alias("month")
    )


def monthly_trip_counts(trips: DataFrame) -> DataFrame:
    """Count trips per business and month."""
    return _group_by_business_and_month(trips).agg(trip_count(trips))


def monthly_profit(trips: DataFrame, precision: str = "float") -> DataFrame:
    """Sum platform profit per business and month.

    The published report casts each total to a 32-bit float. Use ``precision="double"`` to preserve
    cents.
    """
    return _group_by_business_and_month(trips, "rideshare_profit").agg(
        F.sum("rideshare_profit").cast(precision).alias("total_profit")
    )


def monthly_driver_earnings(trips: DataFrame, precision: str = "float") -> DataFrame:
    """Sum driver pay per business and month.

    The published report casts both the individual amounts and the totals to 32-bit floats. Use
    ``precision="double"`` to preserve cents.
    """
    return _group_by_business_and_month(trips, "driver_total_pay").agg(
        F.sum(F.col("driver_total_pay").cast(precision))
        .cast(precision)
        .alias("total_earnings")
    )


def monthly_totals(trips: DataFrame) -> DataFrame:
    """Total trips, profit and driver pay per business and month in one pass, to the cent."""
    return _group_by_business_and_month(
        trips, "rideshare_profit", "driver_total_pay"
    ).agg(
        F.count("*").alias("trip_count"),
        sum_money("rideshare_profit").alias("total_profit"),
        sum_money("driver_total_pay").alias("total_earnings"),
    )


def monthly_business_summary(trips: DataFrame) -> DataFrame:
    """Return totals, profit margin, market share and growth per business and calendar month.

    Growth is month over month, and is null if the business had no trips in the previous month.
    """
    totals = (
        with_typed(
            trips, "date", "passenger_fare", "driver_total_pay", "rideshare_profit"
        )
        .filter("date IS NOT NULL")
        .groupBy(
            "business", F.year("date").alias("year"), F.month("date").alias("month")
        )
        .agg(
            F.count("*").alias("trip_count"),
            sum_money("passenger_fare").alias("total_fare"),
            sum_money("driver_total_pay").alias("total_earnings"),
            sum_money("rideshare_profit").alias("total_profit"),
        )
    )
    month_window = Window.partitionBy("year", "month")
    prior_month_window = (
        Window.partitionBy("business")
        .orderBy(F.expr("year * 12 + month"))
        .rangeBetween(-1, -1)
    )
    return totals.withColumns(
        {
            "profit_margin": F.try_divide("total_profit", "total_fare"),
            "trip_share": F.col("trip_count") / F.sum("trip_count").over(month_window),
            "trip_growth": F.col("trip_count")
            / F.sum("trip_count").over(prior_month_window)
            - 1,
        }
    )
