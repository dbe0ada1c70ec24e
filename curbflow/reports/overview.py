"""Dataset-level trip summaries: row count, subtotals and distributions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.measures import sum_money
from curbflow.operators.conform import with_typed
from curbflow.operators.enrich import attach_zones
from curbflow.operators.places import sum_by_place
from curbflow.schemas import ROUTE_KEY

# Histogram bin widths in miles, seconds and dollars, respectively.
BIN_WIDTHS = {"trip_length": 1, "request_to_pickup": 60, "driver_total_pay": 5}


def trip_row_count(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count rows after joining pickup and dropoff zones. Duplicate zone keys inflate the count."""
    routes = attach_zones(trips.groupBy(*ROUTE_KEY).count(), zones)
    return routes.agg(F.zeroifnull(F.sum("count")).alias("row_count"))


def trip_cube(trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Cube trip count, pay and mean wait by business, month, pickup borough and time of day.

    ``level`` is the grouping ID (8, 4, 2 and 1 for the respective rolled-up dimensions), which
    distinguishes subtotals from null values. The 16 grouping sets are computed from pre-aggregated
    rows rather than individual trips.
    """
    dimensions = ("business", "month", "Pickup_Borough", "time_of_day")
    typed_trips = with_typed(trips, "date", "driver_total_pay", "request_to_pickup")
    base_aggregates = sum_by_place(
        typed_trips.withColumn("month", F.month("date")),
        zones,
        dimensions,
        F.count("*").alias("trips"),
        F.sum("driver_total_pay").alias("pay"),
        F.sum("request_to_pickup").alias("wait_sum"),
        F.count("request_to_pickup").alias("wait_count"),
    )
    cube = base_aggregates.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("trips").alias("trip_count"),
        sum_money("pay").alias("total_earnings"),
        F.try_divide(F.sum("wait_sum"), F.sum("wait_count")).alias(
            "average_waiting_time"
        ),
    )
    return cube.select(
        "level", *dimensions, "trip_count", "total_earnings", "average_waiting_time"
    )


def trip_histograms(
    trips: DataFrame, bin_widths: Mapping[str, float] = BIN_WIDTHS, last_bin: int = 100
) -> DataFrame:
    """Return trip counts and shares in equal-width bins for each business and measure.

    Negative values go in bin -1, and bin numbers are capped at ``last_bin``.
    """
    binned = with_typed(trips, *bin_widths).select(
        "business",
        *(
            F.when(F.col(name) < 0, -1)
            .when(
                F.col(name) >= 0, F.least(F.floor(F.col(name) / width), F.lit(last_bin))
            )
            .cast("int")
            .alias(name)
            for name, width in bin_widths.items()
        ),
    )
    histogram_window = Window.partitionBy("business", "measure")
    return (
        binned.unpivot("business", list(bin_widths), "measure", "bin")
        .filter("bin IS NOT NULL")
        .groupBy("business", "measure", "bin")
        .agg(F.count("*").alias("trip_count"))
        .withColumn(
            "share", F.col("trip_count") / F.sum("trip_count").over(histogram_window)
        )
    )
