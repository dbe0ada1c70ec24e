"""Approximate queries and sampling."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.operators import sampling
from curbflow.reports import estimates
from curbflow.sources.tables import read_trips


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail wait times per pickup location and month."""
    return estimates.approx_wait_quantiles(read_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each business's distinct route count per day, per month and overall."""
    return estimates.approx_distinct_routes(read_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for more than 0.1% of all trips, with estimated counts."""
    return estimates.approx_frequent_routes(read_trips(spark, data_dir))


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Randomly sample up to 100 trips per business and month, with sampling weights."""
    return sampling.sample_trips(
        read_trips(spark, data_dir), sampling.file_row_draw(seed)
    )
