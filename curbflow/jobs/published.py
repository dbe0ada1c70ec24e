"""The four reports that are exported as CSV for use outside Spark."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.reports import monthly, waiting
from curbflow.sources.csv_files import read_written_csv
from curbflow.sources.exports import export_name, export_report


def _blank_as_null(df: DataFrame) -> DataFrame:
    return df.withColumn("business", F.nullif("business", F.lit("")))


@dataclass(frozen=True)
class PublishedReport:
    """A report definition: export name, transformation from trips, and DDL schema."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    schema: str

    def export(
        self, trips: DataFrame, output_dir: str, run_time: datetime | None = None
    ) -> str:
        """Build and export the report. As in the reporting job, an empty business becomes null."""
        return export_report(
            self.build(_blank_as_null(trips)), output_dir, self.name, run_time
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read an export with its schema, merging empty ``business`` values into the null group."""
        df = read_written_csv(spark, path, self.schema)
        if "business" not in df.columns:
            return df
        *key_fields, measure = df.schema
        total = F.sum(measure.name).cast(measure.dataType).alias(measure.name)
        return (
            _blank_as_null(df).groupBy(*(field.name for field in key_fields)).agg(total)
        )

    def read_values(self, spark: SparkSession, path: str) -> DataFrame:
        """Read an export in long format: ``report``, ``business``, ``period`` and ``value``."""
        df = self.read(spark, path)
        *dimension_cols, period_col, value_col = df.columns
        return df.select(
            F.lit(self.name).alias("report"),
            *(dimension_cols or [F.lit(None).cast("string").alias("business")]),
            F.col(period_col).alias("period"),
            F.col(value_col).cast("double").alias("value"),
        )


TRIP_COUNTS = PublishedReport(
    "trip_counts",
    monthly.monthly_trip_counts,
    "business string, month int, trip_count bigint",
)
PROFIT = PublishedReport(
    "profits_by_business_month",
    monthly.monthly_profit,
    "business string, month int, total_profit float",
)
EARNINGS = PublishedReport(
    "earnings_by_business_month",
    monthly.monthly_driver_earnings,
    "business string, month int, total_earnings float",
)
DAILY_WAIT = PublishedReport(
    "sorted_avg_waiting_time",
    waiting.daily_wait,
    "day int, average_waiting_time double",
)
PUBLISHED_REPORTS = (TRIP_COUNTS, PROFIT, EARNINGS, DAILY_WAIT)
PUBLISHED_NAMES = tuple(report.name for report in PUBLISHED_REPORTS)


def read_published(
    spark: SparkSession, output_dir: str, run_time: datetime
) -> DataFrame:
    """Read and union a run's four exports as ``(report, business, period, value)`` rows."""
    paths = (f"{output_dir}/{export_name(name, run_time)}" for name in PUBLISHED_NAMES)
    dfs = (
        report.read_values(spark, path)
        for report, path in zip(PUBLISHED_REPORTS, paths)
    )
    return reduce(DataFrame.union, dfs)
