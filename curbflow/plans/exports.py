"""Reports that are also exported as CSV with a header row."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.jobs import published
from curbflow.jobs.destinations import resolve_output_path
from curbflow.operators.lineage import checkpoint
from curbflow.plans.sql_parts import with_trip_ctes
from curbflow.reports import routes
from curbflow.sources.csv_files import read_written_csv
from curbflow.sources.exports import export_report
from curbflow.sources.tables import read_trips, read_zones


def _publish(
    report: published.PublishedReport,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    """Export and return a report, checkpointing it so the trips are read only once."""
    report_df = checkpoint(report.build(read_trips(spark, data_dir))).rows
    export_report(report_df, resolve_output_path(spark, output_dir), report.name)
    return report_df


def monthly_trip_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export trip counts per business and month as ``trip_counts_<time>``."""
    return _publish(published.TRIP_COUNTS, spark, data_dir, output_dir)


MONTHLY_TRIP_COUNTS_SQL = with_trip_ctes(
    """
    SELECT business, month(date) AS month, count(*) AS trip_count FROM typed GROUP BY ALL"""
)


def monthly_profit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export profit per business and month as ``profits_by_business_month_<time>``."""
    return _publish(published.PROFIT, spark, data_dir, output_dir)


_FLOAT32 = "coalesce(try_cast({0} AS FLOAT), sign({0}) * 'inf'::FLOAT)"
MONTHLY_PROFIT_SQL = with_trip_ctes(f"""
    SELECT business, month(date) AS month,
        {_FLOAT32.format("sum(rideshare_profit)")} AS total_profit
    FROM typed GROUP BY ALL""")


def monthly_driver_earnings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export driver pay per business and month as ``earnings_by_business_month_<time>``."""
    return _publish(published.EARNINGS, spark, data_dir, output_dir)


MONTHLY_DRIVER_EARNINGS_SQL = with_trip_ctes(
    f"""
    SELECT business, month(date) AS month, {_FLOAT32.format("sum(pay)")} AS total_earnings
    FROM (SELECT *, {_FLOAT32.format("driver_total_pay")} AS pay FROM typed) GROUP BY ALL"""
)


def daily_wait(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the mean wait time for each day of January as ``sorted_avg_waiting_time_<time>``."""
    return _publish(published.DAILY_WAIT, spark, data_dir, output_dir)


DAILY_WAIT_SQL = with_trip_ctes("""
    SELECT day(date) AS day, avg(request_to_pickup) AS average_waiting_time
    FROM typed WHERE month(date) = 1 GROUP BY ALL ORDER BY day""")


def csv_export_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export daily trips and pay per zone route as ``daily_routes_<time>`` and read them back."""
    report_df = routes.daily_routes(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    path = export_report(
        report_df, resolve_output_path(spark, output_dir), "daily_routes"
    )
    return read_written_csv(spark, path, report_df.schema)


CSV_EXPORT_ROUNDTRIP_SQL = with_trip_ctes("""
    SELECT Pickup_Zone || ' to ' || Dropoff_Zone AS Route, date, count(*) AS trip_count,
        round(sum(driver_total_pay), 2) AS total_earnings
    FROM enriched GROUP BY ALL""")
