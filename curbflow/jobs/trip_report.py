"""The reporting job: from trip and zone files to fifteen reports and four exports."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.measures import SUMMED_TRIPS, trip_count
from curbflow.jobs.published import PUBLISHED_NAMES, PUBLISHED_REPORTS, read_published
from curbflow.jobs.settings import JobSettings
from curbflow.operators.conform import with_typed
from curbflow.operators.enrich import enrich_trips
from curbflow.operators.lineage import checkpoint, write_intermediate
from curbflow.reports import boroughs, earnings, monthly, routes, waiting
from curbflow.sources.csv_files import read_trips_csv, read_zones_csv
from curbflow.sources.exports import export_name, export_report, find_available_run_time

REPORT_FOLDER = "trip_reports"

_MEASURES = ("trip_length", "request_to_pickup", "driver_total_pay", "rideshare_profit")
_PLACES = ("Pickup_Borough", "Pickup_Zone", "Dropoff_Borough", "Dropoff_Zone")
_REPORTS_AT_ONCE = 8

_MONTHS = ("business", "month")
_DAYS = ("month", "day")
_TIMES_OF_DAY = ("time_of_day",)
_BOROUGHS = ("Pickup_Borough", "Dropoff_Borough", "time_of_day", "month")
_GROUPINGS = (_MONTHS, _DAYS, _TIMES_OF_DAY, _BOROUGHS)
_KEYS = tuple(dict.fromkeys(key for grouping in _GROUPINGS for key in grouping))

Step = Callable[[DataFrame], DataFrame]


def _subtotals(facts: DataFrame) -> DataFrame:
    """Counts, sums and means for all groupings from one scan, told apart by ``level``."""
    dated = facts.withColumns({"month": F.month("date"), "day": F.day("date")})
    subtotals = dated.groupingSets(_GROUPINGS, *_KEYS).agg(
        F.grouping_id().alias("level"),
        F.count("*").alias(SUMMED_TRIPS),
        F.min("date").alias("date"),
        F.sum("rideshare_profit").alias("profit"),
        F.sum("driver_total_pay").alias("pay"),
        F.sum(F.col("driver_total_pay").cast("float")).alias("narrowed_pay"),
        F.avg("driver_total_pay").alias("mean_pay"),
        F.avg("trip_length").alias("mean_length"),
        F.avg("request_to_pickup").alias("mean_wait"),
    )
    return checkpoint(subtotals).rows


def _make_summary_step(grouping: tuple[str, ...], **measures: str) -> Step:
    """One grouping's rows of the subtotals, with the figure that stands for each trip measure."""
    # A grouping id has one bit for each key that is left out, the lowest for the last key.
    level = sum(2**at for at, key in enumerate(reversed(_KEYS)) if key not in grouping)

    def summarise(subtotals: DataFrame) -> DataFrame:
        figures = (F.col(figure).alias(name) for name, figure in measures.items())
        own = subtotals.filter(F.col("level") == level)
        return own.select(*grouping, SUMMED_TRIPS, "date", *figures)

    return summarise


def _single_trips(facts: DataFrame) -> DataFrame:
    return facts


_BY_MONTH = _make_summary_step(
    _MONTHS, rideshare_profit="profit", driver_total_pay="narrowed_pay"
)
_BY_DAY = _make_summary_step(_DAYS, request_to_pickup="mean_wait")
_BY_TIME_OF_DAY = _make_summary_step(
    _TIMES_OF_DAY, driver_total_pay="mean_pay", trip_length="mean_length"
)
_BY_BOROUGHS = _make_summary_step(_BOROUGHS, driver_total_pay="pay")
# Each report with the rows that it is built from. A summary of means has its reports' own groups.
REPORTS: dict[Step, Step] = {
    monthly.monthly_trip_counts: _BY_MONTH,
    monthly.monthly_profit: _BY_MONTH,
    monthly.monthly_driver_earnings: _BY_MONTH,
    waiting.daily_wait: _BY_DAY,
    waiting.long_wait_days: _BY_DAY,
    boroughs.trips_between_boroughs: _single_trips,
    routes.top_routes_by_business: _single_trips,
    routes.top_earning_routes: _BY_BOROUGHS,
    boroughs.top_pickup_boroughs: _BY_BOROUGHS,
    boroughs.top_dropoff_boroughs: _BY_BOROUGHS,
    boroughs.low_volume_slots: _BY_BOROUGHS,
    boroughs.period_trips_by_borough: _BY_BOROUGHS,
    earnings.avg_pay_by_time_of_day: _BY_TIME_OF_DAY,
    earnings.avg_length_by_time_of_day: _BY_TIME_OF_DAY,
    earnings.earning_per_mile: _BY_TIME_OF_DAY,
}


def _read_facts(spark: SparkSession, settings: JobSettings) -> DataFrame:
    """Preview the inputs, and parse them once into a table of the columns that reports use."""
    trips = read_trips_csv(spark, settings.trips_path)
    zones = read_zones_csv(spark, settings.zones_path)
    enriched = enrich_trips(trips, zones)
    for title, rows in {
        "Raw trips": trips,
        "Raw zones": zones,
        "Enriched trips": enriched,
    }.items():
        print(title)
        rows.show(5)
    enriched.printSchema()
    used = ("business", "time_of_day", "date", *_MEASURES, *_PLACES)
    return write_intermediate(
        with_typed(enriched, *_MEASURES).select(*used), "report-facts"
    )


def run(
    spark: SparkSession, settings: JobSettings, now: datetime | None = None
) -> DataFrame:
    """Deliver every report, print previews, and return the four exports as read back.

    Reports go to ``trip_reports_<run time>/<report>`` as Parquet, beside the CSV exports. Thirteen
    of them share one scan of the parsed trips. The list of single trips and the zone routes, whose
    many groups would swell the subtotals, each scan three columns more.
    """
    facts = _read_facts(spark, settings)
    output = settings.output_path
    run_time = find_available_run_time(
        spark, output, [REPORT_FOLDER, *PUBLISHED_NAMES], now
    )
    folder = f"{output}/{export_name(REPORT_FOLDER, run_time)}"
    export_names = {report.build: report.name for report in PUBLISHED_REPORTS}

    def deliver(build: Step, subtotals: Future) -> DataFrame:
        source = REPORTS[build]
        report = build(source(facts if source is _single_trips else subtotals.result()))
        report.write.parquet(f"{folder}/{build.__name__}")
        delivered = spark.read.schema(report.schema).parquet(
            f"{folder}/{build.__name__}"
        )
        if build in export_names:
            in_key_order = delivered.orderBy(*delivered.columns[:-1])
            export_report(in_key_order, output, export_names[build], run_time)
        return delivered

    # Each report ends in a few small tasks, so running several at once keeps the cluster busy.
    with ThreadPoolExecutor(_REPORTS_AT_ONCE) as pool:

        def start(step: Callable, *arguments) -> Future:
            return pool.submit(inheritable_thread_target(spark)(step), *arguments)

        subtotals = start(_subtotals, facts)
        deliveries = {build: start(deliver, build, subtotals) for build in REPORTS}
        months = _BY_MONTH(subtotals.result())
        print(f"Rows: {months.agg(trip_count(months)).first()[0]}")
        for build, delivery in deliveries.items():
            print(build.__name__)
            delivery.result().show(31, truncate=60)
    print(f"Reports written to {folder}, and exports beside it")
    return read_published(spark, output, run_time)
