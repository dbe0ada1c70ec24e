"""Jobs that load stored tables. Each returns metrics or rows read back from its output."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.jobs.destinations import resolve_output_path
from curbflow.maintenance import (
    cleaning,
    feed,
    file_ingest,
    message_log,
    month_close,
    month_store,
    monthly_totals,
)
from curbflow.plans.loading import PARSED_LINES_SQL
from curbflow.plans.sql_parts import SPACES_SQL, number_sql, with_trip_ctes, typed_sql
from curbflow.schemas import DAY_PERIODS, MAIN_BUSINESSES, TRIP_COLUMNS
from curbflow.sources.store import Store
from curbflow.sources.tables import read_table, read_trips, read_zones


def trip_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw trip files into typed and quarantine tables; return control totals per file."""
    store = Store(spark, resolve_output_path(spark, output_dir, "ingest"))
    file_ingest.ingest_lines(store, read_table(spark, data_dir, "trip_lines"))
    return file_ingest.control_totals(store)


TRIP_FILE_INGEST_SQL = f"""
    SELECT file_id, status, count(*) AS line_count,
        round(sum(driver_total_pay) FILTER (status = 'loaded'), 2) AS total_pay
    FROM (
        SELECT *, CASE
            WHEN blank THEN 'blank'
            WHEN fields IS NULL THEN 'bad_quotes'
            WHEN len(fields) != len(names) THEN 'field_count'
            WHEN date IS NULL THEN 'bad_date'
            WHEN passenger_fare IS NULL OR driver_total_pay IS NULL THEN 'bad_amount'
            ELSE 'loaded' END AS status
        FROM ({typed_sql(PARSED_LINES_SQL)}))
    GROUP BY 1, 2"""


def enriched_trip_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store typed, enriched trips by calendar month; return control totals per month."""
    store = Store(spark, resolve_output_path(spark, output_dir, "month-store"))
    month_store.load_months(
        store, read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    return month_store.compute_month_totals(store)


ENRICHED_TRIP_STORE_SQL = with_trip_ctes("""
    SELECT year(date) AS year, month(date) AS month, count(*) AS trip_count,
        count(Pickup_Borough || Dropoff_Borough) AS located_count,
        round(sum(driver_total_pay), 2) AS total_earnings
    FROM enriched GROUP BY ALL""")


def trip_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Merge added, corrected and voided trips into a table of current trips, and return it."""
    store = Store(spark, resolve_output_path(spark, output_dir, "current-trips"))
    for batch_df in feed.split_backlog(
        read_table(spark, data_dir, "trip_feed"), deliveries
    ):
        feed.upsert_trips(store, batch_df)
    return feed.current_trips(store)


TRIP_FEED_UPSERT_SQL = f"""
    SELECT trip_id, message_id, sent_at, {", ".join(TRIP_COLUMNS)}
    FROM (
        SELECT DISTINCT ON (trip_id) * FROM trip_feed
        ORDER BY trip_id, sent_at DESC, message_id DESC)
    WHERE change_type IS DISTINCT FROM 'void'"""


def incremental_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Incrementally update the stored monthly totals after each feed batch and return them."""
    store = Store(spark, resolve_output_path(spark, output_dir, "monthly-totals"))
    for batch_df in feed.split_backlog(
        read_table(spark, data_dir, "trip_feed"), deliveries
    ):
        monthly_totals.update_monthly_totals(store, batch_df)
    return monthly_totals.stored_monthly_totals(store)


INCREMENTAL_MONTHLY_TOTALS_SQL = f"""
    SELECT business, month(date) AS month, count(*) AS trip_count,
        round(sum(rideshare_profit), 2) AS total_profit,
        round(sum(driver_total_pay), 2) AS total_earnings
    FROM ({typed_sql(f"({TRIP_FEED_UPSERT_SQL})")}) GROUP BY ALL"""


def trip_cleaning_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair and cast usable trips and quarantine the rest; return totals covering all rows."""
    store = Store(spark, resolve_output_path(spark, output_dir, "clean-trips"))
    cleaning.clean_trips(
        store, read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    return cleaning.compute_cleaning_totals(store)


def _normalize_label_sql(column: str, canonical_labels: tuple[str, ...]) -> str:
    trimmed = f"regexp_replace({column}, '^{SPACES_SQL}|{SPACES_SQL}$', '', 'g')"
    cases = " ".join(
        f"WHEN '{label.lower()}' THEN '{label}'" for label in canonical_labels
    )
    return f"CASE if(strlen({column}) = length({column}), lower({trimmed}), NULL) {cases} ELSE {trimmed} END"


def _resolve_zone_sql(column: str) -> str:
    return f"""coalesce(
        (SELECT LocationID FROM zones WHERE LocationID = {column}),
        (SELECT if(count(*) = 1, min(LocationID), NULL) FROM zones
            WHERE {number_sql("LocationID")} = {number_sql(column)}))"""


TRIP_CLEANING_JOB_SQL = f"""
    SELECT label AS business, CASE
            WHEN copy > 1 THEN 'repeat'
            WHEN date IS NULL THEN 'bad_date'
            WHEN src IS NULL OR dst IS NULL THEN 'unknown_zone'
            WHEN (trip_length > 0 AND total_ride_time > 0 AND passenger_fare > 0
                AND driver_total_pay > 0) IS NOT TRUE THEN 'bad_measure'
            WHEN label != business OR period != time_of_day
                OR src != pickup_location OR dst != dropoff_location THEN 'repaired'
            ELSE 'clean' END AS status,
        count(*) AS trip_count, round(sum(driver_total_pay), 2) AS total_earnings
    FROM (
        SELECT *, {_normalize_label_sql("business", MAIN_BUSINESSES)} AS label,
            {_normalize_label_sql("time_of_day", DAY_PERIODS)} AS period,
            {_resolve_zone_sql("pickup_location")} AS src, {_resolve_zone_sql("dropoff_location")} AS dst
        FROM ({typed_sql("(SELECT *, row_number() OVER (PARTITION BY t) AS copy FROM trips t)")}))
    GROUP BY 1, 2"""


def month_close_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the month-end close on the feed and report restatements caused by later messages."""
    store = Store(spark, resolve_output_path(spark, output_dir, "month-close"))
    return month_close.close_months(store, read_table(spark, data_dir, "trip_feed"))


MONTH_CLOSE_JOB_SQL = f"""
    WITH messages AS (
        SELECT *, year(date) AS year, month(date) AS month,
            epoch_us(last_day(date) + INTERVAL 2 DAYS) AS closes
        FROM ({typed_sql("(SELECT DISTINCT * FROM trip_feed)")})
        WHERE date IS NOT NULL AND change_type IS DISTINCT FROM 'void'),
    timed AS (
        SELECT *, (
            SELECT min(epoch_us(sent_at)) FROM trip_feed later WHERE trip_id = m.trip_id
                AND (later.sent_at, later.message_id) > (m.sent_at, m.message_id)) AS overruled
        FROM messages m),
    closed AS (FROM timed WHERE epoch_us(sent_at) < closes AND (overruled < closes) IS NOT TRUE),
    final AS (FROM timed WHERE overruled IS NULL)
    SELECT coalesce(c.business, f.business) AS business, coalesce(c.year, f.year) AS year,
        coalesce(c.month, f.month) AS month,
        CASE WHEN c.message_id = f.message_id THEN 'unchanged'
            WHEN c.message_id != f.message_id THEN 'corrected'
            WHEN c.message_id IS NULL THEN 'added' ELSE 'removed' END AS movement,
        count(*) AS trip_count,
        round(sum(c.rideshare_profit), 2) AS closed_profit,
        round(sum(f.rideshare_profit), 2) AS final_profit,
        round(sum(c.driver_total_pay), 2) AS closed_earnings,
        round(sum(f.driver_total_pay), 2) AS final_earnings
    FROM closed c FULL JOIN final f ON c.trip_id = f.trip_id AND c.closes = f.closes
        AND c.business IS NOT DISTINCT FROM f.business
    GROUP BY 1, 2, 3, 4"""


def feed_log_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log feed messages by day, compact each month's files and delete the superseded files."""
    store = Store(spark, resolve_output_path(spark, output_dir, "compacted-log"))
    message_log.log_messages(store, read_table(spark, data_dir, "trip_feed"))
    monthly_summary = message_log.compact_log(store)
    store.discard_superseded()
    return monthly_summary
