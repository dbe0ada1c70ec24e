"""Month-over-month comparison queries."""

from pyspark.sql import DataFrame, SparkSession

from curbflow.plans.sql_parts import with_trip_ctes
from curbflow.reports import changes
from curbflow.schemas import TRIP_MEASURES
from curbflow.sources.tables import read_trips, read_zones


def profit_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each business's monthly profit change into volume, rate and route mix effects."""
    return changes.profit_change_bridge(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


PROFIT_CHANGE_BRIDGE_SQL = with_trip_ctes(
    """
    WITH routes AS (
        SELECT business, date_trunc('month', date) AS period,
            [Pickup_Borough, Dropoff_Borough] AS route,
            count(*) AS n, sum(rideshare_profit) AS profit
        FROM enriched WHERE date IS NOT NULL AND rideshare_profit IS NOT NULL GROUP BY ALL),
    months AS (SELECT business, period, sum(n) AS n, sum(profit) AS profit FROM routes GROUP BY ALL)
    SELECT new.business, year(new.period) AS year, month(new.period) AS month,
        new.n::BIGINT AS trip_count, old.n::BIGINT AS previous_count,
        round(new.profit, 2) AS total_profit, round(old.profit, 2) AS previous_profit,
        (new.n - old.n) * (old.profit / old.n) AS volume_effect,
        coalesce(rate, 0) AS rate_effect,
        new.profit - old.profit - volume_effect - rate_effect AS mix_effect
    FROM months new
    JOIN months old ON old.business IS NOT DISTINCT FROM new.business
        AND old.period + INTERVAL 1 MONTH = new.period
    LEFT JOIN (
        SELECT b.business, b.period, sum(b.n * (b.profit / b.n - a.profit / a.n)) AS rate
        FROM routes a JOIN routes b ON a.business IS NOT DISTINCT FROM b.business
            AND a.route IS NOT DISTINCT FROM b.route AND a.period + INTERVAL 1 MONTH = b.period
        GROUP BY ALL) rates
    ON rates.business IS NOT DISTINCT FROM new.business AND rates.period = new.period"""
)


def monthly_measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month distribution drift for each trip measure and business."""
    return changes.monthly_measure_drift(read_trips(spark, data_dir))


MONTHLY_MEASURE_DRIFT_SQL = with_trip_ctes(f"""
    WITH numbers AS (
        SELECT business, date_trunc('month', date) AS period,
            unnest({list(TRIP_MEASURES)}) AS measure, unnest([{", ".join(TRIP_MEASURES)}]) AS value
        FROM typed WHERE date IS NOT NULL),
    twice AS (
        SELECT *, true AS is_new FROM numbers
        UNION ALL SELECT * REPLACE (period + INTERVAL 1 MONTH AS period), false FROM numbers)
    SELECT business, measure, year(period) AS year, month(period) AS month,
        value_count, previous_count, max(abs(new / value_count - old / previous_count)) AS drift
    FROM (
        SELECT *, count(*) FILTER (is_new) OVER pair AS value_count,
            count(*) FILTER (NOT is_new) OVER pair AS previous_count,
            count(*) FILTER (is_new) OVER (pair ORDER BY value) AS new,
            count(*) FILTER (NOT is_new) OVER (pair ORDER BY value) AS old
        FROM twice WHERE value IS NOT NULL WINDOW pair AS (PARTITION BY business, measure, period))
    WHERE value_count > 0 AND previous_count > 0 GROUP BY ALL""")
