"""Test that jobs avoid a full scan of their intermediate table for every output."""

from pyspark.sql import functions as F

from curbflow.jobs import trip_report
from curbflow.maintenance import cleaning
from curbflow.operators.lineage import write_intermediate
from curbflow.sources.store import Store
from tests.support import assert_same_rows, make_df, make_trip, make_zone_rows
from tests.test_jobs import make_job_settings
from tests.test_physical_plans import explained

AQE_DISABLED = {"spark.sql.adaptive.enabled": "false"}


def count_scanned_rows(df) -> int:
    """Execute a DataFrame and count the rows output by its scans. AQE must be disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (scans.apply(i).metrics() for i in range(scans.size()))
    return sum(scan_metrics.apply("numOutputRows").value() for scan_metrics in metrics)


def test_filter_on_partition_flag_scans_only_matching_rows(spark, settings):
    numbers = spark.range(30).selectExpr("id", "if(id < 20, id < 5, NULL) AS low")
    max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    table = write_intermediate(numbers, "numbers", ["low"])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == max_writers
    assert_same_rows(table, numbers)
    with settings(AQE_DISABLED):
        scanned = [
            count_scanned_rows(table.filter(predicate))
            for predicate in ("low", "NOT low", "low IS NULL")
        ]
    assert scanned == [5, 15, 10]
    assert_same_rows(
        write_intermediate(numbers.limit(0), "numbers", ["low"]), numbers.limit(0)
    )


def test_cleaning_outputs_scan_only_their_rows_without_reparsing(
    spark, settings, tmp_path
):
    class SpyStore(Store):
        def replace(self, table, rows, partitions=None):
            writes[table.name] = (
                count_scanned_rows(rows),
                "try_cast" in explained(rows),
            )
            return super().replace(table, rows, partitions)

    measures = ("trip_length", "total_ride_time", "passenger_fare", "driver_total_pay")
    valid_trips = [
        make_trip(1, 2, date=str(second), **dict.fromkeys(measures, "1"))
        for second in range(50)
    ]
    trips = make_df(spark, "trips", [*valid_trips, *valid_trips[:2], make_trip(1, 2)])
    writes = {}
    with settings(AQE_DISABLED):
        zones = make_df(spark, "zones", make_zone_rows([1, 2]))
        cleaning.clean_trips(SpyStore(spark, tmp_path), trips, zones)
    assert writes == {"clean_trips": (50, False), "quarantine": (3, False)}


def test_report_job_reads_each_parsed_trip_three_times(spark, tmp_path, monkeypatch):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read():
        reads.add(1)
        return True

    def write_with_read_counter(df, purpose):
        return write_intermediate(df, purpose).filter(count_read.asNondeterministic()())

    monkeypatch.setattr(trip_report, "write_intermediate", write_with_read_counter)
    trip_report.run(
        spark, make_job_settings(tmp_path, "business,date\n" + "Uber,0\n" * 10)
    )
    assert reads.value == 3 * 10
