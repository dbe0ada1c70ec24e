"""End-to-end tests for the jobs and the CLI, from input files to written output."""

import csv
import io
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import pytest

from curbflow import cli
from curbflow.catalog import discover_queries
from curbflow.jobs import chart_data, trip_report, zone_graph
from curbflow.jobs.settings import JobSettings
from curbflow.plans import exports, graph
from curbflow.sources.tables import TABLE_SCHEMAS
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_epoch_string,
    collect_tuples,
    write_tables,
)

NOON = datetime(2023, 6, 2, 12, 0, 0)
RUN_TIMESTAMP = "02-06-2023_12-00-00"


def make_job_settings(folder: Path, trips_csv: str) -> JobSettings:
    """Write the trips CSV and a single-zone lookup, and return job settings that point to them."""
    (folder / "trips").write_text(trips_csv)
    (folder / "zones").write_text("LocationID,Borough,Zone\n1,Brooklyn,Pier\n")
    path_names = ("trips", "zones", "output")
    return JobSettings(
        {f"CURBFLOW_{name.upper()}": str(folder / name) for name in path_names}
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write edge-case trips and zones as Parquet and as CSV with reversed column order."""
    folder = tmp_path_factory.mktemp("jobs")
    for name in ("trips", "zones"):
        rows = [
            {k: value or None for k, value in row.items()}
            for row in make_edge_case_tables()[name]
        ]
        write_tables(folder, **{name: rows})
        with (folder / f"{name}.csv").open("w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(
                file, TABLE_SCHEMAS[name].names[::-1], lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(rows)
    return folder


@pytest.fixture(scope="module")
def job_settings(folder):
    paths = {"TRIPS": "trips.csv", "ZONES": "zones.csv", "OUTPUT": "output"}
    env = {f"CURBFLOW_{name}": str(folder / path) for name, path in paths.items()}
    return JobSettings(env)


@pytest.fixture(scope="module")
def report_run(spark, job_settings):
    with redirect_stdout(io.StringIO()) as stdout:
        exported = trip_report.run(spark, job_settings, NOON)
    return {row[:3]: row[3] for row in collect_tuples(exported)}, stdout.getvalue()


@pytest.mark.parametrize("name", [report.__name__ for report in trip_report.REPORTS])
def test_report_job_writes_each_report(spark, folder, report_run, name):
    actual = spark.read.parquet(f"{folder}/output/trip_reports_{RUN_TIMESTAMP}/{name}")
    assert_same_rows(actual, discover_queries()[name](spark, str(folder)))


def test_report_job_prints_previews_and_writes_exports(spark, folder, report_run):
    exported, stdout = report_run
    trip_count = len(make_edge_case_tables()["trips"])
    assert f"Rows: {trip_count}" in stdout and "Dropoff_service_zone: string" in stdout
    assert "Raw trips" in stdout and "Raw zones" in stdout
    assert (
        sum(n for (report, *_), n in exported.items() if report == "trip_counts")
        == trip_count
    )
    reports = {report for report, *_ in exported}
    assert reports == {
        "trip_counts",
        "profits_by_business_month",
        "earnings_by_business_month",
        "sorted_avg_waiting_time",
    }
    assert all(
        any((folder / "output" / f"{name}_{RUN_TIMESTAMP}").glob("*.csv"))
        for name in reports
    )


def test_report_job_counts_empty_and_duplicate_trips_in_null_groups(spark, tmp_path):
    trips_csv = "business,date,driver_total_pay\n" + ",,\n,,4\n,0,1\n" * 2
    exported = trip_report.run(spark, make_job_settings(tmp_path, trips_csv), NOON)
    assert set(collect_tuples(exported.dropna(subset="value"))) == {
        ("trip_counts", None, None, 4.0),
        ("trip_counts", None, 1, 2.0),
        ("earnings_by_business_month", None, None, 8.0),
        ("earnings_by_business_month", None, 1, 2.0),
    }
    reports_dir = f"{tmp_path}/output/trip_reports_{RUN_TIMESTAMP}"
    assert collect_tuples(spark.read.parquet(f"{reports_dir}/low_volume_slots")) == [
        (None, None, 6)
    ]
    assert collect_tuples(
        spark.read.parquet(f"{reports_dir}/avg_pay_by_time_of_day")
    ) == [(None, 2.5)]


def test_chart_job_builds_seven_charts_from_exports(spark, job_settings, report_run):
    exported, _ = report_run
    output_only_settings = JobSettings({"CURBFLOW_OUTPUT": job_settings.output_path})
    bars = {
        row[:3]: row[3:]
        for row in collect_tuples(chart_data.run(spark, output_only_settings))
    }
    assert len({chart for chart, *_ in bars}) == 7
    profit = exported["profits_by_business_month", "Uber", 1]
    assert bars["profit", "Uber", 1] == ("Uber-1", round(profit, 2))
    assert bars["profit_by_business", "Uber", 1] == ("1", profit)
    assert bars["trip_counts_by_business", "Lyft", 2][0] == "Lyft-2"
    assert bars["trip_counts", None, 1] == (None, exported["trip_counts", None, 1])
    assert bars["daily_wait", None, 2] == (
        "2",
        exported["sorted_avg_waiting_time", None, 2],
    )
    assert {business for chart, business, _ in bars if "_by_" in chart} == {
        "Uber",
        "Lyft",
    }


def test_chart_job_reads_latest_export_of_each_report(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setenv("CURBFLOW_OUTPUT", f"{tmp_path}/output")
    trip = {
        "date": to_epoch_string("2023-01-05"),
        "rideshare_profit": "1.5",
        "request_to_pickup": "60",
    }
    data_dir = write_tables(tmp_path, trips=[{**trip, "business": ""}, trip])
    for export in (
        exports.monthly_trip_counts,
        exports.monthly_profit,
        exports.daily_wait,
    ):
        export(spark, data_dir)
    with pytest.raises(FileNotFoundError, match="earnings_by_business_month"):
        chart_data.run(spark, JobSettings())
    exports.monthly_driver_earnings(spark, data_dir)
    exports.monthly_trip_counts(
        spark, write_tables(tmp_path, trips=[{**trip, "business": "A"}, trip])
    )

    assert set(
        collect_tuples(chart_data.refresh(spark, JobSettings()).drop("export_name"))
    ) == {
        ("trip_counts", None, 1, 3.0, 2.0, False),
        ("trip_counts", "A", 1, 1.0, None, True),
        ("profits_by_business_month", None, 1, 3.0, None, True),
        ("earnings_by_business_month", None, 1, None, None, True),
        ("sorted_avg_waiting_time", None, 5, 60.0, None, True),
    }
    (charts_dir,) = tmp_path.glob("output/chart_data_*")
    assert str(charts_dir) in capsys.readouterr().out
    assert "profit,,1,,3.0" in "".join(
        file.read_text() for file in charts_dir.glob("*.csv")
    )


def test_graph_job_writes_links_and_ranks(spark, folder, job_settings, capsys):
    top_zones = zone_graph.run(spark, job_settings, NOON)
    links, ranks = (
        spark.read.parquet(f"{folder}/output/zone_graph_{RUN_TIMESTAMP}/{name}")
        for name in ("same_area_links", "pagerank")
    )
    assert_matches_sql(links, graph.GRAPH_SAME_AREA_LINKS_SQL, str(folder))
    assert_matches_sql(ranks, graph.GRAPH_PAGERANK_SQL, str(folder))
    assert (
        collect_tuples(top_zones)
        == sorted(collect_tuples(ranks.select("id", "pagerank")), key=lambda r: -r[1])[
            :5
        ]
    )
    stdout = capsys.readouterr().out
    assert all(
        title in stdout
        for title in ("Vertex schema", "Edge schema", "Edges", "Triplets")
    )


def test_settings_build_object_store_paths_and_s3a_config():
    # The endpoint and credentials are dummy values.
    settings = JobSettings(
        {
            "DATA_REPOSITORY_BUCKET": "inputs",
            "BUCKET_NAME": "outputs",
            "CURBFLOW_TRIPS": "2023/trips.csv",
            "CURBFLOW_ZONES": "hdfs://lookups/zones.csv",
            "S3_ENDPOINT_URL": "store.example",
            "BUCKET_PORT": "9000",
            "AWS_ACCESS_KEY_ID": "made-up-id",
            "AWS_SECRET_ACCESS_KEY": "made-up-secret",
        }
    )
    assert settings.trips_path == "s3a://inputs/2023/trips.csv"
    assert settings.zones_path == "hdfs://lookups/zones.csv"
    assert settings.output_path == "s3a://outputs"
    assert settings.spark_settings() == {
        "spark.hadoop.fs.s3a.endpoint": "store.example:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "true",
        "spark.hadoop.fs.s3a.access.key": "made-up-id",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
    }
    assert "secret" not in repr(settings)


def test_missing_path_error_names_env_variable():
    with pytest.raises(ValueError, match="CURBFLOW_TRIPS"):
        trip_report.run(None, JobSettings({}))


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    cli.main(["query", "trip_row_count", awkward_dir, "--save", f"{tmp_path}/count"])
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/count")) == [
        (len(make_edge_case_tables()["trips"]),)
    ]
    cli.main(["query", "monthly_profit", awkward_dir, "--output-dir", str(tmp_path)])
    assert any(tmp_path.glob("profits_by_business_month_*/_SUCCESS"))
    with pytest.raises(SystemExit):
        cli.main(
            ["query", "trip_row_count", awkward_dir, "--output-dir", str(tmp_path)]
        )


def test_cli_ingests_files_and_reloads_months(spark, awkward_dir, tmp_path, capsys):
    Path(tmp_path, "a.csv").write_text(
        "driver_total_pay,passenger_fare,date\n7.25,9,0\n1,2\n"
    )
    cli.main(["ingest", f"{tmp_path}/a.csv", f"{tmp_path}/ingested"])
    stdout = capsys.readouterr().out
    assert "7.25" in stdout and "field_count" in stdout
    cli.main(["reload", awkward_dir, f"{tmp_path}/months", "2023-05", "undated"])
    assert len(list(tmp_path.glob("months/enriched_trips/*/year=*/month=*"))) == 2
    cli.main(["reload", awkward_dir, f"{tmp_path}/months", "2023-05"])
    capsys.readouterr()
    cli.main(["superseded", f"{tmp_path}/months"])
    (superseded,) = capsys.readouterr().out.splitlines()
    assert superseded.endswith("year=2023/month=5") and Path(superseded).is_dir()
