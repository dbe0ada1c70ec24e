"""Tests for CSV reading and writing. The malformed lines are synthetic test data."""

import csv
import itertools
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from curbflow.plans import exports
from curbflow.sources.csv_files import (
    read_text_csv,
    read_trips_csv,
    read_written_csv,
    write_csv,
)
from curbflow.sources.csv_lines import read_lines, scan_trip_lines, valid_lines
from curbflow.sources.exports import (
    export_report,
    find_available_run_time,
    list_latest_exports,
)
from tests.support import assert_same_rows, make_df, collect_tuples

NOON = datetime(2023, 6, 2, 12, 0, 0)


def make_edge_case_text_df(spark):
    chars = ["", *'aé ,"\\#\n\r\t\0', "\N{BYTE ORDER MARK}", "\N{LINE SEPARATOR}"]
    texts = [None, *sorted(set(map("".join, itertools.product(chars, repeat=3))))]
    return spark.createDataFrame(
        pa.table({"a": texts, "n": range(len(texts)), "z": texts})
    )


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    df = make_edge_case_text_df(spark)
    write_csv(df, f"{tmp_path}/out")
    assert_same_rows(read_written_csv(spark, f"{tmp_path}/out", df.schema), df)


def test_multiline_csv_preserves_text_and_reads_empty_as_null(spark, tmp_path):
    df = make_edge_case_text_df(spark)
    write_csv(df, f"{tmp_path}/out")
    expected = df.selectExpr("nullif(z, '') AS z", "nullif(a, '') AS a")
    assert_same_rows(read_text_csv(spark, f"{tmp_path}/out", ["z", "a"]), expected)


def test_infers_schema_from_exported_csv(spark, tmp_path):
    schema = "s string, d date, n int, x double"
    df = spark.createDataFrame([("a", date(2023, 1, 2), 3, 1.5)], schema)
    write_csv(df, f"{tmp_path}/out")
    inferred = read_written_csv(spark, f"{tmp_path}/out")
    assert (inferred.dtypes, collect_tuples(inferred)) == (
        df.dtypes,
        collect_tuples(df),
    )


def test_only_files_with_quoted_newlines_are_read_unsplit(spark, settings, tmp_path):
    (tmp_path / "large.csv").write_text(
        "business,date\n" + '"A, ""B""",1\n5" tall,2\n' * 500
    )
    (tmp_path / "with break.csv").write_text('business,date\n"two\nlines",3\nplain,4\n')
    with settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        trips = read_trips_csv(spark, str(tmp_path))
        rows = collect_tuples(
            trips.selectExpr("business", "date", "spark_partition_id()")
        )
    expected = {
        ('A, "B"', "1"): 500,
        ('5" tall', "2"): 500,
        ("two\nlines", "3"): 1,
        ("plain", "4"): 1,
    }
    assert Counter(row[:2] for row in rows) == expected
    assert len({partition_id for _, date, partition_id in rows if date == "1"}) > 10


@pytest.mark.parametrize("note", [b"x", b'"two\r\nlines"'])
def test_trip_columns_are_resolved_by_name(spark, tmp_path, note):
    (tmp_path / "trips.csv").write_bytes(
        b"\xef\xbb\xbfdate,note,business\r\n12,%s, Uber\r\n" % note
    )
    trips = read_trips_csv(spark, str(tmp_path))
    assert collect_tuples(trips.select("business", "date", "trip_length")) == [
        (" Uber", "12", None)
    ]


def test_mismatched_headers_fail_instead_of_shifting_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date,business\n12,Uber\n")
    (tmp_path / "b.csv").write_text("business,date\nLyft,13\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|does not conform"):
        read_trips_csv(spark, str(tmp_path)).collect()


def test_rejects_file_without_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Uber,12\n")
    with pytest.raises(ValueError, match="names none"):
        read_trips_csv(spark, str(tmp_path))


def test_line_numbers_are_stable_across_splits_and_split_sizes(
    spark, settings, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "date,business\n" + "".join(f"{n},a\n" for n in range(2, 900))
    )
    windows_lines = ["business,date", *(f"b,{n}" for n in range(2, 90))]
    (tmp_path / "b.csv").write_text("\r\n".join(windows_lines))
    with settings({"spark.sql.files.maxPartitionBytes": "500"}):
        lines = read_lines(spark, str(tmp_path))
    trips = scan_trip_lines(lines).collect()
    assert all(str(trip.line_no) == trip.date for trip in trips)
    assert sorted(trip.business for trip in trips) == ["a"] * 898 + ["b"] * 88


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ('"A ""B"", C",""', ('A "B", C', None)),
        ('"""",1,surplus', ('"', "1")),
        (" short ", (" short ", None)),
        ('a"b,1', (None, None)),
        ('"a" ,1', (None, None)),
        ('a,1,"open', (None, None)),
        pytest.param("a,1" + ',""' * 50_000, ("a", "1"), id="very wide"),
    ],
)
def test_quoting_is_strict(spark, line, expected):
    numbered_lines = enumerate(["business,date", line])
    lines = [
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]
    parsed = scan_trip_lines(make_df(spark, "trip_lines", lines))
    assert collect_tuples(parsed.select("business", "date")) == [expected]


def test_line_validation_ignores_quotes_and_counts_empty_fields(spark):
    texts = [
        "a,b,c,d,e,f,1,2,",
        "a,b,c,d,e,f,x,2,z",
        '"a,b",b,c,d,e,f,1,2,z',
        "a",
        "-inf,x",
    ]
    lines = make_df(
        spark,
        "raw_lines",
        [{"line_id": n, "line_text": t} for n, t in enumerate(texts)],
    )
    assert collect_tuples(valid_lines(lines)) == [(0, texts[0])]
    assert collect_tuples(valid_lines(lines, field_count=2, numeric_fields=[0])) == [
        (4, texts[4])
    ]


def test_rerun_in_same_second_does_not_overwrite_export(spark, tmp_path):
    for count in (1, 2):
        run_time = find_available_run_time(spark, str(tmp_path), ["ids"], NOON)
        export_report(spark.range(count), str(tmp_path), "ids", run_time)
    row_counts = {
        path.name: read_written_csv(spark, str(path)).count()
        for path in tmp_path.iterdir()
    }
    assert row_counts == {"ids_02-06-2023_12-00-00": 1, "ids_02-06-2023_12-00-01": 2}


def test_latest_exports_sort_by_run_time_and_skip_incomplete_runs(spark, tmp_path):
    runs = {datetime(2023, 5, 31): "ab", NOON: "ab", datetime(2024, 1, 1): "a"}
    for run_time, reports in runs.items():
        for report in reports:
            export_report(spark.range(1), str(tmp_path), report, run_time)
    (tmp_path / "b_01-01-2024_00-00-00").mkdir()
    (tmp_path / "b_99-99-2024_00-00-00").mkdir()
    assert list_latest_exports(spark, str(tmp_path), "a") == ["a_01-01-2024_00-00-00"]
    completed = ["b_02-06-2023_12-00-00", "b_31-05-2023_00-00-00"]
    assert list_latest_exports(spark, str(tmp_path), "b", 3) == completed


def test_daily_wait_export_is_sorted_by_day(spark, sample_dir, tmp_path):
    result = exports.daily_wait(spark, sample_dir, str(tmp_path))
    files = sorted(Path(tmp_path).glob("sorted_avg_waiting_time_*/*.csv"))
    exported = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [int(row["day"]) for row in exported] == list(range(1, 32))
    assert collect_tuples(result) == [
        (int(r["day"]), float(r["average_waiting_time"])) for r in exported
    ]
