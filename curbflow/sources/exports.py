"""Report exports: folders named ``<report>_<dd-mm-YYYY_HH-MM-SS>`` holding CSVs with headers."""

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from curbflow.sources.csv_files import write_csv
from curbflow.sources.folders import Folder

# Format of the run timestamp in export folder names.
TIMESTAMP_FORMAT = "%d-%m-%Y_%H-%M-%S"


def export_name(report: str, run_time: datetime) -> str:
    """Return the export folder name for a report and run timestamp."""
    return f"{report}_{run_time.strftime(TIMESTAMP_FORMAT)}"


def find_available_run_time(
    spark: SparkSession,
    folder: str,
    reports: Iterable[str],
    now: datetime | None = None,
) -> datetime:
    """Return the first timestamp that does not collide with an existing export of the reports.

    The search starts at ``now`` (the current UTC time by default) and advances in one-second steps.
    """
    existing_names = set(Folder(spark, folder).names())
    reports = list(reports)
    run_time = now or datetime.now(timezone.utc)
    while any(export_name(report, run_time) in existing_names for report in reports):
        run_time += timedelta(seconds=1)
    return run_time


def export_report(
    df: DataFrame, folder: str, report: str, run_time: datetime | None = None
) -> str:
    """Write a report to a new export folder and return its path. Existing exports are unchanged.

    Executors write the files, and sort order is preserved across part files.
    """
    run_time = run_time or find_available_run_time(df.sparkSession, folder, [report])
    path = f"{folder}/{export_name(report, run_time)}"
    write_csv(df, path)
    return path


def _parse_run_time(name: str, report: str) -> datetime | None:
    """Parse the timestamp in a folder name, or return None if it is not an export of the report."""
    try:
        return datetime.strptime(name, f"{report}_{TIMESTAMP_FORMAT}")
    except ValueError:
        return None


def list_latest_exports(
    spark: SparkSession, folder: str, report: str, count: int = 1
) -> list[str]:
    """Return the names of up to ``count`` completed exports of a report, latest run time first."""
    exports = Folder(spark, folder)
    runs = [
        (time, name)
        for name in exports.names()
        if (time := _parse_run_time(name, report))
    ]
    newest_first = (name for _, name in sorted(runs, reverse=True))
    completed = (name for name in newest_first if exports.contains(f"{name}/_SUCCESS"))
    if names := list(islice(completed, count)):
        return names
    raise FileNotFoundError(f"{folder} holds no finished export of {report}")
