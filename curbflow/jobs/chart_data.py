"""Build the data for seven bar charts from the four report exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.jobs.published import PUBLISHED_REPORTS, PublishedReport
from curbflow.jobs.settings import JobSettings
from curbflow.operators.skew import join_lookup
from curbflow.reports.charts import chart_data
from curbflow.sources.csv_files import read_written_csv
from curbflow.sources.exports import export_report, list_latest_exports

CHART_EXPORT = "chart_data"

Exports = dict[PublishedReport, list[str]]


def _find_exports(spark: SparkSession, folder: str, count: int) -> Exports:
    return {
        report: list_latest_exports(spark, folder, report.name, count)
        for report in PUBLISHED_REPORTS
    }


def _export_chart_data(spark: SparkSession, folder: str, exports: Exports) -> DataFrame:
    latest_dfs = (
        report.read(spark, f"{folder}/{names[0]}") for report, names in exports.items()
    )
    chart_df = chart_data(*latest_dfs)
    path = export_report(chart_df, folder, CHART_EXPORT)
    print(f"Chart tables written to {path}")
    return read_written_csv(spark, path, chart_df.schema)


def _diff_exports(
    spark: SparkSession, folder: str, report: PublishedReport, names: list[str]
) -> DataFrame:
    latest_df, *earlier_dfs = (
        report.read_values(spark, f"{folder}/{name}") for name in names
    )
    join_keys = ["report", "business", "period"]
    previous_df = (earlier_dfs[0] if earlier_dfs else latest_df.limit(0)).select(
        *join_keys, F.col("value").alias("previous_value"), F.lit(False).alias("is_new")
    )
    return join_lookup(
        latest_df, previous_df, join_keys, how="left", null_safe=True
    ).select(
        *join_keys,
        F.lit(names[0]).alias("export_name"),
        "value",
        "previous_value",
        F.coalesce("is_new", F.lit(True)).alias("is_new"),
    )


def run(spark: SparkSession, settings: JobSettings) -> DataFrame:
    """Build chart data from each report's latest completed export, regardless of its age.

    No trips are read. The result is exported as ``chart_data_<now>`` next to the reports and
    returned.
    """
    folder = settings.output_path
    return _export_chart_data(spark, folder, _find_exports(spark, folder, 1))


def refresh(spark: SparkSession, settings: JobSettings) -> DataFrame:
    """Refresh the chart data and compare each report's latest export with the previous one.

    ``is_new`` is true if the row is missing from the previous export or no previous export exists.
    """
    folder = settings.output_path
    exports = _find_exports(spark, folder, 2)
    _export_chart_data(spark, folder, exports)
    return reduce(
        DataFrame.union,
        (_diff_exports(spark, folder, *item) for item in exports.items()),
    )
