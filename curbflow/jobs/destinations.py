"""Output path resolution for the exports and tables written by named queries."""

import logging

from pyspark.sql import SparkSession

from curbflow.jobs.settings import JobSettings
from curbflow.sources.workspace import new_temp_path

_log = logging.getLogger(__name__)


def resolve_output_path(
    spark: SparkSession, output_dir: str | None, subfolder: str = ""
) -> str:
    """Return ``output_dir`` if given, otherwise ``subfolder`` under the configured output folder.

    If neither location is set, fall back to a temporary folder with a warning. The path is logged.
    """
    settings = JobSettings()
    if not (output_dir or settings.has_output):
        path = new_temp_path(spark, subfolder or "exports")
        _log.warning(
            "Writing to the scratch folder %s; set CURBFLOW_OUTPUT to keep results",
            path,
        )
        return path
    path = output_dir or f"{settings.output_path}/{subfolder}".rstrip("/")
    _log.info("Writing to %s", path)
    return path
