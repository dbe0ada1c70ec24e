"""Helpers for running functions over Arrow batches in the executors' Python workers."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Limit the workers' memory and thread usage, and add this package to their PYTHONPATH.

    Processing a text batch takes roughly 20 times its size in memory, so batches are capped at 4 MB
    unless the session already configures a limit.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    environment = spark.sparkContext.environment
    environment.setdefault("TOKENIZERS_PARALLELISM", "false")
    environment.setdefault("PYTHONPATH", _IMPORT_ROOT)
    if _IMPORT_ROOT not in environment["PYTHONPATH"].split(os.pathsep):
        environment["PYTHONPATH"] += os.pathsep + _IMPORT_ROOT


def _release_unused_memory(
    result: pa.Array | pa.RecordBatch,
) -> pa.Array | pa.RecordBatch:
    """Release unused Arrow memory, since workers are long-lived, and return ``result`` as is."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return result


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that releases unused memory after each batch."""
    prepare_workers(SparkSession.active())
    return F.arrow_udf(
        lambda *arrays: _release_unused_memory(func(*arrays)), return_type
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(_release_unused_memory, func(batches)), schema
    )
