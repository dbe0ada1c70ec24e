"""Shuffle partition sizing that keeps rows per task roughly constant as the input grows.

Grouping by nearly unique keys makes each scan task hold its whole split in a hash table, with no
benefit from partial aggregation. Repartitioning first bounds the size of each task's hash table.
"""

from math import ceil

from pyspark.sql import DataFrame

from curbflow.operators.lineage import estimate_size_bytes

# In compressed file bytes; the same rows take about thirty times as much in a hash table.
BYTES_PER_TASK = 8 * 2**20
_MOST_TASKS = 100_000
_UNKNOWN_BYTES = 2**50


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate a task count of one per ``BYTES_PER_TASK`` of input, and at least one per core.

    Falls back to the session's shuffle partition count if Spark cannot estimate the size.
    """
    spark = rows.sparkSession
    byte_count = estimate_size_bytes(rows)
    if byte_count >= _UNKNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    task_count = min(ceil(byte_count / BYTES_PER_TASK), _MOST_TASKS)
    return max(task_count, spark.sparkContext.defaultParallelism)
