"""Top-k selections, running totals and exact percentiles."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.operators.lineage import checkpoint
from curbflow.operators.skew import join_lookup


def top_k(df: DataFrame, measure: Column | str, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, breaking ties by ascending key. Nulls sort last."""
    return df.orderBy(F.desc(measure), F.asc_nulls_last(key)).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_fn: Callable[[], Column] = F.rank,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the rows ranked at most ``k`` in each group, with the rank in ``rank_col``.

    ``rank_fn`` controls tie handling: ``F.rank``, ``F.dense_rank`` or ``F.row_number``. Spark
    applies the group limit within each task before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, rank_fn().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str,
) -> DataFrame:
    """Add each row's ``position`` and ``running_total`` in its group, and the ``group_total``.

    A plain window would sort a whole group in one task. Instead, rows are evenly range-partitioned
    and summed per partition, so the group-wide window processes only one row per partition.
    ``order_by`` must uniquely order the rows within each group.
    """
    if not keys:
        single_group = df.withColumn("_all", F.lit(True))
        return with_running_totals(single_group, ["_all"], order_by, weight_col).drop(
            "_all"
        )
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    offset_keys = [*keys, "_slice"]
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = checkpoint(
        partitioned.rows.groupBy(*offset_keys)
        .agg(F.count("*").alias("_rows"), F.sum(weight_col).alias("_weight"))
        .select(
            *offset_keys,
            F.zeroifnull(F.sum("_rows").over(preceding_window)).alias("position"),
            F.zeroifnull(F.sum("_weight").over(preceding_window)).alias(
                "running_total"
            ),
            F.sum("_weight").over(full_window).alias("group_total"),
        )
    )
    partition_window = (
        Window.partitionBy(*offset_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = join_lookup(
        partitioned.rows,
        offsets.rows,
        offset_keys,
        byte_count=offsets.byte_count,
        null_safe=True,
    )
    return with_offsets.withColumns(
        {
            "position": F.col("position") + F.row_number().over(partition_window),
            "running_total": F.col("running_total")
            + F.sum(weight_col).over(partition_window),
        }
    ).drop("_slice")


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``frequency``, ``running_total`` and ``group_total`` per group and distinct value.

    Values are partially aggregated before the shuffle, so no task has to hold a whole group.
    """
    frequencies = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("frequency"))
    )
    return with_running_totals(frequencies, keys, [value_col], "frequency")


def exact_percentile(value_col: str, percent: float) -> Column:
    """Build a nearest-rank percentile aggregate over the output of ``value_distribution``."""
    meets_threshold = F.col("running_total") * 100 >= F.col("group_total") * percent
    return F.min(F.when(meets_threshold, F.col(value_col)))
