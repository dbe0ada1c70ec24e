"""Dense report axes, for results that must zero-fill missing combinations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.operators.lineage import checkpoint

_VALUES_PER_BLOCK = 1024


def cross_join_axis(df: DataFrame, axis: DataFrame) -> DataFrame:
    """Cross join ``df`` with the distinct non-null values of the single-column DataFrame ``axis``.

    Rows are repartitioned before being exploded, then joined to the checkpointed axis by hash
    block. Every generated row is a row of the final report; this is never used on trip-level data.
    """
    values = checkpoint(axis.dropna().distinct())
    num_blocks = values.row_count // _VALUES_PER_BLOCK + 1
    keyed_values = values.rows.withColumn(
        "_block", F.pmod(F.hash(*axis.columns), num_blocks)
    )
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, *df.columns)
        .withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .join(values.sized(keyed_values), "_block")
        .drop("_block")
    )
