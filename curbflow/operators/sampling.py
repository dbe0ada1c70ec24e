"""Exact-size stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.dates import date_from_epoch
from curbflow.functions.parsing import epoch_second
from curbflow.operators.lineage import checkpoint
from curbflow.operators.ranking import top_k_per_group
from curbflow.operators.skew import join_lookup
from curbflow.schemas import TRIP_COLUMNS


def file_row_draw(seed: int) -> Column:
    """Hash each trip's values and Parquet row index to a uniform value in [0, 1).

    The result is independent of file names and input splits. Including the row index lets
    duplicate records within a file be sampled independently.
    """
    hash_cols = (*TRIP_COLUMNS, "_metadata.row_index")
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *hash_cols), 11) / float(2**53)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, rand_col: str, margin: int = 100
) -> DataFrame:
    """Sample the ``size`` rows per stratum with the lowest ``rand_col`` and add their ``weight``.

    ``rand_col`` must be uniform in [0, 1). Only about ``2 * size + margin`` rows per stratum are
    sorted or shuffled, however large it is. In the very unlikely case that a stratum yields too
    few candidates, sampling is retried with a higher threshold.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    target_size = F.least(F.col("_population"), F.lit(size))
    populations = checkpoint(
        df.groupBy(*strata).agg(F.count("*").alias("_population")),
        wanted=F.sum(target_size),
    )
    with_population = join_lookup(
        df,
        populations.rows,
        strata,
        [rand_col],
        byte_count=populations.byte_count,
        null_safe=True,
    )
    threshold = max(1, 2 * size + margin)
    while True:
        candidates = with_population.filter(
            F.col(rand_col) * F.col("_population") < threshold
        )
        sample = checkpoint(
            top_k_per_group(
                candidates, strata, [F.col(rand_col)], size, F.row_number, "_turn"
            )
            .withColumn("weight", F.col("_population") / target_size)
            .drop("_population", "_turn", rand_col)
        )
        if sample.row_count == (populations.metrics["wanted"] or 0):
            return sample.rows
        threshold *= 4


def sample_trips(trips: DataFrame, rand: Column, size: int = 100) -> DataFrame:
    """Sample up to ``size`` raw trips per business and month, so small businesses are represented.

    ``rand`` is ``file_row_draw(seed)`` for a Parquet scan, or ``F.rand(seed)`` for other inputs.
    """
    keyed = trips.withColumns(
        {"month": F.month(date_from_epoch(epoch_second("date"))), "_draw": rand}
    )
    return stratified_sample(keyed, ["business", "month"], size, "_draw")
