"""Broadcast and salted joins for data with skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.parsing import quoted
from curbflow.operators.lineage import broadcast_if_small, fits_broadcast

_SAMPLE_ROWS_PER_SALT = 100
_SALTS_PER_TASK = 4
_HOT_KEY_BYTES = 24
_HASH = "_lookup_hash"
_SALTS = "_lookup_salts"
_SALT = "_lookup_salt"


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    also: Column | None,
    null_safe: bool,
) -> DataFrame:
    aliases = {key: f"_lookup_key_{i}" for i, key in enumerate(keys)}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in aliases.items()]
    keys_match = reduce(
        and_, (a.eqNullSafe(b) if null_safe else a == b for a, b in key_pairs)
    )
    condition = keys_match if also is None else keys_match & also
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hashes of the most frequent keys and the number of salt buckets for each.

    Any hot key that would fill a quarter of an average shuffle partition is included. The limit on
    the number of keys depends only on the shuffle partition count.
    """
    max_salts = _SALTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = (
        rows.groupBy(F.xxhash64(*keys).alias(_HASH))
        .agg(F.ceil(F.count("*") / _SAMPLE_ROWS_PER_SALT).alias(_SALTS))
        .filter(F.col(_SALTS) > 1)
        .orderBy(F.desc(_SALTS), _HASH)
        .limit(max_salts)
        .withColumn(_SALTS, F.least(_SALTS, F.lit(max_salts)))
    )
    return broadcast_if_small(hot_keys, max_salts * _HOT_KEY_BYTES)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str] = (),
    how: str = "inner",
    *,
    also: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner or left shuffle join, salting hot keys to distribute them across tasks.

    The salt is a hash of the ``spread`` columns (all columns by default), so it is deterministic
    across task retries. Only lookup rows with hot keys are replicated. ``also`` is an additional
    join condition, and ``null_safe`` lets null keys match each other.
    """
    hot_keys = _find_hot_keys(rows, keys)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(dict(rows.dtypes)[key]) for key in keys)
    )
    num_salts = F.coalesce(_SALTS, F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(hot_keys, key_hash == F.col(_HASH), "left")
        return with_salt_counts.withColumn(_SALT, salt).drop(_HASH, _SALTS)

    salted = add_salt(
        rows, F.pmod(F.xxhash64(*(spread or map(quoted, rows.columns))), num_salts)
    )
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return _join(salted, replicated_lookup, [*keys, _SALT], how, also, null_safe).drop(
        _SALT
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str] = (),
    how: str = "inner",
    byte_count: float | None = None,
    *,
    also: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Add a lookup's non-key columns by broadcast join if it is small, else by ``join_salted``.

    ``byte_count`` is a measured upper bound on the lookup's size; if omitted, its file size is
    used. Streaming inputs are not salted because their keys cannot be counted in advance.
    """
    if fits_broadcast(lookup, byte_count) or rows.isStreaming:
        return _join(
            rows, broadcast_if_small(lookup, byte_count), keys, how, also, null_safe
        )
    return join_salted(rows, lookup, keys, spread, how, also=also, null_safe=null_safe)
