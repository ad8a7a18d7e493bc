"""Join helpers for skewed keys and highly selective joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# Maximum 64-bit words in a Bloom filter. Caps the broadcast size for any number of keys.
_FILTER_WORDS = 1 << 20


def skew_safe_join(
    rows: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate with one row per key, without a hot key overloading one task.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which an aggregate over the join key does not. Repartitioning the aggregate by a different
    hash restores that, and is deterministic across task retries. It also provides runtime size
    statistics, so Spark can broadcast the aggregate if it turns out to be small.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return rows.join(agg_df.repartition(xxhash64(*join_keys)), join_keys, how)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `keys` and definite non-matches.

    Does not shuffle `rows`. Only the possible matches need an exact join.
    """
    flagged = flag_by_bloom_filter(rows, keys, on, "_may_match")
    may_match = col("_may_match")
    return tuple(
        flagged.filter(cond).drop("_may_match") for cond in (may_match, ~may_match)
    )


def flag_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that is true for rows that may match one of `keys`.

    Does not shuffle `rows`. The keys are broadcast as a Bloom filter in which each key sets three
    bits of one word. The false positive rate rises as the filter fills up.
    """
    word_index = pmod(xxhash64(on), lit(_FILTER_WORDS))
    a, b, c = (
        expr(f"shiftleft(1L, shiftright(hash(`{on}`), {shift}) & 63)")
        for shift in (0, 6, 12)
    )
    mask = a.bitwiseOR(b).bitwiseOR(c)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.withColumn(flag_col, may_match).drop(*bloom_filter.columns)
