"""Bloom filter pre-filtering to rule out non-matching rows without shuffling them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# A 2 MB filter has a false positive rate of about 1% for a million keys.
BLOOM_FILTER_WORDS = 2**18

_BITS_PER_KEY = 4


def flag_bloom_candidates(
    df: DataFrame,
    keys_df: DataFrame,
    join_keys: Sequence[str],
    flag_column: str,
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add a `flag_column` that is true for all rows matching `keys_df`, with few false positives.

    Only flagged rows need the exact join. Each key sets a few bits of one 64-bit word in a Bloom
    filter. The filter has at most `num_words` rows, so it is safe to broadcast; too many keys only
    raise the false positive rate. The `join_keys` must have the same types on both sides.
    """
    key_hash = xxhash64(*join_keys)
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(num_words))
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    bitmask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )

    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_candidate = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.withColumn(flag_column, is_candidate).drop("_word", "_bits")


def filter_bloom_candidates(
    df: DataFrame,
    keys_df: DataFrame,
    join_keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return the rows flagged by `flag_bloom_candidates`."""
    return (
        flag_bloom_candidates(df, keys_df, join_keys, "_suspect", num_words)
        .filter("_suspect")
        .drop("_suspect")
    )
