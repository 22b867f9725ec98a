"""Filter a table to a small fraction of its keys without shuffling all the unmatched rows.

The key set grows with the data and cannot be broadcast, but a fixed-size Bloom filter can. Its
false positive rate is about 1% with three million keys and 50% with fifteen million.
"""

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

from wreckoner.operators.joins import join_adaptive_skew
from wreckoner.sources.scratch import materialise

FILTER_WORDS = 1 << 19
BITS_PER_KEY = 4


def prefiltered_semi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter ``left`` with a Bloom filter, then run an exact semi join. Null keys never match."""
    keys_df = materialise(right.select(*on).distinct())
    candidates_df = (
        flag_probable_matches(left, keys_df, on, "_likely")
        .filter("_likely")
        .drop("_likely")
    )
    return join_adaptive_skew(candidates_df, keys_df, on, "left_semi")


def flag_probable_matches(
    left: DataFrame, right: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag rows whose key may be in ``right``, allowing false positives but no false negatives.

    The key columns must have the same types in both DataFrames.
    """
    key_hash = xxhash64(*on)

    def bit_mask(index: int) -> Column:
        bit_position = shiftright(key_hash, 58 - 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_position)

    word_index = pmod(key_hash, lit(FILTER_WORDS))
    key_mask = reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(bit_mask, range(BITS_PER_KEY))
    )
    bloom_filter_df = right.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    return (
        left.join(broadcast(bloom_filter_df), word_index == col("_word"), "left")
        .withColumn(flag_col, col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask))
        .drop("_word", "_bits")
    )
