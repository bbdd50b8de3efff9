"""Map-side prefiltering: identify rows that cannot match a lookup key before any shuffle.

The lookup keys are stored in a fixed-size Bloom filter, which can be broadcast regardless of the
number of keys. It has no false negatives, but its false positive rate grows as it fills, so an
exact check must follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter.
FILTER_WORDS = 2**18


def with_possible_match(
    df: DataFrame, keys_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, true if a row may match `keys_df` on its columns. Types must be equal."""
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS)).alias("_word")
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), (position % 64).cast("int"))
        for position in (
            F.shiftrightunsigned(key_hash, 52),
            F.shiftrightunsigned(key_hash, 58),
        )
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys_df.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    probed = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word", "left")
    all_bits_set = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.select(*df.columns, all_bits_set.alias(output_col))


def filter_possible_matches(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows that match `keys_df` on its columns, possibly with false positives."""
    return (
        with_possible_match(df, keys_df, "_possible")
        .filter("_possible")
        .drop("_possible")
    )
