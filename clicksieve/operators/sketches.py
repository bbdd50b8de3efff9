"""Bounded-size sketches for cheap approximate queries."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.clock import utc_date
from clicksieve.operators.counts import aggregate_windows
from clicksieve.operators.traffic import with_subtotals
from clicksieve.session import materialize
from clicksieve.settings import DEFAULTS, RuleLimits, WindowShape

# The Bloom filter stores all bits of a key in one 64-bit word, so a probe reads a single word.
# With these values it uses 2 bytes per key and has a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6
_MIN_WORDS = 256


def estimate_window_categories(
    events: DataFrame,
    shape: WindowShape = DEFAULTS.window,
    limits: RuleLimits = DEFAULTS.limits,
    precision: int = 12,
) -> DataFrame:
    """Apply the category rule using a HyperLogLog sketch per window instead of an exact set.

    A sketch has at most 2 ** `precision` registers. It stores small sets in full, so counts near
    the usual limits are exact in practice. Supports batch and streaming input.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("category_id", precision))
    windows = aggregate_windows(
        events,
        shape,
        F.count("*").alias("events"),
        estimate.alias("categories_estimate"),
    )
    exceeds_limit = F.col("categories_estimate") > limits.categories_rate
    return windows.withColumn("by_categories", exceeds_limit)


def visitor_sketches(events: DataFrame, precision: int = 14) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of the IPs for each day and category."""
    # Sketches ignore the empty string, so hash the IP to count it like any other address.
    sketch = F.hll_sketch_agg(F.xxhash64("ip"), precision)
    return events.groupBy(utc_date("unix_time").alias("event_date"), "category_id").agg(
        F.count("*").alias("events"), sketch.alias("sketch")
    )


def visitor_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct IPs from sketches by day and category, with subtotals and a grand total."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return with_subtotals(
        sketches, F.sum("events").alias("events"), estimate.alias("ips_estimate")
    )


def frequent_items(
    counts: DataFrame, key_col: str, count_col: str, capacity: int
) -> DataFrame:
    """Reduce per-key counts to a Misra-Gries summary of at most `capacity` rows.

    If the summary is full, its smallest count is subtracted from every count. New counts can be
    merged in and reduced again any number of times: each key is undercounted by at most the
    grand total divided by `capacity` (Agarwal et al., "Mergeable summaries", 2012).
    """
    top_counts = counts.orderBy(F.desc(count_col), key_col).limit(capacity)
    decrement = top_counts.select(
        F.when(F.count("*") == capacity, F.min(count_col)).otherwise(0)
    )
    return top_counts.withColumn(count_col, F.col(count_col) - decrement.scalar())


def build_bloom_filter(keys_df: DataFrame) -> DataFrame:
    """Build a Bloom filter from a single-column DataFrame.

    Each row holds a `word` index, its non-zero `bits` and the total number of `words`. The filter
    is a DataFrame, so both building and probing it are distributed.
    """
    hashes = materialize(
        keys_df.select(F.xxhash64(*keys_df.columns).alias("hash")).distinct(), "hashes"
    )
    num_words = F.lit(max(_MIN_WORDS, math.ceil(hashes.count() / _KEYS_PER_WORD))).cast(
        "long"
    )
    return (
        hashes.groupBy(F.pmod("hash", num_words).alias("word"))
        .agg(F.bit_or(_bloom_bitmask(F.col("hash"))).alias("bits"))
        .withColumn("words", num_words)
    )


def probe_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, which is false only if the row's `key_col` value is not in the filter.

    `df` should have one row per key, so that hashing spreads the rows evenly over the words.
    """
    key_hash = F.xxhash64(key_col)
    bitmask = _bloom_bitmask(key_hash)
    num_words = bloom_filter.select("words").limit(1).scalar()
    all_bits_set = F.col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return (
        df.withColumn("word", F.pmod(key_hash, num_words))
        .join(bloom_filter, "word", "left")
        .select(*df.columns, all_bits_set.alias(output_col))
    )


def _bloom_bitmask(key_hash: Column) -> Column:
    positions = (
        F.pmod(F.xxhash64(F.lit(seed), key_hash), F.lit(64))
        for seed in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
