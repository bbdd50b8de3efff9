"""Joins and rankings that keep partitions balanced when keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A key with more rows than this is hot and is spread over several tasks.
HOT_KEY_ROWS = 200_000

# Caps both the number of hot keys (largest first) and the number of tasks per key. Any key
# beyond the cap holds less than 1 / MAX_SPREAD of all rows.
MAX_SPREAD = 10_000

# Target row count for a task that sorts or hashes all of its input.
TASK_ROWS = 1_000_000


def join_back(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "inner",
    *,
    few_facts: bool = False,
) -> DataFrame:
    """Join `rows` with their per-key aggregates, `facts`, salting the hot keys.

    The `weight` column of `facts` estimates each key's row count. Each aggregate is replicated once
    per `HOT_KEY_ROWS` rows, and input partitions are assigned to replicas round-robin. Weights only
    affect load balancing; the result equals a plain `inner`, `left`, `left_semi` or `left_anti` join.

    `facts` must have one row per key. It is read twice, so materialize it if it is expensive.
    `few_facts` hints a shuffle hash join: each task holds its partition of `facts` in memory, and
    `rows` is not sorted.
    """
    num_salts_sql = (
        f"least(ceil(greatest(`{weight}`, 1) / {HOT_KEY_ROWS}), {MAX_SPREAD})"
    )
    # The limit bounds the broadcast size. Keys beyond it are unsalted and join their first replica.
    hot_keys = (
        facts.filter(f"`{weight}` > {HOT_KEY_ROWS}")
        .orderBy(F.desc(weight))
        .limit(MAX_SPREAD)
        .select(*keys, F.expr(f"{num_salts_sql} AS _copies"))
    )
    # Salt by partition id: it separates even exact duplicates and is stable across task retries.
    salted_rows = rows.join(F.broadcast(hot_keys), list(keys), "left").selectExpr(
        "* EXCEPT (_copies)", "coalesce(spark_partition_id() % _copies, 0) AS _salt"
    )
    salted_facts = facts.selectExpr(
        "*", f"explode(sequence(0, {num_salts_sql} - 1)) AS _salt"
    )
    if few_facts:
        salted_facts = salted_facts.hint("shuffle_hash")
    return salted_rows.join(salted_facts, [*keys, "_salt"], how).drop("_salt")


def split_hot_keys(rows: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame, int]:
    """Return the hot-key rows, the remaining rows, and the number of remaining rows.

    This eagerly counts `rows`. Keys are compared by hash, so all rows of a key, including a null
    key, end up on the same side of the split.
    """
    key_hash = F.xxhash64(*keys)
    # The hash is never null, so null identifies the rollup's grand total.
    key_counts = dict(
        rows.select(key_hash.alias("digest"))
        .rollup("digest")
        .count()
        .filter(F.col("digest").isNull() | (F.col("count") > HOT_KEY_ROWS))
        .orderBy(F.desc("count"))
        .take(MAX_SPREAD + 1)
    )
    total = key_counts.pop(None, 0)
    is_hot = key_hash.isin(list(key_counts))
    return rows.filter(is_hot), rows.filter(~is_hot), total - sum(key_counts.values())


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition `rows` by `keys` before a high-fan-out or compute-heavy step.

    The explicit partition count stops adaptive query execution from coalescing small partitions.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def tasks_for(spark: SparkSession, count: int) -> int:
    """Return the task count for `count` rows at `TASK_ROWS` each, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(count / TASK_ROWS))


def portion(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition `rows` by `keys` for a step that holds about `count` rows in total.

    Adaptive query execution sizes partitions by compressed bytes, a poor proxy for the memory use
    of narrow rows. Sizing by row count makes more input produce more tasks instead of larger ones.
    """
    return rows.repartition(tasks_for(rows.sparkSession, count), *keys)


@contextmanager
def portioned_shuffles(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily ensure at least one shuffle partition per `TASK_ROWS` of `count` rows.

    Unlike `portion`, this preserves map-side partial aggregation and also sizes state partitions.
    """
    conf_key = "spark.sql.shuffle.partitions"
    min_partitions = math.ceil(count / TASK_ROWS)
    if min_partitions <= int(spark.conf.get(conf_key)):
        yield
        return
    original_value = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, min_partitions)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, original_value)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each key, with their 1-based rank in `place`.

    Spark applies the limit in every task before the shuffle, as long as `count` is within
    `spark.sql.optimizer.windowGroupLimitThreshold` (1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= count)


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], version: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest `version` for each key, plus any extra `aggregates`.

    Tied rows must be exact duplicates. Columns are aggregated separately so unused ones are pruned.
    """
    latest_cols = (
        F.max_by(name, version).alias(name) for name in rows.columns if name not in keys
    )
    return rows.groupBy(*keys).agg(*latest_cols, *aggregates)
