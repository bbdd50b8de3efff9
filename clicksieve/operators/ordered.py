"""Ordered per-key computations that avoid sorting all rows of a key in one task.

A plain window function sends all rows of a key to one task. These functions split the sort order
into ranges, process the ranges in parallel, and carry only one summary row per range forward.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicksieve.functions.clock import MINUTE, floor_div, to_micros
from clicksieve.operators import skew
from clicksieve.session import COMPACT_WRITE_OPTIONS, materialize

# Width of a time slice. A key has at most 720 slices per day.
SLICE_MICROS = to_micros(2 * MINUTE)


def explode_current_and_next_slice(
    time_col: Column, width: int, carry_forward: Column
) -> Column:
    """Emit a row in its time `slice` and, if `carry_forward`, in the next with a null `at`.

    Grouping by key, slice and `at` collapses the carried rows into one row that sorts first.
    A lookback of at most `width` can then be computed within a single slice.
    """
    slice_id = floor_div(time_col, width)
    current_slice = F.struct(slice_id.alias("slice"), time_col.alias("at"))
    next_slice = F.struct(
        (slice_id + 1).alias("slice"), F.lit(None).cast("long").alias("at")
    )
    return F.inline(
        F.when(carry_forward, F.array(current_slice, next_slice)).otherwise(
            F.array(current_slice)
        )
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    output_col: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Add `output_col`, the running maximum of `value_col` per key, ordered by `time_col`.

    `time_col` is in microseconds. Rows with the same timestamp are included unless `strict` is set.
    Aggregate `df` by key and time first: a task then holds only the distinct timestamps of one
    key in one slice, regardless of the key's traffic.
    """
    slice_keys = [*keys, "_slice"]
    sliced = df.withColumn("_slice", floor_div(F.col(time_col), SLICE_MICROS))
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max = (
        sliced.groupBy(*slice_keys)
        .agg(F.max(value_col).alias("_greatest"))
        .select(
            *slice_keys, F.max("_greatest").over(prior_slices_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(time_col)
        .rangeBetween(Window.unboundedPreceding, -1 if strict else 0)
    )
    return (
        sliced.withColumn("_in_slice", F.max(value_col).over(running_window))
        .join(prior_max, slice_keys, "left")
        .select(*df.columns, F.greatest("_in_slice", "_carried").alias(output_col))
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the preceding row of the same key, or null for the first row.

    Rows of a key that tie in `order` must be exact duplicates, and are treated as consecutive.
    Range partitioning gives partitions of similar size, so this also handles rows that cannot be
    aggregated and are skewed toward a single timestamp. Rows are shuffled and sorted once.
    """
    num_partitions = skew.tasks_for(df.sparkSession, df.count())
    # The partition id allows even exact duplicates to be split across ranges.
    partitioned = (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(num_partitions, *keys, *order, "_source")
        .sortWithinPartitions(*keys, *order)
        .select(
            F.struct(*df.columns).alias("row"), F.spark_partition_id().alias("range")
        )
    )
    row_schema = df.schema.toNullable()
    schema = (
        StructType()
        .add("row", row_schema)
        .add("before", row_schema)
        .add("seam", "integer")
    )
    # Range boundaries are sampled, so materialize the result before reading it twice.
    pairs = materialize(
        partitioned.mapInArrow(_pair_adjacent_rows, schema),
        "neighbours",
        COMPACT_WRITE_OPTIONS,
    )
    # Boundaries are actual rows, so no interior partition is empty.
    boundary_pairs = (
        pairs.filter("seam IS NOT NULL")
        .groupBy("seam")
        .agg(F.max("row").alias("row"), F.max("before").alias("before"))
        .filter(F.col("row").isNotNull())
    )

    def select_fields(struct_col: str, names: Sequence[str]) -> Column:
        return F.struct(*(F.col(struct_col)[name].alias(name) for name in names))

    previous_cols = [
        *order,
        *(name for name in df.columns if name not in (*keys, *order)),
    ]
    same_key = F.col("before").isNotNull() & (
        select_fields("before", keys) == select_fields("row", keys)
    )
    previous = F.when(same_key, select_fields("before", previous_cols)).alias(
        "previous"
    )
    return (
        pairs.filter("seam IS NULL")
        .unionByName(boundary_pairs)
        .select("row.*", previous)
    )


def _pair_adjacent_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each `row` of a sorted range partition with its predecessor, `before`.

    The first and last pairs each have one null side. They are tagged with a boundary id, `seam`,
    which matches them to the missing side from the adjacent partition.
    """

    def build_batch(
        row: pa.Array, previous: pa.Array, boundary_id: int | None = None
    ) -> pa.RecordBatch:
        boundary_ids = pa.repeat(pa.scalar(boundary_id, pa.int32()), len(row))
        return pa.record_batch({"row": row, "before": previous, "seam": boundary_ids})

    last_row = None
    for batch in filter(len, batches):
        rows = batch["row"]
        partition_id = batch["range"][0].as_py()
        if last_row is None:
            yield build_batch(rows[:1], pa.nulls(1, rows.type), partition_id)
        else:
            rows = pa.concat_arrays([last_row, rows])
        if len(rows) > 1:
            yield build_batch(rows[1:], rows[:-1])
        last_row = rows[-1:]
    if last_row is not None:
        yield build_batch(pa.nulls(1, last_row.type), last_row, partition_id + 1)
