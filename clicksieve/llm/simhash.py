"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries.

Only distinct fingerprints are joined, so exact duplicates add no cost. The trie is partitioned
into subtrees that tasks can join independently: by the pigeonhole principle, two near-duplicate
fingerprints match in at least one of `max_distance + 1` disjoint bit blocks, so they share a
subtree of the trie prefixed by that block. Oversized subtrees are split recursively in the same
way. Each task emits a spanning forest of its edges rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clicksieve.llm.blocks import (
    NOT_SPACE,
    block_udf,
    get_data_bytes,
    get_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_starts,
    split_words,
    sanitize_text,
)
from clicksieve.llm.hamming_trie import Tries
from clicksieve.operators.graphs import connected_components, union_sets
from clicksieve.operators.skew import join_back, spread
from clicksieve.session import materialize

_SEED = 42
_SHINGLES_AT_ONCE = 1 << 18
_FINGERPRINTS_AT_ONCE = 1 << 17
# The value of each bit of a signed long.
_BITS = [*(1 << bit for bit in range(63)), -(1 << 63)]
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate criteria. `block_bits` and `subtree_size` only affect performance."""

    shingle_words: int = 3
    max_distance: int = 3
    # Prefix bits added per split. Splitting repeats until no subtree exceeds `subtree_size` leaves.
    block_bits: int = 12
    subtree_size: int = 8192

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.block_bits < 1
            or not 0 <= self.max_distance < 64
        ):
            raise ValueError(
                "sizes must be positive, and max_distance between 0 and 63"
            )
        if self.subtree_size < 2**self.max_distance:
            raise ValueError("subtree_size must be at least 2 ** max_distance")


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    The text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles. Text with fewer than `shingle_words` words forms
    a single shingle. Null text and text with no words have fingerprint 0.
    """
    return block_udf(partial(_compute_fingerprints, size=shingle_words), "long")(
        sanitize_text(text)
    )


def _compute_fingerprints(texts: pa.Array, size: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts), NOT_SPACE)
    delimited = pc.binary_join_element_wise(words.values, "", " ")
    data = get_data_bytes(delimited).tobytes()
    word_starts = get_offsets(delimited)
    doc_offsets = get_offsets(words)
    word_counts = np.diff(doc_offsets)
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    doc_idx = get_parent_indices(shingle_counts)
    first_word = concat_ranges(doc_offsets[:-1], shingle_counts)

    bit_counts = np.zeros((len(texts), 8, 8))
    for chunk_start in range(0, len(doc_idx), _SHINGLES_AT_ONCE):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_AT_ONCE)
        ends = (
            word_starts[
                np.minimum(first_word[chunk] + size, doc_offsets[doc_idx[chunk] + 1])
            ]
            - 1
        )
        spans = zip(memoryview(word_starts[first_word[chunk]]), memoryview(ends))
        hashes = np.fromiter(
            (xxh64_intdigest(data[start:end], _SEED) for start, end in spans), "<u8"
        )
        bin_offsets = doc_idx[chunk] * 256
        for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                bin_offsets + values, minlength=len(texts) * 256
            ).reshape(-1, 256)
            bit_counts[:, byte_idx] += histogram.astype(float) @ _BITS_OF_BYTE
    majority = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def group_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer id, `fingerprint` and `component_id` of each input row.

    Two documents are connected if the Hamming distance between their fingerprints is at most
    `max_distance`, and `component_id` is the minimum id in the connected component. Texts with no
    words have fingerprint 0 and are matched like any others. Each id must identify a single text;
    duplicate rows are preserved. Rows with a null id create no edges and get a null component.
    Empty input produces empty output. The text is scanned once, and only ids and fingerprints are
    shuffled.
    """
    fingerprints_df = materialize(
        docs.select(
            F.col(id_col).cast("long").alias("id"),
            fingerprint(text_col, settings.shingle_words).alias("fingerprint"),
        ),
        "fingerprints",
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("id").alias("node"), F.count("*").alias("rows")
        ),
        "distinct-fingerprints",
    )
    roots_df = connected_components(
        link_fingerprints(distinct_df.filter("node IS NOT NULL"), settings)
    )
    components_df = distinct_df.join(roots_df, "node", "left")
    return join_back(fingerprints_df, components_df, ["fingerprint"], "rows").select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.when(F.col("id").isNotNull(), F.coalesce("root", "node")).alias(
            "component_id"
        ),
    )


def link_fingerprints(
    nodes: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as the full match graph.

    `nodes` must contain one `node` per distinct `fingerprint`.
    """
    subtrees_df = spread(_assign_subtrees(nodes, settings), "mask", "prefix")
    unsigned_order = [F.expr("fingerprint < 0"), "fingerprint"]
    sorted_df = subtrees_df.sortWithinPartitions("mask", "prefix", *unsigned_order)
    join_fn = partial(_join_subtrees, budget=settings.max_distance)
    return materialize(
        sorted_df.mapInArrow(join_fn, "node long, other long"), "fingerprint-links"
    )


def _assign_subtrees(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign nodes to subtrees keyed by `mask` and `prefix` (the masked fingerprint bits)."""
    pending_df = _explode_bit_blocks(nodes.selectExpr("*", "0L AS mask"), [0], settings)
    finished_dfs = []
    while True:
        sizes_df = pending_df.groupBy("mask", "prefix").count()
        oversized_df = materialize(
            sizes_df.filter(F.col("count") > settings.subtree_size), "large-subtrees"
        )
        # Safe to collect: the number of masks depends on the split depth, not on the row count.
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, finished_dfs, pending_df)
        sized_df = materialize(
            join_back(pending_df, oversized_df, ["mask", "prefix"], "count", "left"),
            "subtrees",
        )
        finished_dfs.append(sized_df.filter("count IS NULL").drop("count"))
        pending_df = _explode_bit_blocks(
            sized_df.filter("count IS NOT NULL"), masks, settings
        ).distinct()


def _explode_bit_blocks(
    df: DataFrame, masks: list[int], settings: SimHashSettings
) -> DataFrame:
    """Explode each row into `max_distance + 1` rows, one per disjoint block of unmasked bits."""
    num_blocks = settings.max_distance + 1

    def build_child_masks(mask: int) -> Column:
        free_bits = [bit for bit in _BITS if not mask & bit]
        child_masks = (
            mask | sum(free_bits[i::num_blocks][: settings.block_bits])
            for i in range(num_blocks)
        )
        return F.array(*map(F.lit, child_masks)).cast("array<long>")

    children_by_mask = F.map_from_arrays(
        F.lit(masks).cast("array<long>"), F.array(*map(build_child_masks, masks))
    )
    exploded_df = df.select(
        "node", "fingerprint", F.explode(children_by_mask[F.col("mask")]).alias("mask")
    )
    return exploded_df.selectExpr("*", "fingerprint & mask AS prefix")


def _join_subtrees(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for nodes, fingerprints, masks, prefixes in _rebatch_by_subtree(batches):
        subtree_ids = np.cumsum(
            np.append(True, (np.diff(masks) | np.diff(prefixes)) != 0)
        )
        # Deduplicate leaves, since different splits can produce the same subtree.
        is_first = np.append(True, (np.diff(subtree_ids) | np.diff(fingerprints)) != 0)
        node_ids, leaf_to_node = np.unique(nodes[is_first], return_inverse=True)
        roots = np.arange(len(node_ids))
        tries = Tries(
            fingerprints[is_first].view(np.uint64),
            find_run_starts(subtree_ids[is_first]),
        )
        for left, right in tries.close_pairs(budget):
            union_sets(roots, leaf_to_node[left], leaf_to_node[right])
        non_root = roots != np.arange(len(node_ids))
        yield pa.record_batch(
            {"node": node_ids[non_root], "other": node_ids[roots[non_root]]}
        )


def _rebatch_by_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into matrices of stacked columns so that no subtree spans batches."""
    buffer = np.empty((4, 0), np.int64)
    for batch in batches:
        columns = [
            batch[name].to_numpy() for name in ("node", "fingerprint", "mask", "prefix")
        ]
        buffer = np.hstack([buffer, columns])
        if buffer.shape[1] >= _FINGERPRINTS_AT_ONCE:
            last_subtree_start = np.argmax((buffer[2:] == buffer[2:, -1:]).all(axis=0))
            if last_subtree_start:
                yield buffer[:, :last_subtree_start]
                buffer = buffer[:, last_subtree_start:]
    if buffer.size:
        yield buffer


def drop_near_duplicates(
    docs: DataFrame, groups: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the minimum id in each component of `groups`.

    Duplicate rows are reduced to one. Rows with a null id have no component and are all kept.
    """
    # Materialize so that Spark knows the table's size and, if it is small, avoids shuffling text.
    duplicates_df = materialize(
        groups.groupBy(F.col(id_col).alias("_id"))
        .agg(F.count("*").alias("rows"), F.min("component_id").alias("component_id"))
        .filter("_id != component_id OR rows > 1"),
        "surplus",
    )
    join_condition = docs[id_col] == duplicates_df["_id"]
    repeated_roots_df = duplicates_df.filter("_id = component_id")
    unique_df = docs.join(duplicates_df, join_condition, "left_anti")
    if repeated_roots_df.isEmpty():
        return unique_df
    return unique_df.union(
        docs.join(repeated_roots_df, join_condition, "left_semi").dropDuplicates(
            [id_col]
        )
    )
