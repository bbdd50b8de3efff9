"""Pairwise set overlaps between two blocks, computed within a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

_MEMBER_FIELDS = ("leader", "size", "twins")
_LINK_COLUMNS = [
    *(f"{name}_{side}" for side in "ab" for name in _MEMBER_FIELDS),
    "overlap",
]

LINK_SCHEMA = ", ".join(
    f"{name} {'string' if 'leader' in name else 'bigint'}" for name in _LINK_COLUMNS
)

SimilarityPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def link_tiles(
    batches: Iterator[pa.RecordBatch], alike: SimilarityPredicate
) -> Iterator[pa.RecordBatch]:
    """Yield the member pairs whose overlap and set sizes satisfy the predicate `alike`.

    For sides `a` and `b`, each row has a `block`, its member list `roster`, and a subset of their
    `slots` as (member index, slot) entries. Rows for the same block pair must be contiguous.
    """
    rows = (row for batch in batches for row in batch.to_struct_array())
    for (block_a, block_b), chunks in groupby(
        rows, lambda row: (row["block_a"], row["block_b"])
    ):
        overlap = 0
        for chunk in chunks:
            overlap += _count_shared_slots(chunk)
        members_a, members_b = chunk["roster_a"].values, chunk["roster_b"].values
        sizes_a, sizes_b = (
            members.field("size").to_numpy() for members in (members_a, members_b)
        )
        is_similar = alike(overlap, sizes_a[:, None], sizes_b)
        idx_a, idx_b = np.nonzero(
            np.triu(is_similar, 1) if block_a == block_b else is_similar
        )
        if len(idx_a):
            member_cols = [
                *members_a.take(idx_a).flatten(),
                *members_b.take(idx_b).flatten(),
            ]
            yield pa.record_batch([*member_cols, overlap[idx_a, idx_b]], _LINK_COLUMNS)


def _count_shared_slots(chunk: pa.StructScalar) -> np.ndarray:
    """Return the matrix of shared slot counts between the `a` and `b` members of one chunk."""
    slot_arrays = {
        side: list(map(np.asarray, chunk[f"slots_{side}"].values.flatten()))
        for side in "ab"
    }
    common_slots = np.intersect1d(*(slots for _, slots in slot_arrays.values()))
    incidence = {}
    for side, (member_idx, slots) in slot_arrays.items():
        is_shared = np.isin(slots, common_slots)
        incidence[side] = np.zeros(
            (len(chunk[f"roster_{side}"]), len(common_slots)), np.float32
        )
        incidence[side][
            member_idx[is_shared], np.searchsorted(common_slots, slots[is_shared])
        ] = 1
    return (incidence["a"] @ incidence["b"].T).astype(np.int64)
