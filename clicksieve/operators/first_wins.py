"""Select the intervals accepted for each key when the first write wins until it expires.

Whether an interval is accepted depends on all earlier decisions, which no window function can
express. However, each accepted interval determines its successor: the first one that starts at or
after its end. The timeline is partitioned into slices to traverse these chains in parallel:

1. A chain can enter a slice only at an *entry point*: the slice's first interval, or the first
   after the end of an interval from an earlier slice. Each slice computes the final expiry time
   reached from each of its entry points.
2. The same rule, applied to the entry points alone, gives the expiry time carried into each slice.
3. Each slice traverses the one chain that actually enters it.

A task therefore holds one slice of a key, or the key's entry points, but never all its intervals.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.clock import MINUTE, floor_div, to_micros

# Wider slices mean proportionally fewer entry points, but more intervals per task.
SLICE_MICROS = to_micros(20 * MINUTE)

_NEVER_HELD = -(2**63)


def with_held_until(intervals: DataFrame) -> DataFrame:
    """Add `held_until`: the `until` of the accepted interval active for the `key` at the row's `at`.

    Times are in microseconds, and `at` must be unique per key. `intervals` is read twice.
    """
    slice_keys = ["key", "slice"]
    start_slice, end_slice = (
        floor_div(F.col(time), SLICE_MICROS) for time in ("at", "until")
    )
    interval = F.struct(start_slice.alias("slice"), "at", "until")
    end_marker = F.struct(
        end_slice.alias("slice"), F.expr("until AS at"), F.expr("NULL AS until")
    )
    slice_rows = F.when(
        end_slice > start_slice, F.array(interval, end_marker)
    ).otherwise(F.array(interval))
    transitions = _repartition_and_sort(
        intervals.select("key", F.inline(slice_rows)), slice_keys
    ).mapInArrow(
        _compute_slice_transitions, "key string, slice long, at long, until long"
    )
    initial_states = _repartition_and_sort(transitions, ["key"]).mapInArrow(
        _propagate_slice_state, "key string, slice long, held_until long"
    )
    # Use a union: after a join on the same keys Spark skips the repartition, and may then switch
    # to a broadcast join that leaves a slice split across tasks.
    with_state = intervals.withColumn("slice", start_slice).unionByName(
        initial_states, allowMissingColumns=True
    )
    return (
        _repartition_and_sort(with_state, slice_keys)
        .mapInArrow(_resolve_slices, with_state.schema)
        .drop("slice")
    )


def _repartition_and_sort(df: DataFrame, group: Sequence[str]) -> DataFrame:
    return df.repartition(*group).sortWithinPartitions("key", "slice", "at", "until")


def _compute_slice_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the final expiry time reached from each entry point of a slice.

    An input row with a null `until` marks the end of an interval from an earlier slice.
    """
    for batch, group in _rebatch_by_group(batches, ["key", "slice"]):
        is_interval = batch["until"].is_valid().to_numpy(zero_copy_only=False)
        is_entry_point = np.append(True, ~is_interval[:-1] | (np.diff(group) > 0))[
            is_interval
        ]
        if is_interval.any():
            intervals = batch.filter(is_interval)
            entry_points = np.flatnonzero(is_entry_point)
            chains = _IntervalChains(intervals, group[is_interval])
            expiries = np.empty(len(entry_points), np.int64)
            for chain_ids, indices in chains.walk(entry_points):
                expiries[chain_ids] = chains.until[indices]
            yield intervals.take(entry_points).drop_columns("until").append_column(
                "until", pa.array(expiries)
            )


def _propagate_slice_state(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for transitions, group in _rebatch_by_group(batches, ["key"]):
        expiries = _IntervalChains(transitions, group).held_until(
            np.full(len(transitions), _NEVER_HELD)
        )
        previous_expiries = np.where(
            np.diff(group, prepend=-1) > 0, _NEVER_HELD, np.roll(expiries, 1)
        )
        slices = transitions.select(["key", "slice"]).append_column(
            "held_until", pa.array(previous_expiries)
        )
        yield slices.filter(_find_group_starts(transitions, ["key", "slice"]))


def _resolve_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute `held_until` for each interval from its slice's initial state.

    Each slice starts with a state row that has a null `at` and the initial `held_until`.
    """
    for batch, group in _rebatch_by_group(batches, ["key", "slice"]):
        is_interval = batch["at"].is_valid().to_numpy(zero_copy_only=False)
        intervals = batch.filter(is_interval)
        group = group[is_interval]
        initial_expiries = batch["held_until"].drop_null().to_numpy()[group - 1]
        expiries = _IntervalChains(intervals, group).held_until(initial_expiries)
        yield intervals.drop_columns("held_until").append_column(
            "held_until", pa.array(expiries)
        )


class _IntervalChains:
    """Intervals sorted by group and start time, each linked to its first non-overlapping successor."""

    def __init__(self, intervals: pa.RecordBatch, group: np.ndarray) -> None:
        self.until = intervals["until"].to_numpy()
        self._group = group
        self._times, ranks = np.unique(intervals["at"].to_numpy(), return_inverse=True)
        self._places = group * len(self._times) + ranks
        self._next = self._first_from(group, self.until)

    def _first_from(self, group: np.ndarray, time: np.ndarray) -> np.ndarray:
        """Return the index of each group's first interval starting at or after `time`, or -1 if none."""
        search_keys = group * len(self._times) + np.searchsorted(self._times, time)
        indices = np.searchsorted(self._places, search_keys)
        return np.where(np.append(self._group, -1)[indices] == group, indices, -1)

    def walk(
        self, start_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse all chains in lockstep, yielding unfinished chain IDs and their interval indices."""
        chain_ids = np.flatnonzero(start_indices >= 0)
        indices = start_indices[chain_ids]
        while len(chain_ids):
            yield chain_ids, indices
            indices = self._next[indices]
            chain_ids = chain_ids[indices >= 0]
            indices = indices[indices >= 0]

    def held_until(self, initial_expiries: np.ndarray) -> np.ndarray:
        """Return the key's expiry time as of each interval's start, given its group's initial expiry."""
        is_first = np.diff(self._group, prepend=-1) > 0
        expiries = initial_expiries.copy()
        is_change = is_first.copy()
        for _, indices in self.walk(
            self._first_from(self._group[is_first], initial_expiries[is_first])
        ):
            expiries[indices], is_change[indices] = self.until[indices], True
        return expiries[is_change][np.cumsum(is_change) - 1]


def _find_group_starts(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    changes = [pc.not_equal(batch[name][1:], batch[name][:-1]) for name in columns]
    return np.append(True, np.any([np.asarray(change) for change in changes], axis=0))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no group is split, and number each batch's groups from 1."""

    def concat_with_group_ids(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(parts)
        return combined, np.cumsum(_find_group_starts(combined, columns))

    buffer = []
    for batch in filter(len, batches):
        if last_start := np.flatnonzero(_find_group_starts(batch, columns))[-1]:
            yield concat_with_group_ids([*buffer, batch[:last_start]])
            buffer = []
        buffer.append(batch[last_start:])
    if buffer:
        yield concat_with_group_ids(buffer)
