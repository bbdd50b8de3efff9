"""Table-backed state that persists across micro-batches.

Spark's keyed state works well for aggregates. Logic that depends on row order within a key, or
spans keys, would have to shuffle all those rows to one task and would miss rows older than the
watermark. Storing state in a table lets such jobs use regular batch operators, which pre-aggregate
and distribute hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicksieve.folders import Folder
from clicksieve.sinks.tables import AppendTable


class SnapshotStateStore:
    """Stores one snapshot per batch. A retried batch starts from the same snapshot as before.

    Only the latest two snapshots are ever read again, so each instance deletes its older ones.
    """

    def __init__(self, folder: Folder, schema: str) -> None:
        self._snapshots = AppendTable(folder.spark, folder.path, schema)
        self._last_saved = -1

    def before(self, batch_id: int) -> DataFrame:
        """Return the latest snapshot before `batch_id`, or an empty DataFrame if there is none."""
        if self._snapshots.has(batch_id - 1):
            return self._snapshots.read_commits(batch_id - 1)
        earlier_commits = [
            commit for commit in self._snapshots.commits() if commit < batch_id
        ]
        return self._snapshots.read_commits(*earlier_commits[-1:])

    def has(self, batch_id: int) -> bool:
        """Return whether a snapshot exists for `batch_id`."""
        return self._snapshots.has(batch_id)

    def latest(self) -> DataFrame:
        """Return the latest snapshot."""
        return self._snapshots.read_commits(*self._snapshots.commits()[-1:])

    def save(self, state: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently save the state after a batch and return the stored snapshot."""
        self._snapshots.append(state, batch_id)
        if batch_id > self._last_saved:
            self._snapshots.retire_before(self._last_saved)
            self._last_saved = batch_id
        return self._snapshots.read_commits(batch_id)
