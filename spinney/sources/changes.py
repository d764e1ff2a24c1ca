"""A persistent set of rows, stored as a changelog of per-batch inserts and deletes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spinney.operators.lookup import semi_join
from spinney.sources.batches import BatchTable


@dataclass(frozen=True)
class ChangeTable:
    """A table whose ``log`` records inserts (``added``) and deletes. Deleted rows cannot be reinserted.

    Each of the ``snapshots`` holds the full state as of its batch, so reads only need the later log batches.
    """

    log: BatchTable
    snapshots: BatchTable
    keys: Sequence[str]

    def read(
        self, only: DataFrame | None = None, before: float = float("inf")
    ) -> DataFrame:
        """Read the table state prior to batch ``before``, optionally filtered to the keys in ``only``."""
        base = [batch_no for batch_no in self.snapshots.batches() if batch_no < before][
            -1:
        ]
        deltas = [
            batch_no
            for batch_no in self.log.batches()
            if max(base, default=-1) < batch_no < before
        ]
        changes = self.snapshots.read(base, near=only).unionByName(
            self.log.read(deltas, near=only)
        )
        if only is not None:
            changes = semi_join(changes, only, self.keys).select(*changes.columns)
        inserts, deletes = (
            changes.filter(condition).drop("added", "batch_no")
            for condition in ("added", "NOT added")
        )
        return (
            inserts.join(deletes, inserts.columns, "left_anti")
            if len(base + deltas) > 1
            else inserts
        )

    def record(self, changes: DataFrame, batch_no: int) -> None:
        """Commit a batch of changes unless already committed. Batches must arrive in ascending order."""
        committed = self.log.batches()
        if batch_no not in committed and batch_no < max(committed, default=0):
            raise ValueError(
                f"batch {batch_no} comes after a later one of {self.log.path}"
            )
        self.log.append(changes, batch_no)

    def snapshot(self) -> None:
        """Write a full snapshot as of the latest batch, unless one already exists."""
        for latest_batch_no in self.log.batches()[-1:]:
            self.snapshots.append(
                self.read().withColumn("added", lit(True)), latest_batch_no
            )
