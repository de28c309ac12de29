"""Merge-on-read tables whose upsert cost scales with batch size rather than table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfwright.sources.versions import VersionedTable


@dataclass(frozen=True)
class UpsertTable:
    """A table whose contents are the result of applying ``merge`` to all upserted rows.

    ``merge`` must be commutative, associative and idempotent, like min or distinct, so that late
    rows merge correctly and batches can be safely replayed. Batches are appended as separate
    versions, merged on read, and compacted once ``compact_after`` versions have accumulated.
    """

    stored: VersionedTable
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = 64

    def upsert(self, df: DataFrame) -> str:
        """Upsert a batch and return the stored version containing only its rows."""
        if len(self.stored.versions()) >= self.compact_after:
            self.compact()
        return self.stored.append(df)

    def compact(self) -> None:
        """Rewrite the table as one version readable without ``merge``, unless already compacted."""
        if self.stored.has_increments():
            self.stored.replace(self.read())

    def read(self) -> DataFrame:
        """Return the current merged contents of the table."""
        return self.merge(self.stored.read())
