"""A merge-on-read table that supports per-batch upserts without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chaincrew.operators.dedupe import get_latest_per_key
from chaincrew.sources.stored import StoredTable

MERGE_BATCH_SIZE = 4


@dataclass(frozen=True)
class RevisedTable:
    """A table with one partition of changed rows per revision. The latest row per key is current.

    Every 4th revision is compacted with the previous three, every 16th with the previous fifteen,
    and so on. Partition count and write amplification therefore grow logarithmically with the
    number of batches. Applying a revision is idempotent.
    """

    table: StoredTable
    key: Sequence[str]

    @classmethod
    def like(cls, df: DataFrame, path: str, key: Sequence[str]) -> RevisedTable:
        return cls(StoredTable.like(_with_batch_number(df, 0), path, ["batch"]), key)

    def revise(self, df: DataFrame) -> None:
        stored_ids = [batch_id for (batch_id,) in self.table.partitions()]
        next_id, span = max(stored_ids, default=0) + 1, 1
        while next_id % (span * MERGE_BATCH_SIZE) == 0:
            span *= MERGE_BATCH_SIZE
        df = _with_batch_number(df, next_id)
        if ids_to_compact := [
            batch_id for batch_id in stored_ids if batch_id > next_id - span
        ]:
            versions = (
                self.table.read()
                .filter(col("batch").isin(ids_to_compact))
                .unionByName(df)
            )
            df = _with_batch_number(
                get_latest_per_key(versions, self.key, ["batch"]), next_id
            )
        self.table.replace_partitions(
            df, covering=[(batch_id,) for batch_id in ids_to_compact]
        )

    def current(self) -> DataFrame:
        return get_latest_per_key(self.table.read(), self.key, ["batch"]).drop("batch")


def _with_batch_number(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", lit(batch_id).cast("long"))
