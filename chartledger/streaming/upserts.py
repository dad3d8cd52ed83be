"""A Parquet table that supports streaming upserts by key."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartledger.runtime import files
from chartledger.sources.tables import create_empty_df


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: micro-batches write changed rows to ``batch=<n>``, and reads take the latest row per key.

    Every ``fold_every``-th batch compacts the table into a full snapshot, so readers can skip earlier batches. A row
    whose boolean column ``removed_if`` is true is a tombstone that deletes its key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    fold_every: int = 16
    removed_if: str | None = None

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_batch_ids = self._needed(
            [
                committed_id
                for committed_id in self._batches()
                if committed_id < batch_id
            ]
        )
        if batch_id % self.fold_every == 0 and prior_batch_ids:
            batch_df = batch_df.withColumn("batch", F.lit(batch_id)).unionByName(
                self._read(prior_batch_ids)
            )
            batch_df = self._present(self._newest(batch_df))
        batch_df.write.parquet(self._folder(batch_id), mode="overwrite")
        files.create_text_atomically(
            self.spark, f"{self._folder(batch_id)}/_complete", ""
        )

    def read(self, before_batch: float = math.inf) -> DataFrame:
        batch_ids = self._needed(
            [batch_id for batch_id in self._batches() if batch_id < before_batch]
        )
        df = (
            self._read(batch_ids)
            if batch_ids
            else create_empty_df(self.spark, self.schema)
        )
        df = self._present(self._newest(df) if len(batch_ids) > 1 else df)
        return df.select(
            *(name for name in self.schema.names if name != self.removed_if)
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col(self.removed_if)) if self.removed_if else df

    def _batches(self) -> list[int]:
        batch_ids = sorted(
            int(name.partition("=")[2])
            for name in files.list_names(self.spark, self.path)
        )
        last_is_uncommitted = batch_ids and not files.exists(
            self.spark, f"{self._folder(batch_ids[-1])}/_complete"
        )
        return batch_ids[:-1] if last_is_uncommitted else batch_ids

    def _needed(self, batch_ids: list[int]) -> list[int]:
        last_compaction_id = max(
            (batch_id for batch_id in batch_ids if batch_id % self.fold_every == 0),
            default=0,
        )
        return [batch_id for batch_id in batch_ids if batch_id >= last_compaction_id]

    def _read(self, batch_ids: list[int]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, batch_ids))
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in self.schema.names if name not in self.key))
        latest_df = df.groupBy(*self.key).agg(F.max_by(values, "batch").alias("newest"))
        return latest_df.select(*self.key, "newest.*").select(*self.schema.names)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"
