"""Landing zone for raw API responses and per-day completion markers."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.errors import ChartLedgerError
from chartledger.model import LANDED_SCHEMA, RESPONSE_SCHEMA
from chartledger.runtime import files
from chartledger.sources.tables import DatePartitionedTable, read_parquet_stream


@dataclass(frozen=True)
class Landing:
    """Raw response storage. It is append-only because historical data cannot be refetched from the service."""

    spark: SparkSession
    root: str

    @property
    def responses(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.root}/responses", RESPONSE_SCHEMA
        )

    @property
    def outcomes(self) -> DatePartitionedTable:
        """The responses table, including the metadata columns added by the fetch job."""
        return DatePartitionedTable(self.spark, self.responses.path, LANDED_SCHEMA)

    def answers(self, days: Sequence[date]) -> DataFrame:
        """Return the responses to load for the given dates. Failed requests are included with a null body."""
        outcomes_df = self.outcomes.read(days)
        body = F.when(~F.col("succeeded").eqNullSafe(False), F.col("body"))
        return outcomes_df.withColumn("body", body).drop("attempts", "succeeded")

    def last_response_id(self) -> int:
        """Return the highest allocated response id, scanning the responses only if no ids have been reserved."""
        if reserved_ids := files.list_names(self.spark, f"{self.root}/reserved_ids"):
            return int(reserved_ids[-1])
        return self.responses.read().agg(F.zeroifnull(F.max("response_id"))).first()[0]

    def reserve_ids(self, max_id: int) -> None:
        files.create_text_atomically(
            self.spark, f"{self.root}/reserved_ids/{max_id:019d}", ""
        )

    def response_stream(self) -> DataFrame:
        """Stream responses as they land. Requires existing data so that Spark can infer the partition layout."""
        if not self.responses.days():
            raise ChartLedgerError(f"nothing has landed in {self.root} yet")
        return read_parquet_stream(self.spark, self.responses.path, RESPONSE_SCHEMA)

    def mark_started(self, day: date) -> str:
        """Record the start of a fetch and return its run id. Supersedes the day's earlier completion markers."""
        run_id = f"{len(self._runs(day)):06d}-{uuid4().hex}"
        files.create_text_atomically(
            self.spark, f"{self.root}/started/{day}/{run_id}", ""
        )
        return run_id

    def mark_complete(self, day: date, run_id: str | None = None) -> None:
        """Write a day's completion marker. Until then, a missing artist may be either pending or off the chart."""
        marker = json.dumps({"stats_date": day.isoformat()})
        files.create_text_atomically(
            self.spark,
            f"{self.root}/complete/{day}-{run_id or self.mark_started(day)}.json",
            marker,
        )

    def is_complete(self, day: date) -> bool:
        """Return whether the day's latest fetch run has a completion marker."""
        latest_run_id = "".join(self._runs(day)[-1:])
        markers = files.list_names(self.spark, f"{self.root}/complete")
        return any(marker.startswith(f"{day}-{latest_run_id}") for marker in markers)

    def completions(self) -> DataFrame:
        """Stream the ``stats_date`` of every completion marker."""
        files.make_folder(self.spark, f"{self.root}/complete")
        return self.spark.readStream.schema("stats_date DATE").json(
            f"{self.root}/complete"
        )

    def _runs(self, day: date) -> list[str]:
        return files.list_names(self.spark, f"{self.root}/started/{day}")
