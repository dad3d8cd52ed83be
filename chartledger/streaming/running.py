"""Run a streaming query as an incremental batch job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from chartledger.runtime.scratch import scratch_scope
from chartledger.sources.warehouse import Warehouse


def drain(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all data that has arrived since the last call, invoking ``process_batch`` for each micro-batch.

    Progress and state are checkpointed in the warehouse under ``streams/<name>``. An interrupted batch is replayed
    with the same batch id and rows, so ``process_batch`` must be idempotent.
    """

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    )
    writer.foreachBatch(process_batch_in_scope).trigger(
        availableNow=True
    ).start().awaitTermination()
