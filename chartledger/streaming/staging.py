"""Streaming jobs for late, duplicate and out-of-order staging rows. No watermarks are set, so late rows are kept."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.dates import RunCalendar
from chartledger.functions.rows import first_by, descending_key
from chartledger.model import TRACKS, Feed
from chartledger.operators.snapshots import deduplication_order
from chartledger.runtime.session import overriding
from chartledger.sources.tables import DatePartitionedTable
from chartledger.sources.warehouse import Warehouse
from chartledger.streaming.running import drain
from chartledger.streaming.upserts import UpsertTable

_STATE_ON_DISK = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_staging(
    warehouse: Warehouse, feed: Feed, staging: DataFrame
) -> DatePartitionedTable:
    """Append each distinct staging row once to ``distinct_<staging table>``, using null-safe equality.

    Deduplication uses the target table instead of streaming state. Each micro-batch is anti-joined against only the
    partitions for its own dates, so neither the work per batch nor any streaming state grows with the history.
    """
    table_name = f"distinct_{feed.staging_table}"
    table = warehouse.dated_table(table_name, feed.staging_schema)

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read(RunCalendar.of(batch_df).days, before_batch=batch_id)
        join_condition = reduce(
            operator.and_,
            (
                batch_df[column].eqNullSafe(existing_df[column])
                for column in batch_df.columns
            ),
        )
        table.append_batch(
            batch_df.distinct().join(existing_df, join_condition, "left_anti"), batch_id
        )

    drain(warehouse, table_name, staging, append_new_rows)
    return table


def upsert_track_state(warehouse: Warehouse, track_staging: DataFrame) -> UpsertTable:
    """Upsert one row per track into ``track_state`` with its date range, best rank and latest measures.

    Every aggregate is a minimum, a maximum or a set of dates, so duplicates and arrival order do not affect the result.
    The state has a row per track, so it is stored in RocksDB rather than on the executor heap.
    """
    latest = first_by(
        [descending_key(F.unix_date("stats_date")), *deduplication_order(TRACKS)],
        "stats_date",
        *TRACKS.measures,
    )
    state_df = (
        track_staging.dropna()
        .groupBy(*TRACKS.natural_key)
        .agg(
            F.collect_set("stats_date").alias("dates"),
            F.min("rank").alias("max_rank"),
            latest.alias("latest"),
        )
        .select(
            *TRACKS.natural_key,
            F.array_min("dates").alias("first_seen"),
            F.col("latest.stats_date").alias("last_seen"),
            F.array_size("dates").cast("long").alias("days_seen"),
            "max_rank",
            *(f"latest.{name}" for name in TRACKS.measures),
        )
    )
    table = UpsertTable(
        warehouse.spark,
        f"{warehouse.root}/track_state",
        state_df.schema,
        TRACKS.natural_key,
    )
    with overriding(
        warehouse.spark, "spark.sql.streaming.stateStore.providerClass", _STATE_ON_DISK
    ):
        drain(warehouse, "track_state", state_df, table.upsert, mode="update")
    return table
