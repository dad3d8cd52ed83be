"""Helpers for mitigating data skew and sizing partitions to fit in task memory."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.functions.rows import union_by_name

MAX_BROADCAST_KEYS = 500_000
ROWS_PER_SLICE = 500_000
GATHERED_BYTES = 64 << 20
_LEAST_ROWS_PER_CORE = 20_000
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SPLIT_BYTES = 16 << 20

_split_lock = Lock()
_split_ref_counts: Counter[SparkSession] = Counter()
_original_split_sizes: dict[SparkSession, str] = {}


def skew_join(
    rows: DataFrame, other: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on a skewed key, where one value, such as a catch-all artist, may account for a large share of ``rows``.

    Adaptive query execution splits a skewed partition into many tasks, but only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. A lookup against an aggregate on the same key breaks
    the first condition, and a downstream ``groupBy`` the second, so the hot key would silently end up in one task.
    Adding the key's hash as a join key forces dedicated shuffles. Spark still broadcasts a side that is small enough.
    """
    key = [key] if isinstance(key, str) else list(key)
    left, right = (df.withColumn("_key_hash", F.hash(*key)) for df in (rows, other))
    return left.join(right, ["_key_hash", *key], how).drop("_key_hash")


def is_broadcastable(keys: DataFrame) -> bool:
    """Return whether a materialized table of special-case keys, one short key per row, is small enough to broadcast."""
    return keys.count() <= MAX_BROADCAST_KEYS


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Estimate a partition count that lets each partition sort in memory and uses all cores given enough rows."""
    row_count = union_by_name(df.select() for df in dfs).count()
    cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(row_count / ROWS_PER_SLICE),
        min(cores, row_count // _LEAST_ROWS_PER_CORE),
        1,
    )


def combine_within_partitions(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Reduce shuffle size by deduplicating rows and collecting the non-key columns into aligned arrays per key.

    This is a map-side combine: each task aggregates only its own input, ``GATHERED_BYTES`` at a time. It needs no
    shuffle, so a key may still have several rows afterwards.
    """
    key, max_buffer_bytes = list(key), GATHERED_BYTES
    value_columns = [name for name in rows.columns if name not in key]

    def combine_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = (
            pa.Table.from_batches(batches)
            .group_by(key + value_columns, use_threads=False)
            .aggregate([])
        )
        batches.clear()
        table = table.sort_by(value_columns[0])
        table = table.group_by(key, use_threads=False).aggregate(
            [(name, "list") for name in value_columns]
        )
        table = table.select(
            key + [f"{name}_list" for name in value_columns]
        ).rename_columns(key + value_columns)
        return table.sort_by([(name, "ascending") for name in key]).to_batches(10_000)

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= max_buffer_bytes:
                yield from combine_batches(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from combine_batches(buffer)

    return rows.mapInArrow(
        combine_partition,
        rows.select(
            *key, *(F.array(name).alias(name) for name in value_columns)
        ).schema,
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size, for tasks that sort their input.

    Snapshots take about 20 times their on-disk size in memory, so a split of the usual size would spill.
    Contexts may overlap across threads; the original setting is restored when the last one exits.
    """
    with _split_lock:
        if not _split_ref_counts[spark]:
            _original_split_sizes[spark] = spark.conf.get(_SPLIT_SETTING)
            original_bytes = (
                spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                    _original_split_sizes[spark]
                )
            )
            spark.conf.set(_SPLIT_SETTING, min(original_bytes, _SPLIT_BYTES))
        _split_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _split_lock:
            _split_ref_counts[spark] -= 1
            if not _split_ref_counts[spark]:
                del _split_ref_counts[spark]
                spark.conf.set(_SPLIT_SETTING, _original_split_sizes.pop(spark))
