"""Row numbering, running totals and top-n without shuffling a whole table or group into a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartledger.runtime.scratch import materialize

# ``monotonically_increasing_id`` stores the row index in the lower 33 bits and the partition id in the upper bits.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    last: int
    """The highest number in use after numbering."""


def extract_partition_id(id_column: str) -> Column:
    """Extract the partition id from a ``monotonically_increasing_id`` column."""
    return F.shiftright(id_column, _ROW_BITS).cast("int")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], column: str, after: int
) -> NumberedRows:
    """Number rows ``after + 1``, ``after + 2``, ... without gaps. The sort order must have no ties.

    Rows are numbered within each partition of a distributed sort, then offset using per-partition row counts. The
    sort is materialized first because its range boundaries are sampled and could change on recomputation; the final
    numbers are deterministic.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(column, F.monotonically_increasing_id()),
        compact=True,
    )
    partition_id = extract_partition_id(column)
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=after + 1,
        )
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "ARRAY<BIGINT>"), partition_id
    )
    row_number = offset + F.col(column).bitwiseAND((1 << _ROW_BITS) - 1)
    return NumberedRows(
        sorted_df.withColumn(column, row_number), after + sum(row_counts.values())
    )


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add ``preceding``, the sum of ``amount`` over the group's earlier rows, and ``total``, its sum over the group.

    Rows are range-partitioned, so a large group spans many partitions. Each partition computes a local running total,
    which is then offset by the totals of the group's earlier partitions. Group columns must not be null.
    """
    partitioned = df.withColumn("_amount", amount).repartitionByRange(
        *group_by, *order_by
    )
    partitioned = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    group_window = Window.partitionBy(*group_by)
    offsets = (
        partitioned.groupBy(*group_by, "_slice")
        .agg(F.sum("_amount").alias("_amount"))
        .withColumn(
            "_offset",
            F.sum("_amount").over(group_window.orderBy("_slice")) - F.col("_amount"),
        )
        .withColumn("total", F.sum("_amount").over(group_window))
        .drop("_amount")
    )
    running_window = (
        Window.partitionBy(*group_by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn(
            "preceding", F.sum("_amount").over(running_window) - F.col("_amount")
        )
        .join(offsets, [*group_by, "_slice"])
        .withColumn("preceding", F.col("preceding") + F.col("_offset"))
        .drop("_amount", "_slice", "_offset")
    )


def top_n(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    Spark applies the limit in each task before the shuffle, as long as ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), so a large group shuffles ``n`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)
