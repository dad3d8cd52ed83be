"""Row-level expressions and DataFrame helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(columns: Iterable[str]) -> Column:
    return reduce(operator.or_, (F.col(name).isNull() for name in columns))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in an optimizer barrier, so predicate pushdown cannot inline it into downstream filters."""
    return F.explode(F.array(expr))


def descending_key(column: Column | str) -> Column:
    """Reverse the sort order of an integer column for :func:`first_by`. Unlike negation, this cannot overflow."""
    return F.bitwise_not(column)


def first_by(order_by: Sequence[Column | str], *values: Column | str) -> Column:
    """Aggregate to a struct of ``values`` from each group's first row, sorted by ``order_by``.

    Unlike a ranking window, this aggregates partially before the shuffle, so a skewed group shuffles one row per task.
    """
    return F.min_by(F.struct(*values), F.struct(*order_by))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ. ``surplus`` is the count in ``right`` minus that in ``left``."""
    signed_rows = union_by_name(
        [left.withColumn("surplus", F.lit(-1)), right.withColumn("surplus", F.lit(1))]
    )
    return (
        signed_rows.groupBy(*left.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
    )


def checksum(df: DataFrame) -> DataFrame:
    """Return a single-row checksum of a DataFrame that ignores row order but accounts for duplicates.

    It contains the row count and sums over 120 bits of each row's SHA-256, so only partial aggregates are shuffled.
    """
    digests = df.select(
        evaluate_once(F.sha2(F.to_json(F.struct(*sorted(df.columns))), 256)).alias(
            "digest"
        )
    )
    parts = (
        F.conv(F.substring("digest", start, 15), 16, 10)
        .cast("long")
        .cast("decimal(20)")
        for start in (1, 16)
    )
    return digests.agg(F.count("*"), *map(F.sum, parts))
