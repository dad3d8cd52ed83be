"""Window operations over stored versions, where a single key may have any number of versions.

A valid history has one version per run, but audit and repair jobs cannot assume that. To handle skewed keys they use
two passes: first within slices of bounded size, then over only the rows at the slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def slice_bits(versions: DataFrame) -> int:
    """Return half the bit length of the id range, so slice size and slice count are both about its square root."""
    min_id, max_id = versions.agg(
        F.zeroifnull(F.min("id")), F.zeroifnull(F.max("id"))
    ).first()
    return (max_id - min_id).bit_length() // 2


def assign_slices(versions: DataFrame) -> DataFrame:
    """Add ``_slice`` for the first pass. A slice covers one date and one id range, so it is contiguous in the history."""
    return versions.withColumn(
        "_slice", F.struct("effective_date", F.shiftright("id", slice_bits(versions)))
    )


def group_boundary_rows(df: DataFrame, is_boundary: Column) -> DataFrame:
    """Set ``_slice`` for the second pass: a key's boundary rows share a window partition, other rows each get their own."""
    return df.withColumn("_slice", F.when(~is_boundary, F.col("id")))


def slice_window(key: Sequence[str]) -> WindowSpec:
    """Return the window for both passes, partitioned by key and slice and ordered by effective date and id."""
    return Window.partitionBy(*key, "_slice").orderBy("effective_date", "id")


def with_adjacent_versions(
    versions: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with ``columns`` from the key's adjacent versions, or null if there is none."""
    values = F.struct(*columns)
    adjacent = {
        "previous": F.lag(values).over(slice_window(key)),
        "next": F.lead(values).over(slice_window(key)),
    }
    regrouped = group_boundary_rows(
        assign_slices(versions).withColumns(adjacent),
        F.col("previous").isNull() | F.col("next").isNull(),
    )
    return regrouped.withColumns(
        {name: F.coalesce(name, fallback) for name, fallback in adjacent.items()}
    ).drop("_slice")
