"""Repair and compact stored dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartledger.functions.dates import build_validity_columns
from chartledger.functions.numbers import gain_since_previous
from chartledger.model import ALBUMS, Feed
from chartledger.operators.stored_history import (
    slice_window,
    group_boundary_rows,
    assign_slices,
)
from chartledger.runtime.parallelism import skew_join


def repair_album_history(versions: DataFrame) -> DataFrame:
    """Rebuild each album's history with no gaps or overlaps, one open version, one id and consistent playcount deltas.

    Drops versions with a null name or playcount, keeps the latest version per date, then keeps only the first of
    any consecutive inactive versions. The repair is idempotent.
    """
    key = list(ALBUMS.version_key)
    window = Window.partitionBy(*key).orderBy("effective_date")
    latest_values = (
        F.max_by(name, "id").alias(name)
        for name in ("id", "album_id", "playcount", "is_active")
    )
    daily = (
        versions.dropna(subset=["album_name", "playcount"])
        .groupBy(*key, "effective_date")
        .agg(*latest_values)
    )
    was_active = F.lag("is_active", default=True).over(window)
    deduplicated = daily.withColumn("was_active", was_active).filter(
        "is_active OR was_active"
    )
    repaired_columns = {
        "album_id": F.min("album_id").over(Window.partitionBy(*key)),
        "new_plays": gain_since_previous("playcount", window),
        **build_validity_columns(F.lead("effective_date").over(window)),
    }
    return deduplicated.withColumns(repaired_columns).select(
        *ALBUMS.dimension_schema.names
    )


def compact_history(feed: Feed, versions: DataFrame) -> DataFrame:
    """Merge adjacent unchanged versions of a track or album, recording the number merged in a ``versions`` column.

    Versions are never merged across gaps or overlaps, and the sum of each entry's deltas is preserved.
    """
    intervals = versions.withColumns(
        {"versions": F.lit(1), "is_first": F.lit(True), "is_last": F.lit(True)}
    )
    merged_per_slice = _merge_adjacent_intervals(feed, assign_slices(intervals))
    merged = _merge_adjacent_intervals(
        feed,
        group_boundary_rows(merged_per_slice, F.col("is_first") | F.col("is_last")),
    )
    return merged.select(*feed.dimension_schema.names, "versions")


def build_canonical_id_map(feed: Feed, versions: DataFrame) -> DataFrame:
    """Map each ``old_id`` sharing a name with smaller ids to the smallest one, ``new_id``, with a ``versions`` count.

    The mapping is applied once, not transitively. Null names never match.
    """
    key = list(feed.entity_key)
    version_counts = versions.groupBy(
        *key, F.col(feed.entity_id).alias("old_id")
    ).count()
    canonical_ids = (
        version_counts.dropna().groupBy(*key).agg(F.min("old_id").alias("new_id"))
    )
    return (
        skew_join(version_counts, canonical_ids, key, "left")
        .groupBy("old_id")
        .agg(F.min("new_id").alias("new_id"), F.sum("count").alias("versions"))
        .filter(F.col("new_id") < F.col("old_id"))
        .select(F.lit(feed.kind).alias("kind"), "old_id", "new_id", "versions")
    )


def with_canonical_ids(df: DataFrame, id_column: str, id_map: DataFrame) -> DataFrame:
    """Remap an id column using the output of :func:`build_canonical_id_map`."""
    joined = skew_join(
        df, id_map.select(F.col("old_id").alias(id_column), "new_id"), id_column, "left"
    )
    return joined.withColumn(id_column, F.coalesce("new_id", id_column)).select(
        *df.columns
    )


def _merge_adjacent_intervals(feed: Feed, intervals: DataFrame) -> DataFrame:
    """Run one compaction pass. Only the last interval of one slice and the first of another can be merged."""
    tracked_columns = [
        *feed.version_key,
        "current_rank" if feed.ranked else "is_active",
        *feed.counters,
    ]
    window = slice_window([feed.entity_id])
    previous_end = F.lag(
        F.when(
            F.col("is_last"),
            F.struct(F.col("expiration_date").alias("day"), *tracked_columns),
        )
    ).over(window)
    extends_previous = F.col("is_first") & previous_end.eqNullSafe(
        F.struct(F.col("effective_date").alias("day"), *tracked_columns)
    )
    flagged = intervals.withColumns(
        {
            "place": F.row_number().over(window),
            "starts": ~extends_previous,
            "is_last": F.lead("id").over(window).isNull(),
        }
    )
    numbered = flagged.withColumn("stretch", F.count_if("starts").over(window))
    return numbered.groupBy(feed.entity_id, "_slice", "stretch", *tracked_columns).agg(
        *(F.min_by(name, "place").alias(name) for name in ("id", "effective_date")),
        *(
            F.max_by(name, "place").alias(name)
            for name in ("expiration_date", "last_known", "is_last")
        ),
        *(
            F.sum(F.zeroifnull(name)).alias(name)
            for name in (*feed.counters.values(), "versions")
        ),
        *([F.min("max_rank").alias("max_rank")] if feed.ranked else []),
        (F.min("place") == 1).alias("is_first"),
    )
