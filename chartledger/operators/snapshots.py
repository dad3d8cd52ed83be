"""Clean and deduplicate staging data to one row per entry and day, and track entries across runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartledger.functions.dates import RunCalendar
from chartledger.functions.rows import any_null, first_by, descending_key
from chartledger.model import Feed


def history_window(*key: str) -> WindowSpec:
    """Return a per-entry window ordered by date. On deduplicated daily rows it holds at most one row per run."""
    return Window.partitionBy(*key).orderBy("stats_date")


def deduplication_order(feed: Feed) -> list:
    """Return the sort order for resolving duplicates per entry and day: best rank, then highest counters."""
    return [name if name == "rank" else descending_key(name) for name in feed.measures]


def deduplicate_daily_rows(
    feed: Feed, df: DataFrame, key: Sequence[str], single_day: bool = False
) -> DataFrame:
    """Deduplicate by key and day, keeping the measures of the first row in :func:`deduplication_order`.

    Set ``single_day`` when all rows share a date. They are then partitioned by key alone, which saves a shuffle in a
    downstream step on the same key.
    """
    # A single measure needs no struct sort key, so Spark can use hash aggregation instead of sort aggregation.
    max_measure = F.struct(F.max(feed.measures[0]).alias(feed.measures[0]))
    best = (
        first_by(deduplication_order(feed), *feed.measures)
        if len(feed.measures) > 1
        else max_measure
    ).alias("best")
    if single_day:
        deduplicated = df.groupBy(*key).agg(
            F.max("stats_date").alias("stats_date"), best
        )
    else:
        deduplicated = df.groupBy(*key, "stats_date").agg(best)
    return deduplicated.select("stats_date", *key, "best.*")


def clean_snapshots(feed: Feed, staging: DataFrame) -> DataFrame:
    """Drop staging rows that contain nulls and deduplicate to one row per entry and day."""
    return deduplicate_daily_rows(feed, staging.dropna(), feed.natural_key)


def get_rejected_rows(
    df: DataFrame, staged_columns: Sequence[str], lookup_failure_reason: str
) -> DataFrame:
    """Return the staged rows that a load rejects, with the ``reason``.

    The reason is ``null_value`` for a null in a staged column, or ``lookup_failure_reason`` for one in an added column.
    """
    reason = F.when(any_null(staged_columns), "null_value").otherwise(
        lookup_failure_reason
    )
    return df.filter(any_null(df.columns)).select(
        *staged_columns, reason.alias("reason")
    )


def get_artist_totals(artist_staging: DataFrame) -> DataFrame:
    """Return each artist's daily ``playcount``, taking the maximum across its tags."""
    return (
        artist_staging.dropna()
        .groupBy("name", "stats_date")
        .agg(F.max("playcount").alias("playcount"))
    )


def get_tag_memberships(artist_staging: DataFrame) -> DataFrame:
    """Return the distinct (``name``, ``tag``) pairs across all staged dates."""
    return artist_staging.select("name", "tag").dropna().distinct()


def with_presence(
    snapshots: DataFrame, key: Sequence[str], calendar: RunCalendar
) -> DataFrame:
    """Add columns describing each entry's presence in the previous and next runs.

    ``last_seen`` is the date of the entry's previous row, and ``stayed`` is true if that was the preceding run.
    ``leaves_on`` is the next run date if the entry is missing from that run, otherwise null.
    """
    window = history_window(*key)
    next_run = calendar.after("stats_date")
    presence = snapshots.withColumns(
        {
            "last_seen": F.lag("stats_date").over(window),
            "leaves_on": F.when(
                ~next_run.eqNullSafe(F.lead("stats_date").over(window)), next_run
            ),
        }
    )
    in_previous_run = F.col("last_seen").isNotNull() & (
        calendar.after("last_seen") == F.col("stats_date")
    )
    return presence.withColumn("stayed", in_previous_run)
