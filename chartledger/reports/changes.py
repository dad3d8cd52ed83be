"""Diffs between consecutive snapshots, matched by natural key or by rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartledger.functions.dates import RunCalendar
from chartledger.functions.numbers import change_since_previous
from chartledger.functions.rows import first_by, descending_key
from chartledger.model import Feed
from chartledger.operators.snapshots import history_window, with_presence
from chartledger.runtime.parallelism import skew_join


def diff_consecutive_runs(
    feed: Feed, snapshots: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Compute deltas for clean snapshot entries present in two consecutive runs. Rank improvements are positive."""
    window = history_window(*feed.natural_key)
    changes = {
        f"{counter}_change": change_since_previous(counter, window)
        for counter in feed.counters
    }
    if feed.ranked:
        changes["rank_change"] = -change_since_previous("rank", window)
    diffs = (
        with_presence(snapshots, feed.natural_key, calendar)
        .withColumns(changes)
        .filter("stayed")
    )
    return diffs.select(
        "stats_date",
        *feed.natural_key,
        F.col("last_seen").alias("previous_date"),
        *changes,
    )


def diff_snapshots_by_rank(lines: DataFrame, snapshot_files: DataFrame) -> DataFrame:
    """Diff each tag's consecutive CSV snapshots, joining on rank regardless of artist.

    ``snapshot_files`` lists every ``tag`` and ``file_date`` so that files with no valid ``lines`` are still compared.
    """
    previous_date = F.lag("file_date").over(
        Window.partitionBy("tag").orderBy("file_date")
    )
    date_pairs = (
        snapshot_files.select("tag", "file_date")
        .distinct()
        .withColumn("previous_date", previous_date)
    )
    top_entry = first_by(
        [descending_key("playcount"), descending_key("listeners"), "name"],
        "name",
        "playcount",
        "listeners",
    )
    current_entries = lines.groupBy("tag", "file_date", "rank").agg(
        top_entry.alias("later")
    )
    previous_entries = current_entries.withColumnsRenamed(
        {"file_date": "previous_date", "later": "earlier"}
    )
    joined = skew_join(current_entries, date_pairs.dropna(), ["tag", "file_date"]).join(
        skew_join(previous_entries, date_pairs, ["tag", "previous_date"]),
        ["tag", "file_date", "rank", "previous_date"],
        "full",
    )
    return joined.selectExpr(
        "tag",
        "file_date",
        "rank",
        "previous_date",
        "later.name AS name",
        "earlier.name AS previous_name",
        "later.playcount - earlier.playcount AS playcount_change",
        "later.listeners - earlier.listeners AS listeners_change",
        "later.name <=> earlier.name AS same_artist",
    )
