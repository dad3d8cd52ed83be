"""Build daily fact tables of ranks and lifetime totals, keyed by durable id."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.dates import RunCalendar
from chartledger.model import ARTISTS, Feed
from chartledger.operators.keys import get_stored_ids
from chartledger.operators.snapshots import deduplicate_daily_rows
from chartledger.operators.versioning import is_listed, filter_baseline_rows
from chartledger.runtime.parallelism import skew_join


def with_stored_ids(
    feed: Feed, staging: DataFrame, dimensions: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Add the fact table's dimension ids to every staging row. Unmatched rows get null ids.

    Names are resolved on the dimension side, so the large table is joined only once, on artist *and* title. This
    composite join key avoids skew from artists with many titles.
    """
    ids = get_stored_ids(ARTISTS, dimensions[ARTISTS])
    if not feed.is_child:
        return skew_join(
            staging, ids.withColumnRenamed("artist_name", "name"), "name", "left"
        )
    ids = skew_join(get_stored_ids(feed, dimensions[feed]), ids, "artist_id")
    ids = ids.withColumnsRenamed({"artist_name": "artist", feed.item: "name"})
    return skew_join(staging, ids, feed.natural_key, "left")


def build_daily_facts(feed: Feed, staging_with_ids: DataFrame) -> DataFrame:
    """Build one fact per day and id, dropping staging rows with a null value or id."""
    return deduplicate_daily_rows(
        feed, staging_with_ids.dropna(), feed.fact_key
    ).select(*feed.fact_schema.names)


def build_facts_from_new_versions(
    feed: Feed, new_versions: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Build facts for the newly merged dates from the merge's new versions and timeline.

    The versions already have ids, are unique per key and day, and are sorted by date. No lookup or shuffle is
    needed unless the stored dimension maps several keys to one id, in which case they are deduplicated.
    """
    listed = new_versions.filter(is_listed(feed)).withColumnsRenamed(
        {"effective_date": "stats_date", "current_rank": "rank"}
    )
    duplicate_ids = (
        filter_baseline_rows(timeline)
        .groupBy(*feed.fact_key)
        .count()
        .filter("count > 1")
    )
    return (
        listed.select(*feed.fact_schema.names)
        if duplicate_ids.isEmpty()
        else build_daily_facts(feed, listed)
    )


def build_facts_from_history(
    feed: Feed, versions: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Rebuild facts from a dimension alone, using the latest valid version of every listed entry on each run date."""
    valid = versions.withColumns(
        {"stats_date": F.explode(calendar.while_valid()), "listed": is_listed(feed)}
    )
    valid = valid.withColumnRenamed("current_rank", "rank")
    latest_values = (
        F.max_by(name, "id").alias(name)
        for name in ("artist_id", "listed", *feed.measures)
    )
    return (
        valid.groupBy(feed.entity_id, "stats_date")
        .agg(*latest_values)
        .filter("listed")
        .select(*feed.fact_schema.names)
    )
