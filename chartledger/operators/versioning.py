"""Slowly changing dimension (SCD) Type 2 versioning of daily snapshots.

The same operator handles the initial load, daily merge, backfill and full rebuild. Each key's stored versions are
aggregated into one baseline row, followed by its snapshots in date order, and a window over this timeline derives the
new versions. Loading many dates in one pass produces the same rows, including ids, as loading them one at a time.

* A listed entry gets a new version on every run, whether or not it changed. Its gains are deltas from the previous
  version, however old. For a first version, the gain equals the total.
* A listed entry that is missing from the next run gets one *leaving* version, with totals carried forward, no rank
  and zero gains. It gets no further versions until it returns.
* A version expires on the effective date of its successor.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartledger.functions.dates import RunCalendar, build_validity_columns
from chartledger.functions.numbers import gain_since_previous
from chartledger.functions.rows import union_by_name
from chartledger.model import CURRENT, SUPERSEDED, Feed
from chartledger.operators.keys import fill_missing_ids, with_reserved_ids
from chartledger.operators.ordering import NumberedRows, number_rows
from chartledger.operators.snapshots import deduplicate_daily_rows, history_window
from chartledger.runtime.parallelism import is_broadcastable, skew_join
from chartledger.runtime.scratch import materialize


class NewVersions(NamedTuple):
    """New versions with all ids assigned, and the resulting id high-water marks."""

    versions: DataFrame
    last_id: int
    last_entity_id: int


def is_listed(feed: Feed) -> Column:
    """Return a predicate that is true for listed versions and false for leaving versions."""
    return F.col("current_rank").isNotNull() if feed.ranked else F.col("is_active")


def build_keyed_snapshots(
    feed: Feed, staging: DataFrame, one_day: bool = False
) -> DataFrame:
    """Drop rows with nulls and deduplicate by version key and day. Tracks and albums must already have ``artist_id``."""
    renames = (
        {"name": feed.item}
        if feed.is_child
        else dict(zip(feed.natural_key, feed.version_key))
    )
    return deduplicate_daily_rows(
        feed, staging.dropna().withColumnsRenamed(renames), feed.version_key, one_day
    )


def build_timeline(
    feed: Feed, stored: DataFrame, staging: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Union each key's undated baseline row with its snapshots and add the columns derived from adjacent rows.

    ``staging`` holds the rows for the runs in ``calendar``, in the form :func:`build_keyed_snapshots` expects.
    ``stored`` only needs to contain the versions that the last merge marked ``is_live``.

    ``change`` classifies a snapshot as ``new``, ``repeated`` or ``returning``. ``next_seen`` is the date of the key's
    next snapshot. ``leaves_on`` is the next run date if the key is currently listed but missing from that run.
    """
    snapshots = build_keyed_snapshots(feed, staging, one_day=len(calendar.days) == 1)
    return with_timeline_columns(
        feed, union_by_name([summarize_stored(feed, stored), snapshots]), calendar
    )


def with_timeline_columns(
    feed: Feed, df: DataFrame, calendar: RunCalendar
) -> DataFrame:
    """Add the :func:`build_timeline` columns to baseline rows and snapshots already deduplicated by key and day."""
    key_window = history_window(*feed.version_key)
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    next_run = calendar.after("stats_date")
    next_seen = F.lead("stats_date").over(key_window)
    was_listed = F.lag("listed").over(key_window)
    change_type = (
        F.when(was_listed.isNull(), "new")
        .when(was_listed, "repeated")
        .otherwise("returning")
    )
    input_columns = {"listed": F.lit(True)}
    derived_columns = {
        "change": F.when(F.col("stats_date").isNotNull(), change_type),
        "next_seen": next_seen,
        "leaves_on": F.when(
            F.col("listed") & ~next_run.eqNullSafe(next_seen), next_run
        ),
        feed.entity_id: F.min(feed.entity_id).over(running_window),
        **{
            gain: gain_since_previous(counter, key_window)
            for counter, gain in feed.counters.items()
        },
    }
    if feed.ranked:
        input_columns["max_rank"] = F.col("rank")
        derived_columns["max_rank"] = F.min("max_rank").over(running_window)
    if feed.appearance_counter:
        input_columns[feed.appearance_counter] = F.lit(1)
        derived_columns[feed.appearance_counter] = F.sum(feed.appearance_counter).over(
            running_window
        )
    input_columns = {
        name: F.when(F.col("stats_date").isNull(), F.col(name)).otherwise(value)
        for name, value in input_columns.items()
    }
    return df.withColumns(input_columns).withColumns(derived_columns)


def filter_baseline_rows(line: DataFrame) -> DataFrame:
    """Return the timeline's baseline rows, which summarize the stored versions in one row per key."""
    return line.filter(F.col("stats_date").isNull())


def build_new_versions(feed: Feed, line: DataFrame) -> DataFrame:
    """Build the new versions and their ``change`` type from a timeline. New keys have no ids yet."""
    versions = build_candidate_versions(feed, line).filter(
        F.col("effective_date").isNotNull()
    )
    return versions.select(
        *(name for name in feed.dimension_schema.names if name != "id"), "change"
    )


def build_candidate_versions(feed: Feed, line: DataFrame) -> DataFrame:
    """Explode each row into a listed and a leaving version. ``effective_date`` is null for those that do not apply."""
    is_active = F.col("is_active")
    effective_date = F.when(is_active, F.col("stats_date")).otherwise(
        F.col("leaves_on")
    )
    version_columns = {
        "effective_date": effective_date,
        **build_validity_columns(
            F.coalesce(F.when(is_active, F.col("leaves_on")), "next_seen")
        ),
        **{
            gain: F.when(is_active, F.col(gain)).otherwise(0)
            for gain in feed.counters.values()
        },
        "change": F.when(is_active, F.col("change")).otherwise("leaving"),
    }
    if feed.ranked:
        version_columns["current_rank"] = F.when(is_active, F.col("rank"))
    return line.withColumn("is_active", F.explode(F.lit([True, False]))).withColumns(
        version_columns
    )


def assign_new_entity_ids(
    feed: Feed, line: DataFrame, last_entity_id: int, reserved_ids: DataFrame
) -> NumberedRows:
    """Assign durable ids to new tracks or albums, from ``reserved_ids`` or else in order of first-seen date and key."""
    sort_columns = ["stats_date", *feed.entity_key]
    new_entities = line.filter(
        (F.col("change") == "new") & F.col(feed.entity_id).isNull()
    )
    new_entities = new_entities.select(
        *sort_columns, F.lit(None).cast("long").alias(feed.entity_id)
    )
    return fill_missing_ids(
        with_reserved_ids(feed, new_entities, reserved_ids),
        feed.entity_id,
        sort_columns,
        last_entity_id,
    )


def assign_version_ids(
    feed: Feed, line: DataFrame, entity_ids: NumberedRows, last_id: int
) -> NewVersions:
    """Assign ids to the :func:`build_new_versions` rows in date and key order, and mark open versions ``is_live``.

    All artists look up their durable id in ``entity_ids``, because it is shared across tags. For tracks and albums only
    new entities need the lookup, which avoids shuffling most of a day's rows.
    """
    has_id = F.col(feed.entity_id).isNotNull() & F.lit(feed.is_child)
    id_lookup = entity_ids.rows.select(*feed.entity_key, feed.entity_id)
    resolved = skew_join(
        line.filter(~has_id).drop(feed.entity_id), id_lookup, feed.entity_key
    )
    new_versions = build_new_versions(
        feed, line.filter(has_id).unionByName(resolved)
    ).drop("change")
    numbered = number_rows(
        new_versions, ["effective_date", *feed.version_key], "id", last_id
    )
    return NewVersions(
        numbered.rows.withColumn("is_live", F.col("last_known") == CURRENT),
        numbered.last,
        entity_ids.last,
    )


def close_superseded(feed: Feed, stored: DataFrame, line: DataFrame) -> DataFrame:
    """Close all open versions of each key that gets a new version, as of the date of its first new version.

    For unchanged keys, ``is_live`` marks what the next merge needs: the open versions and the version with the
    smallest durable id.
    """
    close_dates = filter_baseline_rows(line).select(
        *feed.version_key, "id_holder", first_new_version_date().alias("closes_on")
    )
    return close_versions(
        feed, skew_join(stored, close_dates, feed.version_key, "left")
    )


def first_new_version_date() -> Column:
    """Return the date of the first new version for a baseline row's key, or null if there is none."""
    return F.coalesce("leaves_on", "next_seen")


def close_versions(feed: Feed, versions: DataFrame) -> DataFrame:
    """Apply :func:`close_superseded` logic to versions already joined to their key's ``closes_on`` and ``id_holder``."""
    is_open = F.col("last_known") == CURRENT
    should_close = is_open & F.col("closes_on").isNotNull()
    is_unchanged = F.col("id_holder").isNotNull() & F.col("closes_on").isNull()
    updates = {
        "expiration_date": F.when(should_close, F.col("closes_on")).otherwise(
            F.col("expiration_date")
        ),
        "last_known": F.when(should_close, SUPERSEDED).otherwise(F.col("last_known")),
        "is_live": is_unchanged & (is_open | (F.col("id") == F.col("id_holder"))),
    }
    return versions.withColumns(updates).select(*feed.dimension_schema.names, "is_live")


def close_in_history(feed: Feed, stored: DataFrame, line: DataFrame) -> DataFrame:
    """Apply :func:`close_superseded` to a full history without joining its closed versions to the timeline.

    Closed versions are most of the data, and are only scanned for the few with an unchanged key's smallest durable id.
    """
    is_open = F.col("last_known").eqNullSafe(CURRENT)
    unchanged_keys = filter_baseline_rows(line).filter(
        first_new_version_date().isNull()
    )
    closed_live_ids = unchanged_keys.select(F.col("id_holder").alias("id")).subtract(
        stored.filter(is_open).select("id")
    )
    return close_superseded(feed, stored.filter(is_open), line).unionByName(
        mark_live(stored.filter(~is_open), closed_live_ids)
    )


def mark_live(versions: DataFrame, live_ids: DataFrame) -> DataFrame:
    """Add ``is_live``, true for versions whose id is in ``live_ids``. The ids must be distinct."""
    live_ids = materialize(live_ids.withColumn("is_live", F.lit(True)))
    return versions.join(
        F.broadcast(live_ids) if is_broadcastable(live_ids) else live_ids, "id", "left"
    ).fillna({"is_live": False})


def roll_back_versions(
    versions: DataFrame, should_remove: Column, should_reopen: Column
) -> DataFrame:
    """Drop the versions matching ``should_remove`` and reopen those matching ``should_reopen``."""
    updates = {
        name: F.when(should_reopen, value).otherwise(F.col(name))
        for name, value in build_validity_columns(F.lit(None)).items()
    }
    return versions.filter(~should_remove).withColumns(updates)


def summarize_stored(feed: Feed, stored: DataFrame) -> DataFrame:
    """Return each non-null key's smallest durable id, a version with that id, and its latest open version's values."""
    return (
        stored.dropna(subset=list(feed.version_key))
        .groupBy(*feed.version_key)
        .agg(
            F.min(feed.entity_id).alias(feed.entity_id),
            F.min_by("id", feed.entity_id).alias("id_holder"),
            *latest_open_values(feed, stored),
        )
    )


def latest_open_values(feed: Feed, stored: DataFrame) -> list[Column]:
    """Return aggregates for the state a key's next version builds on: its ``listed`` flag, totals and best rank."""
    open_version_id = F.when(F.col("last_known") == CURRENT, F.col("id"))
    state_columns = [
        name
        for name in (*feed.counters, "max_rank", feed.appearance_counter)
        if name in stored.columns
    ]
    listed = F.max_by(is_listed(feed), open_version_id).alias("listed")
    return [
        listed,
        *(F.max_by(name, open_version_id).alias(name) for name in state_columns),
    ]
