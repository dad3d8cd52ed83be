"""Dimension merges and rebuilds, fact loads and full warehouse loads."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartledger.functions.dates import format_validity_dates
from chartledger.model import ALBUMS, ARTISTS, FEEDS, TRACKS, VALIDITY_COLUMNS, Feed
from chartledger.operators.keys import get_canonical_artist_names
from chartledger.plans.daily import validate_and_load_day
from chartledger.plans.facts import load_facts, recover_facts
from chartledger.plans.loading import catch_up, load_responses, load_staging, rebuild
from chartledger.plans.tags import TAG_DIMENSION, build_tag_dimension
from chartledger.queries.inputs import Inputs
from chartledger.reports import loads
from chartledger.reports.daily_sums import compute_daily_sums
from chartledger.runtime.parallelism import skew_join
from chartledger.sources.warehouse import PendingSnapshot, Warehouse


def dim_artists_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the earliest staged day into the stored artist dimension."""
    return _merge_first_day(Inputs(spark, data_dir), ARTISTS)


def dim_tracks_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the earliest staged day into the stored track dimension, using existing artist ids."""
    return _merge_first_day(Inputs(spark, data_dir), TRACKS)


def dim_albums_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the earliest staged day into the stored album dimension, using existing artist ids."""
    return _merge_first_day(Inputs(spark, data_dir), ALBUMS)


def dim_artists_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the artist dimension from the staging history alone."""
    return _rebuild_child_dimension(Inputs(spark, data_dir), ARTISTS)


def dim_tracks_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the track dimension from the staging history alone and add artist names."""
    return _rebuild_child_dimension(Inputs(spark, data_dir), TRACKS)


def dim_albums_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the album dimension from the staging history alone and add artist names."""
    versions = _rebuild_child_dimension(Inputs(spark, data_dir), ALBUMS)
    return versions.select(*versions.drop(*VALIDITY_COLUMNS).columns, *VALIDITY_COLUMNS)


def dim_tags_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 tag dimension: total plays, mean listeners, top artist and most played track."""
    inputs = Inputs(spark, data_dir)
    snapshot = build_tag_dimension(
        inputs.empty_warehouse(), inputs.snapshots(ARTISTS), inputs.snapshots(TRACKS)
    )
    return format_validity_dates(snapshot.table(TAG_DIMENSION))


def fact_tracks_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load track facts for every staged day, using ids from the stored dimensions."""
    return _facts(Inputs(spark, data_dir), TRACKS)


def fact_albums_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load album facts for every staged day, using ids from the stored dimensions."""
    return _facts(Inputs(spark, data_dir), ALBUMS)


def fact_artist_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load artist rankings per tag for every staged day, using ids from the stored dimension."""
    return _facts(Inputs(spark, data_dir), ARTISTS)


def facts_from_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the daily track facts from the stored dimension alone."""
    return recover_facts(Inputs(spark, data_dir).stored_warehouse(), TRACKS).facts(
        TRACKS
    )


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest day of API responses end to end and return the new versions with their facts."""
    inputs = Inputs(spark, data_dir)
    snapshot = load_responses(
        inputs.stored_warehouse(), inputs.responses(), inputs.response_days()[:1]
    )
    return loads.loaded_versions_with_facts(snapshot).select(
        *loads.VERSION_SUMMARY, "fact_playcount"
    )


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse from the earliest staged day and return the versions of its three dimensions."""
    inputs = Inputs(spark, data_dir)
    snapshot = load_staging(
        inputs.empty_warehouse(),
        inputs.all_staging(),
        inputs.calendar(ARTISTS).days[:1],
    )
    key_columns = ["kind", "artist_name", "item", "id", "entity_id", "artist_id"]
    value_columns = [
        "current_rank",
        "max_rank",
        "new_listeners",
        "playcount",
        "new_plays",
    ]
    versions = loads.loaded_versions(snapshot).select(
        *key_columns, *value_columns, *VALIDITY_COLUMNS
    )
    return format_validity_dates(versions)


def warehouse_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full staged backlog into the stored dimensions and return the current state of each key."""
    inputs = Inputs(spark, data_dir)
    return loads.current_entries(
        catch_up(inputs.stored_warehouse(), inputs.all_staging())
    )


def outage_safe_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all responses, tolerating failed requests, and return each key's daily outcome: listed, left or held."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.stored_warehouse()
    for day in inputs.response_days():
        validate_and_load_day(warehouse, inputs.responses(), day, allow_failures=True)
    value_columns = [
        "outcome",
        "current_rank",
        "playcount",
        "new_plays",
        "fact_playcount",
    ]
    return loads.outcomes_by_day(warehouse.latest()).select(
        "stats_date", "kind", "artist_name", "item", *value_columns
    )


def star_schema_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog, with the last day as its own batch, and sum each artist's daily facts and versions in SQL."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.stored_warehouse().open_to_sql()
    days = inputs.calendar(*FEEDS).days
    for batch_days in (days[:-1], days[-1:]):
        load_staging(warehouse, inputs.all_staging(), batch_days)
    return compute_daily_sums(spark)


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between a load's writes, restart the load, rerun it, and return the control totals."""
    inputs = Inputs(spark, data_dir)
    root = inputs.empty_warehouse().root
    days = inputs.calendar(ARTISTS).days[:1]
    with suppress(_SimulatedFailure):
        load_staging(
            _FailingWarehouse(spark, root, inputs.all_dimensions()),
            inputs.all_staging(),
            days,
        )
    load_staging(
        Warehouse(spark, root, inputs.all_dimensions()), inputs.all_staging(), days
    )
    return loads.control_totals(
        load_staging(
            Warehouse(spark, root, inputs.all_dimensions()), inputs.all_staging(), days
        )
    )


class _SimulatedFailure(Exception):
    """Raised to interrupt a load when testing recovery."""


class _FailingDraft(PendingSnapshot):
    """A pending snapshot that writes the dimensions but fails before writing facts."""

    def replace_facts(self, feed: Feed, facts: DataFrame, days: Sequence[date]) -> None:
        raise _SimulatedFailure


class _FailingWarehouse(Warehouse):
    def draft(self) -> PendingSnapshot:
        return _FailingDraft(self.latest())


def _merge_first_day(inputs: Inputs, feed: Feed) -> DataFrame:
    days = inputs.calendar(feed).days[:1]
    snapshot = load_staging(
        inputs.stored_warehouse(), {feed: inputs.staging(feed)}, days, with_facts=False
    )
    return format_validity_dates(snapshot.dimension(feed))


def _rebuild_child_dimension(inputs: Inputs, feed: Feed) -> DataFrame:
    snapshot = rebuild(
        inputs.empty_warehouse(),
        {f: inputs.staging(f) for f in (ARTISTS, feed)},
        with_facts=False,
    )
    versions = snapshot.dimension(feed)
    if not feed.is_child:
        return format_validity_dates(versions)
    with_names = skew_join(
        versions,
        get_canonical_artist_names(snapshot.live_versions(ARTISTS)),
        "artist_id",
    )
    id_columns = ["id", feed.entity_id, "artist_id"]
    return format_validity_dates(
        with_names.select(
            *id_columns, "artist_name", *versions.drop(*id_columns).columns
        )
    )


def _facts(inputs: Inputs, feed: Feed) -> DataFrame:
    return load_facts(
        inputs.stored_warehouse(),
        feed,
        inputs.staging(feed),
        inputs.calendar(feed).days,
    ).facts(feed)
