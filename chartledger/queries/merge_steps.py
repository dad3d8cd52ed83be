"""Individual SCD2 merge steps for previewing a load before running it.

Single-run steps compare ``day`` (by default, the earliest staged day) against the stored dimensions. None of the steps
publishes changes to the warehouse.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.functions import text
from chartledger.functions.dates import RunCalendar, format_validity_dates
from chartledger.model import ALBUMS, ARTISTS, CURRENT, TRACKS, VALIDITY_COLUMNS, Feed
from chartledger.operators import facts, keys, versioning
from chartledger.operators.ordering import number_rows, top_n
from chartledger.queries.inputs import Inputs
from chartledger.reports.changes import diff_consecutive_runs
from chartledger.reports.history import most_versioned_artist
from chartledger.runtime.parallelism import skew_join
from chartledger.sources.tables import create_empty_df, filter_by_dates


def filter_snapshot_date(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Filter the staged tracks to the next run's date."""
    inputs = Inputs(spark, data_dir)
    return filter_by_dates(
        inputs.staging(TRACKS), _get_next_run_calendar(inputs, TRACKS, day).days
    )


def filter_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current artist versions, including artists no longer on their chart."""
    return format_validity_dates(
        Inputs(spark, data_dir)
        .dimension(ARTISTS)
        .filter(F.col("last_known") == CURRENT)
    )


def filter_by_key(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Return one artist's stored versions across all tags, defaulting to the artist with the most versions."""
    versions = Inputs(spark, data_dir).dimension(ARTISTS)
    artist_name = most_versioned_artist(versions) if name is None else name
    return format_validity_dates(versions.filter(F.col("artist_name") == artist_name))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged albums to one row per album and day for the merge."""
    return Inputs(spark, data_dir).snapshots(ALBUMS)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged artists prepared for the merge, with columns renamed to match the dimension."""
    snapshots = versioning.build_keyed_snapshots(
        ARTISTS, Inputs(spark, data_dir).staging(ARTISTS)
    )
    return snapshots.withColumnsRenamed(
        {"stats_date": "effective_date", "rank": "current_rank"}
    )


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single string key for each staged album, for systems that cannot join on two columns."""
    albums = (
        Inputs(spark, data_dir)
        .staging(ALBUMS)
        .select(*ALBUMS.natural_key)
        .dropna()
        .distinct()
    )
    return albums.withColumn("key", text.composite_key(*ALBUMS.natural_key))


def top_n_per_group(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Return the top ``n`` artists of each daily chart, numbered consecutively."""
    return top_n(
        Inputs(spark, data_dir).snapshots(ARTISTS),
        ["tag", "stats_date"],
        ["rank", "name"],
        n,
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metric deltas for each artist that appears on the same chart in two consecutive runs."""
    inputs = Inputs(spark, data_dir)
    return diff_consecutive_runs(
        ARTISTS, inputs.snapshots(ARTISTS), inputs.calendar(ARTISTS)
    )


def max_surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum track version id and track id, from which the next load continues numbering."""
    return keys.get_max_ids(TRACKS, Inputs(spark, data_dir).dimension(TRACKS))


def distinct_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored track to the single surrogate key that loads use for it."""
    return keys.get_stored_ids(TRACKS, Inputs(spark, data_dir).dimension(TRACKS))


def initial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids assigned to the staged artists in a new warehouse."""
    staged = Inputs(spark, data_dir).staging(ARTISTS)
    return keys.register_artists(
        create_empty_df(spark, ARTISTS.dimension_schema), staged, last_artist_id=-1
    ).rows


def incremental_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing ids for stored artists and assign the next ids in sequence to newly staged artists."""
    inputs = Inputs(spark, data_dir)
    last_artist_id = inputs.stored_warehouse().latest().progress(ARTISTS).last_entity_id
    return keys.register_artists(
        inputs.dimension(ARTISTS), inputs.staging(ARTISTS), last_artist_id
    ).rows


def parent_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored artist id for each staged album, dropping unmatched albums."""
    return _read_staging_with_artist_ids(Inputs(spark, data_dir), ALBUMS).dropna(
        subset="artist_id"
    )


def parent_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the artist name for each stored album."""
    inputs = Inputs(spark, data_dir)
    artist_names = keys.get_canonical_artist_names(inputs.dimension(ARTISTS))
    return skew_join(
        keys.get_stored_ids(ALBUMS, inputs.dimension(ALBUMS)), artist_names, "artist_id"
    )


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staged album's artist and album ids, which are null if the fact load would reject it."""
    inputs = Inputs(spark, data_dir)
    return facts.with_stored_ids(
        ALBUMS, inputs.staging(ALBUMS), inputs.all_dimensions()
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the album facts that would be written, keyed by id with the name columns dropped."""
    return facts.build_daily_facts(ALBUMS, fact_key_lookup(spark, data_dir))


def anti_join_new(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the tracks in the next run that have no current version."""
    new_tracks = _build_next_run_timeline(Inputs(spark, data_dir), TRACKS, day).filter(
        "change = 'new'"
    )
    return new_tracks.select(*TRACKS.version_key, *TRACKS.measures)


def inner_join_repeated(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the tracks in the next run that have a current version, with their new and previous playcounts."""
    existing_tracks = _build_next_run_timeline(
        Inputs(spark, data_dir), TRACKS, day
    ).filter("change != 'new'")
    return existing_tracks.selectExpr(
        *TRACKS.version_key,
        "change",
        "playcount",
        "playcount - new_plays AS old_playcount",
    )


def anti_join_leaving(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the ranked tracks that are missing from the next run."""
    return (
        _build_next_run_timeline(Inputs(spark, data_dir), TRACKS, day)
        .select(*TRACKS.version_key, "track_id", "leaves_on")
        .dropna()
    )


def filter_null_logic(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the albums in the next run that have no id yet."""
    timeline = _build_next_run_timeline(Inputs(spark, data_dir), ALBUMS, day)
    return timeline.filter("stats_date IS NOT NULL AND album_id IS NULL").select(
        *ALBUMS.version_key
    )


def semi_join_expiring(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the current track versions that the next run expires."""
    inputs = Inputs(spark, data_dir)
    current_versions = inputs.dimension(TRACKS).filter(F.col("last_known") == CURRENT)
    updated = versioning.close_superseded(
        TRACKS, current_versions, _build_next_run_timeline(inputs, TRACKS, day)
    )
    return updated.filter(F.col("last_known") != CURRENT).select(
        "id", "track_id", *TRACKS.version_key
    )


def scd2_new(spark: SparkSession, data_dir: str, day: date | None = None) -> DataFrame:
    """Return the initial versions that the next run inserts for artists entering a tag's chart."""
    return _get_artist_changes(Inputs(spark, data_dir), day, "new")


def scd2_repeated(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the versions that the next run inserts for artists staying on or returning to a chart."""
    return _get_artist_changes(Inputs(spark, data_dir), day, "repeated", "returning")


def scd2_leaving(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the versions that the next run inserts for artists leaving a chart."""
    return _get_artist_changes(Inputs(spark, data_dir), day, "leaving")


def scd2_expire(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the stored artist versions after expiring those superseded by the next run."""
    inputs = Inputs(spark, data_dir)
    updated = versioning.close_superseded(
        ARTISTS,
        inputs.dimension(ARTISTS),
        _build_next_run_timeline(inputs, ARTISTS, day),
    )
    return format_validity_dates(updated.drop("is_live"))


def union_changes(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return all album versions that the next run inserts, each with its change type."""
    new_versions = versioning.build_new_versions(
        ALBUMS, _build_next_run_timeline(Inputs(spark, data_dir), ALBUMS, day)
    )
    return new_versions.select(
        *ALBUMS.version_key, "playcount", "new_plays", "is_active", "change"
    )


def stamp_columns(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the validity dates and current flag of the track versions that the next run inserts."""
    new_versions = versioning.build_new_versions(
        TRACKS, _build_next_run_timeline(Inputs(spark, data_dir), TRACKS, day)
    )
    return format_validity_dates(
        new_versions.select(*TRACKS.version_key, *VALIDITY_COLUMNS)
    )


def version_row_ids(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the ids of the album versions that the next run inserts."""
    last_id = (
        Inputs(spark, data_dir).stored_warehouse().latest().progress(ALBUMS).last_id
    )
    changed_keys = union_changes(spark, data_dir, day).select(*ALBUMS.version_key)
    return number_rows(changed_keys, ALBUMS.version_key, "id", last_id).rows


def fill_null(spark: SparkSession, data_dir: str, day: date | None = None) -> DataFrame:
    """Return the baseline for each album's next playcount delta, or 0 if the stored playcount is missing or null."""
    listed_albums = _build_next_run_timeline(
        Inputs(spark, data_dir), ALBUMS, day
    ).dropna(subset="stats_date")
    return listed_albums.selectExpr(
        *ALBUMS.version_key, "playcount - new_plays AS baseline"
    )


def counter_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's play and listener deltas for each staged day."""
    return _get_artist_backlog(Inputs(spark, data_dir), "new_plays", "new_listeners")


def best_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's best rank as of each staged day."""
    return _get_artist_backlog(Inputs(spark, data_dir), "rank", "max_rank")


def appearance_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's cumulative number of days on a chart as of each staged day."""
    return _get_artist_backlog(Inputs(spark, data_dir), ARTISTS.appearance_counter)


def date_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each staged day's artist version once the full backlog is loaded."""
    inputs = Inputs(spark, data_dir)
    new_versions = versioning.build_new_versions(
        ARTISTS, _build_feed_timeline(inputs, ARTISTS, inputs.calendar(ARTISTS))
    )
    return format_validity_dates(
        new_versions.filter(versioning.is_listed(ARTISTS)).select(
            *ARTISTS.version_key, *VALIDITY_COLUMNS
        )
    )


def _read_staging_with_artist_ids(inputs: Inputs, feed: Feed) -> DataFrame:
    return keys.with_artist_ids(
        inputs.staging(feed), keys.get_stored_artist_registry(inputs.dimension(ARTISTS))
    )


def _build_feed_timeline(
    inputs: Inputs, feed: Feed, calendar: RunCalendar
) -> DataFrame:
    staged = filter_by_dates(
        (
            _read_staging_with_artist_ids(inputs, feed)
            if feed.is_child
            else inputs.staging(feed)
        ),
        calendar.days,
    )
    return versioning.build_timeline(feed, inputs.dimension(feed), staged, calendar)


def _get_next_run_calendar(inputs: Inputs, feed: Feed, day: date | None) -> RunCalendar:
    return RunCalendar((day,) if day else inputs.calendar(feed).days[:1])


def _build_next_run_timeline(inputs: Inputs, feed: Feed, day: date | None) -> DataFrame:
    return _build_feed_timeline(inputs, feed, _get_next_run_calendar(inputs, feed, day))


def _get_artist_changes(
    inputs: Inputs, day: date | None, *change_types: str
) -> DataFrame:
    new_versions = versioning.build_new_versions(
        ARTISTS, _build_next_run_timeline(inputs, ARTISTS, day)
    )
    return new_versions.filter(F.col("change").isin(*change_types)).drop(
        "artist_id", *VALIDITY_COLUMNS
    )


def _get_artist_backlog(inputs: Inputs, *columns: str) -> DataFrame:
    timeline = _build_feed_timeline(inputs, ARTISTS, inputs.calendar(ARTISTS))
    return timeline.dropna(subset="stats_date").select(
        "stats_date", *ARTISTS.version_key, *columns
    )
