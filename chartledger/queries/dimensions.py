"""Queries that read, audit and repair the stored dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartledger.audits.dimensions import find_rule_violations
from chartledger.functions.dates import format_validity_dates
from chartledger.functions.rows import union_by_name
from chartledger.model import ALBUMS, ARTISTS, CHILD_FEEDS, TRACKS
from chartledger.operators import keys
from chartledger.plans import maintenance
from chartledger.queries.inputs import Inputs
from chartledger.reports import history


def artist_history_lookup(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Return an artist's full history, defaulting to the artist with the most versions."""
    dimensions = Inputs(spark, data_dir).all_dimensions()
    artist_name = (
        history.most_versioned_artist(dimensions[ARTISTS]) if name is None else name
    )
    return format_validity_dates(history.artist_history(dimensions, artist_name))


def chart_as_of(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 2, 20)
) -> DataFrame:
    """Return each tag's chart from the stored dimension as of a date, even if there was no run that day."""
    return history.charts_as_of(Inputs(spark, data_dir).dimension(ARTISTS), as_of_date)


def track_versions_with_artist_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each track version to its artist's rank as of the version's effective date."""
    data = Inputs(spark, data_dir)
    versions = data.dimension(TRACKS).select(
        "id", "track_id", "artist_id", "effective_date"
    )
    return history.with_artist_standing(versions, data.dimension(ARTISTS))


def natural_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the natural keys of stored tracks and albums to their durable ids."""
    data = Inputs(spark, data_dir)
    return union_by_name(
        keys.get_natural_keys(feed, data.dimension(feed), data.dimension(ARTISTS))
        for feed in CHILD_FEEDS
    )


def track_id_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, gap-free durable ids to staged tracks, preserving existing ids."""
    data = Inputs(spark, data_dir)
    return keys.assign_ids(
        TRACKS, data.staging(TRACKS), data.dimension(TRACKS), data.dimension(ARTISTS)
    )


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored versions that violate an integrity rule of the versioned star schema."""
    return find_rule_violations(Inputs(spark, data_dir).all_dimensions())


def album_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the album dimension so that each album has one consistent history."""
    return format_validity_dates(
        maintenance.repair_albums(Inputs(spark, data_dir).stored_warehouse()).dimension(
            ALBUMS
        )
    )


def duplicate_id_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate artist, track and album ids across all dimensions and return the old-to-new id mapping."""
    return maintenance.consolidate_ids(
        Inputs(spark, data_dir).stored_warehouse()
    ).table(maintenance.ID_MAP)


def track_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the track dimension by merging consecutive unchanged versions."""
    return format_validity_dates(
        maintenance.compact_dimension(
            Inputs(spark, data_dir).stored_warehouse(), TRACKS
        )
    )
