"""Data quality checks on raw API responses and daily staging data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartledger.audits import responses, staging
from chartledger.model import ARTISTS, FEEDS, TRACKS
from chartledger.queries.inputs import Inputs


def lookup_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charted artists with no API result, a result under a different name, or a shared lookup key."""
    data = Inputs(spark, data_dir)
    return responses.find_lookup_mismatches(data.charts(), data.parsed(ARTISTS.method))


def truncated_title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct titles by the same artist that collide after truncation."""
    return responses.find_title_collisions(
        Inputs(spark, data_dir).parsed(TRACKS.method)
    )


def composite_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks and albums whose keys would collide if title and artist were concatenated without a separator."""
    return staging.find_concatenated_key_collisions(
        Inputs(spark, data_dir).all_staging()
    )


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged tracks and albums that a load would quarantine because their artist is not yet known."""
    data = Inputs(spark, data_dir)
    return staging.find_orphans(data.all_staging(), data.dimension(ARTISTS))


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each tag's daily snapshot is complete."""
    data = Inputs(spark, data_dir)
    return staging.check_completeness(data.all_staging(), data.calendar(*FEEDS))
