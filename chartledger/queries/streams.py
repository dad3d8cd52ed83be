"""Queries that run the streaming jobs until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartledger.model import ALBUMS, TRACKS
from chartledger.queries.inputs import Inputs
from chartledger.streaming import responses, staging


def stream_track_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each streamed response into one row per valid track."""
    data = Inputs(spark, data_dir)
    return responses.flatten_lists(
        data.empty_warehouse(), TRACKS, data.response_stream()
    ).read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and failures per method in five-minute windows."""
    data = Inputs(spark, data_dir)
    return responses.monitor_fetch_health(
        data.empty_warehouse(), data.response_stream()
    ).read()


def stream_overdue_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart entries with no matching artist response within seven minutes."""
    data = Inputs(spark, data_dir)
    return (
        responses.monitor_overdue_lookups(
            data.empty_warehouse(), data.response_stream()
        )
        .read()
        .drop("fetched_at")
    )


def stream_track_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the track staging stream into a state table with one current row per track."""
    data = Inputs(spark, data_dir)
    return staging.upsert_track_state(
        data.empty_warehouse(), data.staging_stream(TRACKS)
    ).read()


def stream_staging_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the album staging stream."""
    data = Inputs(spark, data_dir)
    return staging.deduplicate_staging(
        data.empty_warehouse(), ALBUMS, data.staging_stream(ALBUMS)
    ).read()
