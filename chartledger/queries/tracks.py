"""Reports and estimates on the staged tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartledger.model import ARTISTS, TRACKS
from chartledger.queries.inputs import Inputs
from chartledger.reports import changes, estimates, tracks


def top_tracks_per_artist(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Return each artist's top ``n`` tracks per day, ranked by play count."""
    return tracks.get_most_played_tracks(Inputs(spark, data_dir).snapshots(TRACKS), n)


def track_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's changes between consecutive snapshots."""
    data = Inputs(spark, data_dir)
    return changes.diff_consecutive_runs(
        TRACKS, data.snapshots(TRACKS), data.calendar(TRACKS)
    )


def track_rolling_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's play and listener gains over a rolling seven-day window."""
    return tracks.compute_rolling_gains(Inputs(spark, data_dir).snapshots(TRACKS))


def trending_tracks_per_tag(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the ``n`` tracks by each tag's artists that gained the most plays in the last week."""
    data = Inputs(spark, data_dir)
    return tracks.get_trending_tracks_per_tag(
        data.snapshots(TRACKS), data.staging(ARTISTS), data.calendar(TRACKS).last, 7, n
    )


def catalogue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each artist's plays are in its top tracks, per day."""
    return tracks.concentration(Inputs(spark, data_dir).snapshots(TRACKS))


def track_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each artist's live, remastered and differently formatted titles by normalised song title."""
    return tracks.find_title_variants(Inputs(spark, data_dir).staging(TRACKS))


def track_rank_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count track transitions between rank bands, including entries to and exits from the artist's list."""
    data = Inputs(spark, data_dir)
    return tracks.count_rank_transitions(data.snapshots(TRACKS), data.calendar(TRACKS))


def track_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each track's play counts and project it one week ahead."""
    return tracks.fit_growth_trends(Inputs(spark, data_dir).snapshots(TRACKS))


def approx_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct track and artist counts per day, per week and overall from stored daily sketches."""
    data = Inputs(spark, data_dir)
    sketches = data.empty_warehouse().dated_table("track_sketches")
    estimates.store_daily_sketches(
        sketches, data.staging(TRACKS), data.calendar(TRACKS).days
    )
    return estimates.estimate_distinct_counts(sketches.read())


def approx_gain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of track play gains for each run."""
    return estimates.estimate_gain_quantiles(Inputs(spark, data_dir).snapshots(TRACKS))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent artists and titles in raw track staging."""
    return estimates.find_heavy_hitters(
        Inputs(spark, data_dir).staging(TRACKS), TRACKS.natural_key
    )
