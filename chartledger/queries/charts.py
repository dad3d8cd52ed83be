"""Reports on the tag charts and their artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartledger.model import ALBUMS, ARTISTS, TRACKS
from chartledger.queries.inputs import Inputs
from chartledger.reports import artists, charts


def current_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists on each tag's latest chart, with best rank, days on the chart and gains since last seen."""
    data = Inputs(spark, data_dir)
    return charts.get_chart_for_date(
        data.snapshots(ARTISTS), data.calendar(ARTISTS).last
    )


def rank_slice(
    spark: SparkSession, data_dir: str, start_rank: int = 29, end_rank: int = 33
) -> DataFrame:
    """Filter each daily chart to an inclusive rank range."""
    return charts.filter_rank_range(
        Inputs(spark, data_dir).snapshots(ARTISTS), start_rank, end_rank
    )


def chart_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each artist as new, repeated, returning or leaving, per tag and run."""
    data = Inputs(spark, data_dir)
    return charts.build_change_feed(data.snapshots(ARTISTS), data.calendar(ARTISTS))


def chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's streaks of consecutive runs on a tag's chart."""
    data = Inputs(spark, data_dir)
    return charts.find_streaks(data.snapshots(ARTISTS), data.calendar(ARTISTS))


def rank_movers(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the ``n`` largest rank gains and drops per chart and run."""
    data = Inputs(spark, data_dir)
    return charts.get_top_movers(data.snapshots(ARTISTS), data.calendar(ARTISTS), n)


def chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's chart turnover between consecutive runs."""
    data = Inputs(spark, data_dir)
    return charts.turnover(data.snapshots(ARTISTS), data.calendar(ARTISTS))


def entry_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chart retention over later runs for each run's cohort of first-time entrants."""
    data = Inputs(spark, data_dir)
    return charts.compute_cohort_retention(
        data.snapshots(ARTISTS), data.calendar(ARTISTS)
    )


def weekly_tag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up artist counts and plays gained by week and tag, counting each artist once in the subtotals."""
    return artists.compute_weekly_rollup(Inputs(spark, data_dir).staging(ARTISTS))


def counter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an artist's play count dropped, stalled or spiked relative to its typical growth rate."""
    return artists.detect_anomalies(Inputs(spark, data_dir).staging(ARTISTS))


def artist_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's play count by calendar day, interpolating short gaps."""
    return artists.interpolate_daily_series(Inputs(spark, data_dir).staging(ARTISTS))


def artist_top_track_and_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charted artist's best-ranked tag, top track and top album per day."""
    return artists.build_daily_profiles(
        *map(Inputs(spark, data_dir).staging, (ARTISTS, TRACKS, ALBUMS))
    )


def play_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each artist's play count with the totals of its listed tracks and albums."""
    return artists.reconcile_totals(
        *map(Inputs(spark, data_dir).staging, (ARTISTS, TRACKS, ALBUMS))
    )
