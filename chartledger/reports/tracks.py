"""Reports on track growth and rank changes. ``snapshots`` always refers to cleaned track snapshots.

To avoid skew, no window is partitioned by artist alone: a catch-all artist can have a large share of all tracks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartledger.functions.dates import RunCalendar
from chartledger.functions.numbers import change_since_previous
from chartledger.functions.rows import evaluate_once, first_by, descending_key
from chartledger.functions.text import song_of
from chartledger.model import TRACKS
from chartledger.operators.ordering import with_running_total, top_n
from chartledger.operators.snapshots import history_window, with_presence
from chartledger.runtime.parallelism import skew_join

_TRACK_KEY = TRACKS.natural_key


def get_most_played_tracks(snapshots: DataFrame, n: int) -> DataFrame:
    """Return each artist's ``n`` most played tracks per day. ``source_rank`` is the rank reported by the API."""
    top_tracks = top_n(
        snapshots,
        ["artist", "stats_date"],
        [F.desc("playcount"), F.desc("listeners"), "name"],
        n,
    )
    return top_tracks.selectExpr(
        "stats_date",
        "artist",
        "position",
        "name",
        "playcount",
        "listeners",
        "rank AS source_rank",
    )


def compute_rolling_gains(snapshots: DataFrame, days: int = 7) -> DataFrame:
    """Sum play and listener gains over the trailing calendar days. A track's first snapshot counts as zero gain."""
    track_window = history_window(*_TRACK_KEY)
    gains = {
        gain: F.zeroifnull(change_since_previous(counter, track_window))
        for counter, gain in TRACKS.counters.items()
    }
    rolling_window = (
        Window.partitionBy(*_TRACK_KEY)
        .orderBy(F.unix_date("stats_date"))
        .rangeBetween(1 - days, 0)
    )
    return snapshots.withColumns(gains).select(
        "stats_date",
        *_TRACK_KEY,
        "new_plays",
        F.sum("new_plays").over(rolling_window).alias(f"plays_{days}d"),
        F.sum("new_listeners").over(rolling_window).alias(f"listeners_{days}d"),
        F.count("*").over(rolling_window).alias(f"days_seen_{days}d"),
    )


def get_trending_tracks_per_tag(
    snapshots: DataFrame, artist_staging: DataFrame, end_date: date, days: int, n: int
) -> DataFrame:
    """Return the top ``n`` tracks of each tag's artists by plays gained in the ``days`` leading up to ``end_date``.

    Only an artist's top ``n`` tracks can reach a tag's top ``n``, so tracks are pruned before the join fans out to tags.
    """
    in_period = F.col("stats_date").between(
        F.date_sub(F.lit(end_date), days), F.lit(end_date)
    )
    plays_gained = F.max_by("playcount", "stats_date") - F.min_by(
        "playcount", "stats_date"
    )
    gains = (
        snapshots.filter(in_period)
        .groupBy(*_TRACK_KEY)
        .agg(F.when(F.count("*") > 1, plays_gained).alias("plays_gained"))
    )
    order_by = [F.desc("plays_gained"), "artist", "name"]
    candidates = top_n(gains.dropna(), ["artist"], order_by, n).drop("position")
    artist_tags = (
        artist_staging.dropna()
        .filter(in_period)
        .select(F.col("name").alias("artist"), "tag")
        .distinct()
    )
    trending = top_n(skew_join(artist_tags, candidates, "artist"), ["tag"], order_by, n)
    return trending.select("tag", "position", *_TRACK_KEY, "plays_gained")


def concentration(snapshots: DataFrame) -> DataFrame:
    """Compute each artist's daily top-track share, Herfindahl index and number of tracks covering half their plays."""
    plays = F.col("playcount")
    group_keys = ["stats_date", "artist"]
    # The title hash is only a tiebreaker, so that many rows with equal playcounts can still be split across partitions.
    played_tracks = snapshots.filter(plays > 0).select(
        *group_keys, "playcount", F.hash("name").alias("tiebreak")
    )
    running_totals = with_running_total(
        played_tracks, group_keys, [plays.desc(), "tiebreak"], plays
    )
    share = plays / F.col("total")
    return running_totals.groupBy(group_keys).agg(
        F.count("*").alias("tracks"),
        F.sum(plays).alias("track_plays"),
        F.max(share).alias("top_share"),
        F.sum(share * share).alias("concentration"),
        F.count_if(F.col("preceding") < F.col("total") - F.col("preceding")).alias(
            "tracks_for_half"
        ),
    )


def find_title_variants(staging: DataFrame) -> DataFrame:
    """Find songs that an artist has under multiple titles, with their total plays and most played title."""
    titles = (
        staging.dropna().groupBy(*_TRACK_KEY).agg(F.max("playcount").alias("plays"))
    )
    normalized_titles = titles.withColumn(
        "song", evaluate_once(song_of("name"))
    ).filter(F.col("song") != "")
    songs = normalized_titles.groupBy("artist", "song").agg(
        F.count("*").alias("variants"),
        F.sum("plays").alias("total_plays"),
        first_by([descending_key("plays"), "name"], "name")["name"].alias("main_title"),
    )
    return songs.filter(F.col("variants") > 1)


def count_rank_transitions(snapshots: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Count track transitions between rank bands across consecutive runs, including to and from ``absent``."""
    rank, absent = F.col("rank"), F.lit("absent")
    band = (
        F.when(rank <= 1, "top_1")
        .when(rank <= 3, "top_3")
        .when(rank <= 10, "top_10")
        .otherwise("listed")
    )

    def build_transition(source: Column, target: Column) -> Column:
        return F.struct(source.alias("from_band"), target.alias("to_band"))

    tracks = with_presence(snapshots, _TRACK_KEY, calendar).withColumn(
        "last_band", F.lag(band).over(history_window(*_TRACK_KEY))
    )
    previous_band = F.when(F.col("stayed"), F.col("last_band")).when(
        F.col("stats_date") > F.lit(calendar.first), absent
    )
    exit_transition = build_transition(
        band, F.when(F.col("leaves_on").isNotNull(), absent)
    )
    transitions = tracks.select(
        F.inline(F.array(build_transition(previous_band, band), exit_transition))
    ).dropna()
    counts = transitions.groupBy("from_band", "to_band").agg(
        F.count("*").alias("moves")
    )
    return counts.withColumn(
        "share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_band"))
    )


def fit_growth_trends(
    snapshots: DataFrame, days_ahead: int = 7, min_points: int = 3
) -> DataFrame:
    """Fit a least-squares line to each track's playcounts and project it ``days_ahead`` days past the last snapshot."""
    # Subtract the track's first playcount so large counters keep their precision and a constant series gives exactly 0.
    with_baseline = snapshots.withColumn(
        "base", F.first("playcount").over(history_window(*_TRACK_KEY))
    )
    day = F.unix_date("stats_date")
    growth = F.col("playcount") - F.col("base")
    slope = F.regr_slope(growth, day)
    projection = (
        F.max("base") + F.avg(growth) + slope * (F.max(day) + days_ahead - F.avg(day))
    )
    trends = with_baseline.groupBy(*_TRACK_KEY).agg(
        F.count("*").alias("points"),
        F.max("stats_date").alias("last_date"),
        slope.alias("plays_per_day"),
        projection.alias("projected_playcount"),
    )
    return trends.filter(F.col("points") >= min_points)
