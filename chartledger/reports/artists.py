"""Reports on artist play counts over time and their reconciliation with track and album totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartledger.functions.dates import week_start
from chartledger.functions.numbers import change_since_previous, floor_divide
from chartledger.functions.rows import first_by, descending_key, union_by_name
from chartledger.operators.snapshots import get_artist_totals, history_window
from chartledger.runtime.parallelism import skew_join

_ARTIST_DAY_KEY = ["artist", "stats_date"]


def interpolate_daily_series(staging: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Return daily play counts per artist, interpolating between observations up to ``max_gap_days`` apart."""
    window = history_window("name")
    intervals = get_artist_totals(staging).withColumns(
        {
            "days": F.datediff(F.lead("stats_date").over(window), "stats_date"),
            "rise": F.lead("playcount").over(window) - F.col("playcount"),
        }
    )
    num_days = F.when(F.col("days") <= max_gap_days, F.col("days")).otherwise(1)
    offset = F.col("offset")
    return intervals.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), num_days - 1))
    ).select(
        "name",
        F.date_add("stats_date", offset).alias("day"),
        (
            F.col("playcount")
            + F.zeroifnull(F.col("rise").cast("double") * offset / F.col("days"))
        ).alias("playcount"),
        F.col("playcount").alias("last_playcount"),
        (offset == 0).alias("observed"),
    )


def detect_anomalies(
    staging: DataFrame, min_samples: int = 5, spike_factor: int = 5
) -> DataFrame:
    """Find days when an artist's play count dropped, stalled, or grew much faster than its median daily rate."""
    window = history_window("name")
    gain = change_since_previous("playcount", window)
    rate = floor_divide(
        gain, F.datediff("stats_date", F.lag("stats_date").over(window))
    )
    rates = (
        get_artist_totals(staging)
        .select("name", "stats_date", gain.alias("gain"), rate.alias("rate"))
        .dropna()
    )
    artist_window = Window.partitionBy("name")
    rate_rank = F.row_number().over(artist_window.orderBy("rate"))
    ranked_rates = rates.withColumns(
        {"place": rate_rank, "rates": F.count("*").over(artist_window)}
    )
    lower_half_rate = F.when(2 * F.col("place") <= F.col("rates") + 1, F.col("rate"))
    has_baseline = (F.col("rates") >= min_samples) & (F.col("usual_rate") > 0)
    anomaly = (
        F.when(F.col("gain") < 0, "drop")
        .when(has_baseline & (F.col("gain") == 0), "stall")
        .when(
            has_baseline
            & (F.col("rate") > F.try_multiply("usual_rate", F.lit(spike_factor))),
            "spike",
        )
    )
    rates_with_median = ranked_rates.withColumn(
        "usual_rate", F.max(lower_half_rate).over(artist_window)
    )
    return rates_with_median.select(
        "name", "stats_date", anomaly.alias("anomaly"), "gain", "rate", "usual_rate"
    ).dropna()


def compute_weekly_rollup(staging: DataFrame) -> DataFrame:
    """Aggregate artist counts and play gains by week and tag, by week, by tag, and overall.

    Levels without a tag are aggregated from artist rows rather than tag subtotals, to avoid double-counting
    artists with multiple tags.
    """
    gain = F.zeroifnull(change_since_previous("playcount", history_window("name")))
    gains = get_artist_totals(staging).select("name", "stats_date", gain.alias("gain"))
    tagged_gains = skew_join(
        staging.dropna().select("name", "stats_date", "tag").distinct(),
        gains,
        ["name", "stats_date"],
    )
    week_keys = F.explode(F.array(week_start("stats_date"), F.lit(None)))
    per_artist = (
        union_by_name([tagged_gains, gains])
        .withColumn("week_start", week_keys)
        .groupBy("name", "week_start", "tag")
        .agg(F.count("*").alias("days"), F.sum("gain").alias("gain"))
    )
    totals = per_artist.groupBy("week_start", "tag").agg(
        F.count("*").alias("artists"),
        F.sum("days").alias("artist_days"),
        F.sum("gain").alias("plays_gained"),
    )
    by_week = F.col("week_start").isNotNull()
    by_tag = F.col("tag").isNotNull()
    level = (
        F.when(by_week & by_tag, "week_tag")
        .when(by_week, "week")
        .when(by_tag, "tag")
        .otherwise("all")
    )
    return totals.select(level.alias("level"), "*")


def build_daily_profiles(
    artists: DataFrame, tracks: DataFrame, albums: DataFrame
) -> DataFrame:
    """Join the three staging tables to get each charted artist's best-ranked tag, top track and top album per day."""
    artist_ranks = (
        artists.dropna()
        .groupBy(F.col("name").alias("artist"), "stats_date", "tag")
        .agg(F.min("rank").alias("rank"))
        .groupBy(_ARTIST_DAY_KEY)
        .agg(F.count("*").alias("tags"), F.min(F.struct("rank", "tag")).alias("best"))
    )
    playcount_order = [descending_key("playcount"), "name"]
    top_track = first_by(["rank", *playcount_order], "name", "playcount").alias("track")
    top_album = first_by(playcount_order, "name", "playcount").alias("album")
    return (
        artist_ranks.join(
            tracks.dropna().groupBy(_ARTIST_DAY_KEY).agg(top_track),
            _ARTIST_DAY_KEY,
            "left",
        )
        .join(
            albums.dropna().groupBy(_ARTIST_DAY_KEY).agg(top_album),
            _ARTIST_DAY_KEY,
            "left",
        )
        .selectExpr(
            "stats_date",
            "artist",
            "tags",
            "best.rank AS best_rank",
            "best.tag AS best_tag",
            "track.name AS top_track",
            "track.playcount AS top_track_plays",
            "album.name AS top_album",
            "album.playcount AS top_album_plays",
        )
    )


def reconcile_totals(
    artists: DataFrame, tracks: DataFrame, albums: DataFrame
) -> DataFrame:
    """Compare each artist's play count per day with the summed play counts of its listed tracks and albums."""

    def sum_playcounts(staging: DataFrame, output_column: str) -> DataFrame:
        valid_rows = staging.dropna()
        per_title = valid_rows.groupBy(*_ARTIST_DAY_KEY, "name").agg(
            F.max("playcount").alias("playcount")
        )
        return per_title.groupBy(_ARTIST_DAY_KEY).agg(
            F.sum("playcount").alias(output_column)
        )

    totals = get_artist_totals(artists).withColumnsRenamed(
        {"name": "artist", "playcount": "artist_plays"}
    )
    exceeds_artist_total = F.greatest(
        "track_plays", "album_plays", "artist_plays"
    ) > F.col("artist_plays")
    return (
        totals.join(sum_playcounts(tracks, "track_plays"), _ARTIST_DAY_KEY, "left")
        .join(sum_playcounts(albums, "album_plays"), _ARTIST_DAY_KEY, "left")
        .select(
            "stats_date",
            "artist",
            "artist_plays",
            "track_plays",
            "album_plays",
            F.try_divide("track_plays", "artist_plays").alias("track_coverage"),
            F.try_divide("album_plays", "artist_plays").alias("album_coverage"),
            exceeds_artist_total.alias("exceeds"),
        )
    )
