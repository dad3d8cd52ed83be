"""Data quality checks to run on staged snapshots before they are merged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartledger.functions.dates import RunCalendar
from chartledger.functions.rows import any_null, union_by_name
from chartledger.functions.text import composite_key
from chartledger.model import ARTISTS, CHILD_FEEDS, Feed
from chartledger.operators.keys import get_artist_arrivals, filter_unknown_artist_rows
from chartledger.runtime.parallelism import skew_join


def check_completeness(
    staging: Mapping[Feed, DataFrame], calendar: RunCalendar
) -> DataFrame:
    """Report snapshot completeness per tag and date. A merge would treat missing rows as chart exits."""
    chart_keys = ["stats_date", "tag"]
    artist_rows = staging[ARTISTS].dropna()
    charted_artists = artist_rows.select(
        *chart_keys, F.col("name").alias("artist")
    ).distinct()
    for feed in CHILD_FEEDS:
        parents = (
            staging[feed]
            .dropna()
            .select("stats_date", "artist")
            .distinct()
            .withColumn(feed.kind, F.lit(True))
        )
        charted_artists = skew_join(
            charted_artists, parents, ["stats_date", "artist"], "left"
        )
    missing_child_aggs = (
        F.count_if(F.col(feed.kind).isNull()).alias(f"without_{feed.kind}s")
        for feed in CHILD_FEEDS
    )
    coverage = charted_artists.groupBy(chart_keys).agg(
        F.count("*").alias("artists"), *missing_child_aggs
    )
    rank_gaps = artist_rows.filter(F.col("rank") >= 1).groupBy(chart_keys)
    rank_gaps = rank_gaps.agg(
        (F.max("rank") - F.count_distinct("rank")).alias("missing_ranks")
    )
    expected = (
        staging[ARTISTS]
        .select("tag")
        .distinct()
        .withColumn("stats_date", F.explode(calendar.as_array()))
    )
    issue_columns = ["missing_ranks", "without_tracks", "without_albums"]
    is_complete = (F.col("artists") > 0) & (F.greatest(*issue_columns) == 0)
    metrics = (
        expected.join(coverage, chart_keys, "left")
        .join(rank_gaps, chart_keys, "left")
        .fillna(0)
    )
    return metrics.select(
        *chart_keys, "artists", *issue_columns, is_complete.alias("complete")
    )


def find_orphans(
    staging: Mapping[Feed, DataFrame], artist_versions: DataFrame
) -> DataFrame:
    """Return tracks and albums whose artist is unknown as of their date, with the artist's first-seen date, if any."""
    children = union_by_name(
        staging[feed].dropna().withColumn("kind", F.lit(feed.kind))
        for feed in CHILD_FEEDS
    )
    orphans = filter_unknown_artist_rows(
        children, get_artist_arrivals(artist_versions, staging[ARTISTS])
    )
    return orphans.groupBy("kind", "stats_date", "artist", "name").agg(
        F.max("playcount").alias("playcount"), F.min("known_from").alias("known_from")
    )


def find_concatenated_key_collisions(staging: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return tracks or albums whose undelimited title and artist keys collide, each with a collision-free key."""
    pairs = union_by_name(
        staging[feed].select(F.lit(feed.kind).alias("kind"), "artist", "name")
        for feed in CHILD_FEEDS
    )
    keyed = (
        pairs.dropna().distinct().withColumn("joined_key", F.concat("name", "artist"))
    )
    # Window partition size is bounded by key length, since each pair splits the key at a different position.
    counted = keyed.withColumn(
        "pairs", F.count("*").over(Window.partitionBy("joined_key", "kind"))
    )
    return counted.filter(F.col("pairs") > 1).withColumn(
        "safe_key", composite_key("name", "artist")
    )


def daily_profile(staging: DataFrame) -> DataFrame:
    """Return the row count, distinct row count, count of rows with nulls and total playcount per date."""
    occurrences = F.col("count")
    return (
        staging.groupBy(*staging.columns)
        .count()
        .groupBy("stats_date")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.sum(F.when(any_null(staging.columns), occurrences).otherwise(0)).alias(
                "rows_with_null"
            ),
            F.sum(F.zeroifnull("playcount") * occurrences).alias("playcount"),
        )
    )
