"""Build the tag dimension, with one version per tag and run summarizing that day's chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.dates import build_validity_columns
from chartledger.functions.rows import first_by, descending_key
from chartledger.operators.ordering import number_rows
from chartledger.operators.snapshots import history_window
from chartledger.runtime.parallelism import skew_join
from chartledger.runtime.scratch import materialize, scratch_scope
from chartledger.sources.warehouse import WarehouseSnapshot, Warehouse

TAG_DIMENSION = "dim_tags"


def build_tag_dimension(
    warehouse: Warehouse, artists: DataFrame, tracks: DataFrame
) -> WarehouseSnapshot:
    """Build and publish :data:`TAG_DIMENSION` from clean artist and track snapshots.

    Tag ids are assigned in order of first chart date, so they remain stable as the history grows.
    """
    draft = warehouse.draft()
    with scratch_scope(warehouse.spark):
        versions = materialize(build_tag_versions(artists, tracks))
        first_seen_dates = versions.groupBy("tag").agg(
            F.min("effective_date").alias("first_seen")
        )
        tag_ids = number_rows(
            first_seen_dates, ["first_seen", "tag"], "tag_id", after=-1
        ).rows
        draft.replace_table(
            TAG_DIMENSION,
            versions.join(tag_ids, "tag").select("tag_id", *versions.columns),
        )
    return draft.publish()


def build_tag_versions(artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return one version per tag and date with play and listener aggregates, top artist and most played track."""
    top_track = F.min(
        F.struct(descending_key("playcount").alias("order"), "artist", "name")
    ).alias("hit")
    artist_top_tracks = (
        tracks.groupBy("artist", "stats_date")
        .agg(top_track)
        .withColumnRenamed("artist", "name")
    )
    tag_stats = (
        skew_join(artists, artist_top_tracks, ["name", "stats_date"], "left")
        .groupBy("tag", "stats_date")
        .agg(
            F.count("*").alias("artists"),
            F.sum("playcount").alias("total_plays"),
            F.avg("listeners").alias("mean_listeners"),
            first_by(["rank", "name"], "name")["name"].alias("top_artist"),
            F.min("hit")["name"].alias("top_track"),
            F.min("hit")["artist"].alias("top_track_artist"),
        )
    )
    validity_columns = {
        "effective_date": F.col("stats_date"),
        **build_validity_columns(F.lead("stats_date").over(history_window("tag"))),
    }
    return tag_stats.withColumns(validity_columns).drop("stats_date")
