"""Distinguish entries that dropped off a list from entries missing because a request failed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.rows import union_by_name
from chartledger.functions.text import tag_label, tag_words
from chartledger.model import ARTISTS, CHART_METHOD, CURRENT, FEEDS, Feed
from chartledger.operators.extraction import (
    REQUEST_KEY,
    is_usable,
    filter_missing_responses,
)
from chartledger.operators.keys import get_canonical_artist_names
from chartledger.runtime.parallelism import skew_join
from chartledger.runtime.scratch import materialize


def failed_requests(chart: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the chart requests and charted-artist lookups with no usable response. An empty list counts as usable.

    The rows (``stats_date``, ``method``, ``lookup_key``, ``name``) can be passed directly to the fetch job.
    """
    chart_requests = responses.filter(F.col("method") == CHART_METHOD).groupBy(
        "method", *REQUEST_KEY
    )
    failed_charts = chart_requests.agg(F.some(is_usable()).alias("answered")).filter(
        "NOT answered"
    )
    artists = chart.select("stats_date", "name").distinct()
    failed_lookups = (
        filter_missing_responses(artists, responses, feed.method).withColumn(
            "method", F.lit(feed.method)
        )
        for feed in FEEDS
    )
    failures = union_by_name(
        [failed_charts.withColumn("name", tag_words("lookup_key")), *failed_lookups]
    )
    return failures.select("stats_date", "method", "lookup_key", "name")


@dataclass(frozen=True)
class Outage:
    """One date's :func:`failed_requests` and chart, with the artist dimension as it was before that date."""

    failures: DataFrame
    chart: DataFrame
    artist_versions: DataFrame

    def hold(
        self, feed: Feed, timeline: DataFrame, artist_registry: DataFrame
    ) -> DataFrame:
        """Suppress timeline departures explained by failed requests, moving ``leaves_on`` to ``held_on``.

        An artist is retained under a tag whose chart request failed, and under all tags if its totals request failed.
        Tracks or albums are retained if their list request failed, or was never made because the artist's chart request
        failed. Only departures are joined. This scans the timeline twice, so it should be materialized.
        """
        failed_artists = self._failed(feed.method).select(
            F.col("name").alias("artist_name")
        )
        failed_tags = self._failed(CHART_METHOD).select(
            tag_label("lookup_key").alias("artist_tag")
        )
        affected_key_dfs = [failed_artists, failed_tags]
        if feed.is_child:
            artists = get_canonical_artist_names(
                union_by_name([self.artist_versions, artist_registry])
            )
            affected_key_dfs = [
                artists.join(
                    failed_artists.union(self._hidden_by(failed_tags)),
                    "artist_name",
                    "left_semi",
                ).select("artist_id")
            ]
        is_departure = F.col("leaves_on").isNotNull()
        departures = timeline.filter(is_departure).withColumn(
            "held_on", F.lit(None).cast("date")
        )
        for keys_df in affected_key_dfs:
            departures = skew_join(
                departures,
                keys_df.distinct().withColumn("excused", F.lit(True)),
                keys_df.columns,
                "left",
            )
            held_on = F.coalesce(
                "held_on", F.when(F.col("excused"), F.col("leaves_on"))
            )
            departures = departures.withColumn("held_on", held_on).drop("excused")
        departures = departures.withColumn(
            "leaves_on", F.when(F.col("held_on").isNull(), F.col("leaves_on"))
        )
        return union_by_name(
            [timeline.filter(~is_departure), materialize(departures, compact=True)]
        )

    def _failed(self, method: str) -> DataFrame:
        return self.failures.filter(F.col("method") == method)

    def _hidden_by(self, tags: DataFrame) -> DataFrame:
        """Return the artist names absent from all of this date's charts but last ranked under one of ``tags``."""
        current_versions = skew_join(
            self.artist_versions.filter(F.col("last_known") == CURRENT),
            tags,
            "artist_tag",
            "left_semi",
        )
        ranked = (
            current_versions.groupBy(*ARTISTS.version_key)
            .agg(F.max_by("current_rank", "id").alias("rank"))
            .dropna()
        )
        charted = self.chart.select(F.col("name").alias("artist_name")).distinct()
        return (
            ranked.select("artist_name")
            .distinct()
            .join(charted, "artist_name", "left_anti")
        )


def get_held_keys(feed: Feed, timeline: DataFrame) -> DataFrame:
    """Return the keys and dates of the departures suppressed by :meth:`Outage.hold`."""
    return timeline.select(
        F.col("held_on").alias("stats_date"), *feed.version_key
    ).dropna(subset="stats_date")
