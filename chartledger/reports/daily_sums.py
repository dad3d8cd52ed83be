"""Daily per-artist aggregates of facts and their dimension versions, in plain SQL over the published tables.

Facts and versions are packed into a few arrays per artist to reduce shuffle size, then joined and aggregated within
each partition. Large artists are salted by title ID into buckets (``lane`` in the SQL), so group sizes stay bounded
as the tables grow.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartledger.functions.rows import union_by_name
from chartledger.model import CHILD_FEEDS, Feed
from chartledger.runtime.parallelism import estimate_partition_count, small_splits
from chartledger.runtime.scratch import materialize
from chartledger.runtime.session import overriding, run_concurrently

VERSIONS_PER_LANE = 20_000

# ``collect_list`` skips nulls, so its inputs must be non-null wherever arrays need to stay aligned.
# Facts are unique by date and IDs, so grouping by those counts versions without double-counting fact measures.
_DAILY_SUMS = """
WITH crowded AS (
    SELECT artist_id, ceil(count(*) / {per_lane}) AS lanes
    FROM dim_{kind}s WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(*) > {per_lane}),
fact_lanes AS (
    SELECT /*+ BROADCAST(crowded) */ artist_id, pmod(xxhash64({kind}_id), coalesce(lanes, 1)) AS lane,
           collect_list(struct(stats_date, {kind}_id, playcount)) AS facts
    FROM fact_{kind}s LEFT JOIN crowded USING (artist_id) GROUP BY ALL),
version_lanes AS (
    SELECT /*+ BROADCAST(crowded) */ artist_id, pmod(xxhash64({kind}_id), coalesce(lanes, 1)) AS lane,
           collect_list({kind}_id) AS {kind}_id, collect_list(effective_date) AS effective_date,
           collect_list(expiration_date) AS expiration_date, collect_list(zeroifnull(new_plays)) AS new_plays
    FROM dim_{kind}s LEFT JOIN crowded USING (artist_id)
    WHERE {kind}_id IS NOT NULL AND effective_date < expiration_date
      AND expiration_date > (SELECT min(stats_date) FROM fact_{kind}s)
    GROUP BY ALL),
f AS (SELECT artist_id, lane, inline(facts) FROM fact_lanes),
v AS (
    SELECT artist_id, lane, inline(arrays_zip({kind}_id, effective_date, expiration_date, new_plays))
    FROM version_lanes),
paired AS (
    SELECT /*+ MERGE(v) */ f.artist_id, f.lane, f.stats_date, f.playcount, count(v.{kind}_id) AS versions,
           sum(zeroifnull(v.new_plays)) AS new_plays
    FROM f LEFT JOIN v
      ON v.artist_id = f.artist_id AND v.lane = f.lane AND v.{kind}_id = f.{kind}_id
     AND v.effective_date <= f.stats_date AND f.stats_date < v.expiration_date
    GROUP BY f.artist_id, f.lane, f.{kind}_id, f.stats_date, f.playcount),
by_day AS (
    SELECT artist_id, lane, stats_date, count(*) AS facts, sum(versions) AS versions,
           sum(zeroifnull(playcount)) AS playcount, sum(new_plays) AS new_plays
    FROM paired GROUP BY ALL SORT BY artist_id, lane, stats_date),
by_lane AS (
    SELECT artist_id, lane, collect_list(stats_date) AS stats_date, collect_list(facts) AS facts,
           collect_list(versions) AS versions, collect_list(playcount) AS playcount,
           collect_list(new_plays) AS new_plays
    FROM by_day GROUP BY artist_id, lane),
names AS (SELECT artist_id, min(artist_name) AS artist_name FROM dim_artists GROUP BY ALL),
name_lanes AS (
    SELECT /*+ BROADCAST(crowded) */ artist_id, artist_name, explode(sequence(0L, coalesce(lanes, 1) - 1)) AS lane
    FROM names LEFT JOIN crowded USING (artist_id)),
named AS (SELECT /*+ REPARTITION(artist_name) */ * FROM by_lane LEFT JOIN name_lanes USING (artist_id, lane)),
days AS (SELECT artist_name, inline(arrays_zip(stats_date, facts, versions, playcount, new_plays)) FROM named)
SELECT '{kind}' AS kind, stats_date, artist_name, sum(facts) AS fact_rows, sum(versions) AS version_rows,
       sum(playcount) AS playcount, sum(new_plays) AS new_plays
FROM days GROUP BY stats_date, artist_name
"""


def compute_daily_sums(spark: SparkSession) -> DataFrame:
    """Aggregate facts and their valid versions by kind, date and artist name. The warehouse must be queryable in SQL."""

    def aggregate_feed(feed: Feed) -> DataFrame:
        return materialize(
            spark.sql(_DAILY_SUMS.format(kind=feed.kind, per_lane=VERSIONS_PER_LANE)),
            compact=True,
        )

    num_partitions = estimate_partition_count(
        *(spark.table(feed.dimension_table) for feed in CHILD_FEEDS)
    )
    with (
        small_splits(spark),
        # Size partitions by row count, because the arrays' byte size is a poor predictor of their exploded size.
        overriding(spark, "spark.sql.shuffle.partitions", num_partitions),
        overriding(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        # All rows of a title are in the same bucket, so the join needs no extra shuffle.
        overriding(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"),
    ):
        return union_by_name(
            run_concurrently(
                spark, [partial(aggregate_feed, feed) for feed in CHILD_FEEDS]
            )
        )
