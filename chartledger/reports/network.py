"""Reports on the artist-tag graph. ``memberships`` always refers to distinct (``name``, ``tag``) pairs."""

from __future__ import annotations

from datetime import date
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.rows import union_by_name
from chartledger.functions.text import lookup_key
from chartledger.model import CHART_METHOD
from chartledger.operators import extraction, graph
from chartledger.operators.ordering import top_n
from chartledger.operators.overlap import (
    find_condensed_overlaps,
    find_overlapping_sets,
    find_similar_sets,
)
from chartledger.operators.strength import fit_strengths
from chartledger.runtime.parallelism import skew_join
from chartledger.runtime.scratch import materialize


def compute_tag_overlaps(memberships: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return tag pairs sharing at least ``min_shared`` artists, with their artist counts and Jaccard index."""
    memberships = materialize(memberships)
    artist_counts = memberships.groupBy("tag").count()
    return (
        find_overlapping_sets(
            memberships.selectExpr("tag AS owner", "name AS element"), min_shared
        )
        .transform(skew_join, artist_counts.toDF("a", "artists_a"), "a")
        .transform(skew_join, artist_counts.toDF("b", "artists_b"), "b")
        .selectExpr(
            "a AS tag_a",
            "b AS tag_b",
            "shared",
            "artists_a",
            "artists_b",
            "shared / (artists_a + artists_b - shared) AS jaccard",
        )
    )


def find_tag_families(memberships: DataFrame, min_shared: int = 3) -> DataFrame:
    """Group tags into families: the connected components of tags linked by shared artists.

    A family is named after its lexicographically smallest tag, and ``hops`` is the distance to that tag.
    Tags linked only through catch-all artists are not paired directly. The traversal follows their groups instead
    (tag -> group -> group -> tag) and counts that path as one hop.
    """
    memberships = materialize(memberships)
    overlaps = find_condensed_overlaps(
        memberships.selectExpr("tag AS owner", "name AS element"), min_shared
    )
    pairs, group_pairs = (
        materialize(edges.select("a", "b"))
        for edges in (overlaps.pairs, overlaps.group_pairs)
    )
    tag_to_group = overlaps.groups.toDF("a", "b")
    group_to_tag = overlaps.groups.toDF("b", "a")

    def get_neighbours(tags: DataFrame) -> DataFrame:
        return graph.follow(tags, pairs).union(
            reduce(graph.follow, [tag_to_group, group_pairs, group_to_tag], tags)
        )

    roots = graph.find_component_roots(
        union_by_name([pairs, tag_to_group, group_pairs])
    )
    hops = graph.compute_hop_distances(roots.selectExpr("root AS node"), get_neighbours)
    tags = (
        memberships.selectExpr("tag AS node")
        .distinct()
        .join(roots, "node", "left")
        .join(hops, "node", "left")
    )
    tags = tags.withColumn("root", F.coalesce("root", "node"))
    return skew_join(tags, roots.groupBy("root").count(), "root", "left").selectExpr(
        "node AS tag",
        "root AS family",
        "zeroifnull(count) + 1 AS family_size",
        "zeroifnull(hops) AS hops",
    )


def find_similar_artists(memberships: DataFrame, n: int = 5) -> DataFrame:
    """Find each artist's exact top ``n`` matches by Jaccard similarity of tags, without self-joining whole charts.

    For a given number of shared tags, the artists with the fewest tags are the most similar. Candidates are therefore
    pruned to the ``n + 1`` such artists per tag for single-tag overlaps, and the ``n + 1`` such artists for each
    number of large tags shared. Pairs are enumerated only for artists that share a small tag and at least one other.
    """
    memberships = materialize(memberships)
    tag_counts = materialize(
        memberships.groupBy("name").agg(F.count("*").alias("tags"))
    )
    overlaps = find_condensed_overlaps(
        memberships.selectExpr("name AS owner", "tag AS element"), 2
    )

    def prune_candidates(artists: DataFrame, *group_keys: str) -> DataFrame:
        return top_n(artists, group_keys, ["tags", "name"], n + 1).select(
            *group_keys, "name", "tags"
        )

    top_per_tag = prune_candidates(skew_join(memberships, tag_counts, "name"), "tag")
    single_tag_pairs = skew_join(
        memberships.withColumnRenamed("name", "a"), top_per_tag, "tag"
    ).withColumn("shared", F.lit(1))
    top_per_group = prune_candidates(
        skew_join(overlaps.groups.toDF("name", "other"), tag_counts, "name"), "other"
    )
    group_candidates = skew_join(
        overlaps.group_pairs.toDF("group", "other", "shared"), top_per_group, "other"
    )
    large_tag_pairs = skew_join(
        overlaps.groups.toDF("a", "group"),
        prune_candidates(group_candidates, "group", "shared"),
        "group",
    )
    pruned_pairs = (
        union_by_name([single_tag_pairs, large_tag_pairs])
        .selectExpr("a", "name AS b", "shared")
        .filter("a != b")
    )
    candidates = (
        union_by_name([pruned_pairs, overlaps.pairs])
        .groupBy("a", "b")
        .agg(F.max("shared").alias("shared"))
        .transform(skew_join, tag_counts.toDF("b", "tags_b"), "b")
        .transform(skew_join, tag_counts.toDF("a", "tags_a"), "a")
        .selectExpr(
            "a", "b", "shared", "shared / (tags_a + tags_b - shared) AS similarity"
        )
    )
    top_matches = top_n(
        candidates, ["a"], [F.desc("similarity"), F.desc("shared"), "b"], n
    )
    return top_matches.selectExpr(
        "a AS name",
        "position",
        "b AS similar_name",
        "shared AS shared_tags",
        "similarity",
    )


def compute_influence(
    artist_staging: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute PageRank for artists and tags, weighting each edge by the artist's days on the tag's chart."""
    daily_memberships = (
        artist_staging.select("name", "tag", "stats_date").dropna().distinct()
    )
    edge_weights = materialize(
        daily_memberships.groupBy("name", "tag").agg(F.count("*").alias("weight"))
    )
    endpoints = edge_weights.withColumnRenamed("name", "artist").unpivot(
        "weight", ["artist", "tag"], "kind", "node"
    )
    degrees = endpoints.groupBy("kind", "node").agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("outflow")
    )
    # Use numeric IDs instead of names during the PageRank iterations.
    nodes = materialize(degrees.withColumn("id", F.monotonically_increasing_id()))

    def select_nodes(kind: str, join_key: str, endpoint: str) -> DataFrame:
        return nodes.filter(F.col("kind") == kind).select(
            F.col("node").alias(join_key), F.struct("id", "outflow").alias(endpoint)
        )

    artist_tag_edges = skew_join(
        skew_join(edge_weights, select_nodes("artist", "name", "a"), "name"),
        select_nodes("tag", "tag", "b"),
        "tag",
    )
    edges = graph.symmetrize_edges(artist_tag_edges).selectExpr(
        "a.id AS source", "b.id AS target", "weight / a.outflow AS share"
    )
    scores = graph.page_rank(materialize(edges), nodes.count(), damping, iterations)
    return nodes.join(scores, "id").select("kind", "node", "neighbours", "score")


def compute_artist_strengths(
    artist_staging: DataFrame, run_date: date, iterations: int = 20
) -> DataFrame:
    """Fit a strength score per artist from pairwise rank comparisons across all charts of a run date."""
    entries = artist_staging.filter(F.col("stats_date") == F.lit(run_date)).dropna(
        subset="name"
    )
    return fit_strengths(
        entries.groupBy("tag", "name").agg(F.min("rank").alias("rank")), iterations
    )


def find_identity_clusters(parsed_responses: DataFrame) -> DataFrame:
    """Cluster artist name variants linked by a shared MBID or by the name that the API returns.

    Each member of a group is linked only to the group's lexicographically smallest name, which gives the same
    connected components as linking every pair.
    """
    entries = extraction.extract_chart_entries(
        extraction.filter_list_responses(parsed_responses, CHART_METHOD)
    ).select("name", "mbid")
    artist_records = extraction.extract_artist_records(parsed_responses).select(
        "name", "lookup_key"
    )
    all_names = materialize(union_by_name([entries, artist_records]).distinct())
    chart_names = all_names.filter(F.col("lookup_key").isNull()).withColumn(
        "lookup_key", lookup_key("name")
    )
    resolved_names = all_names.dropna(subset="lookup_key")

    def build_edges(sources: DataFrame, targets: DataFrame, join_key: str) -> DataFrame:
        return skew_join(
            sources, targets.groupBy(join_key).agg(F.min("name").alias("b")), join_key
        ).selectExpr("name AS a", "b")

    names_with_mbid = chart_names.filter(F.col("mbid") != "")
    lookup_edges = [
        build_edges(chart_names, resolved_names, "lookup_key"),
        build_edges(resolved_names, chart_names, "lookup_key"),
    ]
    roots = graph.find_component_roots(
        union_by_name(
            [build_edges(names_with_mbid, names_with_mbid, "mbid"), *lookup_edges]
        )
    )
    self_roots = union_by_name(
        [chart_names.select("name"), roots.selectExpr("root AS name")]
    ).selectExpr("name AS node", "name AS root")
    clusters = (
        union_by_name([self_roots, roots])
        .groupBy("node")
        .agg(F.min("root").alias("root"))
    )
    return skew_join(
        clusters, roots.groupBy("root").count(), "root", "left"
    ).selectExpr(
        "node AS name", "root AS cluster", "zeroifnull(count) + 1 AS cluster_size"
    )


def find_duplicate_catalogues(
    track_staging: DataFrame, threshold: Fraction = Fraction(3, 5), min_titles: int = 5
) -> DataFrame:
    """Find pairs of artists that are likely duplicates because their sets of track titles are highly similar."""
    catalogues = (
        track_staging.selectExpr("artist AS owner", "name AS element")
        .dropna()
        .distinct()
    )
    return find_similar_sets(catalogues, threshold, min_titles).withColumnsRenamed(
        {"a": "artist_a", "b": "artist_b"}
    )
