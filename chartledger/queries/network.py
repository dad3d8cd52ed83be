"""Graph and similarity queries over artists and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartledger.model import ARTISTS, CHART_METHOD, TRACKS
from chartledger.queries.inputs import Inputs
from chartledger.reports import network


def tag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag pairs whose charts share at least two artists, with their Jaccard similarity."""
    return network.compute_tag_overlaps(Inputs(spark, data_dir).memberships())


def tag_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tags into connected components, linking tags whose charts share at least three artists."""
    return network.find_tag_families(Inputs(spark, data_dir).memberships())


def similar_artists(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` most similar artists for each artist, by Jaccard similarity of their tag sets."""
    return network.find_similar_artists(Inputs(spark, data_dir).memberships(), n)


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each artist and tag in the chart membership graph."""
    return network.compute_influence(Inputs(spark, data_dir).staging(ARTISTS))


def cross_tag_artist_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Bradley-Terry strength per artist from pairwise rank comparisons in the latest charts."""
    data = Inputs(spark, data_dir)
    return network.compute_artist_strengths(
        data.staging(ARTISTS), data.calendar(ARTISTS).last
    )


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the alternative spellings and former names that refer to the same artist."""
    return network.find_identity_clusters(
        Inputs(spark, data_dir).parsed(CHART_METHOD, ARTISTS.method)
    )


def approx_duplicate_catalogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate artists based on the similarity of their track lists."""
    return network.find_duplicate_catalogues(Inputs(spark, data_dir).staging(TRACKS))
