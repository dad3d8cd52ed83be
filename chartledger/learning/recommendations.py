"""Recommend additional tags an artist is likely to chart under. ``memberships`` are distinct (``name``, ``tag``) pairs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.functions.rows import first_by, union_by_name
from chartledger.operators.ordering import with_running_total, top_n
from chartledger.operators.overlap import find_condensed_overlaps
from chartledger.runtime.parallelism import skew_join
from chartledger.runtime.scratch import materialize
from chartledger.runtime.session import run_concurrently

# Added to each tag's artist count so that a low-support rule (2 of 3 artists) does not outrank 20 of 50.
_CONFIDENCE_SMOOTHING = 10


class AssociationRules(NamedTuple):
    """All association rules, condensed to avoid quadratic growth from hubs (artists with very many tags).

    Each table holds ranked lists, best first. ``place`` is an entry's zero-based rank and ``length`` is its list's size.
    """

    pairs: DataFrame
    """For each ``source``, every ``tag`` with which it shares a non-hub artist, and that rule's ``score``."""
    groups: DataFrame
    """For each ``group`` of tags with the same hubs, every ``tag`` sorted by name, and its number of ``artists``."""
    group_pairs: DataFrame
    """For each ``group``, every ``target`` group that its tags have rules for, and the number of ``shared`` hubs."""

    def save(self, spark: SparkSession, path: str) -> None:
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, f"{path}/{name}")
                for name, df in self._asdict().items()
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AssociationRules:
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))


def mine_association_rules(
    memberships: DataFrame, min_shared: int = 2
) -> AssociationRules:
    """Mine rules "artists of ``source`` also chart under ``tag``" for tags sharing at least ``min_shared`` artists.

    A rule's score is its smoothed confidence: the fraction of the source's artists for which it holds. Rules supported
    only by hubs (artists with very many tags) are stored per group rather than per tag.
    """
    tag_counts = memberships.groupBy("tag").count().toDF("a", "artists")
    overlaps = find_condensed_overlaps(
        memberships.selectExpr("tag AS owner", "name AS element"), min_shared
    )
    pairs = (
        skew_join(overlaps.pairs, tag_counts, "a")
        .select("a", "b", _smoothed_confidence())
        .toDF("source", "tag", "score")
    )
    groups = skew_join(
        overlaps.groups.toDF("a", "group"), tag_counts, "a"
    ).withColumnRenamed("a", "tag")
    group_pairs = overlaps.group_pairs.toDF("group", "target", "shared")
    ranking_jobs = [
        partial(_build_ranked_lists, pairs, "source", [F.desc("score"), "tag"]),
        partial(_build_ranked_lists, groups, "group", ["tag"]),
        partial(
            _build_ranked_lists, group_pairs, "group", [F.desc("shared"), "target"]
        ),
    ]
    return AssociationRules(*run_concurrently(memberships.sparkSession, ranking_jobs))


def recommend(memberships: DataFrame, rules: AssociationRules, n: int = 5) -> DataFrame:
    """Return each artist's top ``n`` new tags, ranked by best rule score, with the rule's source tag in ``because_of``.

    For an artist with k tags, at most k of a source's rules can point to an existing tag, so reading the top k + ``n``
    entries of each list gives the same result as a full scan. Group-level rules underestimate the score of two tags
    that also share non-hub artists, so the pair-level rule takes precedence.
    """
    sources = _with_lookup_depth(
        memberships.select("name", F.col("tag").alias("source")), n
    )
    best_rule = first_by(
        [-F.col("score"), "source"], "score", F.col("source").alias("because_of")
    )
    candidates = (
        union_by_name(
            [
                _join_top_entries(sources, rules.pairs, "source"),
                _get_hub_candidates(memberships, rules, n),
            ]
        )
        .groupBy("name", "tag")
        .agg(best_rule.alias("rule"))
        .join(memberships, ["name", "tag"], "left_anti")
    )
    return top_n(candidates, ["name"], [F.desc("rule.score"), "tag"], n).select(
        "name", "position", "tag", "rule.*"
    )


def _get_hub_candidates(
    memberships: DataFrame, rules: AssociationRules, n: int
) -> DataFrame:
    """Return (``name``, ``source``, ``tag``, ``score``) rows covering each artist's top ``n`` new tags by hub-only rules.

    All tags in a group have the same hubs, so among an artist's tags in that group, the one with the fewest artists
    gives the highest scores. A group is identified by its first tag, so among target groups in which the artist has no
    tag, only the top ``n`` by score and name can affect the result.
    """
    smallest_tag = first_by(
        ["artists", "tag"], "artists", F.col("tag").alias("source")
    ).alias("smallest")
    artist_groups = (
        skew_join(memberships, rules.groups, "tag")
        .groupBy("name", "group")
        .agg(smallest_tag, F.count("*").alias("held"))
    )
    artist_groups = materialize(
        artist_groups.select("name", "group", "held", "smallest.*")
    )
    targets = materialize(
        _join_top_entries(
            _with_lookup_depth(artist_groups, n), rules.group_pairs, "group"
        )
        .select(
            "name", F.col("target").alias("group"), "source", _smoothed_confidence()
        )
        .groupBy("name", "group")
        .agg(first_by([-F.col("score"), "source"], "score", "source").alias("rule"))
        .join(artist_groups, ["name", "group"], "left")
        .select("name", "group", "rule.*", F.zeroifnull("held").alias("held"))
    )
    top_new_groups = top_n(
        targets.filter("held = 0"), ["name"], [F.desc("score"), "group"], n
    )
    candidate_groups = union_by_name(
        [targets.filter("held > 0"), top_new_groups]
    ).withColumn("depth", F.col("held") + n)
    return _join_top_entries(candidate_groups, rules.groups, "group").select(
        "name", "source", "tag", "score"
    )


def _smoothed_confidence() -> Column:
    return (F.col("shared") / (F.col("artists") + _CONFIDENCE_SMOOTHING)).alias("score")


def _build_ranked_lists(
    df: DataFrame, key: str, order: Sequence[Column | str]
) -> DataFrame:
    return with_running_total(df, [key], order, F.lit(1)).withColumnsRenamed(
        {"preceding": "place", "total": "length"}
    )


def _with_lookup_depth(df: DataFrame, n: int) -> DataFrame:
    """Add a ``depth`` column equal to the artist's row count plus ``n``."""
    return skew_join(
        df, df.groupBy("name").agg((F.count("*") + n).alias("depth")), "name"
    )


def _join_top_entries(df: DataFrame, ranked_lists: DataFrame, key: str) -> DataFrame:
    """Join each row to the top ``depth`` entries of its list. Rank is part of the join key to limit fan-out."""
    lengths = ranked_lists.filter(F.col("place") == 0).select(key, "length")
    ranks = F.explode(F.sequence(F.lit(0), F.least("depth", "length") - 1))
    exploded = (
        skew_join(df, lengths, key).withColumn("place", ranks).drop("depth", "length")
    )
    return skew_join(exploded, ranked_lists, [key, "place"]).drop("place", "length")
