"""Set overlap and similarity joins that avoid comparing every pair of sets with a common element.

Sets are represented as a table of distinct (``owner``, ``element``) rows. The exact joins use prefix filtering
(Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006): with elements sorted by
ascending frequency, two sets with enough overlap must share a prefix element. A set's most frequent elements, such as
a catch-all artist, therefore never generate candidate pairs; they are only looked up to verify existing candidates.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartledger.operators.graph import symmetrize_edges
from chartledger.operators.ordering import top_n
from chartledger.runtime.parallelism import skew_join
from chartledger.runtime.scratch import materialize
from chartledger.runtime.session import shuffle_partitions

OWNERS_PER_TILE = 512
HUB_OWNERS = 64
"""An element with more owners than this is a *hub*. Affects how overlaps are represented, not which are found."""


class Overlaps(NamedTuple):
    """All overlaps between sets, in a condensed form that does not grow quadratically with a hub's owner count."""

    pairs: DataFrame
    """Owners ``a`` and ``b`` that share a non-hub element, in both directions, with their total ``shared`` count."""
    groups: DataFrame
    """Each ``owner`` with enough hubs, mapped to its ``group``: the smallest owner with exactly the same hubs."""
    group_pairs: DataFrame
    """Groups ``a`` and ``b``, in both directions and including self-pairs, with their ``shared`` hub count."""


def find_overlapping_sets(members: DataFrame, min_overlap: int) -> DataFrame:
    """Find owner pairs ``a`` < ``b`` whose ``shared`` element count reaches ``min_overlap``, which must be >= 2."""
    return _find_non_hub_overlaps(
        _filter_shared_elements(members), min_overlap, is_hub=F.lit(False)
    )


def find_condensed_overlaps(members: DataFrame, min_overlap: int) -> Overlaps:
    """Find the same overlaps as :func:`find_overlapping_sets`, reporting hub-only overlaps at group level."""
    shared_members = _filter_shared_elements(members)
    is_hub = F.col("frequency") > HUB_OWNERS
    hubs = shared_members.filter(is_hub)
    # Identify each set of hubs by its size and a 128-bit digest to avoid collecting its elements.
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "element")) for seed in range(2))
    ).alias("digest")
    signatures = (
        hubs.groupBy("owner")
        .agg(F.count("*").alias("shared"), digest)
        .filter(F.col("shared") >= min_overlap)
    )
    group_ids = signatures.groupBy("shared", "digest").agg(
        F.min("owner").alias("group")
    )
    groups = materialize(
        skew_join(signatures, group_ids, ["shared", "digest"]).drop("digest")
    )
    representatives = groups.filter("owner = `group`")
    cross_group_pairs = symmetrize_edges(
        find_overlapping_sets(
            skew_join(hubs.drop("frequency"), representatives, "owner", "left_semi"),
            min_overlap,
        )
    )
    return Overlaps(
        symmetrize_edges(_find_non_hub_overlaps(shared_members, min_overlap, is_hub)),
        groups.select("owner", "group"),
        cross_group_pairs.unionByName(
            representatives.selectExpr("owner AS a", "owner AS b", "shared")
        ),
    )


def find_similar_sets(
    members: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    num_bands: int = 64,
    rows_per_band: int = 5,
) -> DataFrame:
    """Find owners ``a`` < ``b`` whose Jaccard ``similarity`` meets a positive threshold, with their ``shared`` count.

    Candidates come from MinHash LSH banding and are verified exactly, so there are no false positives and identical
    sets are always found. A pair of similarity s is missed with probability ``(1 - s ** rows_per_band) ** num_bands``,
    which by default is under 0.6% at s = 0.6. A band can consist entirely of very frequent elements, so owners in the
    same bucket must also share a prefix element, as similar sets always do.
    """
    with_frequency = materialize(_with_frequency(members))
    # Prefixes end at frequency boundaries rather than elements, so this window holds one row per distinct frequency:
    # at most about the square root of the table's row count, regardless of set size.
    owner_window = Window.partitionBy("owner")
    totals = {
        "size": F.sum("count").over(owner_window),
        "rest": F.sum("count").over(owner_window.orderBy(F.desc("frequency"))),
    }
    levels = with_frequency.groupBy("owner", "frequency").count().withColumns(totals)
    levels = levels.filter(
        (F.col("size") >= min_size)
        & _meets_threshold(F.col("rest"), F.col("size"), threshold)
    )
    prefixes = materialize(
        skew_join(
            with_frequency.filter("frequency > 1"), levels, ["owner", "frequency"]
        )
    )
    eligible = materialize(
        skew_join(with_frequency, prefixes.select("owner", "size").distinct(), "owner")
    )
    minhashes = (
        F.min(F.xxhash64("element", "band", F.lit(row))) for row in range(rows_per_band)
    )
    banded = eligible.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(num_bands)))
    ).groupBy("owner", "size", "band")
    collisions = _filter_shared_elements(
        banded.agg(F.xxhash64(*minhashes).alias("element"))
    ).selectExpr("owner", "element AS bucket")
    blocking_key = F.xxhash64("bucket", "element").alias("element")
    bucketed_prefixes = skew_join(prefixes, collisions, "owner").select(
        "owner", "size", blocking_key
    )
    buckets = _filter_shared_elements(bucketed_prefixes)
    candidates = (
        _join_on_prefix(
            _alias_join_side(buckets, "a", "size"),
            _alias_join_side(buckets, "b", "size"),
        )
        .filter(F.col("a") < F.col("b"))
        .filter(
            _meets_threshold(
                F.least("size_a", "size_b"), F.greatest("size_a", "size_b"), threshold
            )
        )
        .select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"))
        .distinct()
    )
    overlap_counts = (
        skew_join(
            candidates, eligible.select(F.col("owner").alias("a"), "element"), "a"
        )
        .join(
            eligible.select(F.col("owner").alias("b"), "element"),
            ["b", "element"],
            "left_semi",
        )
        .groupBy("a", "b", "sizes")
        .agg(F.count("*").alias("shared"))
    )
    union_size = F.col("sizes") - F.col("shared")
    return overlap_counts.filter(
        _meets_threshold(F.col("shared"), union_size, threshold)
    ).select("a", "b", "shared", (F.col("shared") / union_size).alias("similarity"))


def _filter_shared_elements(members: DataFrame) -> DataFrame:
    return materialize(_with_frequency(members).filter("frequency > 1"))


def _find_non_hub_overlaps(
    shared_members: DataFrame, min_overlap: int, is_hub: Column
) -> DataFrame:
    """Find the overlapping owner pairs ``a`` < ``b`` that share at least one non-hub element."""
    if min_overlap < 2:
        raise ValueError("a single common element would pair all of its owners")
    most_frequent = top_n(
        shared_members, ["owner"], [F.desc("frequency"), "element"], min_overlap - 1
    ).drop("position")
    suffix_elements = most_frequent.unionByName(shared_members.filter(is_hub))
    suffixes = materialize(
        suffix_elements.groupBy("owner").agg(
            F.sort_array(F.collect_set("element")).alias("hubs")
        )
    )
    prefixes = skew_join(shared_members, suffixes, "owner").filter(
        ~F.array_contains("hubs", F.col("element"))
    )
    candidates = (
        _join_on_prefix(
            _alias_join_side(prefixes, "a", "hubs"),
            _alias_join_side(prefixes, "b", "hubs"),
        )
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b", "hubs_a", "hubs_b")
        .agg(F.count("*").alias("met"))
    )

    def build_probe_keys(owner_column: str, elements: Column) -> Column:
        return F.transform(
            elements,
            lambda element: F.struct(
                F.col(owner_column).alias("owner"), element.alias("element")
            ),
        )

    probe_keys = F.concat(
        build_probe_keys("b", F.col("hubs_a")),
        build_probe_keys("a", F.array_except("hubs_b", "hubs_a")),
    )
    return (
        candidates.select("a", "b", "met", F.inline(probe_keys))
        .transform(skew_join, shared_members, ["owner", "element"], "left")
        .groupBy("a", "b")
        .agg((F.max("met") + F.count("frequency")).alias("shared"))
        .filter(F.col("shared") >= min_overlap)
    )


def _with_frequency(members: DataFrame) -> DataFrame:
    return skew_join(
        members,
        members.groupBy("element").agg(F.count("*").alias("frequency")),
        "element",
    )


def _meets_threshold(part: Column, total: Column, share: Fraction) -> Column:
    return part * share.denominator >= total * share.numerator


def _alias_join_side(prefixes: DataFrame, side: str, extra_column: str) -> DataFrame:
    return prefixes.select(
        "element",
        "frequency",
        F.col("owner").alias(side),
        F.col(extra_column).alias(f"{extra_column}_{side}"),
    )


def _join_on_prefix(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join owners ``a`` and ``b`` on a prefix element.

    When many sets share a prefix element, its pairs are split into tiles of bounded size and distributed across the
    cluster. Spark's built-in skew handling is based on input size and would not detect this output skew.
    """
    tile_key = ["element", "tile_a", "tile_b"]
    num_tiles = F.ceil(F.col("frequency") / OWNERS_PER_TILE)

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        own_tile = F.pmod(F.xxhash64(side), num_tiles)
        other_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))
        tiled = df.select(
            "*", own_tile.alias(f"tile_{side}"), other_tiles.alias(f"tile_{other_side}")
        ).drop("frequency")
        return tiled.repartition(shuffle_partitions(df.sparkSession), *tile_key)

    return partition_by_tile(left, "a", "b").join(
        partition_by_tile(right, "b", "a").hint("merge"), tile_key
    )
