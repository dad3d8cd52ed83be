"""Estimate one strength score per competitor from many separate rankings.

This fits the Bradley-Terry model by minorization-maximization (Hunter, "MM algorithms for generalized Bradley-Terry
models", 2004). Each pair of differently ranked entries on a chart counts as a game, but the pairs are never
materialized: wins are derived from ranks, and the sum over an entry's opponents uses a bounded-size chart summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.operators.graph import iterate
from chartledger.operators.ordering import with_running_total
from chartledger.runtime.parallelism import skew_join
from chartledger.runtime.scratch import materialize

# Strengths in a band are within 9.1% of its centre, so the series truncation error is below 0.091 ** 16 < 1e-16.
_BANDS_PER_DOUBLING = 4
_SERIES_TERMS = 16
_POOL_ENTRY_COLUMNS = ["name", "sign", "own", "wins", "strength"]


def fit_strengths(rankings: DataFrame, iterations: int) -> DataFrame:
    """Compute each name's ``games``, ``wins`` and ``strength`` from one ``rank`` per ``tag`` and ``name``.

    As regularization, each competitor gets one win and one loss against a virtual opponent of strength 1. This keeps
    strengths finite and comparable across charts with no competitors in common.
    """
    rankings = materialize(rankings)
    rank_stats = with_running_total(
        rankings.groupBy("tag", "rank").count(),
        ["tag"],
        [F.desc("rank")],
        F.col("count"),
    )
    rank_stats = rank_stats.selectExpr(
        "tag", "rank", "preceding AS wins", "count AS tied", "total AS listed"
    )
    entries = materialize(skew_join(rankings, rank_stats, ["tag", "rank"]))
    pool_entries = materialize(_build_pool_entries(entries))
    updated_strength = F.expr(
        "(sum(wins) + 1) / (2 / (max(strength) + 1) + sum(sign * pool_sum - own / (2 * strength)))"
    )

    def update_strengths(strengths: DataFrame) -> DataFrame:
        pool_sums = _with_pool_sums(skew_join(pool_entries, strengths, "name"))
        return pool_sums.groupBy("name").agg(updated_strength.alias("strength"))

    initial_strengths = (
        pool_entries.select("name").distinct().withColumn("strength", F.lit(1.0))
    )
    strengths = iterate(
        initial_strengths, update_strengths, iterations, steps_per_table=1
    )
    totals = entries.groupBy("name").agg(
        F.expr("sum(listed - tied) AS games"), F.sum("wins").alias("wins")
    )
    return totals.join(strengths, "name", "left").fillna({"strength": 1.0})


def _build_pool_entries(entries: DataFrame) -> DataFrame:
    """Express each entry's opponents as signed pools: the whole chart minus the entries tied at its rank.

    An entry with no ties needs no second pool, because ``own`` subtracts its self-pairing.
    """
    return entries.filter("listed > tied").selectExpr(
        "name",
        """inline(filter(array(
            named_struct('pool', (tag, NULL AS rank), 'size', listed, 'sign', 1, 'own', int(tied = 1), 'wins', wins),
            named_struct('pool', (tag, rank), 'size', tied, 'sign', -1, 'own', 0, 'wins', 0L)
        ), seat -> seat.size > 1))""",
    )


def _with_pool_sums(pool_entries: DataFrame) -> DataFrame:
    """Add ``pool_sum``, the sum of 1 / (own strength + member's strength) over an entry's pool, using strength bands.

    For a member at c(1 - d) in the band centred on c, 1 / (s + c(1 - d)) is the geometric series in cd / (s + c),
    divided by s + c. A band of any size can therefore be summarized by the power sums of its offsets d.
    """
    centre = f"pow(2, rint(log2(strength) * {_BANDS_PER_DOUBLING}) / {_BANDS_PER_DOUBLING}) AS centre"
    power_sums = ", ".join(
        f"sum(pow(1 - strength / centre, {power}))"
        for power in reversed(range(_SERIES_TERMS))
    )
    pools = (
        pool_entries.selectExpr("pool", "strength", centre)
        .groupBy("pool", "centre")
        .agg(F.expr(f"array({power_sums}) AS sums"))
        .groupBy("pool")
        .agg(F.expr("collect_list(struct(centre, sums)) AS bands"))
    )
    series = "aggregate(band.sums, 0D, (higher, term) -> higher * band.centre / (strength + band.centre) + term)"
    pool_sum = f"aggregate(bands, 0D, (total, band) -> total + {series} / (strength + band.centre))"
    return skew_join(pool_entries, pools, "pool").selectExpr(
        *_POOL_ENTRY_COLUMNS, f"{pool_sum} AS pool_sum"
    )
