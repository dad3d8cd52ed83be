"""Mix sources according to target weights, into shards that each hold an unbiased sample of the mix.

Each source's documents are concatenated in a seeded random order, once per repeat. The resulting stream (identified by
the ``tape`` column) is split into blocks with equal word counts, and the blocks of all sources are assigned to shards
without replacement. This needs no pass over the blocks: a binary tree over the shards splits each source's quota
between a node's children with one multivariate hypergeometric draw. Each node's draw depends only on the seed, so
tasks compute their shards' allocations independently and task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartledger.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    temp_column_name,
)
from chartledger.llm.shipping import ship_library
from chartledger.operators.ordering import with_running_total
from chartledger.runtime.scratch import materialize

MAX_SOURCES = 100_000
# NumPy's hypergeometric sampler is exact below this many items.
_MAX_BLOCKS = 10**9

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    documents: DataFrame
    """One row per (``source``, ``doc_id``): its ``size`` in words, and its source's ``source_size`` and ``target``."""
    draws: DataFrame
    """One row per sampled copy: ``source``, ``doc_id``, ``size``, ``repeat`` (0-based), ``shard`` and ``position``."""

    def apply(self, documents: DataFrame, place: str | None = None) -> DataFrame:
        """Return the sampled rows with all their columns, partitioned by shard and randomly ordered within each shard.

        If ``place`` is given, a struct column of that name holds each row's ``shard``, ``position`` and ``repeat``.
        """
        key_col = temp_column_name()
        placement_col = temp_column_name()
        # Struct equality is null-safe per field, so rows with a null source or id still match in the join.
        join_key = F.struct(F.col("source").cast("string").alias("source"), "doc_id")
        placements = self.draws.select(
            join_key.alias(key_col),
            F.struct("shard", "position", "repeat").alias(placement_col),
        )
        mixed_docs = (
            documents.withColumn(key_col, join_key)
            .join(placements, key_col)
            .drop(key_col)
        )
        mixed_docs = mixed_docs.repartition(
            F.col(placement_col)["shard"]
        ).sortWithinPartitions(placement_col)
        return (
            mixed_docs.withColumn(place, F.col(placement_col)) if place else mixed_docs
        ).drop(placement_col)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_repeats: float
) -> list[Fraction]:
    """Allocate ``share`` of the total word count to the sources by weight.

    Each target is capped at ``max_repeats`` times the source's size, and the excess is redistributed to the others.
    """
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    weights = [Fraction(weight) for weight in weights]
    remaining_words = Fraction(share) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    for index in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[index] = min(
            remaining_words * weights[index] / remaining_weight,
            Fraction(max_repeats) * sizes[index],
        )
        remaining_words = remaining_words - targets[index]
        remaining_weight = remaining_weight - weights[index]
    return targets


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 1,
    block_words: int = 16_384,
    shard_blocks: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Plan how many times, and where, each document (``doc_id``, ``source``, ``text``) appears in the mix.

    ``weights`` is either a mapping from source to weight (missing sources default to 0) or a function that receives
    all sources, sorted by code point with null last. Raises ``ValueError`` for more than ``MAX_SOURCES`` sources.
    Documents are never split, and each source is within half a document of its target (see
    :func:`compute_source_targets`). No document is repeated until every document in its source has been used once.
    The plan is deterministic for the given rows and seed, regardless of partitioning.

    A null source is treated as a regular source. Documents without words are never sampled. Rows with the same source
    and id, including nulls, count as one document and are sampled together. Empty input produces an empty mix.
    """
    spark = documents.sparkSession
    row_sizes = documents.select(
        F.col("source").cast("string"), "doc_id", word_count("text").alias("size")
    )
    doc_sizes = materialize(
        row_sizes.groupBy("source", "doc_id").agg(F.sum("size").alias("size"))
    )
    sources = F.broadcast(_build_source_table(doc_sizes, weights, share, max_repeats))
    doc_sizes = doc_sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )

    samples = _build_source_streams(doc_sizes.filter("size > 0"), seed)
    samples = materialize(
        samples.withColumn("block", F.expr(f"offset DIV {block_words}"))
    )
    quotas = dict(samples.groupBy("tape").agg(F.max("block") + 1).collect())
    assignments = _assign_blocks_to_shards(
        spark,
        [quotas.get(stream_id, 0) for stream_id in range(max(quotas, default=0) + 1)],
        shard_blocks,
        seed,
    )
    key_cols = ["tape", "doc_id", "repeat"]
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(seed), *key_cols), *key_cols
    )
    draws = samples.join(assignments, ["tape", "block"]).withColumn(
        "position", F.row_number().over(shard_window) - 1
    )
    return MixPlan(
        doc_sizes.select("source", "doc_id", "size", "source_size", "target"),
        draws.select("source", "doc_id", "size", "repeat", "shard", "position"),
    )


def compute_shard_allocation(
    quotas: np.ndarray, shard: int, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Descend the split tree to ``shard`` and return per-source block counts for all preceding shards and this one."""
    preceding_counts = np.zeros_like(quotas)
    low = 0
    high = -(-int(quotas.sum()) // shard_blocks)
    while high - low > 1:
        middle = (low + high) // 2
        node_rng = np.random.default_rng([seed, low, high])
        left_quotas = node_rng.multivariate_hypergeometric(
            quotas, (middle - low) * shard_blocks
        )
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            preceding_counts = preceding_counts + left_quotas
            low = middle
    return preceding_counts, quotas


def _build_source_table(
    doc_sizes: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Return each source's stream id (``tape``) and target, also split into full ``passes`` and ``remainder`` words."""
    totals = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before mixing"
        )
    names = sorted(totals, key=lambda name: (name is None, name))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    sizes = [totals[name] for name in names]
    targets = compute_source_targets(sizes, source_weights, share, max_repeats)
    target_splits = [divmod(target, size or 1) for target, size in zip(targets, sizes)]
    columns = {
        "name": pa.array(names, pa.string()),
        "tape": pa.array(range(len(names)), pa.int64()),
        "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
        "passes": pa.array([passes for passes, _ in target_splits], pa.int32()),
        "remainder": pa.array(
            [round(remainder) for _, remainder in target_splits], pa.int64()
        ),
    }
    return doc_sizes.sparkSession.createDataFrame(pa.table(columns))


def _build_source_streams(documents: DataFrame, seed: int) -> DataFrame:
    """Return one row per sampled copy of a document, with its ``repeat`` and starting word ``offset`` in the stream.

    The final, partial pass takes documents while they fit. If a long document leaves a gap, the remaining ones are
    reordered with short documents first. The best fit for any gap still left is then added, if that brings the source
    closer to its target.
    """
    random_order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    fits = F.expr("preceding + size <= remainder")

    def get_overflow_docs(streams: DataFrame) -> DataFrame:
        gaps = (
            streams.filter(~fits)
            .groupBy("tape")
            .agg(F.max(F.col("remainder") - F.col("preceding")).alias("gap"))
        )
        # Safe to broadcast: there is one row per source, and the source count was checked against MAX_SOURCES.
        return streams.filter(~fits).join(F.broadcast(gaps), "tape")

    ordered_docs = materialize(
        with_running_total(documents, ["tape"], random_order, F.col("size")).drop(
            "total"
        )
    )
    overflow = get_overflow_docs(ordered_docs).withColumn(
        "is_long", 4 * F.col("size") > F.col("gap")
    )
    overflow = with_running_total(
        overflow.drop("preceding"), ["tape"], ["is_long", *random_order], F.col("size")
    )
    overflow = materialize(
        overflow.withColumn("preceding", F.expr("remainder - gap + preceding")).select(
            *ordered_docs.columns
        )
    )
    best_fit = F.min_by(
        "preceding", F.struct(F.abs(F.col("size") - F.col("gap")), "preceding")
    ).alias("filler")
    fillers = (
        get_overflow_docs(overflow)
        .filter("size < 2 * gap")
        .groupBy("tape", "gap")
        .agg(best_fit)
    )
    candidates = (
        ordered_docs.filter(fits)
        .unionByName(overflow)
        .join(F.broadcast(fillers), "tape", "left")
    )

    is_filler = F.col("preceding").eqNullSafe(F.col("filler"))
    num_copies = F.col("passes") + (fits | is_filler).cast("int")
    samples = candidates.filter(num_copies > 0).withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), num_copies - 1))
    )
    in_gap = is_filler & (F.col("repeat") == F.col("passes"))
    offset_in_pass = F.when(in_gap, F.col("remainder") - F.col("gap")).otherwise(
        F.col("preceding")
    )
    offset = F.col("repeat") * F.col("source_size") + offset_in_pass
    return samples.select(
        "source", "tape", "doc_id", "size", "repeat", offset.alias("offset")
    )


def _assign_blocks_to_shards(
    spark: SparkSession, block_counts: list[int], shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every (``tape``, ``block``). Shards take disjoint ranges of each permuted stream."""
    quotas = np.array(block_counts, np.int64)
    if quotas.sum() >= _MAX_BLOCKS:
        raise ValueError(f"the mix has {quotas.sum()} blocks; choose larger ones")
    rng = np.random.default_rng(seed)

    def sample_coprime_stride(quota: int) -> int:
        while math.gcd(stride := int(rng.integers(1, max(quota, 2))), quota) != 1:
            pass
        return stride

    strides = np.array(list(map(sample_coprime_stride, block_counts)))
    shifts = rng.integers(0, np.maximum(quotas, 1))

    def assign_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                preceding_counts, shard_counts = compute_shard_allocation(
                    quotas, shard, shard_blocks, seed
                )
                stream_ids = offsets_to_parent_indices(
                    offsets := lengths_to_offsets(shard_counts)
                )
                slots = (
                    preceding_counts[stream_ids]
                    + np.arange(len(stream_ids))
                    - offsets[stream_ids]
                )
                blocks = (slots * strides[stream_ids] + shifts[stream_ids]) % quotas[
                    stream_ids
                ]
                yield pa.record_batch(
                    {
                        "shard": np.full(len(stream_ids), shard),
                        "tape": stream_ids,
                        "block": blocks,
                    }
                )

    ship_library(spark)
    shards = spark.range(-(-int(quotas.sum()) // shard_blocks))
    return materialize(
        shards.mapInArrow(assign_blocks, "shard BIGINT, tape BIGINT, block BIGINT")
    )
