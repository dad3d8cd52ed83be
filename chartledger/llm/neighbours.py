"""Approximate maximum inner product search using locality-sensitive hashing (LSH) with collision counting.

Vectors are projected onto random directions, and each projection is stored as a sorted array. A query defines a window
centred on its own value in every projection. Vectors that fall into enough windows become candidates and are scored
exactly. The windows widen until the stopping condition is met, which emulates rehashing at a larger radius without
building another index (virtual rehashing; Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest
Neighbor Search", 2015). One extra coordinate gives all vectors the same norm, which reduces maximum inner product
search to nearest neighbour search (Neyshabur and Srebro, 2015).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard and
searches it for one block, because rebuilding a shard's index is faster than transferring it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from chartledger.llm.shipping import ship_library
from chartledger.operators.ordering import top_n

# Window half-width, in standard deviations of the projected distance of a vector at the search radius.
_COLLISION_WINDOW = 1.25
_FIRST_RADIUS, _GROWTH = 0.5, 1.3


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters: the number of random projections (``lines``) and the collision count tolerance (``slack``).

    ``slack`` is the number of standard deviations by which a neighbour's collision count may fall below its expected
    value. A larger ``slack`` improves recall but scores more candidates; more projections yield fewer candidates.
    """

    lines: int = 64
    slack: float = 1.0
    seed: int = 0

    @property
    def threshold(self) -> int:
        prob = math.erf(_COLLISION_WINDOW / math.sqrt(2))
        return max(
            1,
            math.floor(
                self.lines * prob
                - self.slack * math.sqrt(self.lines * prob * (1 - prob))
            ),
        )


class CollisionIndex:
    """Index of one shard's sorted projections. Vectors must have the same dimension; input order breaks ties."""

    def __init__(self, vectors: np.ndarray, config: LshConfig = LshConfig()):
        self._vectors = vectors
        self._threshold = config.threshold
        self._scaled = scaled = _scale_to_unit_ball(vectors)
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))]
        )
        self._lines = _sample_orthogonal_projections(config, augmented.shape[1])
        projections = self._lines @ augmented.T
        order = np.argsort(projections, axis=1)
        # Projected values lie in [-1, 1] and windows in [-5, 5], so projections spaced 10 apart can share one array.
        self._origins = 10.0 * np.arange(config.lines)
        self._sorted = (
            np.take_along_axis(projections, order, axis=1) + self._origins[:, None]
        ).ravel()
        # A window is a contiguous range of a sorted array, so a vector's rank determines whether it collides.
        self._places = np.argsort(order, axis=1).astype(
            np.min_scalar_type(len(vectors))
        )
        self._offsets = np.empty_like(self._places)
        self._terms = np.empty_like(vectors)

    def search(
        self, query: np.ndarray, k: int, exclude_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and inner products of the top ``k`` vectors found outside ``exclude_mask``."""
        unit_query = _scale_to_unit_ball(query[None])[0]
        centres = self._lines[:, :-1] @ unit_query + self._origins
        scale = _COLLISION_WINDOW / math.sqrt(self._lines.shape[1])
        base_offsets = len(self._vectors) * np.arange(len(centres))
        unseen = ~exclude_mask
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        k = min(k, np.count_nonzero(unseen))
        radius = _FIRST_RADIUS
        while k:
            bounds = (
                np.searchsorted(
                    self._sorted, [centres - scale * radius, centres + scale * radius]
                )
                - base_offsets
            )
            counts = self._collisions(*bounds.astype(self._places.dtype)[:, :, None])

            candidates = np.flatnonzero((counts >= self._threshold) & unseen)
            unseen[candidates] = False
            terms = self._vectors.take(
                candidates, axis=0, out=self._terms[: len(candidates)], mode="clip"
            )
            terms *= query
            rows = np.append(rows, candidates)
            scores = np.append(scores, terms.sum(axis=1))
            if len(rows) > k:
                meets_cutoff = ~(scores < np.partition(scores, -k)[-k])
                rows = rows[meets_cutoff]
                scores = scores[meets_cutoff]
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]

            kth_distance = (
                self._distance(rows[-1], unit_query) if len(rows) == k else math.inf
            )
            if kth_distance <= radius:
                break
            # Collision counts grow no faster than the windows, so low counts allow a larger radius increase.
            kth_count = int(np.partition(counts.astype(np.int32), -k)[-k])
            radius = min(
                kth_distance,
                4 / scale,
                radius * _GROWTH * max(1, self._threshold / (kth_count + 1)),
            )
        return rows, scores

    def _collisions(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Count the windows containing each vector. Ranks below a window's start wrap to a large unsigned offset."""
        in_window = (
            np.subtract(self._places, starts, out=self._offsets) < stops - starts
        ).view(np.uint8)
        return in_window.sum(axis=0, dtype=np.min_scalar_type(len(in_window)))

    def _distance(self, row: int, unit_query: np.ndarray) -> float:
        return math.sqrt(max(0, 2 - 2 * self._scaled[row] @ unit_query))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: LshConfig = LshConfig(),
    shard_rows: int = 8192,
    block_rows: int = 512,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id. Scores
    are exact in double precision, and ties go to the smaller id. All vectors are indexed and candidates are not capped.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or contains a null or non-finite value.
    Only vectors of equal dimension are compared. Valid rows are deduplicated by id, keeping the lexicographically
    greatest vector.
    """
    ship_library(vectors.sparkSession)
    shards, blocks = (
        max(1, -(-df.count() // size))
        for df, size in ((vectors, shard_rows), (queries, block_rows))
    )

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        tiled_df = (
            _clean_vectors(df)
            .withColumns(
                {
                    bucket_col: F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int"),
                    "length": F.size("embedding"),
                }
            )
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
        )
        # Tiles (shard-block pairs) are small but compute-heavy, so their partitions must not be coalesced by size.
        return tiled_df.repartition(
            shards * blocks, "shard", "block", "length"
        ).groupBy("shard", "block", "length")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard) and len(block):
            shard = shard.sort_by("vec_id")
            ids = shard["vec_id"].to_numpy()
            index = CollisionIndex(_to_matrix(shard), config)
            for query_id, query in zip(block["vec_id"].to_numpy(), _to_matrix(block)):
                rows, scores = index.search(query, k, ids == query_id)
                matches.append((np.full(len(rows), query_id), ids[rows], scores))
        return pa.table(
            list(map(np.concatenate, zip(*matches))),
            names=["query_id", "vec_id", "score"],
        )

    cogrouped = group_by_tile(vectors, "shard", shards, "block", blocks).cogroup(
        group_by_tile(queries, "block", blocks, "shard", shards)
    )
    matches_df = cogrouped.applyInArrow(
        search_tile, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    top_k_df = top_n(matches_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .cast(pa.float64())
        .to_numpy()
        .reshape(len(table), -1)
    )


def _scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by the same factor so that the largest norm is 1, avoiding overflow on extreme values."""
    vectors = vectors / np.abs(vectors).max()
    return vectors / np.linalg.norm(vectors, axis=1).max()


def _sample_orthogonal_projections(config: LshConfig, dimensions: int) -> np.ndarray:
    """Sample random unit vectors in orthogonal groups, which estimate distances better than independent vectors."""
    rng = np.random.default_rng(config.seed)
    shape = dimensions, min(dimensions, config.lines)
    groups = [
        np.linalg.qr(rng.normal(size=shape))[0].T
        for _ in range(0, config.lines, dimensions)
    ]
    return np.concatenate(groups)[: config.lines]
