import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartledger.llm.neighbours import CollisionIndex, find_nearest_neighbours
from tests.support import assert_same_rows, make_df

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def generate_vectors(kind: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    gaussian = rng.normal(size=(count, 2 if kind == "plane" else 48))
    if kind == "clustered":
        return gaussian[rng.integers(0, 12, count)] + 0.1 * gaussian
    if kind == "uneven":
        return gaussian * rng.lognormal(size=(count, 1))
    return gaussian / np.linalg.norm(gaussian, axis=1)[:, None]


@pytest.mark.parametrize("kind", ["sphere", "clustered", "uneven", "plane"])
def test_single_index_recall_is_at_least_90_percent(kind):
    vectors = generate_vectors(kind, 5000)
    index, hits = CollisionIndex(vectors), 0
    for query in vectors[:50]:
        neighbour_indices, _ = index.search(query, 20, np.zeros(len(vectors), bool))
        hits += len(set(neighbour_indices) & set(np.argsort(-vectors @ query)[:20]))
    assert hits >= 0.9 * 50 * 20


def test_shards_and_blocks_are_merged_into_one_ranking(spark):
    vectors = generate_vectors("sphere", 2000)
    vectors[1::3] = vectors[0]
    vectors_df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        20,
        shard_rows=700,
        block_rows=40,
    )
    rankings = (
        neighbours_df.toArrow().to_pandas().sort_values("rank").groupby("query_id")
    )

    hits = 0
    for query_id, rows in rankings:
        dot_products = (vectors * vectors[query_id]).sum(axis=1)
        dot_products[query_id] = -math.inf
        assert list(rows["rank"]) == list(range(1, 21)) and np.array_equal(
            rows.score, dot_products[rows.vec_id]
        )
        hits += len(
            set(rows.vec_id) & set(np.argsort(-dot_products, kind="stable")[:20])
        )
    assert len(rankings) == 100 and hits >= 0.95 * 100 * 20
    assert list(rankings.get_group(0).vec_id) == list(range(1, 61, 3))


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [1e-300, 1e150]),
        (3, [1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = make_df(
        spark, SCHEMA, [*rows, *enumerate(invalid_vectors, start=10)]
    ).withColumn("shard", F.lit("caller's"))
    expected = [(0, 1, 2, 1e-300), (0, 2, 1, -2.0), (1, 1, 2, -2e-300), (1, 2, 0, -2.0)]
    assert_same_rows(
        find_nearest_neighbours(vectors_df, vectors_df.where("vec_id != 2"), 20),
        expected,
    )
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df, 20).collect() == []
