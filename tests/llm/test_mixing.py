from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartledger.llm.mixing import (
    plan_mix,
    compute_shard_allocation,
    compute_source_targets,
)
from tests.support import make_df, collect_sorted_rows

SCHEMA = "doc_id BIGINT, source STRING, text STRING"
WEIGHTS = {"hot": 1, "small": 50, None: 1, "blank": 1}


def test_redistributes_excess_from_capped_sources():
    assert compute_source_targets([10, 100, 890, 0], [5, 2, 1, 5], 1.5, 2) == [
        20,
        200,
        1280,
        0,
    ]
    assert compute_source_targets([100, 100, 100], [3, 1, 0], 0.5, 2) == [
        112.5,
        37.5,
        0,
    ]
    assert compute_source_targets([10, 10], [1, 1], 5, 2) == [20, 20]


def test_shard_allocation_splits_quotas_exactly_into_full_shards():
    quotas = np.array([700, 0, 1, 299, 13])
    allocated = np.zeros(5, int)
    for shard in range(102):
        offsets, counts = compute_shard_allocation(quotas, shard, 10, seed=3)
        assert np.array_equal(offsets, allocated) and counts.sum() == (
            10 if shard < 101 else 3
        )
        allocated += counts
    assert np.array_equal(allocated, quotas)


def test_shard_allocation_follows_hypergeometric_distribution():
    counts = [
        compute_shard_allocation(np.array([30, 70]), 3, 20, seed)[1][0]
        for seed in range(1500)
    ]
    assert np.mean(counts) == pytest.approx(6, abs=0.15)
    assert np.var(counts) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(0)
    sources = rng.choices(["hot", "small", None, "unweighted"], [10, 1, 4, 2], k=900)
    rows = [
        (doc_id, source, "w\t" * rng.randrange(60))
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (None, "small", "no id"),
        (-1, "small", "twice"),
        (-1, "small", "twice"),
        (-2, "small", "w " * 3000),
    ]
    rows += [(-3, "blank", None), (-4, "blank", " \n")]
    return make_df(spark, SCHEMA, rows).withColumn("size", F.lit("caller's"))


def build_mix_plan(df):
    return plan_mix(
        df, WEIGHTS, share=1.0, max_repeats=2, block_words=200, shard_blocks=20
    )


@pytest.fixture(scope="module")
def mix(corpus):
    return build_mix_plan(corpus)


def test_sampling_approximates_source_targets_with_balanced_repeats(mix):
    documents = mix.documents.collect()
    draws = mix.draws.collect()
    draw_counts = Counter((row.source, row.doc_id) for row in draws)
    for source, target in {row.source: row.target for row in documents}.items():
        assert (
            abs(sum(row["size"] for row in draws if row.source == source) - target) <= 2
        )
        repeat_counts = [
            draw_counts[source, row.doc_id]
            for row in documents
            if row.source == source and row["size"]
        ]
        assert (
            set(repeat_counts)
            == {
                "hot": {0, 1},
                "small": {2},
                None: {1, 2},
                "unweighted": {0},
                "blank": set(),
            }[source]
        )
    assert len({(row.shard, row.position) for row in draws}) == len(draws)
    assert all(
        len({row.source for row in draws if row.shard == shard}) == 3
        for shard in range(7)
    )


def test_mix_plan_is_independent_of_partitioning(corpus, mix):
    assert collect_sorted_rows(
        build_mix_plan(corpus.repartition(5)).draws
    ) == collect_sorted_rows(mix.draws)


def test_apply_preserves_columns_and_returns_shuffled_shards(corpus, mix):
    mixed_rows = mix.apply(corpus, place="place").collect()
    assert {row["size"] for row in mixed_rows} == {"caller's"}
    assert [
        sum(row.text == text for row in mixed_rows) for text in ("no id", "twice")
    ] == [2, 4]
    first_shard = [row for row in mixed_rows if row.place.shard == 0]
    assert [row.place.position for row in first_shard] == sorted(
        row.place.position for row in first_shard
    )
    assert (
        sum(
            prev.source != curr.source
            for prev, curr in zip(first_shard, first_shard[1:])
        )
        > len(first_shard) / 3
    )


def test_empty_input_produces_empty_mix(spark):
    empty_df = make_df(spark, SCHEMA, [])
    assert build_mix_plan(empty_df).apply(empty_df).collect() == []
