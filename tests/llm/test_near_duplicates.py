from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartledger.llm import near_duplicates
from chartledger.llm.batches import lengths_to_offsets
from chartledger.llm.minhash import compute_signatures
from chartledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, make_df


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def cluster_by_brute_force(texts, shingle_size: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingles), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 80 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(component_ids)
    ]


@pytest.mark.parametrize("shared, own", [(2, 1), (8, 1), (300, 100)])
def test_minhash_match_rate_approximates_jaccard_similarity(shared, own):
    pair_hashes = np.random.default_rng(0).integers(
        0, 2**64, (300, shared + 2 * own), np.uint64
    )
    hash_sets = np.concatenate([pair_hashes[:, own:], pair_hashes[:, :-own]])
    signatures = compute_signatures(
        hash_sets.ravel(), lengths_to_offsets([shared + own] * len(hash_sets)), 240
    )
    assert (signatures[:300] == signatures[300:]).mean() == pytest.approx(
        shared / (shared + 2 * own), abs=0.01
    )


def test_groups_match_brute_force_clustering(spark):
    rng = Random(0)
    base_text = prose(rng, 120)
    boilerplate = prose(rng, 60)
    long_text = prose(rng, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "SAME",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 50),
        *[base_text] * 20,
    ]
    texts += [apply_random_edits(rng, base_text, rng.randrange(9)) for _ in range(150)]
    texts += [f"{boilerplate} {prose(rng, rng.randrange(40))}" for _ in range(60)]
    # Add a pair exactly at the Jaccard threshold and a transitive chain with dissimilar endpoints.
    texts += ["a b c d e f g", "a b c d e f g h", prose(rng, 200)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts, "digest", "kept", "root"),
        SimilarityConfig(shingle_words=4),
    )
    assert_same_rows(groups_df, cluster_by_brute_force(texts, 4))


def test_links_similar_bucket_members_that_do_not_match_the_centre(spark, monkeypatch):
    def assign_single_bucket(originals_df):
        return originals_df.filter("doc_id > 0").selectExpr(
            "0L AS bucket", "doc_id", "0L AS centre"
        )

    monkeypatch.setattr(near_duplicates, "_spokes", assign_single_bucket)
    rng = Random(1)
    base_texts = [prose(rng, num_words) for num_words in (100, 100, 30, 9)]
    texts = [
        base_texts[0],
        *(
            apply_random_edits(rng, rng.choice(base_texts), rng.randrange(6))
            for _ in range(150)
        ),
    ]
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts)),
        cluster_by_brute_force(texts, 5),
    )


def test_large_group_avoids_quadratic_comparisons(spark, monkeypatch):
    def confirm_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_confirm(candidates_df, *args)

    original_confirm = near_duplicates._confirm
    candidate_counts = []
    base_text = prose(Random(2), 100)
    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    duplicates_df = spark.range(6000).selectExpr(
        "id AS doc_id", f"concat('{base_text} ', id div 2) AS text"
    )
    assert find_near_duplicate_groups(duplicates_df).filter("kept").count() == 1
    assert sum(candidate_counts) < 2 * 3000


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (1, "x y"),
        (1, "x y"),
        (2, "X  y"),
        (3, None),
        (4, ""),
        (None, "x y"),
        (5, "p"),
        (5, "q"),
        (6, "q"),
    ]
    docs_df = make_df(spark, "doc_id BIGINT, text STRING", rows).withColumn(
        "kept", F.lit("caller's")
    )
    expected = [(1, "x y"), (3, None), (4, ""), (None, "x y"), (5, "q")]
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, "caller's") for row in expected]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
