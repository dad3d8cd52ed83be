from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartledger.llm.fingerprints import (
    Winnowing,
    add_fingerprints,
    find_earlier_occurrences,
    likeness,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_ordered_column, prose
from tests.support import make_df


@pytest.mark.parametrize("window", [1, 2, 5, 16])
def test_winnowing_selects_rightmost_minimum_per_window(window):
    rng = np.random.default_rng(window)
    for count in [0, 1, 3, 60] * 10:
        hashes = rng.integers(-2, 3, count)
        spans = [
            range(start, min(start + window, count))
            for start in range(max(count - window + 1, bool(count)))
        ]
        expected = {
            min(span, key=lambda index: (hashes[index], -index)) for span in spans
        }
        assert Winnowing(window=window).select(hashes).tolist() == sorted(expected)


def test_rolling_hash_matches_standalone_ngram_hash():
    winnowing = Winnowing(gram=5)
    text = "rolling 🎉 hashes\0 roll, rolling"
    assert winnowing.hashes(text).tolist() == [
        winnowing.hashes(text[i : i + 5])[0] for i in range(len(text) - 4)
    ]


def test_finds_all_shared_passages_of_guaranteed_length(spark):
    rng, winnowing = Random(0), Winnowing()

    def generate_text(length: int) -> str:
        return "".join(rng.choices("abcdefghijklmnop🎉é", k=length))

    source_text = generate_text(5000)
    length = winnowing.gram + winnowing.window - 1
    starts = [
        0,
        len(source_text) - length,
        *rng.sample(range(len(source_text) - length), 60),
    ]
    texts = [
        source_text,
        *(
            generate_text(rng.randrange(50))
            + source_text[start : start + length]
            + generate_text(start % 50)
            for start in starts
        ),
    ]
    matches = find_earlier_occurrences(
        add_fingerprints(documents(spark, texts), fingerprint="text")
    ).collect()
    assert {match.doc_id for match in matches if match.origin_id == 0} == set(
        range(1, len(texts))
    )
    for doc_id, position, origin_id, origin_position in matches:
        assert (
            texts[doc_id][position:][: winnowing.gram]
            == texts[origin_id][origin_position:][: winnowing.gram]
        )


def test_similarity_approximates_text_overlap(spark):
    first, second, third = (prose(Random(seed), 100_000) for seed in range(3))
    pairs = [
        (first, first),
        (first + second, first + third),
        (first, second),
        (None, ""),
        ("", "a"),
    ]
    pairs_df = make_df(
        spark,
        "doc_id INT, a STRING, b STRING",
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
    )
    similarity_df = add_fingerprints(pairs_df, a="a", b="b").withColumn(
        "likeness", likeness(F.col("a"), F.col("b"))
    )
    assert collect_ordered_column(similarity_df, "likeness") == pytest.approx(
        [1, 1 / 3, 0, 1, 0], abs=0.04
    )


def test_fingerprints_match_only_for_identical_edge_case_texts(spark):
    digests = collect_ordered_column(
        add_fingerprints(documents(spark, EDGE_CASE_TEXTS, "print"), print="text"),
        "print.digest",
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert list(map(digests.index, digests)) == list(map(texts.index, texts))
    assert add_fingerprints(documents(spark, []), print="text").collect() == []
