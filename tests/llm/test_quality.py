"""Low-quality examples are synthetic, generated by corrupting clean texts."""

from random import Random

import numpy as np
import pytest

from chartledger.llm.quality import train_quality_model
from chartledger.llm.sampling import bounded_sample
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_ordered_column, prose
from tests.support import make_df, collect_sorted_rows

CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " ~ "),
    lambda text: " ".join(sorted(text.split()[:5] * 15)),
]


def examples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = Random(seed)
    texts = [prose(rng, rng.randint(20, 150)) for _ in range(count)]
    return [
        (text, 1) if i % 3 else (rng.choice(CORRUPTIONS)(text), 0)
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    return make_df(
        spark,
        "text STRING, label INT",
        [*examples(0, 200), (None, 0), ("text", None), ("text", 7)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_quality_model(labelled)


def test_classifies_unseen_texts_correctly(spark, model):
    texts, labels = zip(*examples(1, 300))
    assert [
        round(score)
        for score in collect_ordered_column(
            model.score(documents(spark, texts)), "score"
        )
    ] == list(labels)


def test_score_depends_only_on_full_text(spark, model):
    clean_text = prose(Random(2), 20_000)
    texts = [*EDGE_CASE_TEXTS, clean_text, clean_text + clean_text.upper() * 20]
    scores = collect_ordered_column(
        model.score(documents(spark, texts, "score", "label")), "score"
    )
    assert all(0 <= score <= 1 for score in scores) and len(set(scores[:4])) == 1
    assert scores[-2] > 0.5 > scores[-1]
    assert (
        collect_ordered_column(
            model.score(documents(spark, texts[::-1]).coalesce(1)), "score"
        )
        == scores[::-1]
    )
    assert model.score(documents(spark, [])).collect() == []


def test_training_is_invariant_to_row_order_and_duplicates(labelled, model):
    assert np.array_equal(
        train_quality_model(labelled.union(labelled).repartition(5)).embeddings,
        model.embeddings,
    )


def test_empty_training_set_yields_neutral_score(spark, labelled):
    assert collect_ordered_column(
        train_quality_model(labelled.limit(0)).score(documents(spark, ["a"])), "score"
    ) == [0.5]


@pytest.mark.parametrize(
    "max_rows, max_bytes, expected", [(7, 1000, 7), (50, 31, 10), (50, 2, 0)]
)
def test_bounded_sample_respects_row_and_byte_limits(
    spark, max_rows, max_bytes, expected
):
    texts_df = spark.range(100, 200).selectExpr("string(id) AS text")
    assert (
        len(
            collect_sorted_rows(
                bounded_sample(texts_df, "text", max_rows, max_bytes, seed=0)
            )
        )
        == expected
    )
