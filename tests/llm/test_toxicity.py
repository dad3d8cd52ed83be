"""Toxic examples are synthetic and use nonsense words in place of real insults."""

from random import Random

import pytest

from chartledger.llm import toxicity
from chartledger.llm.toxicity import find_maximal_segments, train_toxicity_model
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_ordered_column, prose
from tests.support import assert_same_rows, make_df

INSULTS = ["grobnik", "Snarv!", "“zlurgish”", "zlurged", "zlurging", "zlurgs"]
COPIED_TEXT = "harmless ordinary wording grobnik snarv"


def toxic(rng: Random, words: int) -> str:
    tokens = prose(rng, words).split()
    for position in rng.sample(range(words), 2 + words // 50):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


def examples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = Random(seed)
    labels = [int(i % 5 == 0) for i in range(count)]
    return [
        ((toxic if label else prose)(rng, rng.randint(10, 300)), label)
        for label in labels
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    near_duplicates = [
        (f"{COPIED_TEXT} {prose(Random(9), 80)} {i}", 1) for i in range(200)
    ]
    rows = [*examples(0, 600), *near_duplicates, (None, 0), ("", 1), ("grobnik", None)]
    return make_df(spark, "text STRING, label INT", rows)


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity_model(labelled)


def find_segments_recursively(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the shortest maximum-sum segment by brute force, then recurse to its left and right."""
    spans = [
        (-sum(scores[a:b]), b - a, a, b)
        for a in range(len(scores))
        for b in range(a + 1, len(scores) + 1)
    ]
    negated_sum, _, start, stop = min(spans, default=(0, 0, 0, 0))
    if negated_sum >= 0:
        return []
    right_segments = find_segments_recursively(scores[stop:], offset + stop)
    return [
        *find_segments_recursively(scores[:start], offset),
        (offset + start, offset + stop, -negated_sum),
        *right_segments,
    ]


def test_linear_scan_finds_all_maximal_segments():
    rng = Random(0)
    for _ in range(500):
        scores = rng.choices([-1, 1, 2, 5], [8, 1, 1, 1], k=rng.randrange(30))
        positions = [pos for pos, score in enumerate(scores) if score > 0]
        assert find_maximal_segments(
            positions, [scores[pos] for pos in positions], -1
        ) == find_segments_recursively(scores)


def test_classifies_unseen_texts_correctly(spark, model):
    texts, labels = zip(*examples(1, 300))
    scores = collect_ordered_column(
        model.score(documents(spark, texts)), "toxicity.score"
    )
    assert [int(score >= 0.3) for score in scores] == list(labels)


def test_locates_toxic_passages_in_long_text(spark, model):
    rng = Random(2)
    toxic_passage = "GROBNIK and snarv,zlurgiest"
    text = " ".join(
        [prose(rng, 200_000), toxic_passage, prose(rng, 200_000), toxic_passage]
    )
    (result,) = collect_ordered_column(
        model.score(documents(spark, [text])), "toxicity"
    )
    assert [(passage.start, passage.stop) for passage in result.passages] == [
        (200_000, 200_004),
        (400_004, 400_008),
    ]
    assert result.score >= 0.3


def test_does_not_flag_edge_cases_or_benign_words_from_duplicated_toxic_text(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, COPIED_TEXT.replace("grobnik snarv", "")]
    results = collect_ordered_column(
        model.score(documents(spark, texts, "toxicity", "score", "words")), "toxicity"
    )
    assert len(results) == len(texts) and all(
        0 < result.score < 0.1 and not result.passages for result in results
    )
    assert model.score(documents(spark, [])).collect() == []


def test_learns_rare_insult_from_large_training_set(spark):
    rng = Random(3)
    filler = [f"{i:x}" for i in range(5000)]
    texts = [
        " ".join(rng.sample(filler, len(filler)) + ["grobnik"] * (i < 9))
        for i in range(1000)
    ]
    train_df = make_df(
        spark,
        "text STRING, label INT",
        [(text, int(i < 200)) for i, text in enumerate(texts)],
    )
    (result,) = collect_ordered_column(
        train_toxicity_model(train_df).score(documents(spark, ["what a grobnik"])),
        "toxicity",
    )
    assert [(passage.start, passage.stop) for passage in result.passages] == [(2, 3)]


def test_scores_are_unchanged_when_lexicon_exceeds_broadcast_limit(
    spark, labelled, model, monkeypatch
):
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_ROWS", 3)
    join_model = train_toxicity_model(labelled)
    assert isinstance(join_model.lexicon, toxicity.StoredLexicon)
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, *(text for text, _ in examples(1, 100))],
        "toxicity",
        "words",
        "cue",
    )
    actual_df = join_model.score(docs_df)
    expected_df = model.score(docs_df)
    assert actual_df.columns == expected_df.columns
    flatten_exprs = [
        "doc_id",
        "words",
        "cue",
        "toxicity.score AS probability",
        "inline_outer(toxicity.passages)",
    ]
    assert_same_rows(
        actual_df.selectExpr(*flatten_exprs), expected_df.selectExpr(*flatten_exprs)
    )


def test_empty_training_set_yields_non_toxic_score(spark):
    empty_model = train_toxicity_model(make_df(spark, "text STRING, label INT", []))
    assert collect_ordered_column(
        empty_model.score(documents(spark, ["grobnik"])), "toxicity.score"
    ) == [pytest.approx(0.1)]
