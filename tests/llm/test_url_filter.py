"""All URLs in these tests are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from chartledger.llm.url_filter import Rule, train_url_classifier
from tests.llm.support import prose
from tests.support import make_df, get_executed_plan, collect_sorted_rows

RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("allow", "a.test", "/bb"),
    Rule("block", "b.a.test", "/"),
]


def make_labelled_urls_df(spark, seed: int):
    rng = Random(seed)
    rows = [(None, 0), ("https://unlabelled.test/", None)]
    for i in range(400):
        words = prose(rng, 3).replace(".", "").split()
        if i % 2:
            words[rng.randrange(3)] += rng.choice(["casino", "-pills", "bets"])
        rows.append(("https://{}-{}.test/{}".format(*words), i % 2))
    return make_df(spark, "url STRING, label INT", rows).coalesce(2)


@pytest.fixture(scope="module")
def classifier(spark):
    return train_url_classifier(make_labelled_urls_df(spark, seed=0))


def test_classifies_unseen_urls_without_python_udf_or_shuffle(spark, classifier):
    classified_df = classifier.judge(make_labelled_urls_df(spark, seed=1).dropna())
    assert classified_df.filter("(verdict = 'block') != (label = 1)").count() <= 8
    assert not any(
        operator in get_executed_plan(classified_df)
        for operator in ("Exchange", "EvalPython")
    )


def test_longest_matching_rule_takes_precedence(spark, classifier):
    expected = [
        (
            "HTTP://WWW.Example.ORG/es/A?x=/y#z",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "http://casino-bets.org/a://b\n",
            "casino-bets.org",
            "/a://b\n",
            "org/",
            "allow",
        ),
        ("http://casino-bets.org?/", "casino-bets.org", "", None, "block"),
        ("ftp://É.forg/", "É.forg", "/", None, "allow"),
        ("://b.a.test/bb", "b.a.test", "/bb", "b.a.test/", "block"),
        ("x://org/" + "ta" * 100_000, "org", "/" + "ta" * 100_000, "org/", "allow"),
        *((url, "", "", None, "allow") for url in ["example.org/es/", "", None, None]),
    ]
    pages_df = make_df(spark, "url STRING", [row[:1] for row in expected])
    pages_df = pages_df.withColumns(
        {
            name: F.lit(1)
            for name in ("host", "verdict", "features", "probability", "prediction")
        }
    )
    assert collect_sorted_rows(
        classifier.judge(pages_df, RULES).select(
            "url", "host", "path", "rule", "verdict"
        )
    ) == collect_sorted_rows(expected)
    assert classifier.judge(pages_df.limit(0), RULES).collect() == []


def test_rejects_single_class_training_set(spark):
    with pytest.raises(ValueError):
        train_url_classifier(make_labelled_urls_df(spark, seed=0).filter("label = 1"))
