"""Tests for HTML text extraction. All pages, including the malformed ones, are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartledger.llm.html_blocks import parse_leaf_blocks
from chartledger.llm.html_extraction import (
    LabelledSequences,
    train_main_text_model,
    viterbi,
)
from tests.llm.support import prose
from tests.support import make_df, collect_sorted_rows


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <B>b</b>c<br>d\n\te<P>f", ["a bc d e", "f"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x41; &copy 1 < 2", ["<p> &amp; éA © 1 < 2"]),
        (
            '<title>t</title><script>"</p><p>"</SCRIPT><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<a title="a > b" href=x>link</a><svg/><div>d</div>e</div></p>f',
            ["link", "d", "e", "f"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", list("abcde")),
        (
            '<div hidden><div>x</div>y</div>a<span style="display: none"><span>x</span>y</span>b',
            ["ab"],
        ),
        ("<p>a<span hidden>never closed<p>b<div class='cut", ["a", "b"]),
    ],
)
def test_parses_blocks_from_edge_case_html(html, blocks):
    assert [block.text for block in parse_leaf_blocks(html)] == blocks


def score_labels(labels, emissions, boundary_types, transitions) -> float:
    edges = zip(boundary_types[1:], labels, labels[1:])
    return np.dot(labels, emissions) + sum(
        transitions[boundary_type][prev][curr] for boundary_type, prev, curr in edges
    )


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    for length in [1, 2, 7] * 20:
        emissions = rng.normal(size=length).tolist()
        transitions = rng.normal(size=(2, 2, 2)).tolist()
        chain = emissions, rng.integers(0, 2, length), transitions
        assert tuple(viterbi(*chain)) == max(
            product([0, 1], repeat=length),
            key=lambda labels: score_labels(labels, *chain),
        )


def test_log_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 1, 5, 8])
    features = rng.integers(0, 3, 8)
    boundary_types = rng.integers(0, 2, 8)
    labels = rng.integers(0, 2, 8)

    def log_likelihood(weights) -> float:
        total = 0
        for page in map(slice, bounds, bounds[1:]):
            chain = (
                weights[features[page]],
                boundary_types[page],
                weights[-8:].reshape(2, 2, 2),
            )
            all_scores = [
                score_labels(candidate, *chain)
                for candidate in product([0, 1], repeat=len(labels[page]))
            ]
            total += score_labels(labels[page], *chain) - np.logaddexp.reduce(
                all_scores
            )
        return total

    weights = rng.normal(size=11)
    numerical_gradient = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(11)
    ]
    assert LabelledSequences(
        bounds, np.arange(8), features, boundary_types, labels
    ).gradient(weights) == pytest.approx(numerical_gradient, abs=1e-6)


def make_pages_df(spark, seed: int):
    rng, rows = Random(seed), []

    def render_section(tag: str, css_class: str, content: str) -> str:
        return (
            f"<{tag}>{content}</{tag}>"
            if rng.random() < 0.5
            else f'<div class="{css_class}">{content}</div>'
        )

    def render_paragraphs(texts) -> str:
        return "".join(f"<p>{text}</p>" for text in texts)

    for _ in range(60):
        title, *body = (
            prose(rng, rng.randint(2, 50)) for _ in range(rng.randint(2, 6))
        )
        sections = [
            render_section(
                "nav", "menu", '<a href="/">Home</a> <a href="/a">About</a>'
            ),
            render_section("aside", "sidebar", render_paragraphs([prose(rng, 40)])),
            render_section(
                "footer",
                "comments",
                render_paragraphs(prose(rng, 80) for _ in range(3)),
            ),
            render_section(
                "article",
                "story",
                f"<h1>{title}</h1>{render_paragraphs(body)}<div class=ad>{prose(rng, 20)}</div>",
            ),
        ]
        rows.append(("".join(rng.sample(sections, 4)), "\n\n".join([title, *body])))
    return make_df(
        spark,
        "html STRING, text STRING",
        [*rows, (None, None), ("<nav>only a menu</nav>", None)],
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_main_text_model(make_pages_df(spark, seed=0))


def test_extracts_articles_from_unseen_pages(spark, model):
    extracted_df = model.extract(make_pages_df(spark, seed=1), into="found")
    assert extracted_df.filter("found != coalesce(text, '')").collect() == []


def test_handles_empty_large_and_deeply_nested_pages(spark, model):
    sentence = "A paragraph of the article that is long enough to be one."
    large_html = "<article>" + f"<p>{sentence}" * 20_000
    nested_html = "<div>" * 20_000 + f"<article><p>{sentence}"
    pages_df = make_df(
        spark,
        "page_id INT, html STRING",
        enumerate([None, "", "<<<", large_html, nested_html, nested_html]),
    )
    texts = dict(
        collect_sorted_rows(
            model.extract(pages_df.withColumn("text", F.lit(1))).select(
                "page_id", "text"
            )
        )
    )
    assert [texts[page_id] for page_id in (0, 1, 3, 4, 5)] == [
        "",
        "",
        "\n\n".join([sentence] * 20_000),
        sentence,
        sentence,
    ]
    assert model.extract(pages_df.limit(0)).collect() == []
    with pytest.raises(ValueError):
        train_main_text_model(make_pages_df(spark, seed=0).limit(0))
