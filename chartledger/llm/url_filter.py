"""Allow or block pages by URL, applying explicit rules first and falling back to a classifier.

The classifier is a logistic regression on hashed character n-grams of host and path. Everything runs in the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.llm.batches import temp_column_name, text_or_empty

NGRAM_LENGTHS = (3, 4, 5)
BUCKETS = 1 << 17

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlClassifier:
    regression: LogisticRegressionModel

    def judge(
        self,
        pages: DataFrame,
        rules: Iterable[Rule] = (),
        threshold: float = 0.5,
        url_col: str = "url",
    ) -> DataFrame:
        """Add or replace ``host``, ``path``, ``risk``, ``rule`` and ``verdict``, without a shuffle.

        The longest matching rule takes precedence, and block rules win ties. If no rule matches, ``rule`` is null and
        the page is blocked when ``risk`` (the predicted block probability) is at least ``threshold``. Every row gets a
        verdict. A null URL or one without ``://`` has an empty host and path, and falls back to the classifier.
        """
        features_col = temp_column_name()
        probability_col = temp_column_name()
        model = (
            self.regression.copy()
            .setFeaturesCol(features_col)
            .setProbabilityCol(probability_col)
        )
        model = model.setRawPredictionCol("").setPredictionCol("")
        scored = model.transform(
            _with_features(split_urls(pages, url_col), features_col)
        )
        rule = _longest_matching_rule(rules)
        risk = vector_to_array(F.col(probability_col))[1]
        verdict = F.coalesce(
            rule["verdict"], F.when(risk >= threshold, "block").otherwise("allow")
        )
        return scored.withColumns(
            {"risk": risk, "rule": rule["name"], "verdict": verdict}
        ).drop(features_col, probability_col)


def train_url_classifier(
    examples: DataFrame, regularization: float = 1e-3, max_iterations: int = 25
) -> UrlClassifier:
    """Train on ``url`` and ``label`` (1 to block, 0 to allow). Both labels must be present; others are ignored."""
    labeled = examples.select("url", F.col("label").cast("double")).filter(
        "label IN (0, 1)"
    )
    if labeled.select("label").distinct().count() < 2:
        raise ValueError("the examples must hold URLs to allow and URLs to block")
    estimator = LogisticRegression(
        regParam=regularization, maxIter=max_iterations, standardization=False
    )
    return UrlClassifier(estimator.fit(_with_features(split_urls(labeled), "features")))


def split_urls(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (after the first ``://``, with ASCII letters lowercased) and ``path`` (up to ``?`` or ``#``)."""
    host, path = (
        F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return df.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def _with_features(df: DataFrame, output_col: str) -> DataFrame:
    def extract_ngrams(column: str, length: int) -> Column:
        # Normalize separators to a space so that a word yields the same n-grams between dots, dashes or digits.
        normalized = F.regexp_replace(
            F.concat(F.lit(" "), F.lower(column), F.lit(" ")), r"\P{L}+", " "
        )
        matches = F.regexp_extract_all(normalized, F.lit(f"(?=(.{{{length}}}))"))
        return F.transform(matches, lambda ngram: F.concat(F.lit(column[0]), ngram))

    terms_col = temp_column_name()
    ngrams = F.concat(
        *(
            extract_ngrams(column, length)
            for column in ("host", "path")
            for length in NGRAM_LENGTHS
        )
    )
    hashing_tf = HashingTF(
        inputCol=terms_col, outputCol=output_col, numFeatures=BUCKETS, binary=True
    )
    return hashing_tf.transform(df.withColumn(terms_col, ngrams)).drop(terms_col)


def _longest_matching_rule(rules: Iterable[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"{rule} neither allows nor blocks")
        host = rule.host.lower()
        is_match = (
            (F.col("host") == host) | F.col("host").endswith(f".{host}")
        ) & F.col("path").startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("STRUCT<name STRING, verdict STRING>"),
    )
