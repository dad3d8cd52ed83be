"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Both classifiers are
trained on the labelled documents in ``data_dir``. All stages but the last return rows of ``docs`` and preserve their
columns, including extra ones. Null texts are treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.llm import bpe
from chartledger.llm.batches import temp_column_name
from chartledger.llm.corpus import QUALITY, TOKENIZER, TOXIC, Corpus, plan_standard_mix
from chartledger.llm.near_duplicates import drop_near_duplicates
from chartledger.runtime.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the threshold."""
    score_col = temp_column_name()
    scored_df = Corpus(spark, data_dir).quality_model().score(docs, into=score_col)
    return scored_df.filter(F.col(score_col) >= QUALITY.threshold).drop(score_col)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents at or above the toxicity threshold, where toxic passages are unlikely to be due to chance."""
    toxicity_col = temp_column_name()
    scored_df = Corpus(spark, data_dir).toxicity_model().score(docs, into=toxicity_col)
    return scored_df.filter(F.col(toxicity_col)["score"] < TOXIC.threshold).drop(
        toxicity_col
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, linked by 80% overlap of 5-word shingles."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample the standard mix into shuffled shards. A document appears as often as it is sampled, at most twice."""
    return plan_standard_mix(docs).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as little-endian 32-bit token ids, with SHA-256 digests of the ids and the decoded text."""
    tokenized_df = bpe.round_trip(docs.select("doc_id", "source", "text"), TOKENIZER)
    digests = F.sha2("id_bytes", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return tokenized_df.select("doc_id", "source", "n_tokens", "id_bytes", *digests)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
