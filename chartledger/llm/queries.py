"""Queries that apply the corpus operators to a directory of tables. Each query takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.llm import bpe
from chartledger.llm.corpus import (
    QUALITY,
    TOKENIZER,
    TOXIC,
    Corpus,
    LabelConfig,
    plan_standard_mix,
)
from chartledger.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from chartledger.llm.neighbours import find_nearest_neighbours
from chartledger.llm.token_store import write_token_store
from chartledger.runtime.scratch import new_scratch_path


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store, then read back each one's start offset, token count and checksum."""
    documents = Corpus(spark, data_dir).table("documents")
    store = write_token_store(
        documents, new_scratch_path(spark, "tokens"), TOKENIZER, end_id=1
    )
    checksums_df = (
        store.documents().withColumn("ids_crc32", F.crc32("id_bytes")).drop("id_bytes")
    )
    return store.with_start(checksums_df).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linked transitively at 80% Jaccard similarity of 4-word shingles."""
    return find_near_duplicate_groups(
        Corpus(spark, data_dir).table("documents"),
        SimilarityConfig(shingle_words=4, percent=80),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target, sampled word count and assigned shards under the standard mix."""
    mix = plan_standard_mix(Corpus(spark, data_dir).table("documents"))
    join_key = F.struct("source", "doc_id").alias("identity")
    shards_df = mix.draws.groupBy(join_key).agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    shards = F.coalesce("shards", F.array())
    sampled_words = (F.col("size") * F.size(shards)).alias("taken")
    df = mix.documents.select("*", join_key).join(shards_df, "identity", "left")
    return df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        F.concat_ws(",", shards).alias("shards"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of significant toxic passages."""
    corpus = Corpus(spark, data_dir)
    scored_df = corpus.toxicity_model().score(
        corpus.table("documents").select("doc_id", "text")
    )
    return scored_df.select(
        *_prediction_columns(TOXIC, F.col("toxicity.score")),
        F.size("toxicity.passages").alias("n_passages"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    corpus = Corpus(spark, data_dir)
    scored_df = corpus.quality_model().score(
        corpus.table("documents").select("doc_id", "text")
    )
    return scored_df.select(*_prediction_columns(QUALITY, F.col("score")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    round_trip_df = bpe.round_trip(
        Corpus(spark, data_dir).table("documents").select("doc_id", "text"), TOKENIZER
    )
    digests = F.sha2("id_bytes", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return round_trip_df.select("doc_id", "n_tokens", *digests)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = Corpus(spark, data_dir).table("embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def _prediction_columns(label: LabelConfig, score: Column) -> list[Column]:
    predicted = (score >= label.threshold).cast("int")
    return [
        F.col("doc_id"),
        label.held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    ]
