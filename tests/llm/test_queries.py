"""Tests for the built-in corpus queries and the pipeline, using the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chartledger.llm import queries, queries_sql
from chartledger.llm.corpus import Corpus
from chartledger.runtime.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, WORD_TOKENIZER, load_reference_tokenizer
from tests.support import assert_same_rows, make_df, read_table


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def sample(sample_dir):
    return sorted(read_table(sample_dir, "documents"), key=lambda row: row["doc_id"])


def test_token_digests_match_reference_tokenizer(spark, sample_dir, sample):
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    expected_stored = []
    expected_round_trip = []
    offset = 0
    for row in sample:
        token_ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        expected_stored.append(
            (
                row["doc_id"],
                offset,
                len(token_ids) + 1,
                zlib.crc32(np.array([*token_ids, 1], "<u4")),
            )
        )
        payloads = (
            np.array(token_ids, "<u4"),
            tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected_round_trip.append(
            (
                row["doc_id"],
                len(token_ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
        offset += len(token_ids) + 1
    assert_same_rows(queries.stored_tokens(spark, sample_dir), expected_stored)
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected_round_trip)


@pytest.mark.parametrize(
    "query, label, folds, fold, accuracy",
    [
        (queries.quality_scores, "quality", 3, 1, 0.98),
        (queries.toxicity_scores, "toxic", 4, 2, 0.93),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, sample_dir, sample, query, label, folds, fold, accuracy
):
    labels = {row["doc_id"]: row[label] for row in read_table(sample_dir, "labels")}
    scored_rows = query(spark, sample_dir).collect()
    assert len(scored_rows) == len(sample)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows])
        >= accuracy
    )


def test_near_duplicates_match_exact_similarity_join(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = conn.sql(queries_sql.NEAR_DUPLICATES).to_arrow_table()
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_default_source_mix_upsamples_to_150_percent(spark, sample_dir, sample):
    mix_pdf = (
        queries.source_mix(spark, sample_dir).toArrow().sort_by("doc_id").to_pandas()
    )
    assert list(mix_pdf["size"]) == [
        len(row["text"].encode().split()) for row in sample
    ]
    source_totals = mix_pdf.groupby([row["source"] for row in sample]).agg(
        {"target": "first", "taken": "sum"}
    )
    assert source_totals.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (
        np.allclose(source_totals.taken, source_totals.target, rtol=0.05)
        and (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    )


def test_recall_against_brute_force(spark, sample_dir):
    rows = read_table(sample_dir, "embeddings")
    ids = np.array([row["vec_id"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(ids, dot_products)
        if query_id % 20 == 0
        for vec_id in ids[np.argsort(-row)[:20]]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


@pytest.fixture(scope="module")
def trained_once(spark, sample_dir):
    corpus = Corpus(spark, sample_dir)
    quality_model = corpus.quality_model()
    toxicity_model = corpus.toxicity_model()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Corpus, "quality_model", lambda self: quality_model)
        patch.setattr(Corpus, "toxicity_model", lambda self: toxicity_model)
        yield


def test_each_stage_processes_previous_stage_output(spark, sample_dir, trained_once):
    docs_df = Corpus(spark, sample_dir).table("documents")
    clean_row = next(
        row
        for row in read_table(sample_dir, "labels")
        if row["quality"] and not row["toxic"]
    )
    text = docs_df.where(F.col("doc_id") == clean_row["doc_id"]).first().text
    edge_cases = [
        (None, text),
        (-1, text * 300),
        (-1, text * 300),
        *enumerate(EDGE_CASE_TEXTS, start=10**6),
    ]
    docs_df = docs_df.unionByName(
        make_df(spark, "doc_id BIGINT, text STRING", edge_cases),
        allowMissingColumns=True,
    )
    docs_df = docs_df.withColumns(
        {
            name: F.lit(0)
            for name in ("score", "toxicity", "kept", "size", "shard", "n_tokens")
        }
    )
    columns, id_counts = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    labels = read_table(sample_dir, "labels")
    assert (
        np.mean(
            [
                (row["doc_id"] in id_counts["quality"]) == row["quality"]
                for row in labels
            ]
        )
        > 0.98
    )
    passed_quality = [row for row in labels if row["doc_id"] in id_counts["quality"]]
    assert (
        np.mean(
            [
                (row["doc_id"] in id_counts["toxicity"]) != row["toxic"]
                for row in passed_quality
            ]
        )
        > 0.95
    )
    assert id_counts["near_duplicates"] < id_counts["toxicity"] < id_counts["quality"]
    assert (
        id_counts["toxicity"][-1],
        id_counts["near_duplicates"][-1],
        id_counts["near_duplicates"][None],
    ) == (2, 1, 1)
    assert set(id_counts["mixing"]) <= set(id_counts["near_duplicates"]) and set(
        id_counts["mixing"].values()
    ) == {1, 2}
    assert id_counts["bpe"] == id_counts["mixing"]


def test_pipeline_handles_empty_input(spark, sample_dir, trained_once, tmp_path):
    Corpus(spark, sample_dir).table("documents").limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
