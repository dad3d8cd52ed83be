"""Find groups of near-duplicate documents using MinHash LSH, with a star of candidate edges per bucket.

1. Identical texts are deduplicated first, so exact duplicates add no further cost.
2. Each bucket member is compared only with the bucket's centre, so a bucket of size n yields n - 1 candidate pairs.
3. Candidates are verified on their full shingle sets, and the verified edges are grouped into connected components.
4. A star misses pairs that are similar to each other but not to the centre. If a bucket still spans multiple
   components, its members go through an exact prefix filter on their rarest shingles, and those pairs are verified too.

Bucket sizes are not capped. A similar pair is missed only if its documents share no bucket. With the default 40 bands
of 6 rows, the false negative rate is about 5 in a million at similarity 0.8, and below 1 in 100 million from 0.85 up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartledger.llm.batches import (
    WordBatch,
    with_computed_columns,
    lengths_to_offsets,
    list_array,
    temp_column_name,
    text_or_empty,
)
from chartledger.llm.minhash import compute_band_keys, compute_signatures
from chartledger.llm.shipping import broadcast_if_small
from chartledger.operators.graph import find_component_roots
from chartledger.runtime.parallelism import skew_join
from chartledger.runtime.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows_per_band: int = 6


def find_near_duplicate_groups(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) row.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size forms one shingle.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the rows with that id.

    A null or blank text has no shingles and matches nothing. A row with a null id also matches nothing, and is kept.
    Rows that share an id count as one document, which matches if any of its texts does. Other columns are ignored.
    """
    texts = documents.select("doc_id", text_or_empty("text").alias("text"))
    hashed_docs = materialize(_compute_lsh_buckets(texts, likeness))
    eligible_docs = hashed_docs.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_docs = eligible_docs.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    star_edges = materialize(_spokes(unique_docs))
    candidate_ids = materialize(
        star_edges.select(
            F.explode(F.array("centre", "doc_id")).alias("doc_id")
        ).distinct()
    )
    candidate_texts = materialize(
        texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi").distinct()
    )

    exact_edges = unique_docs.select("digest", F.col("doc_id").alias("a"))
    exact_edges = skew_join(
        eligible_docs.select("digest", F.col("doc_id").alias("b")),
        exact_edges,
        "digest",
    ).select("a", "b")
    candidate_pairs = star_edges.selectExpr("centre AS a", "doc_id AS b").distinct()
    roots = find_component_roots(
        exact_edges.union(_confirm(candidate_pairs, candidate_texts, likeness))
    )

    unresolved_docs = candidate_texts.join(
        _filter_multi_component_buckets(star_edges, roots), "doc_id"
    )
    extra_edges = materialize(
        _confirm(
            _find_prefix_candidates(unresolved_docs, likeness),
            candidate_texts,
            likeness,
        )
    )
    if not extra_edges.isEmpty():
        roots = _merge_components(roots, extra_edges)
    groups = _with_component(hashed_docs, roots).select(
        "doc_id", "n_shingles", "component_id"
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    If several rows share that id, one whose text sorts last is kept. All rows with a null id are kept.
    """
    duplicate_ids = (
        find_near_duplicate_groups(documents, likeness)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    rank_col = temp_column_name()
    has_id = F.col("doc_id").isNotNull()
    window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    deduped_by_id = (
        documents.filter(has_id)
        .withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
    )
    return documents.filter(~has_id).unionByName(
        deduped_by_id.drop(rank_col).join(duplicate_ids, "doc_id", "left_anti")
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, along with the per-text offsets."""
    hashes, offsets = WordBatch.of(pc.ascii_lower(texts)).shingles(shingle_words)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return hashes[is_new[:-1]], lengths_to_offsets(is_new[:-1])[offsets]


def _compute_lsh_buckets(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def compute_bucket_keys(batch: pa.Array) -> list[pa.Array]:
        hashes, offsets = _hash_shingles(batch, likeness.shingle_words)
        keys = compute_band_keys(
            compute_signatures(
                hashes, offsets, likeness.bands * likeness.rows_per_band
            ),
            likeness.bands,
        )
        return [
            pa.array(np.diff(offsets)),
            list_array(keys.ravel(), np.arange(len(offsets)) * likeness.bands),
        ]

    hashed_docs = with_computed_columns(
        texts,
        F.col("text"),
        compute_bucket_keys,
        "n_shingles BIGINT, buckets ARRAY<BIGINT>",
    )
    return hashed_docs.select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), "n_shingles", "buckets"
    )


def _spokes(unique_docs: DataFrame) -> DataFrame:
    """Build star edges that pair each ``bucket``'s ``centre`` (its smallest id) with every other member."""
    members = unique_docs.select("doc_id", F.explode("buckets").alias("bucket"))
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")
    )
    return skew_join(
        members, id_ranges.filter("centre < last").drop("last"), "bucket"
    ).filter("doc_id != centre")


def _confirm(
    candidates: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs (``a``, ``b``) that meet the Jaccard threshold, comparing words rather than hashes."""

    def filter_similar_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=4)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(likeness.shingle_words, len(words)))
                    )
                )
            )

        def is_similar(a_text: pa.Scalar, b_text: pa.Scalar) -> bool:
            a_shingles = get_shingles(a_text.as_py())
            b_shingles = get_shingles(b_text.as_py())
            overlap = len(a_shingles & b_shingles)
            return overlap > 0 and 100 * overlap >= likeness.percent * (
                len(a_shingles) + len(b_shingles) - overlap
            )

        for batch in batches:
            yield batch.select(["a", "b"]).filter(
                pa.array(map(is_similar, batch["a_text"], batch["b_text"]), pa.bool_())
            )

    for side in ("b", "a"):
        side_texts = texts.select(
            F.col("doc_id").alias(side),
            F.col("text").cast("binary").alias(f"{side}_text"),
        )
        candidates = skew_join(candidates, side_texts, side)
    return candidates.mapInArrow(
        filter_similar_pairs, candidates.select("a", "b").schema
    )


def _with_component(
    df: DataFrame,
    roots: DataFrame,
    node_col: str = "doc_id",
    name: str = "component_id",
) -> DataFrame:
    joined = skew_join(df, roots.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn(name, F.coalesce("root", node_col)).drop("root")


def _filter_multi_component_buckets(
    star_edges: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return documents in buckets that span multiple components, with ``component_id`` and ``component_size``."""
    members = _with_component(star_edges.select("bucket", "doc_id"), roots)
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("component_id") < F.max("component_id")).alias("divided")
    )
    unresolved_docs = skew_join(
        members, bucket_flags.filter("divided"), "bucket", "left_semi"
    )
    unresolved_docs = materialize(
        unresolved_docs.select("doc_id", "component_id").distinct()
    )
    component_sizes = unresolved_docs.groupBy("component_id").agg(
        F.count("*").alias("component_size")
    )
    return skew_join(unresolved_docs, component_sizes, "component_id")


def _find_prefix_candidates(
    documents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find all cross-component pairs (``a``, ``b``) that could be similar, using prefix and positional filtering.

    Shingles are ordered by ascending document frequency. The position of the first shared shingle limits the possible
    overlap, which gives an upper bound (``reach``) on the size of a matching document (Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection", 2008). Boilerplate sorts last and so generates no candidates.
    Matches are looked up by shingle and size, and only in larger components, to avoid self-joining a huge component.
    """

    def compute_shingle_hashes(batch: pa.Array) -> list[pa.Array]:
        hashes, offsets = _hash_shingles(batch, likeness.shingle_words)
        return [list_array(hashes.view(np.int64), offsets)]

    shingle_sets = with_computed_columns(
        documents, F.col("text"), compute_shingle_hashes, "shingles ARRAY<BIGINT>"
    )
    shingle_sets = materialize(
        shingle_sets.withColumns(
            {"text": F.xxhash64("text"), "size": F.size("shingles").cast("long")}
        )
    )
    doc_shingles = shingle_sets.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    spans_components = (F.min("component_id") < F.max("component_id")).alias("spans")
    shared_shingles = (
        doc_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"), spans_components)
        .filter("spans")
    )
    frequency_window = Window.partitionBy("doc_id", "text").orderBy(
        F.desc("holders"), "shingle"
    )
    max_match_size = F.expr(
        f"remaining * {100 + likeness.percent}L DIV {likeness.percent} - size"
    )
    prefix_index = materialize(
        skew_join(doc_shingles, shared_shingles, "shingle")
        .withColumn("remaining", F.row_number().over(frequency_window))
        .filter(f"100L * remaining >= {likeness.percent} * size")
        .withColumns(
            {
                "reach": max_match_size,
                "rank": F.struct("component_size", "component_id"),
            }
        )
        .select("shingle", "size", "doc_id", "reach", "rank")
    )
    probes = prefix_index.selectExpr(
        "shingle", "doc_id AS a", "size AS a_size", "reach AS a_reach", "rank AS a_rank"
    )
    index_bounds = prefix_index.groupBy("shingle", "size").agg(
        F.max("reach").alias("reach"), F.max("rank").alias("rank")
    )
    candidate_filter = "size <= a_reach AND a_size <= reach AND a_rank < rank"
    filtered_probes = (
        skew_join(probes, index_bounds, "shingle")
        .filter(candidate_filter)
        .drop("reach", "rank")
    )
    pairs = skew_join(filtered_probes, prefix_index, ["shingle", "size"]).filter(
        candidate_filter
    )
    return pairs.select("a", F.col("doc_id").alias("b")).distinct()


def _merge_components(roots: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return the component roots after adding ``new_edges``, recomputing only the affected components."""
    component_edges = _with_component(
        _with_component(new_edges, roots, "a", "a"), roots, "b", "b"
    )
    merged_roots = find_component_roots(component_edges)
    remapped_nodes = _with_component(
        roots.withColumnRenamed("root", "old"), merged_roots, "old"
    )
    return remapped_nodes.select(
        "node", F.col("component_id").alias("root")
    ).unionByName(merged_roots)
