"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Computes a rolling hash of every n-gram of ``gram`` characters and selects the minimum of every ``window`` consecutive
hashes, taking the rightmost on ties. Two texts with a common substring of ``gram + window - 1`` characters therefore
share a selected hash, whose positions locate the match. About ``2 / (window + 1)`` of the hashes are selected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from chartledger.llm.batches import (
    GOLDEN_RATIO_64,
    with_computed_columns,
    lengths_to_offsets,
    code_points,
    list_array,
    mix64,
    text_or_empty,
)
from chartledger.runtime.parallelism import skew_join
from chartledger.runtime.scratch import materialize

_INVERSE_BASE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


@dataclass(frozen=True)
class Winnowing:
    gram: int = 16
    window: int = 16

    def hashes(self, text: str) -> np.ndarray:
        """Compute each n-gram's Karp-Rabin hash from prefix sums. Non-empty text shorter than ``gram`` is one n-gram."""
        char_codes = code_points(text) + np.uint64(1)
        ngram_size = min(self.gram, len(char_codes)) or 1
        prefix_sums = np.zeros(len(char_codes) + 1, np.uint64)
        np.cumsum(
            char_codes * np.full(len(char_codes), GOLDEN_RATIO_64).cumprod(),
            out=prefix_sums[1:],
        )
        ngram_sums = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        return mix64(
            ngram_sums * np.full(len(ngram_sums), _INVERSE_BASE).cumprod()
        ).view(np.int64)

    def select(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of the selected hashes in ascending order. Input shorter than ``window`` is one window."""
        min_hashes = hashes
        offsets = np.zeros(len(hashes), np.int32)
        span, window = 1, min(self.window, len(hashes))
        while span < window:
            step = min(span, window - span)
            right_is_min = min_hashes[step:] <= min_hashes[:-step]
            offsets = offsets[:-step] + right_is_min * (
                offsets[step:] + step - offsets[:-step]
            )
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span += step
        positions = offsets + np.arange(len(offsets), dtype=np.int32)
        return np.concatenate(
            [positions[:1], positions[1:].compress(positions[1:] != positions[:-1])]
        )


def add_fingerprints(
    df: DataFrame, winnowing: Winnowing = Winnowing(), **texts: Column | str
) -> DataFrame:
    """Add or replace a struct column for each named text, e.g. ``add_fingerprints(df, fingerprint="text")``.

    The struct holds the selected ``hashes`` in text order, their zero-based ``positions`` in code points, and a hex
    ``digest`` of both. It is a pure function of the full text; null or empty text has no hashes. All rows are
    preserved, and no shuffle is required.
    """

    def fingerprint_batch(column: pa.Array) -> pa.StructArray:
        selected_hashes, positions, digests = [], [], []
        for text in column.to_numpy(zero_copy_only=False):
            hashes = winnowing.hashes(text)
            positions.append(winnowing.select(hashes))
            selected_hashes.append(hashes[positions[-1]])
            digests.append(
                xxh3_128_hexdigest(
                    selected_hashes[-1].tobytes() + positions[-1].tobytes()
                )
            )
        offsets = lengths_to_offsets(list(map(len, selected_hashes)))
        arrays = [
            list_array(np.concatenate(parts), offsets)
            for parts in (selected_hashes, positions)
        ]
        return pa.StructArray.from_arrays(
            [*arrays, pa.array(digests)], names=["hashes", "positions", "digest"]
        )

    source = F.struct(
        *(text_or_empty(text).alias(name) for name, text in texts.items())
    )
    schema = ", ".join(
        f"`{name}` STRUCT<hashes ARRAY<BIGINT>, positions ARRAY<INT>, digest STRING>"
        for name in texts
    )
    return with_computed_columns(
        df, source, lambda batch: list(map(fingerprint_batch, batch.flatten())), schema
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty texts have similarity 1."""
    n_shared = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    return F.coalesce(
        F.try_divide(n_shared, F.size(F.array_union(left["hashes"], right["hashes"]))),
        F.lit(1.0),
    )


def find_earlier_occurrences(
    df: DataFrame, fingerprint: str = "fingerprint"
) -> DataFrame:
    """Find passages duplicated from earlier documents, as (``doc_id``, ``position``, ``origin_id``, ``origin_position``).

    Each selected hash is joined to its first occurrence in the document with the smallest id, so a passage shared by n
    documents produces O(n) rows. Rows with a null ``doc_id`` are dropped.
    """
    exploded_hashes = F.inline(
        F.arrays_zip(
            *(
                F.col(fingerprint)[field].alias(field)
                for field in ("hashes", "positions")
            )
        )
    )
    occurrences = materialize(
        df.filter("doc_id IS NOT NULL")
        .select("doc_id", exploded_hashes)
        .toDF("doc_id", "hash", "position")
    )
    first_occurrence = F.min(
        F.struct(
            F.col("doc_id").alias("origin_id"),
            F.col("position").alias("origin_position"),
        )
    )
    joined = skew_join(
        occurrences,
        occurrences.groupBy("hash").agg(first_occurrence.alias("origin")),
        "hash",
    )
    return joined.select("doc_id", "position", "origin.*").filter("origin_id < doc_id")
