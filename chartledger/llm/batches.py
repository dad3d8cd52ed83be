"""Helpers for running vectorised code on a text column in bounded slices, without splitting individual texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from chartledger.llm.shipping import ship_library

SLICE_BYTES = 1 << 21
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def text_or_empty(text: Column | str) -> Column:
    """Sanitise text as every operator expects it: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``compute`` to each slice of ``source``.

    Only ``source`` is serialised to the Python workers, and only the new columns are returned.
    """
    ship_library(df.sparkSession)
    output_type = StructType.fromDDL(schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_bytes):
                yield pa.StructArray.from_arrays(
                    compute(batch[batch_slice]), names=output_type.names
                )

    # The UDF is deterministic, but marking it nondeterministic stops Spark re-evaluating it for each filter on its output.
    computed = F.arrow_udf(compute_batches, output_type).asNondeterministic()(source)
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, computed)
        .withColumns({n: F.col(temp_col)[n] for n in output_type.names})
        .drop(temp_col)
    )


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes or elements over strings, lists or structs of them. Values are never split.

    Unused memory is released to the OS after the last slice, because executors reuse Python workers across tasks.
    """

    def get_lengths(column: pa.Array) -> np.ndarray:
        if pa.types.is_struct(column.type):
            return sum(map(get_lengths, column.flatten()))
        return (
            pc.list_value_length
            if pa.types.is_nested(column.type)
            else pc.binary_length
        )(column).to_numpy()

    slice_ids = lengths_to_offsets(get_lengths(values))[:-1] // size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    yield from map(slice, boundaries, boundaries[1:])
    release_memory()


def release_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert list lengths to Arrow-style offsets: the start of each list, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of all texts, and their offsets into it."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(
    data: np.ndarray | bytes,
    offsets: np.ndarray,
    dtype: pa.DataType = pa.large_string(),
) -> pa.Array:
    """Build an Arrow array from concatenated bytes and offsets. Inverse of :func:`texts_to_bytes`."""
    return pa.Array.from_buffers(
        dtype, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that distributes 64-bit values uniformly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a slice of texts. Process each word once in ``vocabulary``, then index by ``codes``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Build a batch by splitting ``texts`` on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
        offsets = word_lists.offsets.to_numpy()
        encoded = words.dictionary_encode()
        codes = np.delete(encoded.indices.to_numpy(), empty_indices).astype(np.intp)
        return cls(
            encoded.dictionary, codes, offsets - np.searchsorted(empty_indices, offsets)
        )

    def vocabulary_hashes(self) -> np.ndarray:
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``width``-word shingle hashes and per-text offsets. A shorter text has one shingle, or none if empty."""
        word_counts = np.diff(self.bounds)
        # Zero-pad each text so that shingles never cross text boundaries and short texts fill a whole shingle.
        padded = np.insert(
            self.vocabulary_hashes()[self.codes], np.repeat(self.bounds[1:], width), 0
        )
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for i in range(width):
            hashes = hashes * GOLDEN_RATIO_64 + padded[i : i + len(hashes)]
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        offsets = lengths_to_offsets(shingle_counts)
        shifts = np.repeat(
            lengths_to_offsets(word_counts + width)[:-1] - offsets[:-1], shingle_counts
        )
        return mix64(hashes[np.arange(offsets[-1]) + shifts]), offsets
