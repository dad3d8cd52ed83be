"""Binary storage for a tokenized corpus, with random access to any token without decoding its neighbours.

A store is a directory. ``segments/`` holds one file per range of complete documents, in ascending ``doc_id`` order, and
``manifest/`` is a Parquet table with each file's token offset in the corpus. The manifest is written last.

A segment consists of a header (see ``_HEADER``), the document ids and token offsets as 64-bit integers, the tokens
encoded with :mod:`~chartledger.llm.addressable_codes`, and a trailing newline. The newline and the ``.txt`` extension
come from the text sink, the only Spark writer that passes bytes through unchanged. Using it lets a store live on any
file system that Spark supports, and failed or duplicate task attempts leave no orphaned files.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.llm.addressable_codes import AddressableCodes, encode_numbers
from chartledger.llm.batches import lengths_to_offsets, iter_slices, text_or_empty
from chartledger.llm.shipping import ship_library
from chartledger.llm.tokenizing import (
    ENCODED_AT_ONCE,
    LibraryModel,
    TokenIds,
    read_tokenizer,
    get_text_encoder,
)
from chartledger.operators.ordering import with_running_total
from chartledger.runtime.parallelism import skew_join
from chartledger.runtime.scratch import materialize

_MAGIC = b"TOKDAC01"
# Fields: magic bytes, segment sort key, token count, document count, number of leading null ids, CRC-32 of the body.
_HEADER = struct.Struct(">8sqqqqq")
_READ_TOKENS = 1 << 16
_LOOKUP_STRIDE = 1 << 20


class Segment:
    """Reader for one segment file. ``tokens.take`` reads tokens by their offset within the segment."""

    def __init__(self, buffer):
        magic, _, _, n_docs, self._unnamed, self._checksum = _HEADER.unpack_from(buffer)
        if magic != _MAGIC:
            raise ValueError("not a token segment")
        self._buffer = buffer
        self._doc_ids = np.frombuffer(buffer, "<i8", n_docs, _HEADER.size)
        self.bounds = np.frombuffer(
            buffer, "<i8", n_docs + 1, _HEADER.size + 8 * n_docs
        )
        self.tokens = AddressableCodes(buffer, _HEADER.size + 16 * n_docs + 8)

    @classmethod
    def open(cls, path: str) -> Segment:
        """Memory-map a local file, as a training data loader would. Pages are read on demand."""
        return cls(np.memmap(path, np.uint8, "r"))

    def verify(self) -> Segment:
        if (
            zlib.crc32(self._buffer[_HEADER.size : len(self._buffer) - 1])
            != self._checksum
        ):
            raise ValueError("the token segment is damaged")
        return self

    def doc_ids(self) -> pa.Array:
        return pa.array(
            self._doc_ids, mask=np.arange(len(self._doc_ids)) < self._unnamed
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Return the tokens of the first document with the given id."""
        index = self._unnamed + np.searchsorted(self._doc_ids[self._unnamed :], doc_id)
        if doc_id not in self._doc_ids[index : index + 1]:
            raise KeyError(doc_id)
        return self.tokens.between(*self.bounds[index : index + 2])


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Read the manifest: ``segment`` (file name), ``segment_tokens`` and ``segment_start`` (corpus offset)."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``segment``, ``offset`` within the segment, ``n_tokens`` and ``id_bytes``.

        ``id_bytes`` holds the tokens as little-endian unsigned 32-bit integers. A corrupt file fails the job.
        """

        def decode_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for name, segment in _iter_segments(batches):
                tokens = segment.verify().tokens
                bounds = segment.bounds
                chunk_bounds = [
                    0,
                    *range(_READ_TOKENS, len(tokens), _READ_TOKENS),
                    len(tokens),
                ]
                ids = np.concatenate(
                    list(map(tokens.between, chunk_bounds, chunk_bounds[1:]))
                )
                location_cols = {
                    "segment": pa.repeat(name, len(bounds) - 1),
                    "offset": bounds[:-1],
                }
                token_cols = {
                    "n_tokens": np.diff(bounds),
                    "id_bytes": TokenIds(ids, bounds).packed(),
                }
                yield pa.record_batch(
                    {"doc_id": segment.doc_ids(), **location_cols, **token_cols}
                )

        schema = "doc_id BIGINT, segment STRING, offset BIGINT, n_tokens BIGINT, id_bytes BINARY"
        return self._files().mapInArrow(decode_segments, schema)

    def with_start(self, documents: DataFrame) -> DataFrame:
        """Add ``start``, the corpus-wide token offset, to the output of :meth:`documents`. Drop wide columns first."""
        joined_df = documents.join(
            self.manifest().select("segment", "segment_start"), "segment"
        )
        return joined_df.withColumn(
            "start", F.col("segment_start") + F.col("offset")
        ).drop("segment_start")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token`` at each distinct corpus ``position``. Null and out-of-range positions are dropped."""
        start = F.col("segment_start")
        position = F.col("position")
        end = start + F.col("segment_tokens")
        strides = F.explode(
            F.sequence(F.floor(start / _LOOKUP_STRIDE), F.floor(end / _LOOKUP_STRIDE))
        )
        keys_df = positions.select(
            position.cast("long"), F.floor(position / _LOOKUP_STRIDE).alias("stride")
        ).distinct()
        lookups_df = skew_join(
            keys_df, self.manifest().withColumn("stride", strides), "stride"
        )
        lookups_df = lookups_df.filter((start <= position) & (position < end))
        lookups_df = lookups_df.select(
            "segment", "position", (position - start).alias("offset")
        )

        def read_tokens(lookups: pa.Table, file: pa.Table) -> pa.Table:
            tokens = Segment(file["content"][0].as_buffer()).tokens.take(
                lookups["offset"].to_numpy()
            )
            return pa.table(
                {"position": lookups["position"], "token": tokens.astype(np.int64)}
            )

        files_df = self._files().join(
            lookups_df.select("segment").distinct(), "segment", "left_semi"
        )
        cogrouped = lookups_df.groupBy("segment").cogroup(files_df.groupBy("segment"))
        return cogrouped.applyInArrow(read_tokens, "position BIGINT, token BIGINT")

    def _files(self) -> DataFrame:
        ship_library(self.spark)
        files_df = (
            self.spark.read.format("binaryFile")
            .load(f"{self.folder}/segments")
            .filter("length > 0")
        )
        return files_df.select(
            F.substring_index("path", "/", -1).alias("segment"), "content"
        )

    def _write_manifest(self) -> None:
        def parse_field(index: int) -> Column:
            return F.conv(F.hex(F.substring("content", 8 * index + 1, 8)), 16, 10).cast(
                "long"
            )

        headers = self._files().select(
            "segment", parse_field(1).alias("number"), parse_field(2).alias("size")
        )
        sizes = materialize(headers)
        offsets = with_running_total(
            sizes.withColumn("corpus", F.lit(0)), ["corpus"], ["number"], F.col("size")
        )
        manifest = offsets.selectExpr(
            "segment", "preceding AS segment_start", "size AS segment_tokens"
        )
        manifest.write.parquet(f"{self.folder}/manifest")


def write_token_store(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int | None = None,
    segment_tokens: int = 1 << 21,
) -> TokenStore:
    """Tokenize each full ``text``, append ``end_id`` if given, and write the ids to a new store in ``doc_id`` order.

    Every row is stored. Null texts are treated as empty, null ids sort first, and duplicate ids are ordered by text.
    Segments roll over at a document boundary soon after reaching ``segment_tokens``. Empty input produces an empty
    store, and other columns are ignored. The texts are shuffled once, and each task buffers one segment at a time.
    """
    spark = documents.sparkSession
    ship_library(spark)
    tokenizer_bc = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer_file))

    def tokenize_into_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[list[tuple[pa.Array, TokenIds]]]:
        chunks = []
        for batch in batches:
            for span in iter_slices(batch["text"], ENCODED_AT_ONCE):
                ids, bounds = get_text_encoder(LibraryModel, tokenizer_bc).encode(
                    batch["text"][span]
                )
                if end_id is not None:
                    ids = np.insert(ids, bounds[1:], end_id)
                    bounds = bounds + np.arange(len(bounds))
                chunks.append(
                    (
                        batch["doc_id"].take(np.arange(span.start, span.stop)),
                        TokenIds(ids, bounds),
                    )
                )
                if (
                    sum(len(tokens.ids) + len(doc_ids) for doc_ids, tokens in chunks)
                    >= segment_tokens
                ):
                    yield chunks
                    chunks = []
        if chunks:
            yield chunks

    def encode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sort_key, chunks in enumerate(
            tokenize_into_segments(batches), start=TaskContext.get().partitionId() << 32
        ):
            yield pa.record_batch({"content": [_serialize_segment(sort_key, chunks)]})

    df = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    sorted_df = df.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    segments_df = sorted_df.mapInArrow(encode_segments, "content BINARY").select(
        F.col("content").cast("string")
    )
    segments_df.write.options(
        maxRecordsPerFile=1, compression="none", lineSep="\n"
    ).text(f"{output_dir}/segments")
    store = TokenStore(spark, output_dir)
    store._write_manifest()
    return store


def _serialize_segment(sort_key: int, chunks: list[tuple[pa.Array, TokenIds]]) -> bytes:
    doc_ids = pa.concat_arrays([chunk_doc_ids for chunk_doc_ids, _ in chunks])
    bounds = lengths_to_offsets(
        np.concatenate([np.diff(tokens.bounds) for _, tokens in chunks])
    )
    codes = encode_numbers(np.concatenate([tokens.ids for _, tokens in chunks]))
    body = (
        doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes()
        + bounds.astype("<i8").tobytes()
        + codes
    )
    return (
        _HEADER.pack(
            _MAGIC,
            sort_key,
            bounds[-1],
            len(doc_ids),
            doc_ids.null_count,
            zlib.crc32(body),
        )
        + body
    )


def _iter_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Segment]]:
    for batch in batches:
        for name, content in zip(batch["segment"].to_pylist(), batch["content"]):
            yield name, Segment(content.as_buffer())
