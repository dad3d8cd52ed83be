"""Tokenizer loading and batch text encoding, with a cache so that each distinct word is encoded once."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chartledger.llm.batches import texts_to_bytes, bytes_to_texts
from chartledger.runtime import files

REMEMBERED_WORDS = 1 << 20
LONGEST_REMEMBERED = 32
ENCODED_AT_ONCE = 1 << 23
"""Bytes of text per encoder call. Larger batches have a lower proportion of distinct words."""

# Pre-tokenizer split pattern used by tokenizers with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_FIRST_UNLISTED = 0x500
_SPACES = " \t\r\n"

# Word boundary flags: a text can be split where one byte's ``_ENDS`` and the next byte's ``_BEGINS`` share a bit.
_BEFORE_SPACE, _BEFORE_MARK = 1, 2
_MARKS = b".,;:!?)#$%&*"
_BEGINS = bytes(
    _BEFORE_SPACE * (chr(byte) in _SPACES) + _BEFORE_MARK * (byte in _MARKS)
    for byte in range(256)
)
_ENDS = bytes(
    _BEFORE_SPACE * (0x20 < byte < 0x7F) + _BEFORE_MARK * bytes([byte]).isalpha()
    for byte in range(256)
)


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON file from a local path or any URL that Spark supports.

    A bare file name is resolved against the directory in the ``TOKENIZER_DIR`` environment variable.
    """
    if "://" in path:
        return files.read_text(spark, path)
    with open(
        path if os.sep in path else os.path.join(os.environ["TOKENIZER_DIR"], path),
        encoding="utf-8",
    ) as file:
        return file.read()


class TokenIds(NamedTuple):
    """Concatenated token ids for a batch of texts, with the offsets that delimit each text."""

    ids: np.ndarray
    bounds: np.ndarray

    def packed(self) -> pa.Array:
        """Return each text's token ids packed as little-endian unsigned 32-bit integers."""
        return bytes_to_texts(
            self.ids.astype("<u4", copy=False), 4 * self.bounds, pa.large_binary()
        ).cast(pa.binary())


class WordSplitter:
    """Applies the normalisation and pre-tokenization steps that precede a tokenizer's model."""

    def __init__(self, config: dict):
        pipeline = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer = pipeline.normalizer
        self._splitter = pipeline.pre_tokenizer
        self.decoder = pipeline.decoder

    def words(self, text: str) -> list[str]:
        """Normalise the text and split it into words in the form the model expects."""
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]


class TokenizerModel(Protocol):
    def encode(self, text: str) -> Sequence[int]:
        """Return the token ids for arbitrary text."""

    def encode_word(self, word: str) -> Sequence[int]:
        """Return the token ids for a single word produced by :meth:`WordSplitter.words`."""


class LibraryModel:
    """Encodes with the ``tokenizers`` library, without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize

    def encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode_word(self, word: str) -> list[int]:
        return [token.id for token in self._tokenize(word)]


class TextEncoder:
    """Splits texts at the tokenizer's word boundaries and calls the model only for words missing from an LRU cache.

    Normalising a word is slower than encoding it, so plain alphabetic words are normalised with a precomputed
    per-character translation table. If either optimisation is not known to be safe for a tokenizer, it falls back to
    full-text encoding.
    """

    def __init__(self, model: TokenizerModel, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self.model = model
        self._may_cut = _splits_between_words(config)
        self._spellings = _build_normalization_table(config) if self._may_cut else {}
        letters = "".join(filter(str.isalpha, map(chr, self._spellings)))
        prefix = " ?" if self._spellings.get(ord(" ")) else f"[{_SPACES}]*"
        self._is_plain = re.compile(
            f"{prefix}[{letters}]+" if letters else "(?!)"
        ).fullmatch
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())
        self._last_use = np.zeros(0, np.int32)
        self._calls = 0

    def encode(self, texts: pa.Array) -> TokenIds:
        data, bounds = texts_to_bytes(texts)
        split_offsets = (
            _find_word_boundaries(data, bounds) if self._may_cut else np.unique(bounds)
        )
        words = bytes_to_texts(data, split_offsets).dictionary_encode()
        id_bytes, word_bounds = texts_to_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return TokenIds(
            id_bytes.view(np.uint32),
            word_bounds[np.searchsorted(split_offsets, bounds)] // 4,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct words, caching misses and evicting the least recently used entries."""
        self._calls += 1
        word_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        new_ids = pa.array(
            list(map(self._id_bytes, misses.to_numpy(zero_copy_only=False))),
            pa.large_binary(),
        )
        cached_words = pa.concat_arrays([self._known, misses])
        cached_ids = pa.concat_arrays([self._known_ids, new_ids])
        ids = cached_ids.take(cache_indices)

        last_use = np.append(
            self._last_use,
            self._calls * (pc.binary_length(misses).to_numpy() <= LONGEST_REMEMBERED),
        )
        last_use[hits] = self._calls
        if (
            len(cached_words) > REMEMBERED_WORDS
            or cached_words.nbytes > REMEMBERED_WORDS * LONGEST_REMEMBERED
        ):
            retain = np.sort(
                np.argsort(last_use)[REMEMBERED_WORDS // 4 - REMEMBERED_WORDS :]
            )
            retain = retain[last_use[retain] > 0]
            cached_words = cached_words.take(retain)
            cached_ids = cached_ids.take(retain)
            last_use = last_use[retain]
        self._known, self._known_ids, self._last_use = (
            cached_words,
            cached_ids,
            last_use,
        )
        return ids

    def _id_bytes(self, word: str) -> bytes:
        if self._is_plain(word):
            return array(
                "I", self.model.encode_word(word.translate(self._spellings))
            ).tobytes()
        return array("I", self.model.encode(word)).tobytes()


_encoder_cache: WeakKeyDictionary[Broadcast, TextEncoder] = WeakKeyDictionary()


def get_text_encoder(
    model: Callable[[str], TokenizerModel], tokenizer_bc: Broadcast[str]
) -> TextEncoder:
    """Return this worker's encoder for a job. Tasks share its word cache, and it is released with the broadcast."""
    if tokenizer_bc not in _encoder_cache:
        _encoder_cache[tokenizer_bc] = TextEncoder(
            model(tokenizer_bc.value), tokenizer_bc.value
        )
    return _encoder_cache[tokenizer_bc]


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, whitespace starts and punctuation that follows an ASCII letter."""
    raw = data.tobytes()
    end_flags = np.frombuffer(raw.translate(_ENDS), np.uint8).copy()
    # Two-byte UTF-8 characters from U+00C0 upwards are never whitespace.
    end_flags[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        end_flags[:-1] & np.frombuffer(raw.translate(_BEGINS), np.uint8)[1:]
    )
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _build_normalization_table(config: dict) -> dict[int, str]:
    """Map whitespace, and the Latin, Greek and Cyrillic letters that do not split a word, to their normalised forms."""
    if any(
        token["content"].strip().isalpha() or token["content"] == " "
        for token in config["added_tokens"]
    ):
        return {}
    split = WordSplitter(config).words
    letters = [
        code
        for code in range(_FIRST_UNLISTED)
        if chr(code).isalpha() and len(split(f"a{code:c}a")) == 1
    ]
    return {code: "".join(split(chr(code))) for code in [*map(ord, _SPACES), *letters]}


def _splits_between_words(config: dict) -> bool:
    """Return whether splitting a text at word boundaries before encoding is known to preserve its token ids."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    def preserves_word_boundaries(step: dict) -> bool:
        collapses_whitespace = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return step["type"] in ("NFC", "Lowercase") or collapses_whitespace

    def splits_words(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True)
        return (
            step.get("pattern") == {"Regex": _WORD_PATTERN}
            and step["invert"]
            and step["behavior"] == "Removed"
        )

    def is_split_safe(token: dict) -> bool:
        split_offsets = _find_word_boundaries(
            *texts_to_bytes(pa.array([token["content"]]))
        )
        return len(split_offsets) == 2 and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            map(
                preserves_word_boundaries,
                get_steps(config["normalizer"], "normalizers"),
            )
        )
        and any(map(splits_words, pre_tokenizers[:1]))
        and all(
            step["type"] in ("Split", "ByteLevel") and not step.get("add_prefix_space")
            for step in pre_tokenizers
        )
        and all(map(is_split_safe, config["added_tokens"]))
    )
