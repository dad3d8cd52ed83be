"""Byte-pair encoding (BPE) and decoding. The encoder uses dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is unchanged when re-encoded on its
own (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Every prefix of a word therefore has a unique
last token: among the tokens ending there, the one compatible with the last token of the preceding prefix. No merges
are replayed, and the running time is linear in the word length.
"""

from __future__ import annotations

import json
import re
import weakref
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.llm.batches import (
    with_computed_columns,
    lengths_to_offsets,
    list_array,
    text_or_empty,
)
from chartledger.llm.tokenizing import (
    ENCODED_AT_ONCE,
    TokenIds,
    WordSplitter,
    read_tokenizer,
    get_text_encoder,
)

# Shifts a word's last symbol into a Unicode private-use plane to distinguish it from the same symbol elsewhere.
_WORD_END_SHIFT = 0xF0000


class PrefixTableModel:
    """A byte-level BPE model. Normalisation and pre-tokenization are delegated to the tokenizers library."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = _supported_model(config)
        self._word_end = model.get("end_of_word_suffix") or ""
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split_at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._splitter = WordSplitter(config)
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._added).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        self._index_merges(model)
        # Avoid a reference cycle through the cache so that the tables are freed as soon as their job finishes.
        self._compatible = lru_cache(1 << 16)(
            partial(PrefixTableModel._stay_apart, weakref.proxy(self))
        )

    def encode(self, text: str) -> list[int]:
        ids = []
        for part in self._split_at_added(text):
            if part in self._added:
                ids.append(self._added[part])
            elif part:
                for word in self._splitter.words(part):
                    ids += self.encode_word(word)
        return ids

    def decode(self, tokens: TokenIds) -> pa.Array:
        """Decode token ids to texts, keeping special tokens and skipping out-of-vocabulary ids."""
        token_strings = self._names.take(
            pa.array(
                tokens.ids, mask=(tokens.ids < 0) | (tokens.ids >= len(self._names))
            )
        )
        unknown_indices = np.flatnonzero(
            token_strings.is_null().to_numpy(zero_copy_only=False)
        )
        token_lists = list_array(
            token_strings.drop_null(),
            tokens.bounds - np.searchsorted(unknown_indices, tokens.bounds),
        )
        if self._splitter.decoder is None:
            return pc.binary_join(token_lists, " ")
        sequences = token_lists.to_numpy(zero_copy_only=False)
        return pa.array(
            [
                self._splitter.decoder.decode(sequence.tolist())
                for sequence in sequences
            ],
            pa.string(),
        )

    def encode_word(self, word: str) -> list[int]:
        """Encode a word by computing the last (token id, length) of every prefix, then backtracking from the end."""
        symbols = _mark_word_end(word) if self._word_end else word
        last_tokens: list[tuple[int, int] | None] = [None] * len(symbols)
        is_compatible = self._compatible
        for end, match in self._suffixes.iter(symbols):
            if last_tokens[end] is None and (
                match[1] > end
                or is_compatible(last_tokens[end - match[1]][0], match[0])
            ):
                last_tokens[end] = match
        ids, end = [], len(symbols) - 1
        while end >= 0:
            token_id, length = last_tokens[end]
            ids.append(token_id)
            end -= length
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens.

        Undoes the tokens' own merges in reverse rank order. At each step, the two subtokens at the boundary must not
        have a merge that precedes the one just undone. Ties between equal merges go to the leftmost.
        """
        merges, origins = self._merges, self._origins
        rank_limit = len(origins)
        while merges.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                origins[left],
                origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def _index_merges(self, model: dict) -> None:
        """Record each token's (rank, left id, right id) and build an Aho-Corasick automaton of the reachable tokens.

        At each position in a word, the automaton's suffix links yield all tokens that end there.
        """
        vocabulary, patterns = model["vocab"], {}
        for token, token_id in vocabulary.items():
            if len(token) == 1 or token[1:] == self._word_end:
                patterns[token_id] = (
                    token if len(token) == 1 else _mark_word_end(token[0])
                )
        self._origins = dict.fromkeys(patterns, (-1, -1, -1))
        self._merges: dict[tuple[int, int], int] = {}
        for left_token, right_token in _merge_pairs(model):
            left = vocabulary[left_token]
            right = vocabulary[right_token]
            token_id = vocabulary[left_token + right_token]
            if left in patterns and right in patterns and self._stay_apart(left, right):
                self._origins[token_id] = (len(self._merges), left, right)
                self._merges[left, right] = len(self._merges)
                patterns[token_id] = patterns[left] + patterns[right]
        self._suffixes = ahocorasick.Automaton()
        for token_id, pattern in patterns.items():
            self._suffixes.add_word(pattern, (token_id, len(pattern)))
        self._suffixes.make_automaton()


def encode(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add or replace ``token_ids``, matching the tokenizers library on the full text without adding special tokens.

    Null or empty text produces an empty array. All rows are preserved, including duplicates.
    """
    tokenizer_broadcast = _broadcast_tokenizer(df, tokenizer_file)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        tokens = get_text_encoder(PrefixTableModel, tokenizer_broadcast).encode(texts)
        return [list_array(tokens.ids.view(np.int32), tokens.bounds)]

    return with_computed_columns(
        df, text_or_empty(text), encode_batch, "token_ids ARRAY<INT>", ENCODED_AT_ONCE
    )


def decode(
    df: DataFrame, tokenizer_file: str, token_ids: str = "token_ids"
) -> DataFrame:
    """Add or replace the ``decoded`` text column. Null and unknown ids are skipped; a null array is treated as empty."""
    tokenizer_broadcast = _broadcast_tokenizer(df, tokenizer_file)

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        tokens = TokenIds(
            id_lists.flatten().fill_null(-1).to_numpy(),
            lengths_to_offsets(id_lists.value_lengths().to_numpy()),
        )
        return [
            get_text_encoder(PrefixTableModel, tokenizer_broadcast).model.decode(tokens)
        ]

    return with_computed_columns(
        df, F.coalesce(token_ids, F.array()), decode_batch, "decoded STRING"
    )


def round_trip(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Encode and decode in one pass, with the same semantics as :func:`encode` and :func:`decode`.

    Adds ``n_tokens``, ``id_bytes`` (the ids as little-endian unsigned 32-bit integers) and ``decoded``.
    """
    tokenizer_broadcast = _broadcast_tokenizer(df, tokenizer_file)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        encoder = get_text_encoder(PrefixTableModel, tokenizer_broadcast)
        tokens = encoder.encode(texts)
        return [
            pa.array(np.diff(tokens.bounds)),
            tokens.packed(),
            encoder.model.decode(tokens),
        ]

    schema = "n_tokens BIGINT, id_bytes BINARY, decoded STRING"
    return with_computed_columns(
        df, text_or_empty(text), round_trip_batch, schema, ENCODED_AT_ONCE
    )


def _broadcast_tokenizer(df: DataFrame, tokenizer_file: str) -> Broadcast[str]:
    tokenizer_json = read_tokenizer(df.sparkSession, tokenizer_file)
    _supported_model(json.loads(tokenizer_json))
    return df.sparkSession.sparkContext.broadcast(tokenizer_json)


def _supported_model(config: dict) -> dict:
    """Return the config's model, raising ``ValueError`` for settings under which the prefix table would give wrong ids."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model["type"] != "BPE" or all(
        s.get("type") != "ByteLevel"
        for s in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ):
        raise ValueError("the tokenizer is not a byte-level BPE")
    if any(map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))):
        raise ValueError(
            "dropout, subword prefixes and ignored merges are not supported"
        )
    if any(
        t[flag]
        for t in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    ) or (
        config["normalizer"]
        and any(token["normalized"] for token in config["added_tokens"])
    ):
        raise ValueError("added tokens must be matched literally")
    merge_ranks = {
        left + right: rank for rank, (left, right) in enumerate(_merge_pairs(model))
    }
    if any(
        merge_ranks.get(part, -1) >= rank
        for rank, pair in enumerate(_merge_pairs(model))
        for part in pair
    ):
        raise ValueError("a merge comes before the merge that makes one of its parts")
    return model


def _merge_pairs(model: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)
