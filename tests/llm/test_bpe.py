import json
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from chartledger.llm import bpe, tokenizing
from chartledger.llm.tokenizing import LibraryModel, TextEncoder
from tests.llm.support import (
    BYTE_TOKENIZER,
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    documents,
    collect_ordered_column,
    load_reference_tokenizer,
    prose,
)
from tests.support import make_df

EDGE_CASE_FRAGMENTS = [*" \n'.,!*sStTéΣİ1", "ll", "  ", "́", " ", "<|endoftext|>"]
FRAGMENT_STRATEGY = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")


def split_ids(tokens) -> list[list[int]]:
    return [ids.tolist() for ids in np.split(tokens.ids, tokens.bounds[1:-1])]


def build_byte_level_bpe(merges, **options) -> Tokenizer:
    vocab = dict.fromkeys([*pre_tokenizers.ByteLevel.alphabet(), *map("".join, merges)])
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        **{"add_prefix_space": False, **options}
    )
    return tokenizer


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@pytest.mark.parametrize("model", [bpe.PrefixTableModel, LibraryModel])
def test_encoder_matches_reference_tokenizer_on_arbitrary_text(
    name, model, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 64)
    reference = load_reference_tokenizer(name)
    encoder = TextEncoder(model(reference.to_str()), reference.to_str())

    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert split_ids(encoder.encode(pa.array(texts))) == expected

    assert_matches_reference(
        [
            f"a{codepoint:c}b {codepoint:c}{codepoint:c}\n{codepoint:c}."
            for codepoint in range(0x600)
        ]
    )
    texts_strategy = st.lists(
        st.lists(FRAGMENT_STRATEGY, max_size=30).map("".join), min_size=1, max_size=4
    )
    settings(max_examples=150, deadline=None, database=None)(
        given(texts_strategy)(assert_matches_reference)
    )()


@pytest.mark.parametrize("seed", range(8))
def test_handles_random_merges_with_unreachable_and_duplicate_tokens(seed):
    rng, tokens, merges = Random(seed), ["a", "b"], []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if (
            len("".join(pair)) < 7
            and pair not in merges
            and not any("".join(pair) in merge for merge in merges)
        ):
            merges.append(pair)
            tokens.append("".join(pair))
    reference = build_byte_level_bpe(merges)
    model = bpe.PrefixTableModel(reference.to_str())
    for word in (
        "".join(letters)
        for length in (1, 4, 9)
        for letters in product("ab", repeat=length)
    ):
        assert model.encode(word) == reference.encode(word).ids


def test_does_not_split_text_when_merges_cross_word_boundaries():
    reference = build_byte_level_bpe([("a", "Ġ"), ("aĠ", "b")], use_regex=False)
    encoder = TextEncoder(bpe.PrefixTableModel(reference.to_str()), reference.to_str())
    assert split_ids(encoder.encode(pa.array(["a b", "", "b"]))) == [
        reference.encode(t).ids for t in ["a b", "", "b"]
    ]


def test_rejects_unsupported_tokenizer_configs():
    config = json.loads(build_byte_level_bpe([("a", "b")]).to_str())
    config["model"]["dropout"] = 0.1
    for unsupported in (
        json.dumps(config),
        build_byte_level_bpe([("ab", "c"), ("a", "b")]).to_str(),
    ):
        with pytest.raises(ValueError):
            bpe.PrefixTableModel(unsupported)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encodes_and_decodes_edge_case_and_long_texts(spark, name):
    reference = load_reference_tokenizer(name)
    texts = [*EDGE_CASE_TEXTS, prose(Random(0), 20_000), "ab" * 30_000]
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, texts, "token_ids", "decoded", "other"), name), name
    )

    rows = sorted(decoded_df.collect())
    assert decoded_df.columns == ["doc_id", "text", "token_ids", "decoded", "other"]
    assert [row.token_ids for row in rows] == expected_ids
    assert [row.decoded for row in rows] == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]


def test_handles_unknown_ids_null_arrays_and_empty_input(spark):
    token_ids_df = make_df(
        spark,
        "doc_id INT, token_ids ARRAY<INT>",
        enumerate([None, [], [-1, 64, None, 10**6, 65]]),
    )
    assert collect_ordered_column(
        bpe.decode(token_ids_df, WORD_TOKENIZER), "decoded"
    ) == ["", "", "a b"]
    assert bpe.round_trip(documents(spark, []), WORD_TOKENIZER).collect() == []
