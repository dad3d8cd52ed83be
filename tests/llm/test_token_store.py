from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartledger.llm.addressable_codes import (
    AddressableCodes,
    find_optimal_widths,
    encode_numbers,
)
from chartledger.llm.token_store import Segment, write_token_store
from chartledger.runtime.session import overriding
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    documents,
    load_reference_tokenizer,
    prose,
)
from tests.support import make_df, collect_sorted_rows


@pytest.mark.parametrize("count", [0, 1, 63, 64, 257, 5000])
@pytest.mark.parametrize("widths", [None, [32], [1, 7, 24], [4] * 8])
def test_encoded_values_round_trip_by_index_and_range(count, widths):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)
    codes = AddressableCodes(encode_numbers(values, widths))
    indices = rng.permutation(count)
    assert np.array_equal(codes.take(indices), values[indices])
    for start, stop in [(0, count), (count, count), (count // 3, count // 2)]:
        assert np.array_equal(codes.between(start, stop), values[start:stop])
    with pytest.raises(IndexError):
        codes.take([count])


def test_optimal_widths_minimize_encoded_size():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 50_000), 2**16 - 1)
    candidate_widths = [
        [16],
        *([low_bits, 16 - low_bits] for low_bits in range(1, 16)),
        [4] * 4,
        [2] * 8,
    ]
    assert len(find_optimal_widths(values)) > 1
    assert len(encode_numbers(values)) <= min(
        len(encode_numbers(values, widths)) for widths in candidate_widths
    )
    with pytest.raises(ValueError):
        encode_numbers(values, [4, 4])


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return a multi-segment token store and its expected (doc_id, token_ids) pairs in storage order."""
    rng = Random(0)
    rows = [
        (None, "no id"),
        (None, None),
        (7, "b"),
        (7, "a"),
        (7, "a"),
        (-(2**63), "low"),
        (2**63 - 1, "high"),
    ]
    rows += [
        (10 * i, text) for i, text in enumerate([*EDGE_CASE_TEXTS, prose(rng, 60_000)])
    ]
    rows += [(1000 + i, prose(rng, 30)) for i in range(100)]
    docs_df = make_df(
        spark, "doc_id BIGINT, text STRING", rng.sample(rows, len(rows))
    ).withColumn("content", F.lit(1))
    with overriding(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        with overriding(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 5):
            store_dir = str(tmp_path_factory.mktemp("tokens") / "store")
            store = write_token_store(
                docs_df, store_dir, WORD_TOKENIZER, end_id=1, segment_tokens=400
            )
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    return store, [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]


def test_documents_round_trip_in_doc_id_order(stored):
    store, expected = stored
    rows = store.with_start(store.documents()).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.id_bytes, "<u4").tolist()) for row in rows
    ] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(token_ids) for _, token_ids in expected)
    )
    assert store.manifest().count() > 8


def test_looks_up_tokens_by_position(spark, stored):
    store, expected = stored
    all_tokens = [token for _, token_ids in expected for token in token_ids]
    valid_positions = {
        0,
        len(all_tokens) - 1,
        *Random(1).sample(range(len(all_tokens)), 500),
    }
    positions_df = make_df(
        spark,
        "position BIGINT",
        [(pos,) for pos in [*valid_positions, 0, -1, len(all_tokens), None]],
    )
    assert collect_sorted_rows(store.tokens_at(positions_df)) == [
        (pos, all_tokens[pos]) for pos in sorted(valid_positions)
    ]


def test_segment_is_readable_without_spark_and_detects_corruption(stored):
    store, expected = stored
    last_segment_path = max(Path(store.folder, "segments").glob("part-*"))
    assert (
        Segment.open(str(last_segment_path)).verify().document(2**63 - 1).tolist()
        == expected[-1][1]
    )
    with pytest.raises(KeyError):
        Segment.open(str(last_segment_path)).document(3)
    corrupted = bytearray(last_segment_path.read_bytes())
    corrupted[-20] ^= 1
    with pytest.raises(ValueError):
        Segment(corrupted).verify()


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write_token_store(
        documents(spark, []), str(tmp_path / "store"), WORD_TOKENIZER
    )
    assert store.with_start(store.documents()).collect() == []
