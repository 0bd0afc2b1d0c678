"""Test BPE, sequence packing and the token store against the tokenizers library and brute force."""

import json
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotaste.llm import bpe, packing
from cotaste.llm.kernels import bins
from cotaste.llm.kernels.encoder import Encoder
from cotaste.llm.kernels.merges import MergeTable
from cotaste.llm.token_store import TokenStore
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    mixed_texts,
    tokenizer_file,
    make_dirty_documents,
)
from tests.support import make_df, keyed, get_physical_plan, tuples

TEXTS = mixed_texts()
TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@cache
def encoder(name: str, speculate: bool) -> Encoder:
    return Encoder(Path(tokenizer_file(name)).read_text(), speculate, cache_words=40)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("speculate", [True, False])
@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text("aaeetsnhlÉéß'.,!/ \n1"), min_size=1))
def test_encode_and_decode_match_tokenizers_library(name, speculate, texts):
    bpe_encoder = encoder(name, speculate)
    path = tokenizer_file(name)
    ids = bpe_encoder.encode(pa.array(texts))
    assert ids.to_pylist() == [plain.token_ids(text, path) for text in texts]
    decoded = plain.tokenizer(path).decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )
    assert bpe_encoder.decode(ids).to_pylist() == decoded


def test_exact_merge_runs_only_when_speculation_fails(monkeypatch):
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    table = MergeTable({"vocab": vocabulary, "merges": ["b c", "a b", "ab c"]})
    original_merge, calls = table._merge_exactly, []
    monkeypatch.setattr(
        table, "_merge_exactly", lambda ids: calls.append(ids[:]) or original_merge(ids)
    )
    assert table.encode(pa.array(["abab", "abc", "bca"])).to_pylist() == [
        [4, 4],
        [0, 3],
        [3, 0],
    ]
    assert calls == [[0, 1, 2]]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_every_row_is_encoded_and_decoded(spark, name):
    docs_df = make_dirty_documents(documents(spark, TEXTS))
    path = tokenizer_file(name)
    texts = dict(docs_df.select("doc_id", "text").collect())
    encoded_df = bpe.encode(docs_df, path, decoded=True)
    rows = encoded_df.collect()
    assert len(rows) == 2 * len(TEXTS) + 1
    for doc_id, n_tokens, ids, decoded in rows:
        expected = plain.token_ids(texts[doc_id], path)
        assert (n_tokens, unpack_token_ids(ids)) == (len(expected), expected)
        assert decoded == plain.tokenizer(path).decode(
            expected, skip_special_tokens=False
        )
    assert dict(bpe.decode(encoded_df, path).collect()) == {
        row.doc_id: row.decoded for row in rows
    }


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(Path(tokenizer_file()).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.broadcast_encoder(spark, str(tmp_path / "other.json"))


def validated_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Return sequence lengths, asserting that pieces are contiguous and fit within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_packed_sequences_contain_every_token_once(spark):
    pieces_df = packing.tokenize_into_pieces(
        make_dirty_documents(documents(spark, TEXTS)), capacity=256
    )
    packed_df = packing.pack_pieces(pieces_df, 256, partition_size=10)
    rows = packed_df.orderBy("doc_id", "piece").collect()
    sequences = keyed(packing.assemble_sequences(packed_df), 1)
    assert len(validated_sequence_lengths(rows, 256)) == len(sequences)
    restored = defaultdict(list)
    for row in rows:
        assert row.start == row.piece * 256 == len(restored[row.doc_id])
        restored[row.doc_id] += unpack_token_ids(sequences[row.sequence_id,][0])[
            row.offset :
        ][: row.length]
    assert restored == {
        doc_id: plain.token_ids(TEXTS[doc_id], tokenizer_file()) + [0]
        for doc_id in TEXTS
    }


def test_exchange_rounds_reduce_sequence_count(spark):
    lengths = np.random.default_rng(2).integers(15, 70, 400)
    pieces_df = make_df(
        spark, [(n, 0, int(length)) for n, length in enumerate(lengths)], PIECE_SCHEMA
    )
    baseline, exchanged = (
        packing.pack_pieces(pieces_df, 100, 25, rounds).collect() for rounds in (0, 4)
    )
    assert (
        len(baseline) == len(exchanged) == 400
        and min(row.gap for row in exchanged) == 0
    )
    n_before, n_after = (
        len(validated_sequence_lengths(packed, 100)) for packed in (baseline, exchanged)
    )
    assert bins.lower_bound(lengths, 100) <= n_after < n_before
    with pytest.raises(ValueError, match="can't fit"):
        packing.pack_pieces(pieces_df, 50)


def optimal_bin_count(lengths: list[int], capacity: int, bin_loads: tuple = ()) -> int:
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = [
        (*bin_loads[:n], load + first, *bin_loads[n + 1 :])
        for n, load in enumerate((*bin_loads, 0))
    ]
    return min(
        optimal_bin_count(rest, capacity, c) for c in candidates if max(c) <= capacity
    )


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 25), st.data())
def test_lower_bound_never_exceeds_optimal_bin_count(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=8))
    bin_ids = bins.best_fit_decreasing(np.array(lengths), capacity)
    bound = bins.lower_bound(np.array(lengths), capacity)
    assert np.bincount(bin_ids, lengths).max() <= capacity
    assert (
        sum(lengths) / capacity
        <= bound
        <= optimal_bin_count(lengths, capacity)
        <= bin_ids.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bins.lower_bound(np.full(30, 34), 100) == 15
    assert bins.lower_bound(np.array([80] * 10 + [21] * 8), 100) == 12


def test_token_store_round_trip(spark, tmp_path, tight_limits):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, {1: "replaced"}), end_id=7)
    store.write(
        make_dirty_documents(documents(spark, TEXTS)),
        end_id=2,
        row_group_bytes=8192,
        page_bytes=1024,
    )
    expected = {
        doc_id: plain.token_ids(TEXTS[doc_id], tokenizer_file()) + [2]
        for doc_id in sorted(TEXTS)
    }
    stream = sum(expected.values(), [])
    starts = np.cumsum([0, *map(len, expected.values())])
    assert dict(store.documents().collect()) == expected
    assert tuples(store.index()) == list(zip(expected, starts, np.diff(starts)))
    for start, stop in [
        (0, 1),
        (700, 720),
        (333, len(stream) - 9),
        (len(stream), 10**9),
        (5, 5),
    ]:
        parts = store.token_range(start, stop).orderBy("start").collect()
        assert sum((part.ids for part in parts), []) == stream[start:stop]

    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(store.folder()).glob("tokens/part-*"))
    ]
    assert 1 < len(files) < sum(file.num_row_groups for file in files)
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(expected)
    doc_id_column, *_, ids_column = map(files[0].metadata.row_group(0).column, range(5))
    assert (
        "DELTA_BINARY_PACKED" in doc_id_column.encodings
        and "RLE_DICTIONARY" in ids_column.encodings
    )
    assert doc_id_column.has_column_index and ids_column.has_offset_index
    assert "ids:" not in get_physical_plan(store.index())
    assert "LessThan(position," in get_physical_plan(store.token_range(700, 720))
