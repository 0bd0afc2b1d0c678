"""Test exact, near-duplicate and substring deduplication against reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotaste.llm import exact_dedup, simhash, substring_dedup
from cotaste.llm.corpus import deduplicate_by_doc_id, write_scratch_table
from cotaste.llm.kernels import hamming
from cotaste.llm.kernels.arrays import lengths_to_bounds, rebatch_by_key
from cotaste.llm.kernels.fm_index import FMIndex
from cotaste.llm.simhash import SimHashSettings
from cotaste.llm.substring_dedup import SubstringSettings
from cotaste.operators.components import connected_components
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    mixed_texts,
    generate_text,
    make_dirty_documents,
)
from tests.support import make_df, keyed, get_physical_plan, tuples

TEXTS = mixed_texts()


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def make_fingerprint_df(spark, fingerprints: dict[int, int]):
    rows = [(to_signed_int64(value), node) for node, value in fingerprints.items()]
    return write_scratch_table(make_df(spark, rows, "fingerprint bigint, node bigint"))


def test_deduplicate_by_doc_id_drops_duplicate_and_null_ids(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "z")]
    deduped_df = deduplicate_by_doc_id(
        make_df(spark, rows, "doc_id bigint, text string")
    )
    assert tuples(deduped_df) == [(1, "b"), (2, None)]


@pytest.mark.parametrize(
    "tree", [{}, {"n_lanes": 7, "fan_in": 3, "run_length": 4}, {"n_lanes": 1}]
)
def test_exact_duplicates_are_independent_of_tree_settings(spark, tree):
    result_df = exact_dedup.find_exact_duplicates(
        make_dirty_documents(documents(spark, TEXTS)), **tree
    )
    actual = {
        doc_id: (*rest, digest.hex())
        for (doc_id,), (*rest, digest) in keyed(result_df, 1).items()
    }
    assert actual == plain.exact_duplicates(TEXTS)


def test_exact_dedup_keeps_longest_text_then_lowest_id(spark, tight_limits):
    texts = dict.fromkeys(range(100), "a b") | {70: "a  b", 50: "ab\t\n", 200: "A b"}
    deduped_df = exact_dedup.drop_exact_duplicates(documents(spark, texts))
    assert tuples(deduped_df.select("doc_id", "text")) == [(50, "ab\t\n"), (200, "A b")]


def test_near_duplicates_match_brute_force(spark):
    fingerprints = {doc_id: plain.fingerprint(text) for doc_id, text in TEXTS.items()}
    component_ids = plain.components(fingerprints)
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    result_df = simhash.find_near_duplicates(
        make_dirty_documents(documents(spark, TEXTS))
    )
    assert tuples(result_df) == sorted(
        (doc_id, to_signed_int64(fingerprints[doc_id]), component_ids[doc_id])
        for doc_id in TEXTS
    )


@pytest.mark.parametrize("max_broadcast_nodes", [0, 100_000])
def test_skewed_buckets_preserve_connected_components(spark, max_broadcast_nodes):
    rng = random.Random(3)
    cluster = {rng.getrandbits(18) << 46 for _ in range(250)}
    chain = {(1 << 3 * step) - 1 for step in range(1, 12)}
    fingerprints = dict(enumerate(cluster | chain))
    config = SimHashSettings(shard_size=16, max_broadcast_nodes=max_broadcast_nodes)
    edges_df = simhash.find_near_duplicate_edges(
        make_fingerprint_df(spark, fingerprints), config
    )
    assert ("BroadcastExchange" in get_physical_plan(edges_df)) == bool(
        max_broadcast_nodes
    )
    actual = dict(connected_components(edges_df).collect())
    assert {node: actual.get(node, node) for node in fingerprints} == plain.components(
        fingerprints
    )


def clustered_fingerprints(n_fingerprints: int) -> dict[int, int]:
    """Generate distinct fingerprints that differ only in their top 20 bits."""
    prefixes = random.Random(n_fingerprints).sample(range(1 << 20), n_fingerprints)
    return {node: prefix << 44 | 0xABCDEF for node, prefix in enumerate(prefixes)}


def test_repeated_bucket_splits_preserve_connected_components(spark, tight_limits):
    fingerprints = clustered_fingerprints(700)
    expected = plain.components(fingerprints)
    assert 100 < len(set(expected.values())) < 600
    config = SimHashSettings(shard_size=4, crowded_shards=2)
    edges_df = simhash.find_near_duplicate_edges(
        make_fingerprint_df(spark, fingerprints), config
    )
    actual = dict(connected_components(edges_df).collect())
    assert {node: actual.get(node, node) for node in fingerprints} == expected


def test_skewed_buckets_avoid_all_pairs_comparison(spark):
    n_fingerprints = 20_000
    config = SimHashSettings(shard_size=64)
    trees_df = write_scratch_table(
        simhash._build_shard_trees(
            make_fingerprint_df(spark, clustered_fingerprints(n_fingerprints)), config
        )
    )
    joined_df = simhash._join_trees_with_probes(trees_df, config)
    assert trees_df.where(f"n_shards > {config.crowded_shards}").isEmpty()
    n_comparisons = joined_df.selectExpr("sum(size(ids) * size(probe_ids))").first()[0]
    assert n_comparisons < n_fingerprints**2 / 5


def test_split_masks_are_disjoint_and_omitted_when_too_few_bits_vary():
    balanced = [0.5] * 64
    nearly_constant = [0.5] * 3 + [1.0] * 61
    masks, empty_masks = hamming.build_split_masks(
        pa.array([balanced, nearly_constant]), 4
    ).to_pylist()
    assert [(mask % 2**64).bit_count() for mask in masks] == [16] * 4 and sum(
        masks
    ) == -1
    assert empty_masks == []


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(-300, 300), min_size=1, unique=True), min_size=1),
    st.data(),
)
def test_bk_forest_radius_search_matches_brute_force(shards, data):
    radius = data.draw(st.integers(0, 5))
    probe = data.draw(st.integers(-300, 300))
    forest = hamming.BKForest(pa.array(shards), hamming.build_trees(pa.array(shards)))
    hits = forest.within(radius, np.full(len(shards), probe), np.arange(len(shards)))
    values = enumerate(value for shard in shards for value in shard)
    expected = [
        n for n, value in values if ((value ^ probe) % 2**64).bit_count() <= radius
    ]
    assert sorted(node for _, nodes in hits for node in nodes) == expected


@pytest.mark.parametrize("n_prints", [0, 10**6, 10**9, 10**11])
def test_bucket_masks_tolerate_any_three_bit_flips(n_prints):
    masks = simhash.bucket_masks(n_prints, SimHashSettings())
    rng = random.Random(0)
    assert len(masks) <= 20 and all(
        n_prints >> mask.bit_count() <= 1024 for mask in masks
    )
    for _ in range(500):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not mask & flipped for mask in masks)


def assert_removes_repeated_spans(
    docs_df, texts: dict, layout: SubstringSettings
) -> None:
    expected = plain.words_after_span_dedup(texts, layout.window)
    actual = keyed(substring_dedup.remove_repeats(docs_df, layout), 1)
    assert {
        doc_id: plain.words(row[-1]) for (doc_id,), row in actual.items()
    } == expected
    for (doc_id,), (n_words, n_removed, spans, _) in actual.items():
        assert (
            n_words
            == len(plain.words(texts[doc_id]))
            == n_removed + len(expected[doc_id])
        )
        assert n_removed == sum(stop - start for start, stop in spans)


def test_substring_dedup_matches_brute_force(spark):
    assert_removes_repeated_spans(
        make_dirty_documents(documents(spark, TEXTS)), TEXTS, SubstringSettings()
    )


@pytest.mark.parametrize("layout", [(6, 2, 12, 30), (7, 7, 50, 2)])
def test_splitting_frequent_anchors_finds_all_repeated_spans(spark, layout):
    rng = random.Random(5)
    texts = {
        doc_id: " ".join(rng.choices("abc", k=rng.randint(0, 40)))
        for doc_id in range(60)
    }
    assert_removes_repeated_spans(
        documents(spark, texts), texts, SubstringSettings(*layout)
    )


def test_substring_dedup_removes_only_repeated_spans(spark):
    passage = generate_text(1, 20)
    short_passage = generate_text(2, 19)
    texts = {
        1: f" {passage}  x {short_passage}",
        2: f"a\n\nb {passage}\tc  d {short_passage}\n",
    }
    texts |= {3: None, 4: passage}
    docs_df = make_dirty_documents(documents(spark, texts))
    deduped_df = substring_dedup.deduplicate_substrings(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = texts | {2: f"a\n\nb c  d {short_passage}\n", 4: ""}
    assert tuples(deduped_df.select("doc_id", "text")) == list(expected.items())


@settings(deadline=None)
@given(
    st.lists(st.text("abc", max_size=70), min_size=1, max_size=5),
    st.text("abcd", max_size=12),
)
def test_matching_statistics_match_brute_force(sequences, pattern):
    def to_symbols(text: str) -> np.ndarray:
        return np.array([ord(letter) - ord("a") for letter in text], np.int32)

    index = FMIndex(
        to_symbols("".join(sequences)), lengths_to_bounds(list(map(len, sequences))), 4
    )
    stops = np.arange(len(pattern) + 1)
    for n_preceding in range(len(sequences) + 1):
        preceding_text = "|".join(sequences[:n_preceding])
        expected = [
            max(n for n in range(s + 1) if pattern[s - n : s] in preceding_text)
            for s in stops
        ]
        actual = index.matching_statistics(
            to_symbols(pattern), stops * 0, stops, stops * 0 + n_preceding
        )
        assert actual.tolist() == expected


def test_rebatch_by_key_splits_only_at_key_boundaries():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4, 5, 5]
    batches = [
        pa.record_batch({"key": keys[start : start + 2]}) for start in range(0, 11, 2)
    ]
    tables = [table["key"].to_pylist() for table in rebatch_by_key(batches, "key", 2)]
    assert tables == [[1, 1, 1, 1, 1], [2, 3, 3], [4, 5, 5]]
