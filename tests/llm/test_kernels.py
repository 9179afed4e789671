"""Tests that check the array kernels against reference implementations."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_prose
from tillhouse.llm.kernels.arrays import merge_spans, concat_ranges
from tillhouse.llm.kernels.block_max import BlockMaxIndex, Sparse
from tillhouse.llm.kernels.fm_index import FMIndex
from tillhouse.llm.kernels.logistic import Logistic, sigmoid
from tillhouse.llm.kernels.minimizers import split_into_chunks
from tillhouse.llm.kernels.suffix_array import find_repeated_spans, build_suffix_array
from tillhouse.llm.kernels.words import SPLIT_ON_NON_ALNUM, Words

fast_settings = settings(max_examples=120, deadline=None)
small_byte_strings = st.lists(
    st.lists(st.sampled_from(b"ab\0\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=5,
)


@fast_settings
@given(st.lists(st.text("aB é_.\n\0", max_size=60).map(str.encode), max_size=6))
def test_words_match_regex_and_map_one_to_one_to_hashes(texts):
    texts = [*texts, b"a" * 40 + b" " + b"a" * 39 + b"b " + b"A" * 40]
    expected = [
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()) for text in texts
    ]
    words = Words(texts, SPLIT_ON_NON_ALNUM)
    tokens = words.spelled().to_pylist()
    assert (tokens, words.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


def test_merges_overlapping_and_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 10])


@fast_settings
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize(
    "text",
    [generate_prose(900, 1) * 2, "ab" * 3000, "a" * 3000 + "b" * 3000],
    ids=["prose", "ab", "runs"],
)
def test_suffix_array_matches_naive_sort_on_vectorized_path(text):
    data = text.encode() + b"\0"
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


@fast_settings
@given(small_byte_strings, st.integers(1, 12))
def test_repeated_spans_exactly_cover_duplicate_windows(texts, window):
    positions = [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]
    counts = Counter(texts[row][offset : offset + window] for row, offset in positions)
    duplicates = [
        (row, offset)
        for row, offset in positions
        if counts[texts[row][offset : offset + window]] > 1
    ]
    spans = zip(*find_repeated_spans(texts, [1] * len(texts), window))
    actual = {
        (row, offset) for row, start, end in spans for offset in range(start, end)
    }
    assert actual == {
        (row, offset + i) for row, offset in duplicates for i in range(window)
    }


@fast_settings
@given(small_byte_strings, st.integers(1, 14), st.integers(1, 14))
def test_identical_windows_share_a_chunk_anchor(texts, window, ngram_size):
    anchors_by_window = defaultdict(set)
    positions = []
    for chunks in split_into_chunks(texts, window, min(ngram_size, window)):
        for row, start, length, anchor, _, periodic in zip(*chunks):
            chunk_windows = {
                (row, offset): texts[row][offset : offset + window]
                for offset in range(start, start + length - window + 1)
            }
            assert periodic or len(set(chunk_windows.values())) == len(chunk_windows)
            positions += chunk_windows
            for content in chunk_windows.values():
                anchors_by_window[content].add(anchor)
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


@fast_settings
@given(
    st.lists(st.integers(1, 4), max_size=200),
    st.integers(1, 4),
    st.sampled_from([5, 70_000]),
)
def test_fm_index_locates_all_occurrences(symbols, length, alphabet_size):
    phrases = np.random.default_rng(0).integers(1, 5, (30, length))
    index = FMIndex(np.array(symbols), alphabet_size)
    matched_ids, first_rows, counts = index.search(phrases)
    occurrences = zip(
        np.repeat(matched_ids, counts), index.locate(concat_ranges(first_rows, counts))
    )
    assert sorted(occurrences) == [
        (phrase_id, start)
        for phrase_id, phrase in enumerate(phrases.tolist())
        for start in range(len(symbols))
        if symbols[start : start + length] == phrase
    ]


def to_sparse(matrix):
    return Sparse(*np.nonzero(matrix), matrix[np.nonzero(matrix)])


@pytest.mark.parametrize("k", [1, 5, 500])
def test_block_max_index_returns_exact_top_k_with_ties_broken_by_id(k):
    rng = np.random.default_rng(k)
    vectors, queries = (
        rng.integers(1, 4, (n_rows, 12)) * (rng.random((n_rows, 12)) < 0.2) / 4
        for n_rows in (300, 60)
    )
    dot_products = queries @ vectors.T
    assert list(
        zip(
            *BlockMaxIndex(to_sparse(vectors), 300, 12, block_size=8).nearest(
                to_sparse(queries), k
            )
        )
    ) == [
        (query_id, vector_id, dot_products[query_id, vector_id])
        for query_id in range(60)
        for vector_id in np.argsort(-dot_products[query_id], kind="stable")[:k]
        if dot_products[query_id, vector_id]
    ]


def test_block_max_index_prunes_blocks_below_top_k_threshold(monkeypatch):
    index = BlockMaxIndex(
        to_sparse(np.linspace(0.1, 1, 800)[:, None]), 800, 1, block_size=8
    )
    runs_read = []
    original_products = index._products
    monkeypatch.setattr(
        index,
        "_products",
        lambda runs, *args: runs_read.extend(runs) or original_products(runs, *args),
    )
    assert index.nearest(to_sparse(np.ones((1, 1))), 3).columns.tolist() == [
        799,
        798,
        797,
    ]
    assert len(runs_read) == 2


def test_logistic_regression_recovers_weights_from_soft_targets():
    features = np.array(
        [
            [random.Random(row * 2 + column).gauss() for column in range(2)]
            for row in range(500)
        ]
    )
    model = Logistic.fit(features, sigmoid(features @ [2, -1] + 0.5), penalty=1e-6)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.01)
