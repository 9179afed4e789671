"""Tests for sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np

from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_token_files import encode_with_library
from tillhouse.llm.corpus import tokenizer_file
from tillhouse.llm.jobs import PACKING_TOKENIZER
from tillhouse.llm.kernels.best_fit import BestFitPacker, Piece
from tillhouse.llm.kernels.encoding import TOKEN_ID_DTYPE
from tillhouse.llm.packing import pack_documents, build_padded_sequences


def place_pieces(packer, lengths):
    pieces = [
        Piece(doc_id, length, 0, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]
    return [window for piece in pieces for window in packer.place(piece)]


def get_piece_lengths(windows):
    return [[piece.length for piece in window.pieces] for window in windows]


def test_uses_best_fit_and_evicts_fullest_window_when_none_fits():
    packer = BestFitPacker(10, open_windows=2, max_padding=10)
    assert get_piece_lengths(place_pieces(packer, [5, 7, 2, 6, 4, 23])) == [
        [7, 2],
        [6, 4],
        [10],
        [10],
    ]
    assert get_piece_lengths(packer.open) == [[5, 3]]


def test_splits_pieces_to_avoid_exceeding_max_padding():
    packer = BestFitPacker(10, open_windows=2, max_padding=1)
    assert get_piece_lengths(place_pieces(packer, [6, 7, 8])) == [[7, 3]]
    assert get_piece_lengths(packer.drain()) == [[6, 4], [1]]


def test_open_windows_stay_bounded_and_most_fill_without_splitting():
    packer = BestFitPacker(2048, open_windows=64, max_padding=16)
    windows = []
    lengths = [
        min(2048, 1 + int(random.Random(seed).lognormvariate(6, 1)))
        for seed in range(5000)
    ]
    for length in lengths:
        windows += place_pieces(packer, [length])
        assert len(packer.open) <= 64
    windows += packer.drain()
    assert (
        sum(map(sum, get_piece_lengths(windows)))
        == sum(lengths)
        > 0.995 * 2048 * len(windows)
    )
    assert sum(map(len, get_piece_lengths(windows))) - len(lengths) < len(windows) / 2


def assert_packed(pieces, rows, max_length):
    """Assert that each token is packed exactly once and sequences have no gaps. Return the sorted sequence lengths."""

    def enumerate_tokens(doc_id, doc_tokens, start, ids):
        return (
            (doc_id, doc_tokens, *token)
            for token in enumerate(np.frombuffer(ids, TOKEN_ID_DTYPE).tolist(), start)
        )

    encoded = [
        (doc_id, encode_with_library(PACKING_TOKENIZER, text, 1))
        for doc_id, text in rows
    ]
    expected = Counter(
        token
        for doc_id, ids in encoded
        for token in enumerate_tokens(doc_id, len(ids) // 4, 0, ids)
    )
    actual = Counter(
        token
        for row in pieces
        for token in enumerate_tokens(row.doc_id, row.doc_tokens, row.start, row.ids)
    )
    assert actual == expected
    sequences = defaultdict(list)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.length == len(row.ids) // 4 > 0
        sequences[row.sequence_id].append(row)
    for sequence in sequences.values():
        assert [row.offset for row in sequence] == [
            0,
            *accumulate(row.length for row in sequence[:-1]),
        ]
    sequence_lengths = sorted(
        sequence[-1].offset + sequence[-1].length for sequence in sequences.values()
    )
    assert sequence_lengths[-1] <= max_length
    return sequence_lengths


def test_packs_edge_case_rows_losslessly_and_merges_partial_sequences(spark):
    rows = edge_case_rows() + [
        (doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(150)
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "ids", "offset", "sequence_id"
    ).repartition(5)
    pieces_df = pack_documents(
        docs,
        tokenizer_file(PACKING_TOKENIZER),
        1,
        length=256,
        open_windows=8,
        max_padding=4,
    )
    sequence_lengths = assert_packed(pieces_df.collect(), rows, 256)
    assert sequence_lengths[1] >= 252

    sequences = build_padded_sequences(pieces_df, pad_id=70_000, length=256).collect()
    assert sorted(sum(row.piece_lengths) for row in sequences) == sequence_lengths
    for row in sequences:
        assert (np.frombuffer(row.ids, TOKEN_ID_DTYPE) == 70_000).tolist() == [
            offset >= sum(row.piece_lengths) for offset in range(256)
        ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        documents(spark, []), tokenizer_file(PACKING_TOKENIZER), 1
    ).isEmpty()
