"""Tests for detecting benchmark contamination in training documents."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import (
    as_sorted_tuples,
    documents,
    create_df,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tillhouse.llm.decontamination import find_contamination

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(
                "" if item_id is None else str(item_id)
            )
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), bool(
            matched_positions
        )


def generate_random_text(count, seed):
    return "".join(
        random.Random(seed).choices(
            ["a ", "B, ", "b\n", "é-", "É ", "c_", "d ", "7 "], k=count
        )
    )


@pytest.mark.parametrize(
    "block_bytes", [2**24, 250], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force_search(spark, block_bytes):
    rows = [
        (
            seed,
            generate_random_text(seed, seed)
            + " unknown "
            + generate_random_text(9, -seed),
        )
        for seed in range(120)
    ] + edge_case_rows()
    items = [
        (seed, generate_random_text(3 + seed % 5, f"item {seed}")) for seed in range(14)
    ]
    items += [
        (20, None),
        (21, "..."),
        (None, "a a a a"),
        (3, "d d d"),
        (3, "d d d"),
        (22, edge_case_rows()[-1][1][-60:]),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "spans", "item_ids", "n_hit", "clean_text"
    )
    flagged_df = find_contamination(
        docs,
        with_conflicting_columns(create_df(spark, items, ITEMS_SCHEMA)),
        window=4,
        block_bytes=block_bytes,
    )
    result_df = flagged_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert as_sorted_tuples(result_df) == as_sorted_tuples(
        brute_force_contamination(rows, items, 4)
    )


def test_merges_spans_within_but_not_across_documents(spark):
    texts = [
        "😀 One, two THREE four; three four five. Rest: one two three",
        "one two three x two",
        "three four",
    ]
    rows = enumerate(texts)
    benchmark_df = create_df(spark, [(7, "one two three four five")], ITEMS_SCHEMA)
    first, second, third = find_contamination(
        documents(spark, rows).coalesce(1), benchmark_df, window=3
    ).collect()
    assert as_sorted_tuples(first.spans) == [(1, 7, 2, 38), (9, 3, 46, 59)]
    assert [row.clean_text for row in (first, second, third)] == [
        "😀 . Rest: ",
        " x two",
        "three four",
    ]


def test_empty_inputs_report_no_contamination(spark):
    assert (
        not find_contamination(
            documents(spark, [(1, generate_prose(30, 1))]),
            create_df(spark, [], ITEMS_SCHEMA),
        )
        .first()
        .contaminated
    )
    assert find_contamination(
        documents(spark, []), create_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    ).isEmpty()
