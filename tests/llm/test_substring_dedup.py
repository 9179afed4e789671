"""Tests for exact substring deduplication."""

from collections import Counter

import numpy as np

from tests.llm.support import (
    as_sorted_tuples,
    documents,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tillhouse.llm import substring_dedup
from tillhouse.llm.substring_dedup import remove_repeated_strings


def brute_force_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[start : start + window])
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                removed_mask[start : start + window] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(text), list(
            zip(boundaries[0::2], boundaries[1::2])
        ), np.frombuffer(text, np.uint8)[~removed_mask].tobytes()


def collect_results(result_df):
    rows = result_df.collect()
    return as_sorted_tuples(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept_bytes)
        for row in rows
    )


def test_dedup_matches_brute_force(spark):
    passage = generate_prose(200, "passage").encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        # A duplicate one byte shorter than the window, and one that would only match across a document boundary.
        (3, f"<{passage[500:899]}>"),
        (4, f"[{passage[500:899]}]"),
        (5, passage[:200]),
        (6, passage[200:400]),
        (7, "y" * 400),
        (8, "z" * 401),
        (9, f"{generate_prose(90, 9)} twice in one text {generate_prose(90, 9)}"),
        (10, "ab" * 150 + "!" + edge_case_rows()[-1][1][-700:]),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "spans", "whole", "removed", "anchor"
    )
    assert collect_results(remove_repeated_strings(docs)) == as_sorted_tuples(
        brute_force_dedup(rows, 400)
    )


def test_skewed_anchors_are_resplit_without_changing_results(spark, monkeypatch):
    gram_sizes = []
    original_cut = substring_dedup._cut
    monkeypatch.setattr(
        substring_dedup,
        "_cut",
        lambda *args: gram_sizes.append(args[-1]) or original_cut(*args),
    )
    boilerplate = [
        generate_prose(8, "short stock phrase")[:38],
        generate_prose(14, "long stock phrase"),
    ]
    rows = [
        (
            seed,
            f"{generate_prose(9, seed)} {boilerplate[seed % 2]} {generate_prose(9, -seed)}",
        )
        for seed in range(1, 120)
    ]
    rows += [(seed, rows[0][1]) for seed in range(200, 260)]
    rows += [(seed, "na " * (seed - 290)) for seed in range(300, 330)]
    result_df = remove_repeated_strings(
        documents(spark, rows), window=50, shard_bytes=1200
    )
    assert collect_results(result_df) == as_sorted_tuples(brute_force_dedup(rows, 50))
    assert len(gram_sizes) > 2


def test_spans_per_row_do_not_grow_with_duplicate_count(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = substring_dedup.materialize
    monkeypatch.setattr(
        substring_dedup,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    rows = [(None, generate_prose(150, "a row without an id"))] * 300
    assert collect_results(
        remove_repeated_strings(documents(spark, rows))
    ) == as_sorted_tuples(brute_force_dedup(rows, 400))
    [[_, spans]] = materialized_dfs[0].collect()
    assert len(spans) == len(set(spans)) < 300


def test_kept_text_omits_multibyte_character_split_by_span(spark):
    result_df = remove_repeated_strings(
        documents(spark, [(1, "1 repeated é"), (2, "2 repeated è")]), window=8
    )
    assert as_sorted_tuples(result_df.select("kept_bytes", "kept_text")) == [
        (b"1\xa9", "1"),
        (b"2\xa8", "2"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).isEmpty()
