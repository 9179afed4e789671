"""Tests for near-duplicate detection and removal."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    as_sorted_tuples,
    documents,
    edge_case_rows,
    with_conflicting_columns,
    generate_words,
)
from tillhouse.llm import near_dedup
from tillhouse.llm.kernels.chosen_path import SearchConfig, find_connected_components
from tillhouse.llm.kernels.shingles import ShingleSets
from tillhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tillhouse.storage import scratch


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_groups(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    groups = np.arange(len(rows))
    for row, shingle_set in enumerate(shingle_sets):
        for candidate, overlap in Counter(
            candidate
            for shingle in shingle_set
            for candidate in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(shingle_set) + len(shingle_sets[candidate]) - overlap
            ):
                groups[groups == groups[row]] = groups[candidate]
        for shingle in shingle_set:
            inverted_index[shingle].append(row)
    for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            {rows[row][0] for row in np.flatnonzero(groups == group)} - {None},
            default=None,
        )
        yield doc_id, len(shingle_set), min_doc_id, doc_id == min_doc_id


def mutate_text(words, n_edits, seed):
    mutated = list(words)
    for position in random.Random(seed).sample(range(len(mutated)), n_edits):
        mutated[position] = f"edit{seed}"
    return " ".join(mutated)


def test_groups_match_all_pairs_comparison(spark):
    chain_words = generate_words(400, "chain")
    boundary_words = generate_words(104, "edge")
    rows = [
        *(
            (50 - step, " ".join(chain_words[step * 10 : step * 10 + 100]))
            for step in range(25)
        ),
        # Sharing 75 of 100 shingles meets the Jaccard threshold; sharing 74 does not.
        (60, " ".join(boundary_words)),
        (61, " ".join(boundary_words[:79])),
        (62, " ".join(boundary_words[26:])),
        (70, "Two  WORDS"),
        (71, "two\twords\n"),
        (72, "words two"),
        (73, "É"),
        (74, "é"),
        (None, " ".join(boundary_words)),
        (75, edge_case_rows()[-1][1] + " and more"),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "vertex", "digest", "kept", "weight"
    )
    assert as_sorted_tuples(find_near_duplicate_groups(docs)) == as_sorted_tuples(
        brute_force_groups(rows)
    )


def test_oversized_nodes_are_split_and_tiled_without_losing_matches(spark, monkeypatch):
    calls = Counter()
    for name in ("_tiles", "_branch"):
        func = getattr(near_dedup, name)
        monkeypatch.setattr(
            near_dedup,
            name,
            lambda *args, name=name, func=func: calls.update([name]) or func(*args),
        )
    original = generate_words(120, "original")
    boilerplate = generate_words(60, "boilerplate")
    rows = [
        (seed, mutate_text(original, 1 if seed % 20 else 4, seed))
        for seed in range(100)
    ]
    rows += [
        (seed, " ".join(boilerplate + generate_words(25, seed // 2) + [str(seed)]))
        for seed in range(200, 260)
    ]
    assert as_sorted_tuples(
        find_near_duplicate_groups(documents(spark, rows), node_bytes=16_000)
    ) == as_sorted_tuples(brute_force_groups(rows))
    assert calls["_tiles"] and calls["_branch"] > 1


def test_task_local_search_finds_pairs_at_similarity_threshold():
    texts = [
        " ".join(generate_words(104, pair)[:length]).encode()
        for pair in range(500)
        for length in (104, 79)
    ]
    shingle_sets = ShingleSets(texts, 5)
    assert find_connected_components(
        shingle_sets.sets(), shingle_sets.signatures(), SearchConfig()
    ).tolist() == [row // 2 * 2 for row in range(1000)]


def test_higher_recall_or_lower_similarity_requires_more_trees():
    assert (
        SearchConfig(recall=0.9).trees
        < SearchConfig().trees
        < SearchConfig(similarity=0.7).trees
    )
    with pytest.raises(ValueError, match="cannot be reached"):
        assert SearchConfig(similarity=0.2).trees


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    original = generate_words(100, "original")
    rows = [
        (3, mutate_text(original, 1, 3)),
        *[(2, mutate_text(original, 1, 2))] * 3,
        (2, mutate_text(original, 1, 4)),
    ]
    rows += [
        (None, mutate_text(original, 1, 5)),
        (None, "alone"),
        (3, "the same id"),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "keeper", "_place")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(
        (row.doc_id, len((row.text or "").split())) for row in deduped_df.collect()
    ) == Counter([(2, 100), (None, 1), (3, 3), (8, 0), (9, 0)])


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_does_not_broadcast_corpus_sized_data(spark, monkeypatch, capsys):
    original_write = scratch.write_parquet
    monkeypatch.setattr(
        scratch,
        "write_parquet",
        lambda df, *args: df.explain() or original_write(df, *args),
    )
    rows = [
        (seed, mutate_text(generate_words(300, "original"), 1, seed))
        for seed in range(1, 6)
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert [row.doc_id for row in deduped_df.collect()] == [1]
    deduped_df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
