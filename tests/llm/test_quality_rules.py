"""Tests for quality rule counts and distances from per-language reference distributions."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    as_sorted_tuples,
    documents,
    create_df,
    generate_corrupted_text,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    generate_words,
)
from tillhouse.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    jensen_shannon,
    profile_documents,
)


def expected_base_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_reference_implementation_on_edge_cases(spark):
    fragments = ["a ", "b ", "a ", "a\n", "#é\n", "\r\n"]
    rows = [
        (seed, "".join(random.Random(seed).choices(fragments, k=seed * 3)))
        for seed in range(60)
    ] + edge_case_rows()
    # Boundary case: exactly 30% repeated words passes, but one fewer unique word fails.
    rows += [
        (
            100 + n_unique,
            " ".join(
                generate_words(15, "twice") * 2 + generate_words(n_unique, "once")
            ),
        )
        for n_unique in (69, 70)
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(
            documents(spark, rows), "words", "kept", "left", "n_words"
        )
    )
    expected = [(doc_id, *expected_base_counts(text)) for doc_id, text in rows]
    assert as_sorted_tuples(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    ) == as_sorted_tuples(expected)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_jensen_shannon_distance_matches_definition(spark):
    def entropy(*probabilities):
        return -sum(p * math.log2(p) for p in probabilities)

    histogram = expr(
        "array(named_struct('bin', 1, 'share', 0.5D), named_struct('bin', 2, 'share', 0.5D))"
    )
    references = ["map(1, 0.5D, 2, 0.5D)", "map(3, 1D)", "map(2, 0.25D, 3, 0.75D)"]
    distances = (
        spark.range(1)
        .select(
            *(jensen_shannon(histogram, expr(reference)) for reference in references)
        )
        .first()
    )
    partial_overlap_distance = math.sqrt(
        entropy(0.25, 0.375, 0.375) - (entropy(0.5, 0.5) + entropy(0.25, 0.75)) / 2
    )
    assert list(distances) == pytest.approx([0, 1, partial_overlap_distance])


def test_language_distance_rejects_corrupted_text_and_keeps_prose(spark):
    clean = [
        (generate_prose(25 + seed * 9, seed, lang), lang)
        for lang in ("en", "de")
        for seed in range(60)
    ]
    mislabelled = [
        (generate_prose(400, "a", "de"), None),
        (generate_prose(400, "b", "de"), "en"),
        (generate_prose(400, "c", "de"), "rare"),
    ]
    # A third of all rows are duplicates of one corrupted document.
    corrupted = [(generate_corrupted_text(seed, seed), "en") for seed in range(8)] + [
        (generate_corrupted_text(0, "copied"), "en")
    ] * 65
    rows = [
        (doc_id, text, lang, None, None)
        for doc_id, (text, lang) in enumerate(mislabelled + clean + corrupted)
    ]
    results = (
        apply_quality_rules(create_df(spark, rows, DOCUMENTS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in results] == [True] * len(mislabelled + clean) + [
        False
    ] * len(corrupted)
    assert [row.reference_lang for row in results[:3]] == ["de"] * 3


def test_falls_back_to_base_rules_without_language_reference(spark):
    result_df = apply_quality_rules(
        documents(spark, [(1, generate_corrupted_text(0, 1)), (2, "too short")])
    )
    assert as_sorted_tuples(result_df.select("doc_id", "kept", "word_distance")) == [
        (1, True, None),
        (2, False, None),
    ]
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_profiling_plan_has_no_python_udf_or_shuffle(spark, ordinary_dir):
    profiles_df = profile_documents(
        spark.read.parquet(f"{ordinary_dir}/documents.parquet")
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        profiles_df._jdf.queryExecution().executedPlan().toString(),
    )
