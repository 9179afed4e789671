"""End-to-end job tests on full datasets, checked against reference implementations or manual labels."""

import zlib
from hashlib import sha256
from itertools import accumulate

import pytest

from tests.llm import test_decontamination, test_near_dedup, test_substring_dedup
from tests.llm.support import as_sorted_tuples
from tests.llm.test_pii import reference_plain_spans
from tests.llm.test_quality_rules import expected_base_counts
from tests.llm.test_token_files import encode_with_library
from tests.support.tables import read_rows
from tillhouse.llm import jobs
from tillhouse.llm.pii import PII_KINDS


@pytest.fixture(scope="module")
def texts(ordinary_dir):
    return sorted(
        (row["doc_id"], row["text"]) for row in read_rows(ordinary_dir, "documents")
    )


@pytest.fixture(scope="module")
def labels(ordinary_dir):
    return {row["doc_id"]: row for row in read_rows(ordinary_dir, "labels")}


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


def test_personal_data_report(spark, ordinary_dir, texts):
    report = sorted(jobs.personal_data_report(spark, ordinary_dir).collect())
    for row, (doc_id, text) in zip(report, texts, strict=True):
        spans = [":".join(map(str, span)) for span in reference_plain_spans(text)]
        counts = [sum(span.startswith(kind) for span in spans) for kind in PII_KINDS]
        assert row[:6] == (doc_id, *counts, digest(spans))
        assert set(spans) <= set(row.spans.split(","))
        assert not row.spans or any(map(str.isdigit, text))


def test_quality_scores_agree_with_unseen_labels(spark, ordinary_dir, labels):
    predictions = dict(
        jobs.quality_scores(spark, ordinary_dir).select("doc_id", "kept").collect()
    )
    assert sum(
        predictions[doc_id] == row["quality"] for doc_id, row in labels.items()
    ) > 0.99 * len(labels)


def test_toxicity_scores_detect_held_out_toxic_documents(spark, supplied):
    data_dir = str(supplied / "sf0.1")
    toxicity_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")
    }
    scored = jobs.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert not {row.nearest_example for row in scored} & {
        row.doc_id for row in scored if row.held_out
    }

    eval_set = [
        (row, toxicity_labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in toxicity_labels
    ]
    true_positives = sum(row.predicted * label for row, label in eval_set)
    n_toxic = sum(label for _, label in eval_set)
    assert true_positives > 0.8 * n_toxic and true_positives > 0.85 * sum(
        row.predicted for row, _ in eval_set
    )
    assert sum(row.score for row, _ in eval_set) == pytest.approx(n_toxic, rel=0.15)


def test_contamination_report(spark, ordinary_dir, texts):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(ordinary_dir, "benchmark")
    ]
    expected = [
        (doc_id, n_words, n_hit, len(ids), digest(ids), contaminated)
        for doc_id, n_words, n_hit, ids, contaminated in test_decontamination.brute_force_contamination(
            texts, items, 10
        )
    ]
    assert as_sorted_tuples(
        jobs.contamination_report(spark, ordinary_dir)
    ) == as_sorted_tuples(expected)


def test_quality_rule_verdicts(spark, ordinary_dir, texts, labels):
    verdicts = jobs.quality_rule_verdicts(spark, ordinary_dir).collect()
    assert as_sorted_tuples(row[:7] for row in verdicts) == as_sorted_tuples(
        (doc_id, *expected_base_counts(text)) for doc_id, text in texts
    )
    eval_set = [row for row in verdicts if row.doc_id in labels and not row.base_failed]
    high_quality_passed, low_quality_passed = (
        [row.kept for row in eval_set if labels[row.doc_id]["quality"] == quality]
        for quality in (1, 0)
    )
    assert all(high_quality_passed) and sum(low_quality_passed) < 0.3 * len(
        low_quality_passed
    )


def test_repeated_string_report(spark, ordinary_dir, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in test_substring_dedup.brute_force_dedup(
            texts, 400
        )
    ]
    assert as_sorted_tuples(
        jobs.repeated_string_report(spark, ordinary_dir)
    ) == as_sorted_tuples(expected)


def test_near_duplicate_report(spark, ordinary_dir, texts):
    assert as_sorted_tuples(
        jobs.near_duplicate_report(spark, ordinary_dir)
    ) == as_sorted_tuples(test_near_dedup.brute_force_groups(texts))


def test_token_file_report(spark, ordinary_dir, texts):
    encoded = [encode_with_library(jobs.FILE_TOKENIZER, text, 2) for _, text in texts]
    lengths = [len(ids) // 4 for ids in encoded]
    expected = zip(
        dict(texts), accumulate(lengths, initial=0), lengths, map(zlib.crc32, encoded)
    )
    assert as_sorted_tuples(
        jobs.token_file_report(spark, ordinary_dir)
    ) == as_sorted_tuples(expected)


def test_packing_report(spark, ordinary_dir, texts):
    encoded = {
        doc_id: encode_with_library(jobs.PACKING_TOKENIZER, text, 1)
        for doc_id, text in texts
    }
    pieces = jobs.packing_report(spark, ordinary_dir).collect()
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            encoded[row.doc_id][4 * row.start : 4 * (row.start + row.length)]
        )
    n_tokens = sum(row.length for row in pieces)
    n_sequences = len({row.sequence_id for row in pieces})
    assert n_tokens == sum(map(len, encoded.values())) // 4 > 0.995 * 2048 * n_sequences
