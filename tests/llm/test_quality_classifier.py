"""Tests for the weakly supervised quality classifier."""

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    generate_corrupted_text,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tillhouse.llm.quality_classifier import (
    LABELLING_FUNCTIONS,
    LabelModel,
    fit_quality_model,
    score_quality,
)


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_prose(3 + seed % 50 * 6, seed) for seed in range(250)] + [
        generate_corrupted_text(seed, seed) for seed in range(40)
    ]
    return fit_quality_model(documents(spark, enumerate(texts)), max_examples=200)


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.98, 0.9, 0.95, 0.7, 0.99])
    accuracy_on_bad = np.array([0.6, 0.9, 0.75, 0.8, 0.5])
    is_good = rng.random((50_000, 1)) < 0.8
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((50_000, 5)) < 0.85)
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.shares[0] == pytest.approx(0.8, abs=0.02)
    assert [
        *label_model.accuracy_on_good,
        *label_model.accuracy_on_bad,
    ] == pytest.approx([*accuracy_on_good, *accuracy_on_bad], abs=0.03)


def test_label_model_detects_rare_defect_flagged_by_few_labelling_functions():
    votes = np.array(
        [
            [1, 1, 1, 1, 1, 1],
            [-1, -1, -1, -1, 1, 1],
            [1, 1, 1, 1, -1, -1],
            [1, -1, 1, 1, 1, 1],
        ]
    )
    label_model = LabelModel.fit(votes, np.array([9000, 900, 100, 30]))
    assert label_model.posterior(votes) == pytest.approx([1, 0, 0, 1], abs=0.05)


def test_rejects_unseen_corrupted_text_and_keeps_unseen_prose_of_any_length(
    spark, model
):
    texts = [generate_prose(4 + seed * 7, f"new {seed}") for seed in range(40)]
    texts += [generate_corrupted_text(seed, f"new {seed}") for seed in range(20)]
    scored = score_quality(documents(spark, enumerate(texts)), model).collect()
    assert {row.doc_id for row in scored if row.kept} == set(range(40))
    assert set(model.accuracies) == set(LABELLING_FUNCTIONS)


def test_score_uses_full_text(spark, model):
    text = (
        generate_prose(300, "opening")
        + " "
        + " ".join(generate_corrupted_text(0, seed) for seed in range(100))
    )
    assert not score_quality(documents(spark, [(1, text)]), model).first().kept


def test_clean_corpus_drops_only_blank_texts(spark):
    rows = [
        *edge_case_rows(),
        *((seed, generate_prose(10 + seed, seed)) for seed in range(100)),
    ]
    scored = score_quality(
        with_conflicting_columns(
            documents(spark, rows), "score", "kept", "ballot", "draw"
        )
    ).collect()
    assert len(scored) == len(rows)
    assert all(
        row.score == 0 and not row.kept
        for row in scored
        if not (row.text or "").strip()
    )
    assert all(row.kept for row in scored if len((row.text or "").split()) >= 10)
    assert len({(row.text, row.score) for row in scored}) == len(
        {text for _, text in rows}
    )


def test_empty_input_returns_no_scores(spark):
    assert score_quality(documents(spark, [])).isEmpty()
