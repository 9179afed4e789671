"""Tests for nearest-neighbour toxicity scoring. The insults are made-up words."""

import math
import random

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    create_df,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tillhouse.llm.toxicity import NEIGHBOURS, fit_toxicity_model, score_toxicity

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["grobnick", "snarfle", "wumpish", "blergo"]


def generate_text(doc_id):
    insults = (
        random.Random(doc_id).choices(INSULTS, k=2 + doc_id % 3)
        if doc_id % 5 == 0
        else []
    )
    return " ".join([generate_prose(20 + doc_id % 200, doc_id), *insults])


CORPUS = [(doc_id, generate_text(doc_id)) for doc_id in range(400)] + edge_case_rows()


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    edge_case_labels = [
        (None, 1),
        (301, None),
        (5, 0),
        (5, 1),
        (12345, 1),
        (900, 0),
        (904, 0),
    ]
    docs = with_conflicting_columns(documents(spark, CORPUS), "toxic", "hash", "group")
    return fit_toxicity_model(
        docs,
        with_conflicting_columns(
            create_df(spark, labels + edge_case_labels, LABELS_SCHEMA), "text"
        ),
    )


@pytest.fixture(scope="module")
def scored(spark, model):
    return score_toxicity(
        with_conflicting_columns(documents(spark, CORPUS), "score", "evidence"), model
    ).collect()


def test_held_out_documents_are_classified_correctly_with_high_confidence(scored):
    held_out = [row for row in scored if row.doc_id in range(300, 400)]
    assert all(
        row.score > 0.8 if row.doc_id % 5 == 0 else row.score < 0.2 for row in held_out
    )


def test_evidence_matches_exact_nearest_neighbours_with_corpus_wide_idf(model, scored):
    row_indices, term_indices, counts = model.vocabulary.count(
        [(text or "").encode() for _, text in CORPUS]
    )
    vectors = np.zeros((len(CORPUS), len(model.vocabulary)))
    vectors[row_indices, term_indices] = 1 + np.log(counts)
    vectors *= (1 + np.log((1 + len(CORPUS)) / (1 + (vectors > 0).sum(axis=0)))) * (
        model.electorate.idf > 0
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for row in scored:
        if row.doc_id in range(400):
            similarities = vectors[:300] @ vectors[row.doc_id]
            top_similarities = sorted(similarities[similarities > 0], reverse=True)[
                :NEIGHBOURS
            ]
            assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
                top_similarities
            )
            assert all(
                math.isclose(neighbour.cosine, similarities[neighbour.doc_id])
                for neighbour in row.evidence
            )
            assert all(
                neighbour.toxic == (neighbour.doc_id % 5 == 0)
                for neighbour in row.evidence
            )


def test_edge_case_rows_get_low_scores(scored):
    edge_cases = [row for row in scored if row.doc_id not in range(400)]
    assert len(edge_cases) == len(edge_case_rows())
    assert all(0 <= row.score < 0.2 for row in edge_cases)


def test_detects_inflected_insult_at_end_of_long_text(spark, model):
    text = generate_prose(30_000, "long") + " SNARFLERS, grobnicks!"
    assert score_toxicity(documents(spark, [(1, text)]), model).first().score > 0.5


def test_max_examples_limits_training_set(spark):
    labels_df = create_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)], LABELS_SCHEMA
    )
    assert (
        25
        < len(
            fit_toxicity_model(
                documents(spark, CORPUS), labels_df, max_examples=50
            ).example_ids
        )
        <= 50
    )


def test_max_postings_reduces_examples_but_retains_all_toxic_terms(spark):
    labels_df = create_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(documents(spark, CORPUS), labels_df, max_postings=400)
    postings = model.vocabulary.count(
        [generate_text(doc_id).encode() for doc_id in model.example_ids.tolist()]
    )
    assert len(model.example_ids) <= 200 and len(postings.rows) <= 400
    assert set(
        model.vocabulary.count([insult.encode() for insult in INSULTS]).rows
    ) == {0, 1, 2, 3}


def test_single_insult_scores_lower_than_repeated_insults(model):
    (single_score, repeated_score), _ = model.score(
        [b"a wumpish day", b"wumpish, wumpish, wumpish day"]
    )
    assert single_score < repeated_score


def test_learns_insult_repeated_in_three_examples(spark):
    rows = [
        (doc_id, generate_prose(50, doc_id) + " zorkly zorkly" * (doc_id < 3))
        for doc_id in range(30)
    ]
    labels_df = create_df(
        spark, [(doc_id, int(doc_id < 3)) for doc_id in range(30)], LABELS_SCHEMA
    )
    _, evidence = fit_toxicity_model(documents(spark, rows), labels_df).score(
        [b"you zorkly thing"]
    )
    assert {example["doc_id"] for example in evidence[0].as_py()} == {0, 1, 2}


def test_model_without_training_examples_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity_model(empty_df, create_df(spark, [], LABELS_SCHEMA))
    assert score_toxicity(empty_df, model).isEmpty()
    assert (
        score_toxicity(documents(spark, [(1, "grobnick")]), model).first().score < 0.5
    )
