"""Score toxicity with k-nearest neighbours (kNN), returning the nearest labelled examples as evidence.

Toxicity comes from a few words, which cosine similarity over the full vocabulary would dilute. The TF-IDF vectors are
therefore restricted to terms that predict the toxic label. A block-max inverted index finds each document's exact
nearest neighbours, whose votes are weighted by squared cosine similarity. Cosine similarity cannot distinguish one
toxic term from many, so a second set of vote totals is down-weighted for texts with few predictive terms. Logistic
regression calibrates both sets into a probability. It is fitted on out-of-fold votes, so each example is scored by a
model trained on neither its text nor its label.

The model is bounded in size and broadcast, so documents are scanned without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    desc,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from tillhouse.llm.kernels.block_max import BlockMaxIndex, Sparse
from tillhouse.llm.kernels.logistic import Logistic
from tillhouse.llm.kernels.terms import Vocabulary, document_frequencies
from tillhouse.llm.tasks import (
    ColumnValues,
    annotate,
    bounded_sample,
    build_list_array,
    map_slices,
    text_bytes,
    sanitize_text,
)
from tillhouse.operators.frames import evaluate_once
from tillhouse.operators.rows import get_first_per_key
from tillhouse.storage.scratch import Stage, releasing_shuffles, staging

# Limits on labelled examples and postings (term-example pairs), which keep the index within 100 MB.
MAX_EXAMPLES = 20_000
MAX_POSTINGS = 2_000_000

NEIGHBOURS = 15
FOLDS = 4

# A term is selected if it is at least MIN_LIFT times as frequent in toxic examples as in the rest and passes a G-test
# at p = 1e-5. Far fewer terms repeat within a text, so p = 0.005 is sufficient for repeated occurrences.
MIN_LIFT = 5
MIN_G_STATISTIC = 19.51
MIN_G_STATISTIC_REPEATED = 7.88

# TF-IDF norm at which the confidence weight is 0.5. Non-predictive words in the text do not affect the weight.
HALF_CONFIDENCE_NORM = 20

# Examples are grouped by fold and label: group = 2 * fold + toxic.
_NUM_GROUPS = 2 * FOLDS
_FREQUENCY_LEVELS = ("once", "often")
# Toxic and non-toxic vote totals, both raw and confidence-weighted.
_NUM_VOTE_FEATURES = 4
_PENALTY = 0.05
_SCORE_SCHEMA = "score DOUBLE, evidence ARRAY<STRUCT<doc_id: BIGINT, toxic: BOOLEAN, cosine: DOUBLE>>"


def compute_tfidf_vectors(
    counts: Sparse, idf: np.ndarray, n_texts: int
) -> tuple[Sparse, np.ndarray]:
    """Return L2-normalized sublinear TF-IDF vectors and their original norms, dropping terms with zero IDF."""
    rows, terms, term_frequencies = counts.take(idf[counts.columns] > 0)
    weights = (1 + np.log(term_frequencies)) * idf[terms]
    norms = np.sqrt(np.bincount(rows, weights**2, n_texts))
    return Sparse(rows, terms, weights / norms[rows]), norms


class KnnIndex:
    """Index of labelled examples for similarity-weighted kNN voting."""

    def __init__(
        self, counts: Sparse, toxic: np.ndarray, idf: np.ndarray, n_neighbours: int
    ):
        self.toxic = toxic
        self.idf = idf
        self._neighbours = n_neighbours
        vectors, _ = compute_tfidf_vectors(counts, idf, len(toxic))
        # Sort examples by their two highest-weighted terms to keep the block-max bounds tight.
        ranked, ranks = vectors.ranked()
        top_terms = np.full((2, len(toxic)), len(idf))
        top_terms[1 - ranks[ranks < 2], ranked.rows[ranks < 2]] = ranked.columns[
            ranks < 2
        ]
        self._examples = np.lexsort(top_terms)
        reindexed = vectors._replace(rows=np.argsort(self._examples)[vectors.rows])
        self._index = BlockMaxIndex(
            reindexed.take(np.argsort(reindexed.rows, kind="stable")),
            len(toxic),
            len(idf),
        )

    def poll(self, counts: Sparse, n_texts: int) -> tuple[Sparse, np.ndarray]:
        """Return each text's cosine similarities to its nearest neighbours and its ``log1p``-scaled vote totals."""
        vectors, norms = compute_tfidf_vectors(counts, self.idf, n_texts)
        text_indices, positions, similarities = self._index.nearest(
            vectors, self._neighbours
        )
        example_indices = self._examples[positions]
        confidence = norms**2 / (norms**2 + HALF_CONFIDENCE_NORM**2)
        votes = np.bincount(
            2 * text_indices + ~self.toxic[example_indices],
            similarities**2,
            2 * n_texts,
        ).reshape(-1, 2)
        return Sparse(text_indices, example_indices, similarities), np.log1p(
            np.hstack([votes, votes * confidence[:, None]])
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted vocabulary, kNN index and probability calibration used for scoring."""

    vocabulary: Vocabulary
    electorate: KnnIndex
    example_ids: np.ndarray
    calibration: Logistic

    def score(self, texts: list[bytes]) -> ColumnValues:
        """Return the toxicity score and nearest-neighbour evidence for each text."""
        neighbours, votes = self.electorate.poll(
            self.vocabulary.count(texts), len(texts)
        )
        evidence = build_list_array(
            np.bincount(neighbours.rows, minlength=len(texts)),
            doc_id=self.example_ids[neighbours.columns],
            toxic=self.electorate.toxic[neighbours.columns],
            cosine=neighbours.values,
        )
        return self.calibration.probabilities(votes), evidence


def _examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` distinct labelled texts. Conflicting labels for an ID or text resolve to toxic."""
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    resolved_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = bounded_sample(
        resolved_labels, "doc_id", max_examples, resolved_labels.count()
    )
    labelled_docs = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduped_by_id = get_first_per_key(
        labelled_docs.withColumn("hash", xxhash64("text")), ["doc_id"], [col("hash")]
    )
    deduped_by_text = get_first_per_key(
        deduped_by_id, ["hash"], [desc("toxic"), col("doc_id")]
    )
    return deduped_by_text.withColumn(
        "group", 2 * pmod("hash", lit(FOLDS)) + col("toxic").cast("int")
    )


def _is_predictive(group_sizes: dict[int, int], held_out_fold: int | None) -> Column:
    """Return whether a term predicts toxicity, using only the examples outside ``held_out_fold``."""
    groups_by_label = [
        [2 * fold + label for fold in range(FOLDS) if fold != held_out_fold]
        for label in (0, 1)
    ]
    clean_total, toxic_total = (
        sum(group_sizes.get(group, 0) for group in groups) + 0.5
        for groups in groups_by_label
    )

    def meets_thresholds(levels: Sequence[str], min_g_statistic: float) -> Column:
        clean_count, toxic_count = (
            sum(col(f"{level}{group}") for level in levels for group in groups)
            for groups in groups_by_label
        )
        pooled_rate = (clean_count + toxic_count) / (clean_total + toxic_total)
        g_statistic = sum(
            when(count > 0, 2 * count * log(count / (total * pooled_rate))).otherwise(
                0.0
            )
            for count, total in ((clean_count, clean_total), (toxic_count, toxic_total))
        )
        return (toxic_count / toxic_total >= MIN_LIFT * clean_count / clean_total) & (
            g_statistic >= min_g_statistic
        )

    return meets_thresholds(_FREQUENCY_LEVELS, MIN_G_STATISTIC) | meets_thresholds(
        _FREQUENCY_LEVELS, 0
    ) & meets_thresholds(["often"], MIN_G_STATISTIC_REPEATED)


def _select_predictive_terms(examples: DataFrame, stage: Stage) -> DataFrame:
    """Return each predictive ``term`` with its ``postings`` count and ``counts_in`` selection mask.

    The mask has one flag per held-out fold, followed by one for the full training set.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnValues]:
        for batch in batches:
            terms, counts = document_frequencies(
                batch["text"].to_pylist(), batch["group"].to_numpy(), _NUM_GROUPS
            )
            yield terms, *counts.T

    count_columns = [
        f"{level}{group}" for level in _FREQUENCY_LEVELS for group in range(_NUM_GROUPS)
    ]
    schema = ", ".join(["term BIGINT", *(f"{name} INT" for name in count_columns)])
    partial_counts = map_slices(
        examples.select(text_bytes(), "group"), schema, count_partition
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    group_sizes = dict(examples.groupBy("group").count().collect())
    selection_mask = array(
        *(_is_predictive(group_sizes, fold) for fold in (*range(FOLDS), None))
    )
    term_stats = counts.select(
        "term",
        sum(map(col, count_columns)).alias("postings"),
        evaluate_once(selection_mask).alias("counts_in"),
    )
    return stage(term_stats.filter(array_contains("counts_in", True)))


def _downsample_to_fit(
    examples: DataFrame, max_postings: int, stage: Stage
) -> tuple[DataFrame, pa.Table]:
    """Halve the sample until all its predictive terms fit within ``max_postings``. Return the sample and the terms."""
    while True:
        terms = _select_predictive_terms(examples, stage)
        if (terms.agg(F.sum("postings")).first()[0] or 0) <= max_postings:
            return examples, terms.toArrow().sort_by("term")
        n_examples = examples.count()
        examples = stage(bounded_sample(examples, "hash", n_examples // 2, n_examples))


def _compute_idf(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute the smoothed IDF of each term over all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnValues]:
        # The extra last element holds the total document count.
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            counts += np.bincount(
                vocabulary.count(batch["text"].to_pylist()).columns,
                minlength=len(counts),
            )
            counts[-1] += len(batch)
        yield np.arange(len(counts)), counts

    partial_counts = map_slices(
        docs.select(text_bytes()), "number BIGINT, n BIGINT", count_partition
    )
    totals = partial_counts.groupBy("number").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        totals["number"].to_numpy(), totals["n"].to_numpy(), len(vocabulary) + 1
    )
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _with_term_counts(examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_terms(texts: list[bytes]) -> ColumnValues:
        rows, terms, counts = vocabulary.count(texts)
        return [
            build_list_array(
                np.bincount(rows, minlength=len(texts)), term=terms, n=counts
            )
        ]

    return annotate(
        examples, "terms ARRAY<STRUCT<term: BIGINT, n: BIGINT>>", count_terms
    ).drop("text")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_postings: int = MAX_POSTINGS,
    n_neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model from ``labels`` (``doc_id``, ``toxic``) covering a subset of ``docs`` (``doc_id``, ``text``).

    Up to ``max_examples`` labelled documents are used. If the index would exceed ``max_postings`` entries, examples are
    downsampled further; terms are never pruned for size. Document frequencies are computed over all documents.

    Labels with null fields or no matching document are ignored. An ID with multiple texts yields one example.
    """
    spark = docs.sparkSession
    with staging(spark) as stage, releasing_shuffles(spark):
        labelled_docs, terms = _downsample_to_fit(
            stage(_examples(docs, labels, max_examples)), max_postings, stage
        )
        vocabulary = Vocabulary(terms["term"].to_numpy())
        examples = (
            _with_term_counts(labelled_docs, vocabulary).toArrow().sort_by("hash")
        )
    selection_mask = (
        pc.list_flatten(terms["counts_in"]).to_numpy().reshape(-1, FOLDS + 1)
    )
    idfs = selection_mask.T * _compute_idf(docs, vocabulary)

    term_lists = examples["terms"].combine_chunks()
    counts = Sparse(
        *(
            field.to_numpy()
            for field in (
                term_lists.value_parent_indices(),
                *term_lists.flatten().flatten(),
            )
        )
    )
    toxic = examples["toxic"].to_numpy()
    folds = examples["group"].to_numpy() // 2
    # Add a synthetic non-toxic row with zero votes, so a model with no examples classifies nothing as toxic.
    votes = np.zeros((len(toxic) + 1, _NUM_VOTE_FEATURES))
    for fold in range(FOLDS):
        is_held_out = folds[counts.rows] == fold
        fold_knn = KnnIndex(counts.take(~is_held_out), toxic, idfs[fold], n_neighbours)
        votes += fold_knn.poll(counts.take(is_held_out), len(votes))[1]
    calibration = Logistic.fit(votes, np.append(toxic, False), _PENALTY)
    full_knn = KnnIndex(counts, toxic, idfs[-1], n_neighbours)
    return ToxicityModel(
        vocabulary, full_knn, examples["doc_id"].to_numpy(), calibration
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that ``text`` is toxic) and ``evidence`` (its neighbours, nearest first).

    The score uses the full text and no other column. Text that is null, empty or contains none of the model's terms has
    no evidence and gets the baseline score learned from such examples. Ties between neighbours are broken
    deterministically based on their text. All rows are preserved, and existing output columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs, _SCORE_SCHEMA, lambda texts: broadcast_model.value.score(texts)
    )
