"""A weakly supervised quality classifier that needs no manual labels.

Nine noisy, overlapping labelling functions each vote a document good or bad, or abstain. Expectation-maximisation uses
their agreement across the corpus to estimate each function's accuracy on good and bad documents (Dawid and Skene,
1979), and from that the probability that a document is good. These probabilities are soft labels for a logistic
regression over hashed word, word shape and repetition features, which can also score texts where all functions abstain.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.kernels.logistic import Logistic
from tillhouse.llm.kernels.word_shapes import WordShapes
from tillhouse.llm.tasks import ColumnValues, annotate, bounded_sample

# Maximum number of training documents for the scorer, and number of hashed features per document.
MAX_EXAMPLES = 5000
NUM_FEATURES = 1024

GOOD, ABSTAIN, BAD = 1, 0, -1

# Smoothing prior for each labelling function: pseudo-count per class, and BAD vote rates on good and junk classes.
_PRIOR_VOTES = 2
_PRIOR_ON_GOOD = 0.05
_PRIOR_ON_JUNK = 0.5
_EM_STEPS = 200
_REGULARIZATION = 0.1


class LabellingFunction(NamedTuple):
    """A threshold rule on a fraction of a document's words: GOOD at or beyond ``good``, BAD at or beyond ``bad``."""

    good: float
    bad: float
    min_words: int

    def votes(self, shares: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return one vote per document."""
        scaled_shares = (shares - self.good) / (self.bad - self.good)
        return np.select(
            [n_words < self.min_words, scaled_shares <= 0, scaled_shares >= 1],
            [ABSTAIN, GOOD, BAD],
            ABSTAIN,
        )


# Keyed by feature name in WordShapes.shares.
LABELLING_FUNCTIONS = {
    "plain": LabellingFunction(good=0.8, bad=0.55, min_words=12),
    "function": LabellingFunction(good=0.12, bad=0.03, min_words=30),
    "numeric": LabellingFunction(good=0.4, bad=0.7, min_words=20),
    "with_symbols": LabellingFunction(good=0.05, bad=0.3, min_words=1),
    "in_capitals": LabellingFunction(good=0.1, bad=0.5, min_words=1),
    "noisy_ending": LabellingFunction(good=0.1, bad=0.4, min_words=1),
    "stuttered": LabellingFunction(good=0.1, bad=0.3, min_words=4),
    "repeated_triples": LabellingFunction(good=0.2, bad=0.5, min_words=4),
    "commonest": LabellingFunction(good=0.15, bad=0.3, min_words=12),
}
_VOTE_PLACE_VALUES = 3 ** np.arange(len(LABELLING_FUNCTIONS))


@dataclass(frozen=True)
class LabelModel:
    """A latent class model of document quality.

    ``shares`` holds the class priors, and ``objections`` each labelling function's BAD vote rate per class, excluding
    abstentions. Class 0 is good text. The others are types of junk, each of which triggers its own group of labelling
    functions. With a single junk class, the maximum-likelihood fit would classify the rarer types as good.
    """

    shares: np.ndarray
    objections: np.ndarray

    @property
    def accuracy_on_good(self) -> np.ndarray:
        """The accuracy of each labelling function on good documents."""
        return 1 - self.objections[0]

    @property
    def accuracy_on_bad(self) -> np.ndarray:
        """The accuracy of each labelling function on bad documents, weighted across junk classes."""
        return np.average(self.objections[1:], axis=0, weights=self.shares[1:])

    def _memberships(self, votes: np.ndarray) -> np.ndarray:
        log_likelihoods = (votes == BAD) @ np.log(self.objections.T) + (
            votes == GOOD
        ) @ np.log1p(-self.objections.T)
        joint = self.shares * np.exp(log_likelihoods)
        return joint / joint.sum(axis=1, keepdims=True)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of votes. Abstentions are ignored."""
        return self._memberships(votes)[:, 0]

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model by expectation-maximisation over distinct vote patterns and their document counts.

        Initialisation treats documents with two or more BAD votes as bad, with one junk class per labelling function.
        """
        n_bad_votes = (votes == BAD).sum(axis=1, keepdims=True)
        memberships = np.hstack(
            [
                n_bad_votes < 2,
                (votes == BAD) * (n_bad_votes >= 2) / np.maximum(n_bad_votes, 1),
            ]
        )
        prior_rates = np.array([[_PRIOR_ON_GOOD]] + [[_PRIOR_ON_JUNK]] * votes.shape[1])
        for _ in range(_EM_STEPS):
            weighted_counts = memberships.T * counts
            class_sizes = weighted_counts.sum(axis=1) + [
                1,
                *[1 / votes.shape[1]] * votes.shape[1],
            ]
            bad_vote_counts = weighted_counts @ (votes == BAD)
            vote_counts = weighted_counts @ (votes != ABSTAIN)
            model = cls(
                class_sizes / class_sizes.sum(),
                (bad_vote_counts + _PRIOR_VOTES * prior_rates)
                / (vote_counts + _PRIOR_VOTES),
            )
            memberships = model._memberships(votes)
        return model


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the scorer trained on its soft labels."""

    labels: LabelModel
    scorer: Logistic

    @property
    def accuracies(self) -> Mapping[str, tuple[float, float]]:
        """Each labelling function's estimated accuracy on good and on bad documents."""
        return dict(
            zip(
                LABELLING_FUNCTIONS,
                zip(
                    self.labels.accuracy_on_good.tolist(),
                    self.labels.accuracy_on_bad.tolist(),
                ),
            )
        )


def _encode_votes(shapes: WordShapes) -> np.ndarray:
    """Encode each document's votes as a single base-3 integer."""
    shares = shapes.shares()
    votes = [
        labeller.votes(shares[name], shapes.n_words)
        for name, labeller in LABELLING_FUNCTIONS.items()
    ]
    return (np.column_stack(votes) + 1) @ _VOTE_PLACE_VALUES


def _decode_votes(encoded_votes: pa.ChunkedArray) -> np.ndarray:
    return encoded_votes.to_numpy()[:, None] // _VOTE_PLACE_VALUES % 3 - 1


def fit_quality_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, n_features: int = NUM_FEATURES
) -> QualityModel:
    """Fit a quality model using only the ``text`` column.

    Vote patterns are counted across all documents, producing at most 3 ** 9 rows. The scorer is then fitted on at most
    ``max_examples`` distinct texts, sampled by hash. Texts without words provide no training signal.
    """

    def extract_features(batch: list[bytes]) -> ColumnValues:
        shapes = WordShapes(batch)
        return (
            _encode_votes(shapes),
            shapes.n_words,
            [vector.tobytes() for vector in shapes.hashed(n_features)],
        )

    texts = docs.select("text")
    votes = annotate(
        texts, "ballot BIGINT", lambda batch: [_encode_votes(WordShapes(batch))]
    )
    vote_patterns = votes.groupBy("ballot").count().toArrow().sort_by("ballot")
    counts = vote_patterns["count"].to_numpy()
    label_model = LabelModel.fit(_decode_votes(vote_patterns["ballot"]), counts)

    sample = bounded_sample(texts, "text", max_examples, int(counts.sum()))
    sample_features = annotate(
        sample, "ballot BIGINT, n_words BIGINT, vector BINARY", extract_features
    )
    examples = (
        sample_features.filter("n_words > 0")
        .select("ballot", "vector")
        .toArrow()
        .sort_by("vector")
    )
    vectors = np.frombuffer(
        b"".join(examples["vector"].to_pylist()), np.float32
    ).reshape(-1, n_features)
    return QualityModel(
        label_model,
        Logistic.fit(
            vectors,
            label_model.posterior(_decode_votes(examples["ballot"])),
            _REGULARIZATION,
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is good, and ``kept``, whether the score meets the threshold.

    If no model is given, one is fitted on ``docs``. Texts are scored in full, and short texts are not penalised. Text
    that is null or has no words scores 0. All rows are preserved regardless of their other columns, and identical texts
    get identical scores. Existing columns with the output names are replaced. Empty input returns an empty result.
    """
    scorer = (model or fit_quality_model(docs)).scorer

    def score_batch(texts: list[bytes]) -> ColumnValues:
        shapes = WordShapes(texts)
        return [
            np.where(
                shapes.n_words > 0,
                scorer.probabilities(shapes.hashed(len(scorer.weights))),
                0,
            )
        ]

    return annotate(docs, "score DOUBLE", score_batch).withColumn(
        "kept", col("score") >= threshold
    )
