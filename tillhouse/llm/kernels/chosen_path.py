"""Chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018) over the sets within a single task.

Each tree node is a group of sets. A node is split by repeatedly sampling a few random signature positions: sets with
the same MinHash tokens at those positions form a child. Similar sets are likely to share a child, while dissimilar
sets are quickly separated. Small nodes are compared by brute force.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from tillhouse.llm.kernels.arrays import find_runs
from tillhouse.llm.kernels.shingles import SIGNATURE_LENGTH

# Number of random splits per node, and number of signature tokens sampled per split.
CHOICES = 8
TOKENS_PER_CHOICE = 4

# A node is compared by brute force if it has at most LEAF_SETS sets or is at depth MAX_LEVELS.
LEAF_SETS = 64
MAX_LEVELS = 3

# Splitting multiplies the work for sets with this mean similarity to their node, so they are compared immediately.
_DENSITY_THRESHOLD = CHOICES ** (-1 / TOKENS_PER_CHOICE)
_WITNESSES = 16
_MAX_TREES = 64


@dataclass(frozen=True)
class SearchConfig:
    """The Jaccard similarity threshold for linking sets, and the target recall for pairs exactly at that threshold.

    The false-negative budget is split evenly among the distributed trees, task-local trees and signature filter.
    """

    similarity: float = 0.75
    recall: float = 0.9999
    shingle_words: int = 5

    @cached_property
    def _agreement_odds(self) -> np.ndarray:
        """The binomial distribution of the number of matching signature tokens for a pair at the threshold."""
        p = self.similarity
        return np.array(
            [
                math.comb(SIGNATURE_LENGTH, n)
                * p**n
                * (1 - p) ** (SIGNATURE_LENGTH - n)
                for n in range(SIGNATURE_LENGTH + 1)
            ]
        )

    @cached_property
    def min_agreement(self) -> int:
        """The minimum number of matching signature tokens a pair needs to be compared exactly."""
        return int(self._agreement_odds.cumsum().searchsorted((1 - self.recall) / 3))

    @cached_property
    def trees(self) -> int:
        """The number of independent trees needed for the target recall, assuming each reaches maximum depth."""
        collision_prob = (
            np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
        ) ** TOKENS_PER_CHOICE
        # Probability that the pair is separated on every path, computed bottom-up.
        miss_prob = np.zeros(SIGNATURE_LENGTH + 1)
        for _ in range(MAX_LEVELS):
            miss_prob = (1 - collision_prob + collision_prob * miss_prob) ** CHOICES
        for n_trees in range(1, _MAX_TREES + 1):
            if self._agreement_odds @ miss_prob**n_trees <= (1 - self.recall) / 3:
                return n_trees
        raise ValueError(
            f"a recall of {self.recall} cannot be reached at a similarity of only {self.similarity}"
        )

    @cached_property
    def _fraction(self) -> tuple[int, int]:
        return Fraction(str(self.similarity)).as_integer_ratio()

    def links(
        self, intersection_size: int | np.ndarray, union_size: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether the Jaccard similarity meets the threshold, using exact integer arithmetic."""
        numerator, denominator = self._fraction
        return intersection_size * denominator >= union_size * numerator


class _SimilarityJoin:
    """Tracks connected components rather than edges, so sets that are already connected are never compared."""

    def __init__(
        self, sets: list[np.ndarray], signatures: np.ndarray, config: SearchConfig
    ):
        self.components = np.arange(len(sets))
        self._sets = sets
        self._signatures = signatures
        self._search = config
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._is_open = np.ones(len(sets), bool)

    def _compare(self, probe: int, candidates: np.ndarray) -> None:
        components = self.components
        probe_set = self._sets[probe]
        candidates = candidates[components[candidates] != components[probe]]
        if not len(candidates):
            return
        sizes = self._sizes[candidates]
        candidates = candidates[
            self._search.links(
                np.minimum(sizes, len(probe_set)), np.maximum(sizes, len(probe_set))
            )
        ]
        agreement = (self._signatures[candidates] == self._signatures[probe]).sum(
            axis=1, dtype=np.uint8
        )
        for candidate in candidates[agreement >= self._search.min_agreement].tolist():
            if components[candidate] != components[probe]:
                candidate_set = self._sets[candidate]
                overlap = np.count_nonzero(
                    probe_set.take(probe_set.searchsorted(candidate_set), mode="clip")
                    == candidate_set
                )
                if self._search.links(
                    overlap, len(probe_set) + len(candidate_set) - overlap
                ):
                    min_label, max_label = sorted(
                        (components[probe], components[candidate])
                    )
                    components[components == max_label] = min_label

    def visit(
        self, node: np.ndarray, n_choices: int, path: tuple[int, ...] = ()
    ) -> None:
        """Recursively find similar pairs within a node and merge their components."""
        node = node[self._is_open[node]]
        if len(node) < 2 or (self.components[node] == self.components[node[0]]).all():
            return
        if len(node) <= LEAF_SETS or len(path) == MAX_LEVELS:
            for i in range(1, len(node)):
                self._compare(node[i - 1], node[i:])
            return

        rng = np.random.default_rng([len(path), *path])
        signatures = self._signatures[node]
        similarity_sums = sum(
            (signatures == sample).mean(axis=1)
            for sample in rng.choice(signatures, _WITNESSES)
        )
        for probe in node[similarity_sums >= _DENSITY_THRESHOLD * _WITNESSES]:
            self._is_open[probe] = False
            self._compare(probe, np.flatnonzero(self._is_open))

        node = node[self._is_open[node]]
        for choice, positions in enumerate(
            rng.integers(SIGNATURE_LENGTH, size=(n_choices, TOKENS_PER_CHOICE))
        ):
            bucket_keys = (
                self._signatures[np.ix_(node, positions)].view(np.uint64).ravel()
            )
            sort_order = np.argsort(bucket_keys)
            starts, lengths = find_runs(bucket_keys[sort_order])
            for start, length in zip(starts[lengths > 1], lengths[lengths > 1]):
                self.visit(
                    node[sort_order[start : start + length]], CHOICES, (*path, choice)
                )


def find_connected_components(
    sets: list[np.ndarray], signatures: np.ndarray, config: SearchConfig
) -> np.ndarray:
    """Label each set with the lowest index in its connected component. Every edge is verified on the full sets."""
    join = _SimilarityJoin(sets, signatures, config)
    join.visit(np.arange(len(sets)), config.trees * CHOICES)
    return join.components
