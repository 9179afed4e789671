"""Term and document frequencies over hashed terms. Each word contributes itself and its stems as terms."""

from collections.abc import Iterator, Sequence

import numpy as np

from tillhouse.llm.kernels.arrays import LOW_BYTE_MASKS, find_runs
from tillhouse.llm.kernels.block_max import Sparse
from tillhouse.llm.kernels.words import SPLIT_ON_NON_ALNUM, Words

# Prefix lengths in bytes for language-independent stemming: inflected forms of a word share these prefixes.
STEM_BYTES = (5, 7)

# 2 ** 64 divided by the golden ratio (Fibonacci hashing), which spreads the few bytes of a stem over all bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PREFILTER_BITS = 18


def _hash_terms(words: Words) -> Iterator[np.ndarray]:
    yield words.hashes
    for length in STEM_BYTES:
        yield (words.heads & LOW_BYTE_MASKS[length] | length << 56) * _HASH_MULTIPLIER


def document_frequencies(
    texts: Sequence[bytes], groups: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed terms and a matrix of their document frequencies per group.

    The first ``n_groups`` columns count texts with one occurrence of the term, and the rest count texts with several.
    """
    words = Words(texts, SPLIT_ON_NON_ALNUM)
    all_terms = []
    counts = []
    n_columns = 2 * n_groups
    for terms in _hash_terms(words):
        unique_terms, term_ids = np.unique(terms, return_inverse=True)
        pairs = np.sort(term_ids * len(texts) + words.owners)
        run_starts, term_freqs = find_runs(pairs)
        term_ids, text_idx = np.divmod(pairs[run_starts], len(texts))
        columns = groups[text_idx] + n_groups * (term_freqs > 1)
        all_terms.append(unique_terms)
        counts.append(
            np.bincount(
                term_ids * n_columns + columns, minlength=len(unique_terms) * n_columns
            )
        )
    return np.concatenate(all_terms).view(np.int64), np.concatenate(
        counts, dtype=np.int32
    ).reshape(-1, n_columns)


class Vocabulary:
    """Maps hashed terms to ids, assigned in input order."""

    def __init__(self, terms: np.ndarray):
        hashes = terms.view(np.uint64)
        self._numbers = np.argsort(hashes)
        self._sorted = hashes[self._numbers]
        # Few words are in the vocabulary. A prefilter on the leading hash bits skips the binary search for most others.
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[hashes >> 64 - _PREFILTER_BITS] = True

    def __len__(self) -> int:
        return len(self._numbers)

    def count(self, texts: Sequence[bytes]) -> Sparse:
        """Return a sparse matrix of term frequencies per text."""
        words = Words(texts, SPLIT_ON_NON_ALNUM)
        pairs = []
        for terms in _hash_terms(words):
            candidates = np.flatnonzero(
                self._sieve[(terms >> 64 - _PREFILTER_BITS).view(np.int64)]
            )
            positions = np.minimum(
                self._sorted.searchsorted(terms[candidates]), len(self) - 1
            )
            in_vocab = self._sorted[positions] == terms[candidates]
            pairs.append(
                words.owners[candidates[in_vocab]] * len(self)
                + self._numbers[positions[in_vocab]]
            )
        sorted_pairs = np.sort(np.concatenate(pairs))
        run_starts, counts = find_runs(sorted_pairs)
        return Sparse(*np.divmod(sorted_pairs[run_starts], max(len(self), 1)), counts)
