"""Word shape and repetition features, as per-text ratios and as hashed feature vectors."""

import string
from collections.abc import Sequence

import numpy as np

from tillhouse.llm.kernels.arrays import mix64, find_runs
from tillhouse.llm.kernels.words import SPLIT_ON_WHITESPACE_CASED, FUNCTION_WORDS, Words

# One bit flag per character class. All bytes of non-ASCII characters are treated as caseless letters.
LOWER, UPPER, CASELESS, DIGIT, PUNCTUATION, SYMBOL = (1 << bit for bit in range(6))
_CHARS_BY_CLASS = {
    0: " ",
    LOWER: string.ascii_lowercase,
    UPPER: string.ascii_uppercase,
    DIGIT: string.digits,
}
_CHARS_BY_CLASS[PUNCTUATION] = ".,;:!?'\"()-"
_CLASS_BY_BYTE = {
    ord(char): flag for flag, chars in _CHARS_BY_CLASS.items() for char in chars
}
_CLASS_TABLE = bytes(
    _CLASS_BY_BYTE.get(byte, SYMBOL if byte < 128 else CASELESS) for byte in range(256)
)

_FUNCTION_WORD_HASHES = np.sort(
    Words([" ".join(FUNCTION_WORDS).encode()], SPLIT_ON_WHITESPACE_CASED).hashes
)


def _count_occurrences(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    keys = np.sort(text_idx << 44 | (hashes >> 20).view(np.int64))
    run_starts, counts = find_runs(keys)
    return keys[run_starts] >> 44, counts


class WordShapes:
    """Extracts features from the whitespace-delimited words of a batch of texts. Every result has one row per text."""

    def __init__(self, texts: Sequence[bytes]):
        self._words = words = Words(texts, SPLIT_ON_WHITESPACE_CASED)
        self.n_words = words.counts
        text_idx, hashes = words.owners, words.hashes

        classes = np.frombuffer(words.data.translate(_CLASS_TABLE), np.uint8)
        self._initial = classes[words.starts]
        self._rest = np.bitwise_or.reduceat(classes, words.starts + 1)
        self._noisy_ending = (
            np.minimum(classes[words.ends - 1], classes[words.ends - 2]) >= PUNCTUATION
        )
        self._stuttered = np.zeros(len(hashes), bool)
        self._stuttered[1:] = (hashes[1:] == hashes[:-1]) & (
            text_idx[1:] == text_idx[:-1]
        )

        within_text = text_idx[2:] == text_idx[:-2]
        trigrams = hashes[:-2] * 1_000_003 + hashes[1:-1] * 1009 + hashes[2:]
        self._singles = _count_occurrences(text_idx, hashes)
        self._triples = _count_occurrences(
            text_idx[2:][within_text], trigrams[within_text]
        )

    def shares(self) -> dict[str, np.ndarray]:
        """Return the fraction of each text's words that have each feature, keyed by feature name."""
        words, n_texts = self._words, len(self.n_words)
        class_flags = self._initial | self._rest
        nearest_function_word = _FUNCTION_WORD_HASHES.take(
            _FUNCTION_WORD_HASHES.searchsorted(words.hashes), mode="clip"
        )
        # Words with digits (numbers, addresses, codes) are normal in prose, regardless of their other characters.
        is_numeric = class_flags & DIGIT > 0
        is_word = (
            (self._initial <= CASELESS)
            & (self._rest & (UPPER | SYMBOL) == 0)
            & ~self._noisy_ending
        )
        masks = {
            "plain": is_word | is_numeric,
            "function": nearest_function_word == words.hashes,
            "numeric": is_numeric,
            "with_symbols": (class_flags & SYMBOL > 0) & ~is_numeric,
            "in_capitals": (self._rest & UPPER > 0)
            & (class_flags & (LOWER | DIGIT) == 0),
            "noisy_ending": self._noisy_ending,
            "stuttered": self._stuttered,
        }
        counts = {
            name: np.diff(np.flatnonzero(mask).searchsorted(words.first))
            for name, mask in masks.items()
        }
        counts["repeated_triples"] = np.bincount(
            self._triples[0], self._triples[1] - 1, n_texts
        )
        counts["commonest"] = np.zeros(n_texts, np.int64)
        np.maximum.at(counts["commonest"], *self._singles)
        return {
            name: count / np.maximum(self.n_words, 1) for name, count in counts.items()
        }

    def hashed(self, n_features: int) -> np.ndarray:
        """Return hashed feature vectors of length ``n_features``, holding the square roots of per-word frequencies."""
        words = self._words
        shapes = (
            self._initial.astype(np.int64) << 8
            | self._rest << 2
            | self._noisy_ending * 2
            | self._stuttered
        )
        previous_shapes = np.roll(shapes, 1)
        previous_shapes[words.first[:-1][self.n_words > 0]] = 0
        feature_groups = [
            (words.owners, words.hashes, None),
            (words.owners, shapes << 4 | np.minimum(words.lengths // 4, 7), None),
            (words.owners, shapes << 16 | previous_shapes, None),
        ]
        for text_idx, counts in (self._singles, self._triples):
            magnitude = np.frexp(counts)[1].astype(np.int64)
            feature_groups.append(
                (
                    text_idx,
                    magnitude << 3 | 4 * (counts - 1) // self.n_words[text_idx],
                    counts,
                )
            )

        totals = np.zeros(len(self.n_words) * n_features)
        for group_idx, (text_idx, features, weights) in enumerate(feature_groups):
            buckets = (
                mix64(features.view(np.uint64) ^ group_idx << 56) >> 32
            ) * n_features >> 32
            totals += np.bincount(
                text_idx * n_features + buckets.view(np.int64), weights, len(totals)
            )
        return np.sqrt(
            totals.reshape(-1, n_features) / np.maximum(self.n_words, 1)[:, None]
        ).astype(np.float32)
