"""Sets of hashed word shingles and their MinHash signatures."""

from collections.abc import Sequence

import numpy as np
import xxhash

from tillhouse.llm.kernels.arrays import mix64, lengths_to_offsets, concat_ranges
from tillhouse.llm.kernels.words import SPLIT_ON_WHITESPACE, Words

# Number of 16-bit MinHash values per signature. Two sets match on each with probability equal to their similarity.
SIGNATURE_LENGTH = 128

_PERMUTATIONS = (mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)


class ShingleSets:
    """The distinct shingles of each text.

    A text with fewer words than the shingle width has one shingle, and a text without words has none.
    """

    def __init__(self, texts: Sequence[bytes], width: int):
        words = Words(texts, SPLIT_ON_WHITESPACE)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        shingle_starts = concat_ranges(words.first[:-1], counts)
        word_counts = np.repeat(words.counts, counts)
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for i in range(width):
            hashes = mix64(
                hashes
                + words.hashes.take(shingle_starts + i, mode="clip") * (i < word_counts)
            )

        offsets = lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        distinct_idx = np.flatnonzero(is_first[:-1])
        self._hashes = hashes[distinct_idx]
        self._offsets = distinct_idx.searchsorted(offsets)
        self.sizes = np.diff(self._offsets)

    def sets(self) -> list[np.ndarray]:
        """Return each shingle set as a sorted array of hashes."""
        return np.split(self._hashes, self._offsets[1:-1])

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each shingle set."""
        return [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in self.sets()]

    def signatures(self) -> np.ndarray:
        """Return the MinHash signatures, one row per set. The signature of an empty set is not meaningful."""
        non_empty = np.flatnonzero(self.sizes)
        values = self._hashes.astype(np.uint32)
        starts = self._offsets[non_empty]
        min_hashes = np.zeros((len(self.sizes), SIGNATURE_LENGTH), np.uint64)
        for i, multiplier in enumerate(_PERMUTATIONS):
            min_hashes[non_empty, i] = np.minimum.reduceat(values * multiplier, starts)
        return mix64(min_hashes).astype(np.uint16)
