"""An FM-index over a sequence of integer symbols (Ferragina and Manzini, 2000), with batched phrase queries."""

import numpy as np

from tillhouse.llm.kernels.arrays import lengths_to_offsets, find_runs

# Suffix array sampling interval, in text positions. Locating a position takes fewer than this many steps.
SAMPLE_RATE = 8


def _build_suffix_array(symbols: np.ndarray, bit_width: int) -> np.ndarray:
    """Build the suffix array by prefix doubling. This is fast on words, as few suffixes tie after the first round."""
    size = len(symbols)
    prefix_length = 63 // bit_width
    padded = np.concatenate([symbols, np.zeros(prefix_length, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bit_width
        keys |= padded[offset : offset + size]
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][sort_order]
        run_starts, run_lengths = find_runs(keys[sort_order])
        ranks[suffixes] = np.repeat(tied[run_starts], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = (
            ranks[suffix_array[tied]] * size + ranks[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 > 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree stored level by level, starting from the least significant bit of the symbols.

    Each level stably partitions the symbols by one bit, zeros first. Following a symbol's bits from a position gives
    the count of smaller symbols plus that symbol's rank at the position, which is the FM-index's LF mapping.
    """

    def __init__(self, symbols: np.ndarray, bit_width: int):
        self._levels = []
        for bit in range(bit_width):
            is_one = symbols >> bit & 1 > 0
            self._levels.append(
                (RankBitVector(is_one), len(symbols) - np.count_nonzero(is_one))
            )
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Traverse the levels from each position using the given symbol, or by default the symbol stored there."""
        for bit, (level, n_zeros) in enumerate(self._levels):
            ranks = level.rank(positions)
            is_one = level[positions] if symbols is None else symbols >> bit & 1
            positions = np.where(is_one, n_zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """An FM-index over positive integer symbols. A row is an index into the suffix array."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        bit_width = max(1, (alphabet_size - 1).bit_length())
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = _build_suffix_array(terminated, bit_width)
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._size = len(suffix_array)
        self._preceding = WaveletTree(terminated[suffix_array - 1], bit_width)
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run backward search on a matrix of phrases and return each matching phrase's index, first row and count."""
        matching = np.arange(len(phrases))
        bounds = np.tile([[0], [self._size]], len(phrases))
        for symbols in phrases.T[::-1]:
            bounds = self._preceding.descend(bounds, symbols[matching])
            has_match = bounds[0] < bounds[1]
            matching = matching[has_match]
            bounds = bounds.compress(has_match, axis=1)
        return matching, bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
        return positions
