"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009), and repeated substring detection."""

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.kernels.arrays import (
    sliding_uint64,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
)

# Marks a suffix array slot that has yet to be filled.
_PENDING = -1

# Minimum number of ready slots for the vectorized path. Shorter runs use a scalar loop.
_MIN_VECTORIZED_SLOTS = 256


def _is_s_type(symbols: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type, i.e. smaller than the next suffix.

    A suffix has the same type as the next if both start with the same symbol. The last suffix is S-type.
    """
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    run_is_s_type = np.append(symbols[run_ends] < symbols[run_ends + 1], True)
    return np.repeat(
        run_is_s_type, np.diff(run_ends, prepend=-1, append=len(symbols) - 1)
    )


def _induce_pass(
    suffix_array: np.ndarray, prev_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan ``suffix_array`` left to right, placing each suffix's predecessor at the head of its bucket, if it has one.

    The slots before the first pending slot are independent of each other, so they are processed as one batch.
    """
    slots = memoryview(suffix_array)
    prev_buckets_view = memoryview(prev_buckets)
    heads_view = memoryview(heads)
    pos = n_ready = 0
    while pos < len(suffix_array):
        lookahead = suffix_array[pos : pos + 2 * n_ready + 8 * _MIN_VECTORIZED_SLOTS]
        min_idx = int(lookahead.argmin())
        n_ready = min_idx if lookahead[min_idx] == _PENDING else len(lookahead)
        if n_ready < _MIN_VECTORIZED_SLOTS:
            n_ready = _MIN_VECTORIZED_SLOTS
            for suffix in slots[pos : pos + n_ready]:
                if (bucket := prev_buckets_view[suffix]) >= 0:
                    slot = heads_view[bucket]
                    slots[slot], heads_view[bucket] = suffix - 1, slot + 1
        else:
            buckets = prev_buckets.take(lookahead[:n_ready])
            bucket_order = buckets.argsort(kind="stable")[
                np.count_nonzero(buckets < 0) :
            ]
            buckets = buckets.take(bucket_order).astype(np.int64)
            targets = (
                heads.take(buckets)
                + np.arange(len(buckets))
                - buckets.searchsorted(buckets)
            )
            suffix_array[targets] = lookahead.take(bucket_order) - 1
            heads[buckets] = targets + 1
        pos += n_ready


class _InducedSorter:
    """Sorts all suffixes of a string, given an ordering of its leftmost S-type (LMS) suffixes."""

    def __init__(self, symbols: np.ndarray):
        is_s_type = _is_s_type(symbols)
        self.leftmost = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
        self._symbols = symbols
        # Each symbol's bucket holds its L-type suffixes, followed by its S-type suffixes.
        sizes = np.bincount(
            2 * symbols.astype(np.int64) + is_s_type,
            minlength=2 * int(symbols.max()) + 2,
        )
        self._bounds = lengths_to_offsets(sizes)[::2]
        self._holds_larger = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        self._larger_before = np.insert((symbols[:-1] + 1) * ~is_s_type[:-1] - 1, 0, -1)
        self._smaller_before = np.insert((symbols[:-1] + 1) * is_s_type[:-1] - 1, 0, -1)

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Place the LMS seeds at their bucket tails, then induce the L-type suffixes and from those the S-type ones."""
        size, tails = len(self._symbols), self._bounds[1:]
        seeds = seeds[self._symbols[seeds].argsort(kind="stable")]
        buckets = self._symbols[seeds]
        # Suffix 0 has no predecessor, so it is a safe placeholder for the slots that the first pass leaves empty.
        order = self._holds_larger * np.int32(_PENDING)
        order[
            (tails - np.bincount(buckets, minlength=len(tails)).cumsum())[buckets]
            + np.arange(len(seeds))
        ] = seeds
        _induce_pass(order, self._larger_before, self._bounds[:-1].copy())
        order[1:][~self._holds_larger[1:]] = _PENDING
        reversed_order = order[::-1].copy()
        _induce_pass(reversed_order, self._smaller_before, size - tails)
        return reversed_order[::-1]


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, which runs from one LMS position to the next."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    current, previous = (
        symbols[concat_ranges(starts[same_length - lag], lengths[same_length])]
        for lag in (0, 1)
    )
    is_new_rank = np.ones(len(starts), bool)
    is_new_rank[same_length] = np.logical_or.reduceat(
        current != previous, lengths_to_offsets(lengths[same_length])[:-1]
    )
    ranks = np.empty(len(starts), np.int32)
    ranks[lms_order] = is_new_rank.cumsum() - 1
    return ranks


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``symbols``, which must all be positive except for a trailing 0 sentinel."""
    symbols = symbols.astype(
        np.int16 if symbols.max() < 2**15 - 1 else np.int32, copy=False
    )
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    sorter = _InducedSorter(symbols)
    lms_positions = sorter.leftmost
    lms_idx = np.full(len(symbols), -1, np.int32)
    lms_idx[lms_positions] = np.arange(len(lms_positions))
    lms_idx = lms_idx[sorter.induce(lms_positions)]
    lms_order = lms_idx.compress(lms_idx >= 0)
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    if ranks[lms_order[-1]] + 1 < len(ranks):
        lms_order = build_suffix_array(ranks)
    return sorter.induce(lms_positions[lms_order])


def compute_permuted_lcp(
    data: bytes, prev_suffix: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with ``prev_suffix``, its predecessor in sorted order.

    Lengths are in bytes and capped by ``max_lengths`` at both positions. A match that continues the match at the
    previous position is one byte shorter, so only the remaining (irreducible) positions are compared
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    content = np.frombuffer(data, np.uint8)
    windows = sliding_uint64(data)
    limits = np.minimum(max_lengths, max_lengths[prev_suffix])
    is_reducible = (np.diff(prev_suffix) == 1) & (
        (content == content[prev_suffix]) & (limits > 0)
    )[:-1]
    irreducible = np.flatnonzero(np.insert(~is_reducible, 0, True))
    predecessors = prev_suffix[irreducible]
    limits = limits[irreducible]
    lcp = np.zeros(len(irreducible), np.int32)
    active = np.flatnonzero(limits)
    offset = 0
    while len(active):
        diff_bits = (
            windows[irreducible[active] + offset]
            ^ windows[predecessors[active] + offset]
        )
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        offset += 8
        active = active[(diff_bits == 0) & (offset < limits[active])]
    ends = np.repeat(
        (irreducible + np.minimum(lcp, limits)).astype(np.int32),
        np.diff(irreducible, append=len(data)),
    )
    return ends - np.arange(len(data), dtype=np.int32)


def find_repeated_spans(
    texts: Sequence[bytes], copy_counts: Sequence[int], window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each maximal span covered by windows that repeat within a shard.

    ``copy_counts`` gives the number of identical copies that each text represents.
    """
    sizes = np.array([len(text) + 1 for text in texts])
    offsets = lengths_to_offsets(sizes)
    data = b"\0".join([*texts, b""])
    symbols = np.frombuffer(data, np.uint8) + np.int16(2)
    symbols[offsets[1:] - 1] = 1
    symbols[-1] = 0
    suffix_array = build_suffix_array(symbols)

    prev_suffix = np.empty(len(data), np.int32)
    prev_suffix[suffix_array] = np.roll(suffix_array, 1)
    remaining_bytes = np.repeat((offsets[1:] - 1).astype(np.int32), sizes) - np.arange(
        len(data), dtype=np.int32
    )
    is_repeated = (
        compute_permuted_lcp(data, prev_suffix, remaining_bytes) >= window_size
    )
    is_repeated[prev_suffix[is_repeated]] = True
    is_repeated |= np.repeat(np.array(copy_counts) > 1, sizes) & (
        remaining_bytes >= window_size
    )
    starts = np.flatnonzero(is_repeated)
    starts, ends = merge_spans(starts, starts + window_size)
    text_idx = offsets.searchsorted(starts, "right") - 1
    return text_idx, starts - offsets[text_idx], ends - offsets[text_idx]
