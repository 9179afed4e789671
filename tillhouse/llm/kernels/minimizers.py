"""Split texts into overlapping chunks so that identical windows always fall in chunks with the same minimizer.

A window's minimizer (anchor) is its smallest n-gram hash. A chunk is a run of consecutive windows sharing a minimizer.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from tillhouse.llm.kernels.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

# Number of windows hashed per block, chosen so that the arrays fit in the CPU cache.
_BLOCK_WINDOWS = 2**16


class Chunks(NamedTuple):
    """The locations, minimizers (``anchors``) and content hashes of a batch of chunks.

    Only a chunk flagged as ``periodic`` can contain duplicate windows.
    """

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    digests: np.ndarray
    periodic: np.ndarray


def _gram_hashes(data: bytes, gram_size: int) -> np.ndarray:
    covered = min(gram_size, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - covered + 1] & LOW_BYTE_MASKS[covered]
    )
    while step := min(covered, gram_size - covered):
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered = covered + step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def split_into_chunks(
    texts: Sequence[bytes], window_size: int, gram_size: int
) -> Iterator[Chunks]:
    """Yield chunks such that each window of each text is in exactly one. A chunk is shorter than two windows."""
    data = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    boundaries = np.concatenate([text_offsets, text_offsets - window_size + 1])
    for offset in range(0, len(data) - window_size + 1, _BLOCK_WINDOWS):
        block = data[offset : offset + _BLOCK_WINDOWS + window_size - 1]
        hashes = _gram_hashes(block, gram_size)
        minimizers = _sliding_minima(hashes, window_size - gram_size + 1)

        run_starts, run_lengths = find_runs(minimizers)
        n_chunks = (run_lengths + window_size - 1) // window_size
        starts = np.repeat(run_starts, n_chunks) + window_size * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        starts = np.union1d(
            starts,
            boundaries[(boundaries > offset) & (boundaries < offset + len(minimizers))]
            - offset,
        )
        lengths = np.diff(starts, append=len(minimizers)) + window_size - 1
        # Duplicate windows in a chunk overlap, so the minimal n-gram repeats: it slides out but the minimizer remains.
        is_repeat = np.append(
            (hashes[: len(minimizers) - 1] == minimizers[:-1])
            & (minimizers[:-1] == minimizers[1:]),
            False,
        )
        is_periodic = np.logical_or.reduceat(is_repeat, starts)

        text_indices = text_offsets.searchsorted(offset + starts, "right") - 1
        in_bounds = offset + starts + lengths <= text_offsets[text_indices + 1]
        text_indices = text_indices[in_bounds]
        starts = starts[in_bounds]
        lengths = lengths[in_bounds]
        byte_ranges = zip(starts.tolist(), (starts + lengths).tolist())
        digests = np.array(
            [xxhash.xxh3_64_intdigest(block[start:end]) for start, end in byte_ranges],
            np.uint64,
        )
        signed_hashes = minimizers[starts].view(np.int64), digests.view(np.int64)
        yield Chunks(
            text_indices,
            offset + starts - text_offsets[text_indices],
            lengths,
            *signed_hashes,
            is_periodic[in_bounds],
        )
