"""Vectorized word tokenization for batches of UTF-8 texts, without creating a Python object per word."""

import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.kernels.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    parent_indices,
)

# The most common articles, prepositions, conjunctions and auxiliaries in English, German, French and Spanish.
_FUNCTION_WORDS = """
    the of and to a in is that it for was on with as be by this are at from not or have an but
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an
    de la le et les des en un du une que est pour qui dans par au sur pas avec à il ne se
    de la que el en y a los se del las un por con no una su para es al lo como
"""
FUNCTION_WORDS = tuple(dict.fromkeys(_FUNCTION_WORDS.split()))

# Maximum word length in bytes for vectorized hashing. The few longer words are hashed individually.
_SHORT_WORD_BYTES = 32


def make_translation_table(separator_pattern: bytes, fold_case: bool = True) -> bytes:
    """Build a byte translation table that maps an ASCII regex class to spaces and optionally lowercases A-Z."""
    table = bytes(range(256))
    return re.sub(separator_pattern, b" ", table.lower() if fold_case else table)


SPLIT_ON_WHITESPACE = make_translation_table(rb"[\x20\x09-\x0D]")
SPLIT_ON_WHITESPACE_CASED = make_translation_table(rb"[\x20\x09-\x0D]", fold_case=False)
SPLIT_ON_NON_ALNUM = make_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


class Words:
    """The words of a batch of texts, in order. The words of text ``i`` have indices in ``[first[i], first[i + 1])``.

    ``starts``, ``ends`` and ``text_starts`` are byte offsets into ``data``, the translated texts joined by spaces.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.data = b" ".join([b"", *texts, b""]).translate(translation_table)
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.lengths = self.ends - self.starts
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.counts)

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each word, packed into a uint64."""
        return (
            sliding_uint64(self.data)[self.starts]
            & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = mix64(self.heads) + self.lengths.view(np.uint64)
        windows = sliding_uint64(self.data)
        active = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = self.lengths[active] - offset
            hashes[active] = mix64(
                hashes[active]
                ^ (
                    windows[self.starts[active] + offset]
                    & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            active = active[remaining > 8]
        for word_idx in active:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths)),
            pa.py_buffer(self.data.translate(None, b" ")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)
