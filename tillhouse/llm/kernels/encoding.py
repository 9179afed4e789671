"""Cached tokenization that produces the same ids as the ``tokenizers`` library alone, several times faster.

Most words in a corpus are repeats, so texts are split at boundaries the tokenizer would use anyway, and only pieces
that miss the cache are passed to the library.
"""

import os
import re
import string
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.kernels.arrays import lengths_to_offsets

# Token ids are stored and exchanged as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Limits for the per-worker cache that maps pieces to token ids.
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_PIECE_BYTES = 40

# Nearly all cache misses are single Latin-script words, which are preprocessed with a per-character lookup table.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
# Added tokens matching this pattern cannot be split on whitespace or mistaken for a word.
_MARKER = re.compile(r"[<\[]\S+")

# Covers every kind of split point. Splitting is disabled if it changes how the tokenizer encodes this text.
_PROBE_TEXT = "The cat's toy, don't.\nA b  c \n\n d,e...f. Été x9 42\n(g), h.\r\n\ti \u00a0 j ".encode()


def _binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _find_split_points(data: bytes, delimiter_table: bytes) -> np.ndarray:
    """Return a mask of split points between bytes: after words or other visible text, and around single line feeds."""
    content = np.frombuffer(data, np.uint8)
    is_letter = (content | 0x20) - ord("a") < 26
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    is_letter[1:] |= (content[:-1] == 0xC3) & (content[1:] | 0x20 != 0xB7)
    is_visible = is_letter | (content - ord("!") <= ord("~") - ord("!"))
    is_line_feed = content == ord("\n")
    is_split = is_visible[:-1] & (is_line_feed | (content == ord(" ")))[1:]
    is_split[1:] |= (
        is_split[:-1] & is_line_feed[1:-1] & (is_visible | (content == 0xC3))[2:]
    )
    return (
        is_split
        | is_letter[:-1] & np.frombuffer(data.translate(delimiter_table), bool)[1:]
    )


class Encoder:
    """Encodes full texts without truncation, padding or the tokenizer's own BOS/EOS tokens."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._remembered: dict[bytes, bytes] = {}
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._may_cut = all(
            _MARKER.fullmatch(token.content) and not (token.lstrip or token.rstrip)
            for token in added_tokens
        )
        delimiters = set(string.punctuation).difference(
            *(token.content for token in added_tokens)
        )
        self._word_enders = bytes(chr(byte) in delimiters for byte in range(256))
        self._spelling = {
            ord(letter): self._prepared(f"a{letter}a")[1:-1]
            for letter in f" {_LETTERS}"
        }
        if self._may_cut and self.encode([_PROBE_TEXT]) != [
            self._ask_library(_PROBE_TEXT.decode())
        ]:
            self._may_cut, self._remembered = False, {}

    def _prepared(self, text: str) -> str:
        """Apply the normalizer and pre-tokenizer to produce the tokenizer model's input."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer is not None
            else text
        )

    def _ask_library(self, text: str) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        cache = self._remembered
        tokenize = self._tokenizer.model.tokenize
        ids = list(map(cache.get, pieces))
        for i in [i for i, cached_ids in enumerate(ids) if cached_ids is None]:
            piece = pieces[i]
            text = piece.decode()
            if self._may_cut and _PLAIN_WORD.fullmatch(text):
                tokens = tokenize(text.translate(self._spelling))
                ids[i] = b"".join([token.id.to_bytes(4, "little") for token in tokens])
            else:
                ids[i] = self._ask_library(text)
            if (
                len(cache) < _MAX_CACHE_ENTRIES
                and len(piece) <= _MAX_CACHED_PIECE_BYTES
            ):
                cache[piece] = ids[i]
        return ids

    def encode(self, texts: Sequence[bytes], end_id: int | None = None) -> list[bytes]:
        """Return the token ids of each UTF-8 text, appending ``end_id`` if given."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_split = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_split[1:-1] = _find_split_points(data, self._word_enders)
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)
        pieces = _binary_array(data, split_points).dictionary_encode()
        ids = pa.array(
            self._ids_of(pieces.dictionary.to_numpy(False).tolist()), pa.large_binary()
        ).take(pieces.indices)
        _, offsets, content = ids.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            split_points.searchsorted(text_offsets)
        ].tolist()
        content, suffix = content.to_pybytes(), (
            b""
            if end_id is None
            else end_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
        )
        return [content[start:end] + suffix for start, end in pairwise(bounds)]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return Encoder(definition)
