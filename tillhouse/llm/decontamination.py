"""Benchmark decontamination: detect and remove passages in training texts that overlap with benchmark items.

Each task splits its documents into shards and builds a word-level FM-index per shard. Every window (word n-gram) of
every item is looked up by backward search, its occurrences are located, and the matched words are merged into removal
spans. Words are compared by value, not by hash. The documents are scanned once and never shuffled.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    pmod,
    size,
    xxhash64,
)

from tillhouse.llm.kernels.arrays import merge_spans, concat_ranges, find_runs
from tillhouse.llm.kernels.fm_index import FMIndex
from tillhouse.llm.kernels.words import SPLIT_ON_NON_ALNUM, Words
from tillhouse.llm.tasks import ColumnValues, annotate, text_bytes
from tillhouse.storage.scratch import materialize

WINDOW_WORDS = 10

# Approximate size of each broadcast block of items. A larger benchmark requires one pass per block.
BLOCK_BYTES = 16 * 1024**2

# Marks a document boundary or a run of out-of-vocabulary words. Benchmark words get the symbols above this value.
_SEPARATOR_SYMBOL = 1

_CONTAMINATION_SCHEMA = """n_words BIGINT, item_ids ARRAY<STRING>, clean_text STRING,
            spans ARRAY<STRUCT<first_word: BIGINT, n_words: BIGINT, start: INT, end: INT>>"""


class BenchmarkWindows:
    """Distinct windows of a single length, stored as rows of symbols and mapped to the items that contain them."""

    def __init__(self, phrases: np.ndarray, items: np.ndarray):
        self.phrases, window_indices = np.unique(phrases, axis=0, return_inverse=True)
        window_indices, self._items = np.unique(
            np.stack([window_indices, items]), axis=1
        )
        self._first_item, self._n_items = find_runs(window_indices)

    def items_of(
        self, text_indices: np.ndarray, window_indices: np.ndarray
    ) -> Iterable[tuple[int, int]]:
        """Map (text, window) index pairs to distinct (text, item) index pairs."""
        text_indices, window_indices = np.unique(
            np.stack([text_indices, window_indices]), axis=1
        )
        counts = self._n_items[window_indices]
        item_indices = self._items[
            concat_ranges(self._first_item[window_indices], counts)
        ]
        return np.unique(
            np.stack([np.repeat(text_indices, counts), item_indices]), axis=1
        ).T.tolist()


class BenchmarkBlock:
    """A block of benchmark items, encoded as windows for FM-index lookups."""

    def __init__(self, item_ids: list[str], texts: list[bytes], window: int):
        words = Words(texts, SPLIT_ON_NON_ALNUM)
        encoded = words.spelled().dictionary_encode()
        symbols = encoded.indices.to_numpy() + _SEPARATOR_SYMBOL + 1
        self._item_ids = item_ids
        self._vocabulary = encoded.dictionary
        self._windows = {}
        lengths = np.minimum(words.counts, window)
        for length in set(lengths.tolist()) - {0}:
            items = np.flatnonzero(lengths == length)
            counts = words.counts[items] - length + 1
            phrases = np.lib.stride_tricks.sliding_window_view(symbols, length)[
                concat_ranges(words.first[items], counts)
            ]
            self._windows[length] = BenchmarkWindows(phrases, np.repeat(items, counts))

    def _index(self, words: Words) -> tuple[FMIndex, np.ndarray]:
        """Build a shard's FM-index and the mapping from indexed positions to word indices."""
        symbols = (
            pc.index_in(words.spelled(), self._vocabulary).fill_null(-1).to_numpy()
            + _SEPARATOR_SYMBOL
            + 1
        )
        symbols = np.insert(symbols, words.first, _SEPARATOR_SYMBOL)
        word_indices = np.insert(np.arange(words.first[-1]), words.first, -1)
        indexed = np.flatnonzero(
            (symbols != _SEPARATOR_SYMBOL) | (np.roll(symbols, 1) != _SEPARATOR_SYMBOL)
        )
        return (
            FMIndex(symbols[indexed], len(self._vocabulary) + _SEPARATOR_SYMBOL + 1),
            word_indices[indexed],
        )

    def search(
        self, texts: list[bytes], previous_spans: pa.Array, previous_item_ids: pa.Array
    ) -> ColumnValues:
        """Search a shard for this block's windows and merge the matches with those from previous blocks."""
        words = Words(texts, SPLIT_ON_NON_ALNUM)
        index, word_indices = self._index(words)
        flat_spans = previous_spans.flatten()
        starts = [
            words.first[previous_spans.value_parent_indices().to_numpy()]
            + flat_spans.field("first_word").to_numpy()
        ]
        ends = [starts[0] + flat_spans.field("n_words").to_numpy()]
        item_ids = [set(ids) for ids in previous_item_ids.to_pylist()]
        for length, windows in self._windows.items():
            matched_windows, first_rows, counts = index.search(windows.phrases)
            starts.append(word_indices[index.locate(concat_ranges(first_rows, counts))])
            ends.append(starts[-1] + length)
            for text_idx, item_idx in windows.items_of(
                words.owners[starts[-1]], np.repeat(matched_windows, counts)
            ):
                item_ids[text_idx].add(self._item_ids[item_idx])
        clean_texts, spans = _cut(
            texts, words, np.concatenate(starts), np.concatenate(ends)
        )
        return words.counts, [sorted(ids) for ids in item_ids], clean_texts, spans


def _cut(
    texts: list[bytes], words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[list, list]:
    """Remove the given word ranges and return each cleaned text (null if unchanged) and its merged spans."""
    clean_texts = [None] * len(texts)
    spans = [[] for _ in texts]
    starts, ends = np.sort(starts), np.sort(ends)
    text_indices = words.owners[starts]
    for offset, count in zip(*find_runs(text_indices)):
        row = text_indices[offset]
        text = texts[row]
        text_start = words.text_starts[row]
        segments = []
        byte_pos = 0
        char_end = 0
        for word_start, word_end in zip(
            *merge_spans(starts[offset : offset + count], ends[offset : offset + count])
        ):
            byte_start = words.starts[word_start] - text_start
            byte_end = words.ends[word_end - 1] - text_start
            segments.append(text[byte_pos:byte_start].decode())
            char_start = char_end + len(segments[-1])
            byte_pos = byte_end
            char_end = char_start + len(text[byte_start:byte_end].decode())
            spans[row].append(
                (
                    word_start - words.first[row],
                    word_end - word_start,
                    char_start,
                    char_end,
                )
            )
        clean_texts[row] = "".join([*segments, text[byte_pos:].decode()])
    return clean_texts, spans


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag the words in each ``text`` that are covered by a matching window from ``items`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. Words are delimited by
    ASCII punctuation, whitespace and control characters, with A-Z lowercased. Matches never cross document boundaries.

    Adds ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` (sorted strings), ``spans`` and ``clean_text`` (the
    text with the spans removed). A span is a maximal run of matched words, described by ``first_word``, ``n_words``
    and the code point offsets ``start`` and ``end``.

    A null text has no words and stays null. Items without words match nothing, a null item id becomes the empty string,
    and items that share an id count once. All input rows are preserved, including duplicates, regardless of their
    other columns. Existing columns with the same names as the added ones are overwritten.
    """
    items = items.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), text_bytes()
    )
    [total_bytes] = items.agg(F.sum(F.length("text") + F.length("item_id") + 8)).first()
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def search_block(df: DataFrame, block: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).toArrow()
        benchmark = BenchmarkBlock(
            block_items["item_id"].to_pylist(), block_items["text"].to_pylist(), window
        )
        benchmark_bc = docs.sparkSession.sparkContext.broadcast(benchmark)
        return annotate(
            df,
            _CONTAMINATION_SCHEMA,
            lambda *shard: benchmark_bc.value.search(*shard),
            col("spans"),
            col("item_ids"),
        )

    empty_spans = array().cast("array<struct<first_word: bigint, n_words: bigint>>")
    annotated_df = search_block(
        docs.withColumns(
            {"spans": empty_spans, "item_ids": array().cast("array<string>")}
        ),
        0,
    )
    for block in range(1, n_blocks):
        annotated_df = search_block(materialize(annotated_df), block)
    n_hit = aggregate(
        "spans.n_words", lit(0).cast("long"), lambda total, count: total + count
    )
    output_columns = {
        "clean_text": coalesce("clean_text", "text"),
        "n_hit": n_hit,
        "contaminated": size("spans") > 0,
    }
    return annotated_df.withColumns(output_columns)
