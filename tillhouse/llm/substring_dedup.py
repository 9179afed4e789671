"""Exact substring deduplication: remove every long substring that occurs more than once in the corpus.

A suffix array finds all repeats within one shard, so the data is sharded by content: texts are split into overlapping
chunks such that identical windows fall in chunks with the same anchor (see :mod:`tillhouse.llm.kernels.minimizers`),
and all chunks with the same anchor go to the same shard.

1. Initially, only chunk locations and hashes are shuffled. An anchor that occurs only once cannot indicate a repeat.
2. Identical chunks are deduplicated and counted, so a passage's bytes are shuffled once however many copies it has.
3. Each shard's suffix array is built by induced sorting, and its longest common prefixes give each chunk's repeats.
4. Skewed anchors, which have too many distinct chunks for one shard (e.g. boilerplate phrases), are not sorted. Their
   chunks are processed recursively as separate texts, using longer n-grams to distinguish them.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    least,
    lit,
    octet_length,
    struct,
    when,
)

from tillhouse.llm.kernels.arrays import merge_spans
from tillhouse.llm.kernels.minimizers import split_into_chunks
from tillhouse.llm.kernels.suffix_array import find_repeated_spans
from tillhouse.llm.tasks import (
    ROW_KEY_TYPE,
    ColumnValues,
    annotate,
    map_slices,
    row_key,
    iter_rows,
    text_bytes,
    sanitize_text,
)
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import Stage, materialize, releasing_shuffles, staging

WINDOW_BYTES = 400

# A shard is flushed once it reaches this size. An anchor is skewed if its chunks total more than twice this size.
SHARD_BYTES = 1024**2

# N-gram length for each round, as a fraction of the window. In the last round, an anchor is a full window.
_GRAM_FRACTIONS = (0.16, 0.64, 0.94, 1)

_CHUNK_KEY = ("anchor", "digest")
_CHUNK_SCHEMA = f"key {ROW_KEY_TYPE}, start INT, length INT, anchor BIGINT, digest BIGINT, periodic BOOLEAN"
_REMOVAL_SCHEMA = (
    "removed ARRAY<STRUCT<start: INT, end: INT>>, kept_bytes BINARY, kept_text STRING"
)


def _cut(texts: DataFrame, window: int, gram: int) -> DataFrame:
    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnValues]:
        for batch in batches:
            if blocks := list(
                split_into_chunks(batch["text"].to_pylist(), window, gram)
            ):
                row_indices, *columns = map(np.concatenate, zip(*blocks))
                yield batch["key"].take(row_indices), *columns

    return map_slices(texts, _CHUNK_SCHEMA, chunk_partition)


def _filter_shared_anchors(chunk_locations: DataFrame) -> DataFrame:
    may_repeat = (count("*") > 1) | F.max("periodic")
    anchors = (
        chunk_locations.groupBy("anchor")
        .agg(may_repeat.alias("may_repeat"))
        .filter("may_repeat")
        .select("anchor")
    )
    return lookup(chunk_locations.drop("periodic"), anchors, "anchor", how="left_semi")


def _deduplicate_chunks(chunk_locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct chunk with its number of ``copies`` and its bytes, read from one of its source texts."""

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnValues]:
        for batch in batches:
            source_texts, requested_chunks = batch["text"].to_pylist(), batch["wanted"]
            *columns, starts, lengths = requested_chunks.flatten().flatten()
            locations = zip(
                requested_chunks.value_parent_indices().to_pylist(),
                starts.to_pylist(),
                lengths.to_pylist(),
            )
            yield *columns, [
                source_texts[row][start : start + length]
                for row, start, length in locations
            ]

    first_location = F.min(struct("key", "start", "length"))
    chunks = (
        chunk_locations.groupBy(*_CHUNK_KEY)
        .agg(count("*").alias("copies"), first_location.alias("place"))
        .select("*", "place.*")
    )
    chunks_by_key = chunks.groupBy("key").agg(
        collect_list(struct(*_CHUNK_KEY, "copies", "start", "length")).alias("wanted")
    )
    sources = (
        texts.dropDuplicates(["key"])
        .join(chunks_by_key, "key")
        .select("text", "wanted")
    )
    return map_slices(
        sources,
        "anchor BIGINT, digest BIGINT, copies BIGINT, text BINARY",
        extract_chunks,
    )


def _find_spans_by_shard(pieces: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Find the repeated spans in each chunk, one shard at a time. Assumes no anchor is skewed."""

    def find_shard_spans(shard: list[tuple]) -> ColumnValues:
        anchors, digests, copies, texts = zip(*shard)
        chunk_indices, starts, ends = find_repeated_spans(texts, copies, window)
        return (
            np.take(anchors, chunk_indices),
            np.take(digests, chunk_indices),
            starts,
            ends,
        )

    def find_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnValues]:
        shard, size = [], 0
        for _, anchor_chunks in groupby(iter_rows(batches), itemgetter(0)):
            for chunk in anchor_chunks:
                shard.append(chunk)
                size += len(chunk[-1])
            if size >= shard_bytes:
                yield find_shard_spans(shard)
                shard, size = [], 0
        if shard:
            yield find_shard_spans(shard)

    partitioned_chunks = (
        pieces.select(*_CHUNK_KEY, "copies", "text")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return map_slices(
        partitioned_chunks,
        "anchor BIGINT, digest BIGINT, low INT, high INT",
        find_partition_spans,
    )


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    gram_lengths: Sequence[int],
    shard_bytes: int,
    stage: Stage,
) -> DataFrame:
    """Return (``key``, ``low``, ``high``) spans that together cover the repeated windows of each text."""
    chunk_locations = stage(
        _filter_shared_anchors(stage(_cut(texts, window, gram_lengths[0])))
    )
    chunks = stage(_deduplicate_chunks(chunk_locations, texts))
    anchor_sizes = chunks.groupBy("anchor").agg(F.sum(F.length("text")).alias("size"))
    skewed_anchors = stage(
        anchor_sizes.filter(col("size") > 2 * shard_bytes).select("anchor")
    )
    if len(gram_lengths) == 1 or skewed_anchors.isEmpty():
        spans = _find_spans_by_shard(chunks, window, shard_bytes)
    else:
        # Emit duplicated chunks twice, so all their windows still count as repeats in the next round.
        skewed_chunks = lookup(
            chunks, skewed_anchors, "anchor", how="left_semi"
        ).select(
            struct(col("anchor").alias("id"), col("digest").alias("hash")).alias("key"),
            explode(array_repeat("text", least("copies", lit(2)).cast("int"))).alias(
                "text"
            ),
        )
        skewed_spans = _find_repeated_spans(
            stage(skewed_chunks), window, gram_lengths[1:], shard_bytes, stage
        )
        spans = _find_spans_by_shard(
            lookup(chunks, skewed_anchors, "anchor", how="left_anti"),
            window,
            shard_bytes,
        )
        spans = spans.union(skewed_spans.select("key.id", "key.hash", "low", "high"))
    spans_with_locations = lookup(chunk_locations, stage(spans), *_CHUNK_KEY)
    return spans_with_locations.select(
        "key", *((col("start") + col(bound)).alias(bound) for bound in ("low", "high"))
    )


def _remove_spans(texts: list[bytes], spans: pa.Array) -> ColumnValues:
    removed = [[]] * len(texts)
    kept_bytes = [None] * len(texts)
    kept_texts = [None] * len(texts)
    for row, (text, row_spans) in enumerate(zip(texts, spans)):
        if row_spans.is_valid:
            starts, ends = (
                bounds.tolist()
                for bounds in merge_spans(*map(np.asarray, row_spans.values.flatten()))
            )
            kept_segments = [
                text[low:high] for low, high in zip([0, *ends], [*starts, len(text)])
            ]
            removed[row], kept_bytes[row] = list(zip(starts, ends)), b"".join(
                kept_segments
            )
            kept_texts[row] = "".join(
                segment.decode(errors="ignore") for segment in kept_segments
            )
    return removed, kept_bytes, kept_texts


def remove_repeated_strings(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``window``-byte substring that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first and any that overlap within a document. Matches never cross
    document boundaries. Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal spans ``removed`` (byte
    offsets, end exclusive), ``kept_bytes``, and ``kept_text``, which also drops characters split by a span boundary.

    Null text is treated as empty. IDs may be null or duplicated, and duplicate rows count as repeats of each other.
    Other columns are ignored. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    gram_lengths = sorted(
        {max(1, round(fraction * window)) for fraction in _GRAM_FRACTIONS}
    )
    texts = docs.select(row_key(), text_bytes())
    with staging(spark) as stage, releasing_shuffles(spark):
        repeated_spans = _find_repeated_spans(
            texts, window, gram_lengths, shard_bytes, stage
        )
        # Duplicate rows share a key, so use collect_set to keep a single copy of their spans.
        spans = materialize(
            repeated_spans.groupBy("key").agg(
                collect_set(struct("low", "high")).alias("spans")
            )
        )

    full_text = col("whole")
    docs_with_spans = docs.select(row_key(), sanitize_text().alias("whole")).join(
        spans, "key", "left"
    )
    # Send only texts with spans to remove to the Python workers.
    udf_input = docs_with_spans.withColumn(
        "text", when(col("spans").isNotNull(), full_text)
    )
    return annotate(udf_input, _REMOVAL_SCHEMA, _remove_spans, col("spans")).select(
        col("key.id").alias("doc_id"),
        octet_length(full_text).cast("long").alias("n_bytes"),
        "removed",
        coalesce("kept_bytes", full_text.cast("binary")).alias("kept_bytes"),
        coalesce("kept_text", full_text).alias("kept_text"),
    )
