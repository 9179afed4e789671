"""Conversation checksums, computed from the formatted text alone to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillhouse.llm.chat import ChatTemplate, parse_turns, extract_loss_text
from tillhouse.llm.tasks import ColumnValues, map_slices

DIGESTS_SCHEMA = """conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,
             formatted_chars BIGINT"""


def _digest_segments(parts: Iterator[pa.RecordBatch]) -> Iterator[ColumnValues]:
    segments = (segment for batch in parts for segment in batch.to_pylist())
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for segment in conv_segments:
            turns_hash.update(segment["text"].encode())
            loss_hash.update(segment["trained"].encode())
            n_turns += segment["n_turns"]
            loss_chars += len(segment["trained"])
            formatted_chars += segment["formatted_chars"]
        yield [conv_id], [n_turns], [turns_hash.hexdigest()], [loss_chars], [
            loss_hash.hexdigest()
        ], [formatted_chars]


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return counts and hashes of each conversation's turns and loss text, along with its formatted length.

    Each turn is hashed as role, newline, text, newline. Partial SHA-256 digests cannot be merged, so the segments of
    an oversized conversation are hashed incrementally, in order and in small batches.
    """
    parsed_df = formatted_df.withColumn(
        "turns", parse_turns(col("formatted"), template)
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    segments_df = parsed_df.select(
        col("conv_id").cast("long"),
        "segment",
        "is_whole",
        size("turns").cast("long").alias("n_turns"),
        array_join(serialized_turns, "").alias("text"),
        extract_loss_text(col("formatted"), col("loss_spans"), template).alias(
            "trained"
        ),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    unsplit_digests_df = segments_df.filter("is_whole").select(
        "conv_id",
        "n_turns",
        sha2("text", 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    sorted_segments_df = (
        segments_df.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return unsplit_digests_df.unionByName(
        map_slices(sorted_segments_df, DIGESTS_SCHEMA, _digest_segments)
    )
