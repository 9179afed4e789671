"""Pack documents into fixed-length training sequences with little padding and few document splits.

Each partition is tokenized and packed in a streaming pass, using best-fit bin packing over a fixed number of open
windows, so memory is bounded and the corpus is not shuffled. Only the windows still open at the end of a partition are
shuffled and merged with those of adjacent partitions.
"""

from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
)

from tillhouse.llm.kernels.best_fit import BestFitPacker, Piece, Window
from tillhouse.llm.kernels.encoding import TOKEN_ID_DTYPE, encoder_for
from tillhouse.llm.tasks import (
    ColumnValues,
    map_batches,
    map_slices,
    iter_rows,
    text_bytes,
)
from tillhouse.storage.scratch import materialize

SEQUENCE_LENGTH = 2048
MAX_OPEN_WINDOWS = 64
MAX_PADDING = 16

# Number of partitions whose leftovers are merged by one task. Each task leaves at most one underfilled sequence.
MERGED_PARTITIONS = 8

# Sequence ID layout, from high to low bits: partition ID, a flag bit for merged leftovers, index within the task.
_TASK_SHIFT, _MERGED = 33, 1 << 32

_PIECES_SCHEMA = """doc_id BIGINT, doc_tokens BIGINT, start BIGINT, ids BINARY, length BIGINT, sequence_id BIGINT,
             offset BIGINT, is_leftover BOOLEAN"""
_WINDOWS_PER_BATCH = 512


def _windows_to_rows(
    windows: Iterable[tuple[Window, bool]], start_index: int
) -> Iterator[ColumnValues]:
    indexed_windows = enumerate(
        windows, TaskContext.get().partitionId() << _TASK_SHIFT | start_index
    )
    while batch := list(islice(indexed_windows, _WINDOWS_PER_BATCH)):
        rows = []
        for sequence_id, (window, is_leftover) in batch:
            offset = 0
            for piece in window.pieces:
                rows.append(
                    (
                        *piece._replace(ids=bytes(piece.ids)),
                        piece.length,
                        sequence_id,
                        offset,
                        is_leftover,
                    )
                )
                offset += piece.length
        yield list(zip(*rows))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    open_windows: int = MAX_OPEN_WINDOWS,
    max_padding: int = MAX_PADDING,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and pack the tokens into sequences of at most ``length``.

    Every token is assigned to exactly one sequence. Returns one row per document piece: ``doc_id``, ``doc_tokens``,
    ``start`` within the document, token ``ids`` as 32-bit integers, their ``length``, ``sequence_id``, and ``offset``
    within the sequence (contiguous from 0). Sequences need at most ``max_padding`` padding tokens, except for one per
    :data:`MERGED_PARTITIONS` partitions. With ``max_padding=length``, documents that fit in a sequence are never split.

    Null text is treated as empty and produces only ``end_id``. Null and duplicate document IDs are passed through, and
    rows are not deduplicated. Other columns are ignored. Empty input returns an empty result. Which pieces share a
    sequence depends on row order and partitioning. The tokenizer file is read on the driver.
    """
    if min(length, open_windows) < 1:
        raise ValueError("length and open_windows must be positive")
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Window, bool]]:
        packer = BestFitPacker(length, open_windows, max_padding)
        for batch in batches:
            encoded = encoder_for(tokenizer_definition).encode(
                batch["text"].to_pylist(), end_id
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                yield from (
                    (window, False)
                    for window in packer.place(
                        Piece(doc_id, len(ids) // TOKEN_ID_DTYPE.itemsize, 0, ids)
                    )
                )
        yield from ((window, True) for window in packer.open)

    def merge_leftovers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Window, bool]]:
        packer = BestFitPacker(length, open_windows, max_padding)
        for row in iter_rows(batches):
            yield from ((window, False) for window in packer.place(Piece(*row)))
        yield from ((window, False) for window in packer.drain())

    texts = docs.select(col("doc_id").cast("long"), text_bytes())
    pieces = materialize(
        map_slices(
            texts,
            _PIECES_SCHEMA,
            lambda batches: _windows_to_rows(pack_partition(batches), 0),
        )
    )
    partition_group = floor(shiftright("sequence_id", _TASK_SHIFT) / MERGED_PARTITIONS)
    leftovers = (
        pieces.filter("is_leftover")
        .repartition(partition_group)
        .sortWithinPartitions("sequence_id", "offset")
    )
    merged = map_batches(
        leftovers.select(*Piece._fields),
        _PIECES_SCHEMA,
        lambda batches: _windows_to_rows(merge_leftovers(batches), _MERGED),
    )
    return (
        pieces.filter("NOT is_leftover")
        .unionByName(materialize(merged))
        .drop("is_leftover")
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return each ``sequence_id`` with ``ids`` padded to ``length`` and ``piece_lengths`` for its attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        length * TOKEN_ID_DTYPE.itemsize,
        lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )
