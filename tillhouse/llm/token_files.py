"""Store a corpus as binary token ID files, in the format defined by :mod:`tillhouse.llm.kernels.plane_files`::

    <folder>/00017-0002-<attempt>.planes    the third file of partition 17
    <folder>/manifest/                      Parquet: file, start, n_tokens

Each task attempt writes to unique file names, and the manifest lists only files from successful attempts. At worst, a
lost executor leaves orphaned files that are never read.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tillhouse.llm.kernels.encoding import encoder_for
from tillhouse.llm.kernels.plane_files import (
    BLOCK_IDS,
    BYTE_PLANES,
    PlaneReader,
    PlaneWriter,
)
from tillhouse.llm.tasks import (
    ColumnValues,
    map_batches,
    map_slices,
    iter_rows,
    text_bytes,
)
from tillhouse.operators.ordering import with_running_totals
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import releasing_shuffles, staging

# Roll over to a new file once it reaches this many tokens. Documents are never split across files.
TOKENS_PER_FILE = 2**26

MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file STRING, start BIGINT, n_tokens BIGINT"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    plane_bits: int = BYTE_PLANES,
    block_ids: int = BLOCK_IDS,
    file_ids: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each full ``text``, append ``eos_token_id``, and write the tokens to a new folder on shared storage.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by text hash. Rows are not deduplicated.
    Null text is treated as empty and produces only the EOS token. Other columns are ignored. Empty input produces an
    empty manifest. The tokenizer file is read on the driver.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    target = Folder(spark, folder)
    if MANIFEST in target.names():
        raise FileExistsError(f"{target.uri} already holds token files")
    filesystem, root = target.for_tasks()

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        for batch in batches:
            yield from zip(
                batch["doc_id"].to_pylist(),
                encoder_for(tokenizer_json).encode(
                    batch["text"].to_pylist(), eos_token_id
                ),
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnValues]:
        partition_id = TaskContext.get().partitionId()
        documents = tokenize_batches(batches)
        for file_index, first_document in enumerate(documents):
            file_name = f"{partition_id:05d}-{file_index:04d}-{uuid.uuid4().hex}.planes"
            with filesystem.open_output_stream(
                f"{root}/{file_name}", compression=None
            ) as stream:
                writer = PlaneWriter(stream, plane_bits, block_ids)
                for document in chain([first_document], documents):
                    writer.add(*document)
                    if writer.n_tokens >= file_ids:
                        break
                writer.finish()
            yield [partition_id], [file_index], [file_name], [writer.n_tokens]

    sort_keys = col("doc_id"), xxhash64("text")
    # Order among duplicates does not matter, so salt with the source partition ID to spread skewed keys across ranges.
    texts = docs.select(
        col("doc_id").cast("long"), text_bytes(), spark_partition_id().alias("origin")
    )
    sorted_docs = (
        texts.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    target.create()
    with staging(spark) as stage, releasing_shuffles(spark):
        files = stage(
            map_slices(
                sorted_docs,
                "partition INT, number INT, file STRING, n_tokens BIGINT",
                write_partition,
            )
        )
        file_offsets = with_running_totals(
            files, ["partition", "number"], ids=col("n_tokens")
        )
        manifest = file_offsets.select(
            "file", (col("running_ids") - col("n_tokens")).alias("start"), "n_tokens"
        )
        manifest.write.parquet(f"{target.uri}/{MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per ``file``, with its global token offset (``start``) and ``n_tokens``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global token offset (``start``) and token ``ids`` as 32-bit integers."""
    filesystem, root = Folder(spark, folder).for_tasks()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnValues]:
        for file_name, file_offset, _ in iter_rows(batches):
            with filesystem.open_input_file(f"{root}/{file_name}") as stream:
                for doc_ids, doc_offsets, token_ids in PlaneReader(stream).documents():
                    yield doc_ids, file_offset + doc_offsets, token_ids

    manifest = read_manifest(spark, folder)
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    return map_batches(
        partitioned_manifest, "doc_id BIGINT, start BIGINT, ids BINARY", read_partition
    )
