"""Helpers for passing texts to Python tasks in size-bounded slices, and column expressions shared by all operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.kernels.arrays import lengths_to_offsets, find_runs
from tillhouse.shipping import ship_library

# Target slice size. Texts are never split, so the last text may take a slice over it. Each row also counts a fixed
# overhead on top of its text, which bounds the number of rows per slice.
SLICE_BYTES = 2 * 1024**2
ROW_BYTES = 1024

# Output column values in schema order, as NumPy arrays, Arrow arrays or lists.
ColumnValues = Sequence[np.ndarray | pa.Array | Sequence]
PartitionTask = Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnValues]]

ROW_KEY_TYPE = "STRUCT<id: BIGINT, hash: BIGINT>"


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def text_bytes() -> Column:
    """Return the sanitized ``text`` column as binary, the format Python tasks expect."""
    return sanitize_text().cast("binary").alias("text")


def row_key() -> Column:
    """Return a non-null composite key of ID and text hash that distinguishes documents with null or duplicate IDs."""
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("hash")
    ).alias("key")


def iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices containing about :data:`SLICE_BYTES` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        for start, length in zip(
            *find_runs(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)
        ):
            yield batch.slice(start, length)


def build_list_array(lengths: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow array of lists of structs from the list lengths and each field's flattened values."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths),
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the record batches as a tuple."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def map_batches(df: DataFrame, schema: str, compute: PartitionTask) -> DataFrame:
    """Apply ``compute`` to each partition's Arrow batches and return its output as a DataFrame."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values in compute(batches):
            yield pa.RecordBatch.from_arrays(list(values), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(df: DataFrame, schema: str, compute: PartitionTask) -> DataFrame:
    """Apply ``compute`` to each partition's slices (see :func:`iter_slices`) and return its output as a DataFrame."""
    return map_batches(df, schema, lambda batches: compute(iter_slices(batches)))


def annotate(
    docs: DataFrame, schema: str, compute: Callable[..., ColumnValues], *inputs: Column
) -> DataFrame:
    """Add the columns of ``schema`` to every row, replacing any existing columns with the same names.

    ``compute`` receives the texts of a slice as a list of bytes, followed by the matching slice of each extra input.
    Only these columns are sent to the Python workers, and no shuffle is needed.
    """
    ship_library(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @arrow_udf(output_schema)
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_slices(map(pa.RecordBatch.from_struct_array, batches)):
            values = compute(batch["text"].to_pylist(), *batch.columns[1:])
            yield pa.RecordBatch.from_arrays(
                list(values), schema=arrow_schema
            ).to_struct_array()

    passthrough_columns = [
        f"`{name.replace('`', '``')}`"
        for name in docs.columns
        if name.lower() not in output_schema.names
    ]
    # Wrapping the UDF in a generator stops Spark from re-evaluating it for each filter on its output.
    return docs.select(
        *passthrough_columns,
        inline(array(annotate_batches(struct(text_bytes(), *inputs)))),
    )


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample about ``max_rows`` of ``total_rows`` rows (never more) by the hash of ``key``, with one row per key."""
    key_hash = xxhash64(key)
    candidates = df.where(
        pmod(key_hash, lit(2**40)) < 2**40 * max_rows / max(total_rows, 1)
    )
    sampled_hashes = (
        candidates.select(key_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
    )
    return (
        candidates.withColumn("draw", key_hash)
        .join(broadcast(sampled_hashes), "draw")
        .dropDuplicates(["draw"])
        .drop("draw")
    )
