"""Helpers for reading corpus tables from a data directory and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.folders import Folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A single file up to this size rarely has more than one row group, so it is repartitioned across up to this many tasks.
SMALL_FILE_BYTES = 32 * 1024**2
SMALL_FILE_TASKS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning for parallelism if it is a single small file. The rows are unaffected."""
    docs_df = read_table(spark, data_dir, "documents")
    table_path = Folder(spark, f"{data_dir}/documents.parquet")
    if table_path.is_file() and table_path.size("") <= SMALL_FILE_BYTES:
        return docs_df.repartition(
            min(spark.sparkContext.defaultParallelism, SMALL_FILE_TASKS), "doc_id"
        )
    return docs_df


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
