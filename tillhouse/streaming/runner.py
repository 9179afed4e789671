"""Helpers for loading a stream into a set of tables, with one commit per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.storage.tables import Snapshot, TableSet, Transaction

BatchLoader = Callable[[Transaction, DataFrame], object]

CHECKPOINT_DIR = "_stream"


def start_stream_load(
    stream: DataFrame,
    tables: TableSet,
    loader: BatchLoader,
    trigger_interval: str | None = None,
    on_commit: Callable[[Snapshot], object] | None = None,
) -> StreamingQuery:
    """Start loading a stream at ``trigger_interval`` (e.g. ``"5 minutes"``), or with ``availableNow`` if omitted.

    The checkpoint is stored alongside the tables, so a restart resumes where the previous run stopped. Spark may
    replay the last batch, which is safe because merges are idempotent.
    """

    def load_batch(batch: DataFrame, _batch_id: int) -> None:
        with tables.transaction() as transaction:
            loader(transaction, batch)
        if on_commit:
            on_commit(transaction)

    writer = stream.writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", f"{tables.root}/{CHECKPOINT_DIR}"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def with_staging(loader: BatchLoader) -> BatchLoader:
    """Wrap a loader so that each batch is staged before it is loaded."""
    return lambda transaction, batch: loader(transaction, transaction.stage(batch))


def load_available_now(
    stream: DataFrame, tables: TableSet, loader: BatchLoader
) -> Snapshot:
    """Load all unprocessed data from the stream and return the resulting snapshot.

    Each batch is staged first, so the source is read only once even if the batch feeds several tables.
    """
    start_stream_load(stream, tables, with_staging(loader)).awaitTermination()
    return tables.snapshot()
