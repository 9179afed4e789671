"""Streaming ingestion from a landing folder into the warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.landing import stream_landing
from tillhouse.storage.tables import TableSet
from tillhouse.streaming.runner import start_stream_load
from tillhouse.warehouse.file_loading import merge_files
from tillhouse.warehouse.views import publish_views


def watch_landing(
    warehouse: TableSet,
    landing_dir: str,
    zones: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads each new export file once and refreshes both session views after every batch."""
    files = stream_landing(warehouse.spark, landing_dir)
    return start_stream_load(
        files,
        warehouse,
        partial(merge_files, zones=zones),
        trigger_interval,
        on_commit=publish_views,
    )
