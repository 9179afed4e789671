"""Run checkpointed pipeline stages over a corpus, so an interrupted run loses only the stage in progress::

    <output>/<input>/2-near_dedup/<attempt>/    the stage's output, as Parquet
    <output>/<input>/2-near_dedup/_finished     completion marker containing the successful attempt's ID

``<input>`` is a fingerprint of the input files and stage names, so checkpoints are never reused for different input.
Nothing is overwritten or deleted: incomplete attempts remain in storage but are never read.
"""

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tillhouse.llm.corpus import read_documents
from tillhouse.storage.folders import Folder

NamedStage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

INPUT_TABLES = ("documents", "benchmark")
COMPLETION_MARKER = "_finished"


def _fingerprint(
    spark: SparkSession, stages: Sequence[NamedStage], paths: list[str]
) -> str:
    """Hash the stage names and each file's path, size and modification time, without opening any file."""
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    [checksum] = files.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return hashlib.sha256(
        repr([checksum, *(name for name, _ in stages)]).encode()
    ).hexdigest()[:16]


def run_stages(
    spark: SparkSession,
    stages: Sequence[NamedStage],
    data_dir: str,
    output_dir: str,
    input_tables: Sequence[str] = INPUT_TABLES,
) -> dict[str, str]:
    """Run the stages on the ``documents`` table in ``data_dir`` and return the output paths by stage name.

    Each stage reads the persisted output of the previous one. Stages already completed in ``output_dir`` for the same
    ``input_tables`` files are skipped. Concurrent runs must not share an output directory.
    """
    fingerprint = _fingerprint(
        spark, stages, [f"{data_dir}/{name}.parquet" for name in input_tables]
    )
    docs = read_documents(spark, data_dir)
    output_paths = {}
    for stage_number, (name, stage) in enumerate(stages, 1):
        folder = Folder(spark, f"{output_dir}/{fingerprint}/{stage_number}-{name}")
        if COMPLETION_MARKER not in folder.names():
            attempt_id = uuid.uuid4().hex
            stage(spark, docs, data_dir).write.parquet(f"{folder.uri}/{attempt_id}")
            folder.publish(COMPLETION_MARKER, attempt_id.encode())
        output_paths[name] = f"{folder.uri}/{folder.read_text(COMPLETION_MARKER)}"
        docs = spark.read.parquet(output_paths[name])
    return output_paths
