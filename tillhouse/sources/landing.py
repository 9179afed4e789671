"""Write uploads and vendor responses to landing folders, and read them back.

Uploads land as ``<landing>/<sales|line_items>/<file>``, and responses from the POS vendor's export
service as ``<landing>/store=<store>/endpoint=<sales|line_items>/<file>`` alongside a request log.
Files written by this module are named ``<arrival in UTC>_<id>_<original name>``, so arrival order is
preserved when they are copied. Any other file uses its modification time as its arrival time.

Each file is read in full by a single task, regardless of size. Spark fails on files larger than
``spark.sql.sources.binaryFile.maxLength``, which is 2 GB at most.
"""

import datetime as dt
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    substr,
    substring_index,
    timestamp_millis,
    translate,
    try_url_decode,
    url_encode,
    when,
    xxhash64,
)

from tillhouse.functions.keys import folder_name
from tillhouse.functions.text import clean_text
from tillhouse.functions.times import to_utc_ntz
from tillhouse.operators.frames import union_all
from tillhouse.session import SETTINGS
from tillhouse.sources.export_files import resolve_source
from tillhouse.sources.tables import LINE_ITEMS, MAX_FILE_AGE_OPTIONS, SALES
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import create_scratch_folder

PULL_LOG = "_pulls/log"
PULL_LOG_SCHEMA = """pull_id BIGINT, run_id BIGINT, store_name STRING, endpoint STRING, pulled_at TIMESTAMP_NTZ,
                     http_status INT, has_body BOOLEAN"""

# A stream processes a backlog in micro-batches of at most this many files.
MAX_FILES_PER_TRIGGER = 100_000

# File systems limit file name length. A longer name keeps its suffix, and the rest is split into ``name=...`` folders.
_NAME_SEGMENT_LENGTH = 160

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
_SAVED_NAME_PATTERN = r"\A(\d{4}-\d\d-\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d+)?)_(-?\d+)_(.*)\z"


def _encode_file_name(arrival_col: str, id_col: str, original_name: Column) -> Column:
    """Encode a name as a relative path that :func:`_decode_file_name` reverses. Uses URL encoding with ``~`` for ``%``."""
    timestamp = translate(col(arrival_col).cast("string"), " :", "T")
    encoded = url_encode(original_name)
    for character, escaped in (("%", "~"), ("*", "~2A"), ("._", ".~5F")):
        encoded = replace(encoded, lit(character), lit(escaped))
    prefix_dirs = regexp_replace(
        left(encoded, length(encoded) - _NAME_SEGMENT_LENGTH),
        f".{{1,{_NAME_SEGMENT_LENGTH}}}",
        "name=$0/",
    )
    suffix = right(encoded, lit(_NAME_SEGMENT_LENGTH))
    return concat_ws(
        "", prefix_dirs, concat_ws("_", timestamp, col(id_col).cast("string"), suffix)
    )


def _decode_file_name(path: Column, suffix: Column) -> Column:
    prefix_dirs = regexp_extract(path, r"((?:/name=[^/]*)*)/[^/]*\z", 1)
    encoded = concat(replace(prefix_dirs, lit("/name=")), suffix)
    return coalesce(try_url_decode(translate(encoded, "~", "%")), encoded)


def save_files(files: DataFrame, folder: Folder) -> None:
    """Write each row's ``body`` to the relative path ``name`` under the folder, from the executors.

    Files are written to a temporary path and then renamed, so task retries and concurrent streaming reads are safe.
    """
    filesystem, root = folder.for_tasks()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for relative_path, body in zip(batch["name"].to_pylist(), batch["body"]):
                parent = posixpath.dirname(f"{root}/{relative_path}")
                temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
                filesystem.create_dir(parent)
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(body.as_buffer())
                filesystem.move(temp_path, f"{root}/{relative_path}")
            yield batch.select(["name"])

    folder.create()
    files.mapInArrow(write_batches, "name STRING").write.format("noop").mode(
        "append"
    ).save()


def land_uploads(uploads: DataFrame, landing_dir: str) -> None:
    """Save rows of ``uploaded_files`` as files, byte for byte."""
    relative_path = concat_ws(
        "/",
        resolve_source(col("kind")),
        _encode_file_name("landed_at", "file_id", col("file_name")),
    )
    folder = Folder(uploads.sparkSession, landing_dir)
    for source in (SALES, LINE_ITEMS):
        folder.create(source)
    save_files(
        uploads.select(
            relative_path.alias("name"), coalesce("body", lit("")).alias("body")
        ),
        folder,
    )


def land_pulls(pulls: DataFrame, landing_dir: str) -> None:
    """Save the successful responses of complete fetch runs from ``store_pulls`` as files, then log all requests."""
    endpoint, body = col("endpoint"), col("body")
    file_name = when(endpoint == SALES, "answer.csv").otherwise("answer.json")
    relative_path = format_string(
        "store=%s/endpoint=%s/%s",
        folder_name(clean_text(col("store_name"))),
        resolve_source(endpoint),
        _encode_file_name("pulled_at", "pull_id", file_name),
    )
    folder = Folder(pulls.sparkSession, landing_dir)
    save_files(
        pulls.filter((col("http_status") == 200) & body.isNotNull()).select(
            relative_path.alias("name"), body
        ),
        folder,
    )
    pull_log = pulls.withColumn("has_body", body.isNotNull() & (body != "")).drop(
        "body"
    )
    pull_log.write.mode("append").parquet(f"{folder.uri}/{PULL_LOG}")


def read_pull_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the request log written by :func:`land_pulls`."""
    return spark.read.schema(PULL_LOG_SCHEMA).parquet(f"{landing_dir}/{PULL_LOG}")


def _as_export_files(binary_files: DataFrame, kind: Column) -> DataFrame:
    """Map ``binaryFile`` rows to the columns of ``uploaded_files``."""
    basename = substring_index("path", "/", -1)

    def extract_from_name(template: str) -> Column:
        return when(
            basename.rlike(_SAVED_NAME_PATTERN),
            regexp_replace(basename, _SAVED_NAME_PATTERN, template),
        )

    modified_at = to_utc_ntz(col("modificationTime"))
    return binary_files.select(
        coalesce(
            extract_from_name("$5").try_cast("bigint"),
            xxhash64("path", "modificationTime"),
        ).alias("file_id"),
        coalesce(
            _decode_file_name(col("path"), extract_from_name("$6")), basename
        ).alias("file_name"),
        kind.alias("kind"),
        coalesce(
            extract_from_name("$1 $2:$3:$4").try_cast("timestamp_ntz"), modified_at
        ).alias("landed_at"),
        col("content").alias("body"),
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _scan(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(patterns))
    )


def _find_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the files at or under the paths. A path is treated as a glob only if the literal path does not exist."""
    patterns, hidden_files = [], []
    for path in map(str, paths):
        entry = Folder(spark, path)
        if posixpath.basename(entry.uri).startswith(("_", ".")) and entry.is_file():
            # Spark skips hidden files even when they are listed explicitly, so read a copy instead.
            copy_path = entry.copy_to(f"{create_scratch_folder(spark)}/copy")
            original_metadata = {
                "path": lit(entry.uri),
                "modificationTime": timestamp_millis(lit(entry.changed_at())),
            }
            hidden_files.append(
                _scan(spark, [_escape_glob(copy_path)]).withColumns(original_metadata)
            )
        else:
            patterns.append(_escape_glob(entry.uri) if entry.exists() else path)
    return union_all([_scan(spark, patterns), *hidden_files])


def _infer_kind_from_path(root: str) -> Column:
    """Infer the kind of a file at any depth from its ``endpoint=`` partition, or else the first folder under the root."""
    relative_path = substr("path", lit(len(root) + 1))
    endpoint = nullif(regexp_extract(relative_path, "/endpoint=([^/]*)/", 1), lit(""))
    return resolve_source(
        coalesce(endpoint, regexp_extract(relative_path, r"\A/([^/]*)/", 1))
    )


def read_files(
    spark: SparkSession, sales: Sequence[str] = (), line_items: Sequence[str] = ()
) -> DataFrame:
    """Read export files, one per row, from two lists of files, folders or glob patterns. Either may be empty.

    Explicitly listed files are always read. Within a folder, names starting with ``_`` or ``.`` are skipped as temporary.
    """
    paths_by_kind = {SALES: sales, LINE_ITEMS: line_items}
    return union_all(
        _as_export_files(_find_files(spark, paths), lit(kind))
        for kind, paths in paths_by_kind.items()
    )


def read_landing(
    spark: SparkSession, landing_dir: str, since: dt.date | None = None
) -> DataFrame:
    """Read the export files in a landing folder, one per row. Spark skips zero-byte files.

    Landed files whose name has an arrival date before ``since`` are pruned without being opened.
    """
    root = Folder(spark, landing_dir).uri
    binary_files = _scan(spark, [_escape_glob(root)])
    if since:
        binary_files = binary_files.filter(
            col("_metadata.file_name") >= since.isoformat()
        )
    return _as_export_files(binary_files, _infer_kind_from_path(root))


def stream_landing(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Stream existing and newly arriving export files from a landing folder."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    binary_files = reader.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=max_files_per_trigger,
        **MAX_FILE_AGE_OPTIONS,
    ).load(landing_dir)
    return _as_export_files(
        binary_files, _infer_kind_from_path(Folder(spark, landing_dir).uri)
    )


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap listing parallelism so each task lists many files of a micro-batch, even in an external session."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, min(previous_value, SETTINGS[config_key], key=int))
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)
