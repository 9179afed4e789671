"""Keyed Parquet tables with atomic multi-table commits.

Loads need merges and multi-table transactions, and plain Parquet supports neither. Each table is therefore stored
as a base folder plus one delta folder per later write, merged on read. A delta contains upserts (``sign`` 1), which
supersede older rows with the same key, and deletes (``sign`` -1), so a batch writes only the rows it changes.
Folders are immutable, and a versioned commit file lists the active ones::

    <root>/_commits/000000000007.json
    <root>/fact_sales/<part>/part-*.parquet

Writes are invisible to readers until the commit file is published, even if the job fails midway.
Concurrent readers are supported, but only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, desc, explode, lit, when
from pyspark.sql.types import StructType

from tillhouse.operators.frames import create_empty_df
from tillhouse.operators.rows import get_first_per_key
from tillhouse.session import run_concurrently
from tillhouse.storage.buckets import BucketedFolder, get_default_num_buckets
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import (
    Stage,
    resolve_output_folder,
    staging,
    write_parquet,
)

logger = logging.getLogger(__name__)

COMMITS_DIR = "_commits"

# A table with more deltas than this has them compacted into one on commit. Only ``compact`` rewrites the base.
MAX_CHANGES = 8

# Lookups of up to this many keys use an IN filter, which enables bucket pruning and row group skipping.
SMALL_KEY_SET_THRESHOLD = 500

# Name of the batch sequence column: a positive number that identifies each batch and increases in merge order.
WRITE_LOCK_PATH = "_turn"


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and primary key.

    ``precedence`` returns the sort order for resolving key conflicts; the first row is kept. Without it, the
    last write wins. A ``bucketed`` table is hash-bucketed by its key from the first write.
    ``searched_by`` lists additional lookup columns, which get Parquet Bloom filters.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    precedence: Callable[[], Sequence[Column]] | None = None
    partition_by: str | None = None
    bucketed: bool = False
    searched_by: tuple[str, ...] = ()

    @cached_property
    def types(self) -> dict[str, str]:
        """Data types by column name, in schema order."""
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.ddl)
        }

    @property
    def columns(self) -> list[str]:
        """Column names, in schema order."""
        return list(self.types)

    @cached_property
    def file_schema(self) -> StructType:
        """The on-disk schema: the table's columns, ``sign`` and ``_part`` (the folder's index within the table)."""
        return StructType.fromDDL(f"{self.ddl}, sign INT, _part INT")


def _with_sign(rows: DataFrame, sign: int) -> DataFrame:
    return rows.withColumn("sign", lit(sign))


def _get_latest_changes(table: Table, changes: DataFrame) -> DataFrame:
    """Return the latest change for each key. Within a delta, deletes apply before inserts."""
    return get_first_per_key(changes, table.key, [desc("_part"), desc("sign")])


class Snapshot:
    """A view of all tables as of one commit, isolated from later commits."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self._folder = folder
        commits = [name for name in folder.names(COMMITS_DIR) if name.endswith(".json")]
        manifest = (
            json.loads(folder.read_text(f"{COMMITS_DIR}/{commits[-1]}"))
            if commits
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.parts: dict[str, list[str]] = manifest.get("parts", {})
        self.buckets: dict[str, int] = manifest.get("buckets", {})
        # Fingerprints of the loaded batches, keyed by batch name.
        self.loaded: dict[str, str] = manifest.get("loaded", {})

    def exists(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self.parts

    def read(self, table: Table) -> DataFrame:
        """Read the table, or an empty DataFrame if it does not exist. Filters are pushed down to the base scan."""
        parts = self.parts.get(table.name, [])
        rows = self._base(table)
        if len(parts) > 1:
            changes = self._scan(table, parts[1:])
            unchanged = rows.join(
                changes.select(*table.key), list(table.key), "left_anti"
            )
            rows = unchanged.unionByName(
                _get_latest_changes(table, changes).filter("sign = 1")
            )
        return rows.selectExpr(*table.columns)

    def as_sql(self, table: Table) -> str:
        """Return the SQL equivalent of :meth:`read`, for any session with :meth:`definition` in its catalog."""
        columns = ", ".join(table.columns)
        key = ", ".join(table.key)
        parts = self.parts.get(table.name, [])
        if not parts:
            return f"SELECT {', '.join(f'NULL::{dtype} AS {name}' for name, dtype in table.types.items())} LIMIT 0"
        base, *deltas = (
            f"parquet.`{self._folder.uri.replace('`', '``')}/{part}`" for part in parts
        )
        if table.name in self.buckets:
            base = self._bucketed(table, parts[0]).name
        if not deltas:
            return f"SELECT {columns} FROM {base}"
        changes = " UNION ALL ".join(
            f"SELECT {columns}, sign, _part FROM {source}" for source in deltas
        )
        row_number = (
            f"row_number() OVER (PARTITION BY {key} ORDER BY _part DESC, sign DESC)"
        )
        return f"""
            SELECT {columns} FROM {base} LEFT ANTI JOIN ({changes}) USING ({key})
            UNION ALL
            SELECT {columns} FROM (SELECT *, {row_number} AS _place FROM ({changes})) WHERE _place = 1 AND sign = 1"""

    def definition(self, table: Table) -> list[str]:
        """Return the statements that register a bucketed table in a catalog, or an empty list if unbucketed."""
        if table.name not in self.buckets:
            return []
        return self._bucketed(table, self.parts[table.name][0]).definition(
            table.file_schema
        )

    def find(self, table: Table, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows matching ``lookup_keys``, a materialized DataFrame with a subset of the table's columns."""
        parts = self.parts.get(table.name, [])
        if not parts:
            return self.read(table)
        column = lookup_keys.columns[0]
        values = [
            row[0]
            for row in lookup_keys.select(column).take(SMALL_KEY_SET_THRESHOLD + 1)
        ]

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            filtered = (
                rows.filter(col(column).isin(set(values)))
                if len(values) <= SMALL_KEY_SET_THRESHOLD
                else rows
            )
            return filtered.join(lookup_keys, lookup_keys.columns, "left_semi")

        if len(parts) > 1 and set(lookup_keys.columns) <= set(table.key):
            # A filter on key columns keeps all versions of a row or none, so it can run before deduplication.
            history = filter_by_keys(self._base(table)).unionByName(
                filter_by_keys(self._scan(table, parts[1:]))
            )
            rows = _get_latest_changes(table, history).filter("sign = 1")
        else:
            rows = filter_by_keys(self.read(table))
        return rows.selectExpr(*table.columns)

    def compare(self, table: Table, batches: DataFrame, stage: Stage) -> DataFrame:
        """Compute each batch's change set when upserted onto this snapshot in sequence (:data:`WRITE_LOCK_PATH`).

        A row is current from its own batch until the first batch with a higher-precedence row for its key. A single
        sort therefore resolves all batches, with one table lookup instead of one per batch.
        """
        candidates = batches.select(WRITE_LOCK_PATH, *table.columns)
        if not table.precedence:
            return _with_sign(candidates, 1)
        if self.exists(table):
            candidates = stage(candidates)
            candidates = candidates.unionByName(
                self.find(table, candidates.select(*table.key)).withColumn(
                    WRITE_LOCK_PATH, lit(0)
                )
            )
        window = Window.partitionBy(*table.key).orderBy(
            *table.precedence(), WRITE_LOCK_PATH
        )
        preceding_window, full_window = (
            window.rowsBetween(Window.unboundedPreceding, end)
            for end in (-1, Window.unboundedFollowing)
        )
        batch_seq = col(WRITE_LOCK_PATH)
        valid_from = col("_offered")
        valid_to = col("_beaten")
        validity_exprs = {
            "_offered": batch_seq,
            "_beaten": F.min(batch_seq).over(preceding_window),
            "_turns": collect_list(batch_seq).over(full_window),
        }
        exploded = candidates.withColumns(validity_exprs).withColumn(
            WRITE_LOCK_PATH, explode("_turns")
        )
        changes = exploded.filter(
            (batch_seq > 0)
            & batch_seq.between(valid_from, coalesce(valid_to, batch_seq))
        )
        sign = (
            when(batch_seq == valid_from, 1)
            .when(batch_seq == valid_to, -1)
            .otherwise(0)
        )
        return changes.select(WRITE_LOCK_PATH, *table.columns, sign.alias("sign"))

    def _base(self, table: Table) -> DataFrame:
        if table.name in self.buckets:
            return self._bucketed(table, self.parts[table.name][0]).read(
                self.spark, table.file_schema
            )
        return self._scan(table, self.parts.get(table.name, [])[:1])

    def _bucketed(self, table: Table, part: str) -> BucketedFolder:
        return BucketedFolder(
            f"{self._folder.uri}/{part}",
            table.key,
            self.buckets[table.name],
            table.partition_by,
        )

    def _scan(self, table: Table, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, table.file_schema)
        return self.spark.read.schema(table.file_schema).parquet(
            *(f"{self._folder.uri}/{part}" for part in parts)
        )


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Each write returns its change set: stored rows with a ``sign``.

    ``before`` is the snapshot at the start of the transaction. Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, folder: Folder, stage: Stage):
        super().__init__(spark, folder)
        self.before = Snapshot(spark, folder)
        self.stage = stage
        self._written: set[Table] = set()

    def overwrite(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows``."""
        self.parts[table.name] = []
        return self.put(table, rows)

    def put(self, table: Table, rows: DataFrame) -> DataFrame:
        """Write rows with unique keys, replacing any existing rows with those keys without reading the table."""
        return self._append(table, _with_sign(rows, 1))

    def replace(self, table: Table, scope: DataFrame, rows: DataFrame) -> DataFrame:
        """Replace all rows matching ``scope``, a DataFrame with a subset of the key columns, with ``rows``."""
        deletes = _with_sign(self.find(table, scope), -1)
        return self._append(
            table, deletes.unionByName(_with_sign(rows.selectExpr(*table.columns), 1))
        )

    def upsert(
        self, table: Table, batch: DataFrame, compared: bool = False
    ) -> DataFrame:
        """Merge a batch with unique keys. An existing row is fully replaced if the incoming row takes precedence.

        This makes upserts order-independent and idempotent: a replayed batch writes nothing. Only incoming rows
        that take precedence are written. The returned change set is valid until the transaction ends, and also
        includes the replaced rows (``sign`` -1) and the matched rows left unchanged (``sign`` 0).
        If ``compared`` is set, ``batch`` must be the materialized output of :meth:`compare` for one sequence number.
        """
        if not (table.precedence and self.exists(table)):
            return self.put(table, batch)
        changes = (
            batch.drop(WRITE_LOCK_PATH) if compared else self._compare_one(table, batch)
        )
        if not (upserts := changes.filter("sign = 1")).isEmpty():
            self._append(table, upserts)
        return changes

    def upsert_all(
        self, batches: Mapping[Table, DataFrame], compared: bool = False
    ) -> dict[Table, DataFrame]:
        """Run :meth:`upsert` on several tables concurrently and return each table's change set."""
        tasks = [
            partial(self.upsert, table, batch, compared)
            for table, batch in batches.items()
        ]
        return dict(zip(batches, run_concurrently(self.spark, tasks)))

    def compact(self, table: Table, buckets: int | None = None) -> None:
        """Rewrite a table as one base folder. If ``buckets`` is given, this and all later bases are bucketed by key."""
        rows = self.read(table)
        if buckets:
            self.buckets[table.name] = buckets
        if buckets or len(self.parts.get(table.name, [])) > 1:
            self.overwrite(table, rows)

    def commit(self) -> None:
        """Atomically publish all writes to new readers. Fails if another writer has committed in the meantime."""
        tables_to_compact = [
            table
            for table in self._written
            if len(self.parts[table.name][1:]) > MAX_CHANGES
        ]
        run_concurrently(
            self.spark,
            [partial(self._fold_changes, table) for table in tables_to_compact],
        )
        self.version += 1
        manifest = {
            name: getattr(self, name)
            for name in ("version", "parts", "buckets", "loaded")
        }
        self._folder.publish(
            f"{COMMITS_DIR}/{self.version:012d}.json",
            json.dumps(manifest, indent=1).encode(),
        )
        table_names = ", ".join(sorted(table.name for table in self._written))
        logger.info(
            "committed version %d of %s: %s",
            self.version,
            self._folder.uri,
            table_names or "no change",
        )

    def _compare_one(self, table: Table, batch: DataFrame) -> DataFrame:
        batch = self.stage(batch.selectExpr(*table.columns))
        candidates = _with_sign(
            self.find(table, batch.select(*table.key)), 0
        ).unionByName(_with_sign(batch, 1))
        sign = col("sign")
        window = Window.partitionBy(*table.key).orderBy(*table.precedence(), "sign")
        resolved_sign = when(F.row_number().over(window) == 1, sign).when(sign == 0, -1)
        return self.stage(
            candidates.withColumn("sign", resolved_sign).dropna(subset="sign")
        )

    def _append(self, table: Table, changes: DataFrame) -> DataFrame:
        existing_parts = self.parts.get(table.name, [])
        part = f"{table.name}/{self.version + 1:012d}-{uuid.uuid4().hex}"
        rows = changes.withColumn("_part", lit(len(existing_parts))).to(
            table.file_schema
        )
        options = {
            f"parquet.bloom.filter.enabled#{name}": "true" for name in table.searched_by
        }
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
        if table.bucketed and not existing_parts:
            self.buckets.setdefault(table.name, get_default_num_buckets(self.spark))
        if table.name in self.buckets and not existing_parts:
            self._bucketed(table, part).write(rows, options)
        else:
            write_parquet(
                rows,
                f"{self._folder.uri}/{part}",
                None if existing_parts else table.partition_by,
                **options,
            )
        self.parts[table.name] = [*existing_parts, part]
        self._written.add(table)
        return (
            self._scan(table, [part]) if existing_parts else self._base(table)
        ).drop("_part")

    def _fold_changes(self, table: Table) -> None:
        base, *deltas = self.parts[table.name]
        self.parts[table.name] = [base]
        self._append(table, _get_latest_changes(table, self._scan(table, deltas)))


class TableSet:
    """A set of tables under one root folder, which defaults to a new folder in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, resolve_output_folder(spark, "tables", root))
        self.root = self._folder.uri

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. All tables are empty before the first commit."""
        return Snapshot(self.spark, self._folder)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it unless the block raises."""
        with staging(self.spark) as stage:
            transaction = Transaction(self.spark, self._folder, stage)
            yield transaction
            transaction.commit()

    def publish(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and return the stored rows."""
        with self.transaction() as transaction:
            transaction.overwrite(table, rows)
        return transaction.read(table)

    def unused_folders(self) -> list[str]:
        """List the folders not needed by the latest commit or an active writer, for a retention job to delete."""
        snapshot = self.snapshot()
        return [
            f"{self.root}/{table}/{name}"
            for table, active_parts in snapshot.parts.items()
            for name in self._folder.names(table)
            if f"{table}/{name}" not in active_parts
            and int(name.partition("-")[0]) <= snapshot.version
        ]
