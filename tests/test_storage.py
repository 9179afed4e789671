"""Test table storage: upserts, atomic commits and staging."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc

from tests.support.comparing import assert_rows_equal
from tillhouse.storage import tables as storage
from tillhouse.storage.scratch import get_shared_root, staging
from tillhouse.storage.tables import Table, TableSet

PRICES = Table(
    "prices",
    "item STRING, price INT, version INT",
    key=("item",),
    precedence=lambda: [desc("version")],
)
SHELVES = Table("shelves", "shop STRING, item STRING", key=("shop", "item"))


@pytest.fixture
def tables(spark, tmp_path):
    return TableSet(spark, tmp_path / "tables")


def upsert(tables, *rows):
    with tables.transaction() as transaction:
        return transaction.upsert(
            PRICES, tables.spark.createDataFrame(rows, PRICES.ddl)
        ).collect()


def test_missing_table_reads_as_empty(tables):
    df = tables.snapshot().read(PRICES)
    assert df.columns == ["item", "price", "version"] and df.isEmpty()


def test_upsert_replaces_whole_rows_unless_existing_row_is_newer(tables):
    upsert(tables, ("tea", 3, 1), ("jam", 4, 5), ("oil", 9, 1))
    changes = upsert(tables, ("tea", None, 2), ("jam", 1, 4), ("rye", 2, 1))
    assert_rows_equal(
        tables.snapshot().read(PRICES),
        [("tea", None, 2), ("jam", 4, 5), ("oil", 9, 1), ("rye", 2, 1)],
    )
    assert_rows_equal(
        changes,
        [("tea", 3, 1, -1), ("tea", None, 2, 1), ("jam", 4, 5, 0), ("rye", 2, 1, 1)],
    )


def test_upsert_writes_only_rows_that_take_precedence(tables):
    upsert(tables, ("tea", 3, 1), ("jam", 4, 5))
    for _ in range(2):
        upsert(tables, ("tea", 8, 2), ("jam", 4, 5))
    _, change_dir = tables.snapshot().parts[PRICES.name]
    assert_rows_equal(
        tables.spark.read.parquet(f"{tables.root}/{change_dir}").select(
            "item", "price"
        ),
        [("tea", 8)],
    )


def test_compaction_preserves_rows(tables, monkeypatch):
    monkeypatch.setattr(storage, "MAX_CHANGES", 2)
    rng, spark, expected = random.Random(5), tables.spark, {}
    for shops in ("abcd", "ab", "bc", "a", "cd", "b"):
        expected |= {shop: rng.sample("uvwxyz", rng.randrange(5)) for shop in shops}
        df = spark.createDataFrame(
            [(shop, item) for shop in shops for item in expected[shop]], SHELVES.ddl
        )
        with tables.transaction() as transaction:
            transaction.replace(
                SHELVES,
                spark.createDataFrame([(shop,) for shop in shops], "shop STRING"),
                df,
            )
        assert len(tables.snapshot().parts[SHELVES.name]) <= 3
    assert_rows_equal(
        tables.snapshot().read(SHELVES),
        [(shop, item) for shop, items in expected.items() for item in items],
    )
    assert_rows_equal(
        spark.sql(tables.snapshot().as_sql(SHELVES)),
        tables.snapshot().read(SHELVES).collect(),
    )
    active_dirs = {
        f"{tables.root}/{part}" for part in tables.snapshot().parts[SHELVES.name]
    }
    assert tables.unused_folders() and not active_dirs & set(tables.unused_folders())


def test_snapshots_are_isolated_from_failed_and_later_transactions(tables):
    upsert(tables, ("tea", 3, 1))
    earlier_snapshot = tables.snapshot()
    with pytest.raises(ZeroDivisionError), tables.transaction() as transaction:
        transaction.upsert(
            PRICES, tables.spark.createDataFrame([("tea", 8, 9)], PRICES.ddl)
        )
        transaction.put(
            SHELVES, tables.spark.createDataFrame([("mill", "tea")], SHELVES.ddl)
        )
        raise ZeroDivisionError
    assert not tables.snapshot().exists(SHELVES)
    upsert(tables, ("tea", 4, 2))
    assert_rows_equal(earlier_snapshot.read(PRICES), [("tea", 3, 1)])
    assert_rows_equal(tables.snapshot().read(PRICES), [("tea", 4, 2)])


def test_second_concurrent_commit_fails(tables):
    with pytest.raises(FileExistsError), tables.transaction() as transaction:
        transaction.put(
            PRICES, tables.spark.createDataFrame([("tea", 1, 1)], PRICES.ddl)
        )
        upsert(tables, ("jam", 2, 1))
    assert_rows_equal(tables.snapshot().read(PRICES), [("jam", 2, 1)])


def test_staging_writes_to_shared_root_and_cleans_up_on_exit(spark):
    with staging(spark) as stage:
        file = Path(stage(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            get_shared_root(spark).removeprefix("file:")
        )
    assert not file.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_root(configured_session) == "hdfs:///shared/tillhouse"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_multi_batch_compare_matches_sequential_upserts(spark, tables):
    rng = random.Random(3)
    initial_rows, *batches = (
        [
            (f"item{item}", price, rng.choice([None, 1, 2, 3]))
            for item in rng.sample(range(60), 40)
        ]
        for price in range(4)
    )
    upsert(tables, *initial_rows)
    incoming_rows = [
        (batch_id, *row) for batch_id, batch in enumerate(batches, 1) for row in batch
    ]
    backlog_df = spark.createDataFrame(
        incoming_rows, f"{storage.WRITE_LOCK_PATH} INT, {PRICES.ddl}"
    )
    with staging(spark) as stage:
        changes_df = stage(tables.snapshot().compare(PRICES, backlog_df, stage))
        sequential_changes = [
            (batch_id, *row)
            for batch_id, batch in enumerate(batches, 1)
            for row in upsert(tables, *batch)
        ]
        assert_rows_equal(changes_df, sequential_changes)
