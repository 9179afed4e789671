"""Tests that operators that write files or keep per-task state produce the same results after worker crashes."""

import os
import uuid
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest
from pyspark import TaskContext

from tests.llm import test_near_dedup, test_substring_dedup
from tests.llm.support import as_sorted_tuples, documents, generate_prose
from tests.llm.test_packing import assert_packed
from tests.llm.test_token_files import encode_with_library
from tillhouse.llm import jobs
from tillhouse.llm.corpus import tokenizer_file
from tillhouse.llm.near_dedup import find_near_duplicate_groups
from tillhouse.llm.substring_dedup import remove_repeated_strings
from tillhouse.llm.token_files import read_manifest, read_token_files, write_token_files
from tillhouse.session import build_session

ROWS = [
    (doc_id, f"{generate_prose(120, doc_id % 25)} {doc_id}") for doc_id in range(40)
]


def run_with_dying_workers(folder):
    """Run the operators, crashing the worker at the end of each ``mapInArrow`` task's first attempt."""
    spark = build_session("local[4,3]", {"spark.sql.shuffle.partitions": "2"})
    spark.sparkContext.setLogLevel("OFF")
    docs = documents(spark, ROWS)
    map_in_arrow = type(docs).mapInArrow

    def inject_crash(task):
        def run_attempt(batches):
            yield from task(batches)
            if TaskContext.get().attemptNumber() == 0:
                (folder / f"death-{uuid.uuid4().hex}").touch()
                os._exit(1)

        return run_attempt

    type(docs).mapInArrow = lambda df, task, schema: map_in_arrow(
        df, inject_crash(task), schema
    )
    tokens_dir = str(folder / "tokens")
    with spark:
        write_token_files(
            docs, tokens_dir, tokenizer_file(jobs.FILE_TOKENIZER), jobs.FILE_END_ID
        )
        return {
            "listed_files": read_manifest(spark, tokens_dir).count(),
            "stored": read_token_files(spark, tokens_dir).collect(),
            "pieces": jobs.packed_pieces(docs).collect(),
            "groups": as_sorted_tuples(find_near_duplicate_groups(docs)),
            "remainders": test_substring_dedup.collect_results(
                remove_repeated_strings(docs)
            ),
        }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("lost_workers")


@pytest.fixture(scope="module")
def results(folder):
    # The shared SparkSession never retries tasks, so start a session with retries in a separate process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        outputs = pool.submit(run_with_dying_workers, folder).result()
    assert len(list(folder.glob("death-*"))) >= len(outputs)
    return outputs


def test_reader_ignores_files_from_failed_attempts(results, folder):
    actual = [
        (row.doc_id, row.ids)
        for row in sorted(results["stored"], key=lambda row: row.start)
    ]
    assert actual == [
        (doc_id, encode_with_library(jobs.FILE_TOKENIZER, text, jobs.FILE_END_ID))
        for doc_id, text in ROWS
    ]
    assert len(list(folder.glob("tokens/*.planes"))) > results["listed_files"]


def test_each_token_is_packed_exactly_once(results):
    assert_packed(results["pieces"], ROWS, 2048)


def test_near_dedup_matches_brute_force_after_retries(results):
    assert results["groups"] == as_sorted_tuples(
        test_near_dedup.brute_force_groups(ROWS)
    )


def test_substring_dedup_matches_brute_force_after_retries(results):
    assert results["remainders"] == as_sorted_tuples(
        test_substring_dedup.brute_force_dedup(ROWS, 400)
    )
