"""Tests for the corpus pipeline and its stages. All texts, addresses and benchmark items are synthetic."""

import re
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    as_sorted_tuples,
    documents,
    create_df,
    generate_corrupted_text,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_packed
from tillhouse.llm.corpus import DOCUMENT_COLUMNS

BENCHMARK_ITEM = generate_prose(30, "test item")
CLEAN_ROWS = [(doc_id, generate_prose(40 + 3 * doc_id, doc_id)) for doc_id in range(60)]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *CLEAN_ROWS,
        *((100 + kind, generate_corrupted_text(kind, kind)) for kind in range(12)),
        (200, CLEAN_ROWS[50][1]),
        (201, f"{CLEAN_ROWS[50][1]} And so on."),
        (300, f"{generate_prose(80, 'leak')} {BENCHMARK_ITEM}"),
        (400, f"{generate_prose(80, 'private')} Write to jo [at] example [dot] com"),
        (500, None),
        CLEAN_ROWS[0],
    ]
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_packed_output_reflects_all_stages(spark, data_dir):
    expected = [*CLEAN_ROWS, (400, f"{generate_prose(80, 'private')} Write to [EMAIL]")]
    assert_packed(corpus_pipeline.run(spark, data_dir).collect(), expected, 2048)


def test_cli_reports_row_count_and_path_per_stage(
    spark, data_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[2:4])
    corpus_pipeline.main(["--data", data_dir, "--output", str(tmp_path)])
    report = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [line[:2] for line in report] == [["decontamination", "77"], ["pii", "77"]]
    assert (
        spark.read.parquet(report[-1][2])
        .filter("doc_id = 400")
        .first()
        .text.endswith("[EMAIL]")
    )


def edge_case_documents(spark):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in edge_case_rows() + CLEAN_ROWS
    ]
    conflicting_columns = (
        "score",
        "kept",
        "keeper",
        "contaminated",
        "spans",
        "redacted",
        "ids",
        "start",
    )
    return rows, with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), *conflicting_columns
    )


@pytest.mark.parametrize(
    ("name", "dropped_ids"),
    [
        ("quality_classifier", [900, 901, 902, None]),
        ("near_dedup", [904]),
        ("decontamination", []),
        ("pii", []),
    ],
)
def test_stage_drops_expected_edge_case_rows_and_preserves_the_rest(
    spark, data_dir, name, dropped_ids
):
    rows, docs = edge_case_documents(spark)
    result_df = STAGES[name](spark, docs, data_dir)
    output_counts = Counter(as_sorted_tuples(result_df))
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS and output_counts <= Counter(
        rows
    )
    assert Counter(
        row[0] for row in (Counter(rows) - output_counts).elements()
    ) == Counter(dropped_ids)


def test_packing_stage_handles_edge_case_rows(spark, data_dir):
    rows, docs = edge_case_documents(spark)
    assert_packed(
        STAGES["packing"](spark, docs, data_dir).collect(),
        [row[:2] for row in rows],
        2048,
    )


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name):
    assert STAGES[name](spark, documents(spark, []), data_dir).isEmpty()


def test_readme_example_runs(spark, data_dir, tmp_path):
    readme = Path(corpus_pipeline.__file__).parent / "tillhouse/llm/README.md"
    [example] = re.findall(
        r"```python\n(.*?)```", readme.read_text(encoding="utf-8"), re.DOTALL
    )
    exec(
        example.replace("/data/corpus", data_dir).replace(
            "/data/tokens", str(tmp_path)
        ),
        {},
    )
    assert list(tmp_path.glob("*.planes"))
