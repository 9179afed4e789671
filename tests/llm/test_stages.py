"""Tests for resuming an interrupted pipeline, using synthetic documents."""

import pytest

from tests.llm.support import as_sorted_tuples, documents
from tillhouse.llm.stages import run_stages


def test_rerun_skips_completed_stages_unless_input_changes(spark, tmp_path):
    started_stages = []

    def make_filter_stage(name, condition):
        return name, lambda spark, docs, data_dir: started_stages.append(
            name
        ) or docs.filter(condition)

    def run_and_collect_ids(last_condition):
        started_stages.clear()
        stages = [
            make_filter_stage("filled", "text IS NOT NULL"),
            make_filter_stage("short", last_condition),
        ]
        output_paths = run_stages(
            spark, stages, str(tmp_path), f"{tmp_path}/results", ["documents"]
        )
        return as_sorted_tuples(
            spark.read.parquet(output_paths["short"]).select("doc_id")
        )

    documents(spark, [(1, "one"), (2, None), (3, "three")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(Exception, match="broke off"):
        run_and_collect_ids("raise_error('broke off') IS NULL")
    assert (run_and_collect_ids("length(text) < 5"), started_stages) == (
        [(1,)],
        ["short"],
    )
    assert (run_and_collect_ids("length(text) < 5"), started_stages) == ([(1,)], [])

    documents(spark, [(4, "four")]).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (run_and_collect_ids("length(text) < 5"), started_stages) == (
        [(1,), (4,)],
        ["filled", "short"],
    )
