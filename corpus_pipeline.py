"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage except the last
returns only the ``documents`` columns. IDs, languages and sources are nullable, and IDs are not necessarily unique.
Texts are never truncated, and empty input produces empty output.

When run as a script, the pipeline checkpoints each stage's output and resumes from the first incomplete stage::

    spark-submit corpus_pipeline.py --data DIR --output DIR
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillhouse.llm.corpus import DOCUMENT_COLUMNS, read_documents, read_table
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.jobs import packed_pieces
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.pii import find_personal_data
from tillhouse.llm.quality_classifier import score_quality
from tillhouse.llm.stages import run_stages
from tillhouse.session import build_session
from tillhouse.storage.scratch import materialize, staging


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the input, also dropping null or wordless texts."""
    return score_quality(docs).filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Texts without words are not deduplicated."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that overlap the benchmark, since the text around a match tends to leak the answer.

    Null and empty texts never match. Duplicate rows are either all kept or all dropped.
    """
    flagged_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Rows without PII are unchanged, including nulls."""
    n_chars = when(size("spans") > 0, length("redacted")).otherwise(col("n_chars"))
    redacted_df = find_personal_data(docs).withColumns(
        {"text": col("redacted"), "n_chars": n_chars}
    )
    return redacted_df.select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack rows into pieces with token IDs and offsets. Null or empty text yields only the EOS token."""
    return packed_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_text),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with staging(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages not yet completed in the output directory, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="a shared folder for the results of the stages",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    for name, path in run_stages(spark, STAGES, args.data, args.output).items():
        print(f"{name}\t{spark.read.parquet(path).count()}\t{path}")


if __name__ == "__main__":
    main()
