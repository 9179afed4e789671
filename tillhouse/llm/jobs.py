"""Jobs that run each operator over a full table in a data directory and report counts and digests.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and ``benchmark``
(item_id, text). Call the operators directly to get the texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillhouse.llm.corpus import read_documents, read_table, tokenizer_file
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.kernels.encoding import TOKEN_ID_DTYPE
from tillhouse.llm.near_dedup import find_near_duplicate_groups
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.pii import PII_KINDS, find_personal_data
from tillhouse.llm.quality_classifier import score_quality
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.substring_dedup import remove_repeated_strings
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.storage.scratch import resolve_output_folder

# Tokenizers for token files and sequence packing, each with its end-of-document token id.
FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1

# About one in this many documents is held out from training.
HOLDOUT_MODULUS = 5


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's unobfuscated PII (counts by kind and a digest) and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_plain_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: span["is_plain"])
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_plain_spans, PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability from an unsupervised classifier, and whether it is kept."""
    return score_quality(read_documents(spark, data_dir)).select(
        "doc_id", "score", "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and nearest example. Held-out labels are excluded from training."""
    hash_bucket = crc32(col("doc_id").cast("string").cast("binary")) % HOLDOUT_MODULUS
    is_held_out = hash_bucket.eqNullSafe(0)
    docs = read_documents(spark, data_dir)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    nearest = get("evidence", 0)
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        nearest["doc_id"].alias("nearest_example"),
        nearest["cosine"].alias("nearest_cosine"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its distance from typical text in its language, and whether it is kept."""
    return apply_quality_rules(read_documents(spark, data_dir))


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, count the bytes covered by 400-byte substrings duplicated in the corpus, and hash the rest."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeated_strings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))


def token_file_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    folder = resolve_output_folder(spark, "tokens", output_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        tokenizer_file(FILE_TOKENIZER),
        FILE_END_ID,
    )
    n_tokens = (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    tokens_df = read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per piece, with its checksum and token ids."""
    pieces_df = pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sequence and offset of each document piece in the packed corpus."""
    return packed_pieces(read_documents(spark, data_dir)).drop("ids")
