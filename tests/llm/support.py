"""Synthetic text generators and DataFrame helpers for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

_SYLLABLES = "ba ko mi ra tu sen lor vé dan qui mo pel zü ar ne ti".split()
_STOP_WORDS = {
    "en": "the the the of of and to a in is that it".split(),
    "de": "der der die die und den von zu".split(),
}


def generate_words(count: int, seed: object) -> list[str]:
    """Generate synthetic words with few duplicates."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(count: int, seed: object, lang: str = "en") -> str:
    """Generate ``count`` words of synthetic prose, including stop words from ``lang``."""
    rng = random.Random(f"prose {seed}")
    parts = []
    starts_sentence = True
    for word in generate_words(count, seed):
        word = rng.choice(_STOP_WORDS[lang]) if rng.random() < 0.3 else word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).strip()


def generate_corrupted_text(kind: int, seed: object) -> str:
    """Generate low-quality text: symbol-heavy, all caps, a pipe-delimited menu, or repeated words."""
    words = generate_prose(150, seed).split()
    return [
        " ".join(f"{word}{'#$%&'[len(word) % 4] * 3}" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(generate_words(150, seed)),
        " ".join(word for word in words[:3] for _ in range(50)),
    ][kind % 4]


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct).coalesce(2)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(
        spark,
        [
            (doc_id, text, "en", None, text and len(text) or None)
            for doc_id, text in rows
        ],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in (*names, "key", "row", "count", "col", "odd.name")
        }
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null and duplicate IDs, duplicate rows, and null, empty, blank, unusual Unicode and very long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (903, "\0 \u00a0 İ ß 😀 \u2028 e\u0301"),
        (None, generate_prose(60, "no id")),
        (None, None),
        (904, generate_prose(70, "twice")),
        (904, generate_prose(70, "twice")),
        (904, generate_prose(80, "same id")),
        (-5, "x" * 5000),
        (2**62, generate_prose(30_000, "long")),
    ]


def as_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
