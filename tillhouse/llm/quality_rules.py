"""Quality rules that compare documents with per-language reference distributions, using only Spark expressions.

Each document gets two histograms, one of character classes and one of common words. These are aggregated by language
to build the references. A document is rejected if either histogram is too far from the reference by Jensen-Shannon
distance, which ranges from 0 for identical distributions to 1 for disjoint ones.

The texts are scanned once. Only their counts and histograms are materialized and shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_min,
    array_position,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.kernels.words import FUNCTION_WORDS
from tillhouse.llm.tasks import sanitize_text
from tillhouse.operators.frames import evaluate_once
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Minimum number of distinct texts needed to build a reference for a language.
MIN_REFERENCE_DOCS = 10
# Language tags are often missing or wrong, so each document is also compared with this many of the largest languages.
MAJOR_LANGUAGES = 8

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD = r"[^\x20\x09-\x0D]+"
# Each character of a word gets the first class it matches. Whitespace and unmatched characters form two more classes.
_CHARACTER_CLASSES = {
    "small_letters": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "capitals": r"\p{L}",
    # Digits occur in bursts. If they had their own class, a few long numbers would get a short text rejected.
    "stops_and_digits": r"[.,;:\p{N}]",
    "symbols": r"[#*$%&|<>]",
    "exclamations": r"[!?]",
}


@dataclass(frozen=True)
class DistanceRule:
    """A threshold on the distance between a histogram and its reference.

    Histograms of fewer than ``min_length`` items are not checked. Sampling noise adds a divergence that decreases with
    length, so a tolerance of ``noise / length`` is added to the square of ``max_distance``.
    """

    max_distance: float
    min_length: int
    noise: float

    def is_broken(self, distance: Column, length: Column) -> Column:
        """Return whether the distance exceeds the threshold. A null distance returns false."""
        max_divergence = self.max_distance**2 + self.noise / greatest(length, lit(1))
        return coalesce(
            (length >= self.min_length) & (distance * distance > max_divergence),
            lit(False),
        )


CHARACTER_RULE = DistanceRule(max_distance=0.12, min_length=200, noise=24)
# Must be loose enough to accept a text split evenly between two languages.
WORD_RULE = DistanceRule(max_distance=0.28, min_length=50, noise=7)


def _shift_array(values: Column | str, offset: int) -> Column:
    return F.slice(values, offset + 1, size(values))


def _array_sum(values: Column, zero: float) -> Column:
    return aggregate(values, lit(zero), lambda total, value: total + value)


def _with_repeat_word_count(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by sliding windows that occur more than once.

    Window hashes are built by doubling, and are sorted only for texts that contain a duplicate.
    """
    windows = col("windows")
    starts = col("starts")
    docs = docs.withColumn("windows", col("words"))
    window_size = 1
    while window_size < REPEAT_WINDOW:
        step = min(window_size, REPEAT_WINDOW - window_size)
        extended_windows = zip_with(
            windows,
            _shift_array(windows, step),
            lambda left, right: xxhash64(left, right),
        )
        docs = docs.withColumn("windows", extended_windows)
        window_size = window_size + step
    full_windows = F.slice(
        windows, 1, greatest(size("words") - (REPEAT_WINDOW - 1), lit(0))
    )

    def is_duplicate(window: Column, index: Column) -> Column:
        return window["hash"].isin(
            get(windows, index - 1)["hash"], get(windows, index + 1)["hash"]
        )

    indexed_windows = transform(
        windows, lambda value, start: struct(value.alias("hash"), start.alias("start"))
    )
    sorted_windows = when(
        size(array_distinct(windows)) < size(windows), sort_array(indexed_windows)
    )
    covered_word_counts = zip_with(
        starts,
        _shift_array(starts, 1),
        lambda start, next_start: least(next_start - start, lit(REPEAT_WINDOW)),
    )
    return (
        docs.withColumn("windows", full_windows)
        .withColumn("windows", evaluate_once(sorted_windows))
        .withColumn("starts", sort_array(F.filter(windows, is_duplicate)["start"]))
        .withColumn(
            "n_repeat_words", coalesce(_array_sum(covered_word_counts, 0), lit(0))
        )
    )


def _histogram_bin(bin_id: Column, count: Column, total: Column) -> Column:
    return struct(
        bin_id.cast("int").alias("bin"),
        (count / greatest(total, lit(1))).alias("share"),
    )


def _with_character_histogram(docs: DataFrame) -> DataFrame:
    """Add ``characters``, a histogram with negative bin IDs, and ``n_<class>``. Each class excludes earlier matches."""
    docs = docs.withColumn("left", concat_ws("", "words")).withColumn(
        "word_chars", F.length("left")
    )
    for name, pattern in _CHARACTER_CLASSES.items():
        docs = docs.withColumns(
            {
                "before": F.length("left"),
                "left": regexp_replace("left", f"{pattern}+", ""),
            }
        )
        docs = docs.withColumn(f"n_{name}", col("before") - F.length("left"))
    n_whitespace = col("n_chars") - col("word_chars")
    counts = [
        *(col(f"n_{name}") for name in _CHARACTER_CLASSES),
        n_whitespace,
        F.length("left"),
    ]
    bins = [
        _histogram_bin(lit(-index), count, col("n_chars"))
        for index, count in enumerate(counts, 1)
    ]
    return docs.withColumn("characters", array(*bins))


def _with_common_word_histogram(
    docs: DataFrame, common_words: Sequence[str]
) -> DataFrame:
    """Add ``common_words``, a sparse histogram keyed by position in the word list. Bin 0 holds all other words."""
    matched_words = col("found")
    n_words = col("n_words")
    vocabulary = lit(list(common_words))

    def build_word_bin(word: Column) -> Column:
        return _histogram_bin(
            array_position(vocabulary, word),
            size(matched_words) - size(array_remove(matched_words, word)),
            n_words,
        )

    other_words_bin = array(
        _histogram_bin(lit(0), n_words - size(matched_words), n_words)
    )
    docs = docs.withColumn(
        "found", evaluate_once(F.filter("words", lambda word: word.isin(*common_words)))
    )
    return docs.withColumn(
        "common_words",
        concat(
            other_words_bin, transform(array_distinct(matched_words), build_word_bin)
        ),
    )


def profile_documents(
    docs: DataFrame, common_words: Sequence[str] = FUNCTION_WORDS
) -> DataFrame:
    """Compute each document's counts and histograms, and set ``base_failed`` if it is too short or too repetitive."""
    text = col("text")
    docs = docs.select(
        "doc_id", col("lang").cast("string"), sanitize_text().alias("text")
    ).withColumns(
        {
            "words": regexp_extract_all(text, lit(_WORD), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)),
            "n_chars": F.length(text),
            "text_hash": xxhash64(text),
        }
    )
    docs = docs.withColumns(
        {
            "n_words": size("words"),
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
        }
    )
    docs = _with_repeat_word_count(
        _with_common_word_histogram(_with_character_histogram(docs), common_words)
    )
    counts = [col(name).cast("long") for name in (*COUNT_COLUMNS, "n_chars")]
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    profiles = docs.select(
        "doc_id", "lang", "text_hash", *counts, "characters", "common_words"
    )
    return profiles.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def build_language_references(profiles: DataFrame) -> DataFrame:
    """Return, per ``lang``, the distinct text count and ``shares``, the reference distributions of both histograms.

    Each distinct text that passes the base rules counts once. Character shares are averaged as square roots, so a class
    found only in a few junk texts stays near zero. Sums use integers, so they do not depend on row order.
    """
    distinct_profiles = profiles.filter("NOT base_failed").dropDuplicates(
        ["lang", "text_hash"]
    )
    doc_bins = distinct_profiles.select(
        "lang", inline(concat("characters", "common_words"))
    ).filter("share > 0")
    is_character = col("bin") < 0
    power = when(is_character, 2).otherwise(1)
    weight = F.pow(F.sum(ceil(F.pow("share", 1 / power) * 1e6)), power)
    bins = doc_bins.groupBy("lang", "bin").agg(
        weight.alias("weight"), F.count("*").alias("n_texts")
    )
    histogram_window = Window.partitionBy("lang", is_character).orderBy("bin")
    unbounded_window = histogram_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins = bins.withColumn(
        "share", col("weight") / F.sum("weight").over(unbounded_window)
    )
    shares = map_from_entries(collect_list(struct("bin", "share")))
    references = bins.groupBy("lang").agg(
        F.max("n_texts").alias("n_texts"), shares.alias("shares")
    )
    return references.filter(col("n_texts") >= MIN_REFERENCE_DOCS)


def jensen_shannon(histogram: Column, shares: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between an array of (``bin``, ``share``) and a map of shares by bin.

    The divergence is computed as 1 minus a sum over the bins present in both, so empty bins can be omitted.
    """

    def compute_overlap(p: Column, q: Column) -> Column:
        total = p + q
        return when(
            (p > 0) & (q > 0), p * log2(total / p) + q * log2(total / q)
        ).otherwise(0.0)

    reference_shares = transform(
        histogram["bin"], lambda bin_id: try_element_at(shares, bin_id)
    )
    return sqrt(
        greatest(
            1
            - _array_sum(
                zip_with(histogram["share"], reference_shares, compute_overlap), 0.0
            )
            / 2,
            lit(0.0),
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame | None = None,
    character_rule: DistanceRule = CHARACTER_RULE,
    word_rule: DistanceRule = WORD_RULE,
    common_words: Sequence[str] = FUNCTION_WORDS,
) -> DataFrame:
    """Evaluate the quality rules on rows of ``doc_id``, ``text`` and ``lang``. Other columns are ignored.

    Returns one row per input row: ``doc_id``, the :data:`COUNT_COLUMNS`, ``base_failed``, ``kept``, and the nearest
    ``reference_lang`` with its ``character_distance`` and ``word_distance``. Words are split on ASCII whitespace.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``references`` may be the output of
    :func:`build_language_references` for a trusted corpus; by default they are built from ``docs``.

    Null text is treated as empty and fails the base rules. Documents with a null ``lang`` are grouped as one language.
    If no language has a reference, or a text has no words, the distances are null and only the base rules apply. Ties
    between languages are broken by name. Null and duplicate IDs are passed through. Empty input returns an empty
    result.
    """
    profiles = materialize(profile_documents(docs, common_words))
    references = (
        materialize(build_language_references(profiles))
        if references is None
        else references
    )
    reference = struct("lang", "shares")
    major_references = (
        references.orderBy(desc("n_texts"), "lang")
        .limit(MAJOR_LANGUAGES)
        .agg(collect_list(reference))
    )

    def compute_distances(candidate: Column) -> Column:
        return struct(
            jensen_shannon(col("common_words"), candidate["shares"]).alias(
                "word_distance"
            ),
            jensen_shannon(col("characters"), candidate["shares"]).alias(
                "character_distance"
            ),
            candidate["lang"].alias("reference_lang"),
        )

    nearest = array_min(
        transform(array_compact(array_append("major", col("own"))), compute_distances)
    )
    scored_profiles = (
        lookup(
            profiles,
            references.select("lang", reference.alias("own")),
            "lang",
            how="left",
        )
        .withColumn("major", major_references.scalar())
        .withColumn("nearest", evaluate_once(when(col("n_words") > 0, nearest)))
        .select("*", "nearest.*")
    )
    is_rejected = (
        col("base_failed")
        | character_rule.is_broken(col("character_distance"), col("n_chars"))
        | word_rule.is_broken(col("word_distance"), col("n_words"))
    )
    diagnostic_columns = ("reference_lang", "character_distance", "word_distance")
    return scored_profiles.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~is_rejected).alias("kept"),
        *diagnostic_columns,
    )
