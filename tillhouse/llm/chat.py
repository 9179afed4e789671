r"""Format each conversation as a single training text with loss mask spans.

Implemented entirely with Spark expressions. A conversation's turns are collected and sorted, consecutive turns with
the same role are merged into one message, and the messages are concatenated::

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes. My answers end in <\/turn></turn>

Each merged turn keeps its own ``<text>``. Control tokens inside a text or role are escaped by adding a backslash
after the ``<``, even if backslashes are already present. This prevents turn injection and lets :func:`parse_turns`
recover the input rows exactly.
"""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from tillhouse.llm.tasks import sanitize_text
from tillhouse.operators.frames import evaluate_once
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import with_running_totals
from tillhouse.storage.scratch import materialize

# Conversations are split at turn boundaries into segments of about this many characters, far more than a model's
# context window. Each turn adds a fixed overhead to its text length, which also caps the turns per segment.
SEGMENT_CHARS = 2**20
TURN_CHARS = 256


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that open a message, open each of its texts, and close it."""

    turn: str = "<turn>"
    text: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self):
        tokens = astuple(self)
        if len(set(tokens)) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", token) for token in tokens
        ):
            raise ValueError(
                "a template needs three different control strings of the form <name>"
            )

    def _before_control(self, prefix: str) -> str:
        names = "|".join(re.escape(token[1:]) for token in astuple(self))
        return rf"{prefix}(?=\\*+(?:{names}))"

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in the text."""
        return regexp_replace(text, self._before_control("<"), r"<\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to restore the original text."""
        return regexp_replace(text, self._before_control(r"<\\"), "<")


def _assign_segments(turns_df: DataFrame, segment_chars: int) -> DataFrame:
    """Add ``segment`` and ``is_whole`` (true for unsplit conversations). Only oversized conversations are ranked."""
    turn_size = (length("role") + length("text") + TURN_CHARS).cast("long")
    sizes_df = turns_df.groupBy("conv_id").agg(F.sum(turn_size).alias("size"))
    oversized_ids_df = materialize(
        sizes_df.filter(col("size") > segment_chars).select("conv_id")
    )
    unsplit_columns = {"segment": lit(0).cast("long"), "is_whole": lit(True)}
    if oversized_ids_df.isEmpty():
        return turns_df.withColumns(unsplit_columns)
    # Duplicate turns are interchangeable. Breaking ties by source partition spreads their ranking across tasks.
    oversized_df = lookup(
        turns_df.withColumn("origin", spark_partition_id()),
        oversized_ids_df,
        "conv_id",
        how="left_semi",
    )
    ranked_df = with_running_totals(
        oversized_df, ["turn", "role", "text", "origin"], by=["conv_id"], size=turn_size
    )
    split_columns = {
        "segment": floor((col("running_size") - turn_size) / segment_chars),
        "is_whole": lit(False),
    }
    unsplit_df = lookup(
        turns_df, oversized_ids_df, "conv_id", how="left_anti"
    ).withColumns(unsplit_columns)
    return unsplit_df.unionByName(
        ranked_df.withColumns(split_columns).select(*unsplit_df.columns)
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive sorted turns with the same role into messages, each with a role and an array of texts."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        is_same_role = last_message["role"] == turn["role"]
        prior_messages = when(
            is_same_role, F.slice(messages, 1, size(messages) - 1)
        ).otherwise(messages)
        texts = when(
            is_same_role, array_append(last_message["texts"], turn["text"])
        ).otherwise(array(turn["text"]))
        return concat(
            prior_messages,
            array(struct(turn["role"].alias("role"), texts.alias("texts"))),
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        merge_turn,
    )


def _render_fragments(
    messages: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Render messages as ordered text fragments, each flagged with whether it contributes to the loss."""

    def make_fragment(text: Column, is_trained: Column | None = None) -> Column:
        return struct(
            text.alias("text"),
            (lit(False) if is_trained is None else is_trained).alias("trained"),
        )

    def render_message(message: Column) -> Column:
        is_trained = message["role"].isin(*trained_roles)
        header = make_fragment(
            concat(lit(template.turn), template.escape(message["role"]))
        )
        texts = transform(
            message["texts"],
            lambda text: array(
                make_fragment(lit(template.text)),
                make_fragment(template.escape(text), is_trained),
            ),
        )
        return concat(
            array(header),
            flatten(texts),
            array(make_fragment(lit(f"{template.end}\n"))),
        )

    return flatten(transform(messages, render_message))


def _loss_spans(fragments: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def add_fragment(acc: Column, fragment: Column) -> Column:
        start, spans = acc["position"], acc["spans"]
        end = start + length(fragment["text"])
        span = array(struct(start.alias("start"), end.alias("end")))
        return make_state(
            end, when(fragment["trained"], concat(spans, span)).otherwise(spans)
        )

    initial_state = make_state(
        lit(0), array().cast("array<struct<start: int, end: int>>")
    )
    return aggregate(fragments, initial_state, add_fragment, lambda acc: acc["spans"])


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns ``conv_id``, ``segment``, ``is_whole``, ``formatted`` and ``loss_spans``, the end-exclusive code point
    offsets of each text from a trained role. Each conversation produces one row with ``is_whole`` set, unless it
    exceeds ``segment_chars``. It is then split into rows numbered by ``segment``, so no task has to collect all of it.

    Null texts and roles are treated as empty strings. Null turns sort first, and ties are broken by role, then text.
    Duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one conversation. Empty input
    produces an empty result.
    """
    turns_df = turns_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    group_keys = ("conv_id", "segment", "is_whole")
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    grouped_df = (
        _assign_segments(turns_df, segment_chars)
        .groupBy(*group_keys)
        .agg(sorted_turns.alias("turns"))
    )
    fragments_df = grouped_df.select(
        *group_keys,
        evaluate_once(
            _render_fragments(
                _merge_consecutive_turns(col("turns")), template, trained_roles
            )
        ).alias("pieces"),
    )
    formatted = array_join("pieces.text", "")
    return fragments_df.select(
        *group_keys,
        formatted.alias("formatted"),
        _loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn, splitting merged messages back into turns."""

    def parse_message(parts: Column) -> Column:
        role = template.unescape(parts[0]).alias("role")
        texts = F.slice(parts, 2, size(parts))
        return transform(
            texts, lambda text: struct(role, template.unescape(text).alias("text"))
        )

    message_pattern = f"(?s){re.escape(template.turn)}(.*?){re.escape(template.end)}"
    messages = regexp_extract_all(formatted, lit(message_pattern))
    return flatten(
        transform(
            transform(
                messages, lambda message: split(message, re.escape(template.text))
            ),
            parse_message,
        )
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text in each loss span, then concatenate it without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            substring(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")
