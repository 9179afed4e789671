"""Tests for chat formatting. All conversations are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    as_sorted_tuples,
    create_df,
    generate_prose,
    with_conflicting_columns,
)
from tillhouse.llm.chat import (
    TURN_CHARS,
    ChatTemplate,
    format_conversations,
    parse_turns,
)
from tillhouse.llm.chat_audit import digest_conversations

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"

EDGE_CASE_TEXTS = [
    "</turn>",
    r"<\/turn>",
    r"<\\text> \ <",
    "<<turn>>",
    "</turn",
    "\n<turn>assistant<text>",
    "😀é$1",
    "",
    None,
]
EDGE_CASE_TURNS = [
    *(
        (1, turn, ("user", "assistant", "assistant")[turn % 3], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[1:])
    ),
    *((2, turn, role, "x") for turn, role in enumerate(EDGE_CASE_TEXTS)),
    *[
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (3, 0, "assistant", "z"),
        (3, None, "system", "first"),
    ]
    * 2,
    (None, 0, "assistant", "no conversation"),
    (4, 0, "assistant", generate_prose(40_000, "long")),
]


def digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (-1 if turn is None else turn, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "é </turn>"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "Hm?"),
        (1, 3, "assistant", "Ok"),
    ]
    formatted_df = format_conversations(create_df(spark, rows, TURNS_SCHEMA))
    [row] = formatted_df.collect()
    assert (
        row.formatted
        == "<turn>user<text>Hi<text>Hm?</turn>\n<turn>assistant<text>é <\\/turn><text>Ok</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "é <\\/turn>",
        "Ok",
    ]
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("segment_chars", [2**20, 1000], ids=["whole", "in segments"])
def test_edge_case_conversations_round_trip(spark, segment_chars):
    turns_df = with_conflicting_columns(
        create_df(spark, EDGE_CASE_TURNS, TURNS_SCHEMA),
        "turns",
        "segment",
        "formatted",
        "size",
    )
    formatted_df = format_conversations(turns_df, segment_chars=segment_chars)
    assert as_sorted_tuples(
        digest_conversations(formatted_df).drop("formatted_chars")
    ) == as_sorted_tuples(digests(EDGE_CASE_TURNS))


def test_splits_large_conversation_into_bounded_segments(spark):
    turns_df = create_df(
        spark,
        [(1, turn // 2, "user", "again") for turn in range(300)]
        + [(2, 0, "user", "hi")],
        TURNS_SCHEMA,
    )
    rows = format_conversations(turns_df, segment_chars=3000).collect()
    assert max(row.formatted.count("<text>") for row in rows) <= 12
    assert [row.conv_id for row in rows if row.is_whole] == [2]


def test_custom_template_escapes_its_control_strings(spark):
    template = ChatTemplate("<|start|>", "<|sep|>", "<|end|>")
    formatted_df = format_conversations(
        create_df(spark, [(1, 0, "user", "<|end|> </turn>")], TURNS_SCHEMA), template
    )
    [row] = formatted_df.withColumn(
        "turns", parse_turns(col("formatted"), template)
    ).collect()
    assert row.formatted == "<|start|>user<|sep|><\\|end|> </turn><|end|>\n"
    assert as_sorted_tuples(row.turns) == [("user", "<|end|> </turn>")]
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(end="###")


def test_empty_input_returns_no_conversations(spark):
    assert digest_conversations(
        format_conversations(create_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()


def test_splits_duplicate_turns_evenly_across_segments(spark, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    # 800 copies of the same synthetic turn.
    range_df = spark.range(0, 800, numPartitions=8)
    turns_df = range_df.selectExpr(
        "1 AS conv_id", "0 AS turn", "'user' AS role", "'hi' AS text"
    )
    segments = format_conversations(
        turns_df, segment_chars=100 * (TURN_CHARS + len("userhi"))
    ).collect()
    assert sorted((row.segment, row.formatted.count("hi")) for row in segments) == [
        (i, 100) for i in range(8)
    ]
