"""Tests for token encoding, the plane file format and token file directories."""

import io
import json
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    as_sorted_tuples,
    documents,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tillhouse.llm.corpus import tokenizer_file
from tillhouse.llm.jobs import FILE_TOKENIZER, PACKING_TOKENIZER
from tillhouse.llm.kernels.encoding import TOKEN_ID_DTYPE, Encoder
from tillhouse.llm.kernels.plane_files import (
    BIT_PLANES,
    BYTE_PLANES,
    PlaneReader,
    PlaneWriter,
)
from tillhouse.llm.token_files import read_manifest, read_token_files, write_token_files


@cache
def loaded(name):
    definition = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(definition), Encoder(definition)


def encode_with_library(name, text, eos_id):
    return np.array(
        [*loaded(name)[0].encode(text or "", add_special_tokens=False).ids, eos_id],
        TOKEN_ID_DTYPE,
    ).tobytes()


TEXT_FRAGMENTS = [
    *" \n\t.,!|'sAé×ÿ7Σİ😀\0\x85\xa0\u0301\u2003\u3000",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)
        | st.text(max_size=20),
        max_size=4,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    _, encoder = loaded(name)
    assert encoder.encode([text.encode() for text in texts], 2) == [
        encode_with_library(name, text, 2) for text in texts
    ]


def test_falls_back_to_full_text_when_tokenizer_does_not_split_on_words():
    definition = json.loads(loaded(PACKING_TOKENIZER)[0].to_str())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = generate_prose(100, 1)
    definition = json.dumps(definition)
    [ids] = Encoder(definition).encode([text.encode()])
    assert (
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        == Tokenizer.from_str(definition).encode(text).ids
    )


def serialize_ids(ids, plane_bits, ids_per_block):
    stream = io.BytesIO()
    writer = PlaneWriter(stream, plane_bits, ids_per_block)
    writer.add(7, ids.tobytes())
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("plane_bits", [BYTE_PLANES, BIT_PLANES])
@pytest.mark.parametrize("count", [0, 1, 26, 40])
def test_every_id_range_round_trips(plane_bits, count):
    ids = np.random.default_rng(count).integers(2**32, size=count, dtype=TOKEN_ID_DTYPE)
    reader = PlaneReader(io.BytesIO(serialize_ids(ids, plane_bits, 13)))
    for start in range(count + 1):
        for end in range(start, count + 1):
            assert reader.ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.ids(0, count + 1)


def test_plane_format_uses_under_two_bytes_per_id_and_detects_corruption():
    ids = np.frombuffer(
        encode_with_library(FILE_TOKENIZER, generate_prose(20_000, 1), 2),
        TOKEN_ID_DTYPE,
    )
    content = serialize_ids(ids, BYTE_PLANES, 2**16)
    assert len(content) < 1.6 * len(ids)
    with pytest.raises(ValueError, match="not a complete"):
        PlaneReader(io.BytesIO(content[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(io.BytesIO(content[:500] + bytes(9) + content[509:])).ids(0, 10)


def test_token_files_store_all_rows_in_doc_id_order(spark, tmp_path):
    rows = edge_case_rows() + [
        (doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(80, 0, -1)
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "start", "file")
    write_token_files(
        docs,
        str(tmp_path),
        tokenizer_file(FILE_TOKENIZER),
        2,
        block_ids=500,
        file_ids=2000,
    )
    # Simulate a partial file left by a lost executor.
    (tmp_path / "00000-0000-lost.planes").write_bytes(b"half a file")

    stored_rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, encode_with_library(FILE_TOKENIZER, text, 2)) for doc_id, text in rows
    ]
    assert as_sorted_tuples(
        (row.doc_id, row.ids) for row in stored_rows
    ) == as_sorted_tuples(expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) // 4 for row in stored_rows[:-1]),
    ]
    assert read_manifest(spark, str(tmp_path)).count() > 3
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), tokenizer_file(FILE_TOKENIZER), 2)


def test_heavily_duplicated_rows_are_written_by_multiple_tasks(
    spark, tmp_path, configured
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(0, 800, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 5) AS doc_id", "'tea' AS text"
    )
    write_token_files(docs, str(tmp_path), tokenizer_file(FILE_TOKENIZER), 2)
    token_counts = [
        row.n_tokens for row in read_manifest(spark, str(tmp_path)).collect()
    ]
    assert max(token_counts) < sum(token_counts) / 2
    stored_rows = sorted(
        read_token_files(spark, str(tmp_path)).select("start", "doc_id").collect()
    )
    assert [row.doc_id for row in stored_rows] == [0, *[5] * 720, *range(10, 800, 10)]


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_file(FILE_TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
