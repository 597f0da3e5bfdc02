"""Test chunked BPE encoding against unchunked tiktoken output, and round-trip decoding."""

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    create_df,
    make_edge_case_documents,
    with_clashing_columns,
)
from worthline.llm import bpe


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer()


@pytest.fixture(scope="module")
def in_tiny_parts():
    return bpe.Tokenizer(part_chars=3)


@pytest.fixture(scope="module")
def whole(tokenizer):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x85",
    " ",
    "'",
    "'s",
    "'ll",
    "a",
    "the",
    "é",
    "漢",
    "7",
    "!",
    ".",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
@settings(deadline=None, max_examples=1000)
def test_chunking_does_not_change_token_ids(in_tiny_parts, whole, text):
    assert in_tiny_parts.encode(text).tolist() == whole(text)


@pytest.mark.parametrize("unit", ["ab", " ", "漢字", "=-"])
def test_very_long_pretoken_matches_tiktoken(tokenizer, whole, unit):
    assert tokenizer.encode(unit * 17_000).tolist() == whole(unit * 17_000)


def test_whitespace_run_exceeding_regex_limit_round_trips(tokenizer):
    text = "a" + " " * 1_200_000 + "b"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_losslessly(spark, tokenizer, whole, packed):
    docs = with_clashing_columns(
        create_df(spark, make_edge_case_documents()), "token_ids", "n_tokens", "decoded"
    )
    rows = bpe.decode(bpe.encode(docs, tokenizer, packed=packed), tokenizer).collect()
    assert len(rows) == len(make_edge_case_documents()) and all(
        row.decoded == (row.text or "").encode() for row in rows
    )
    assert all(row.n_tokens == len(whole(row.text or "")) for row in rows)
    assert_clashing_columns_preserved(rows)


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, tokenizer, whole):
    partial_char_ids = whole("\U0001f600")[:1]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in (partial_char_ids, None, [None], [-1], [10**6])],
        "token_ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(tokens_df, tokenizer).collect()] == [
        b"\xf0\x9f\x98",
        None,
        None,
        None,
        None,
    ]
