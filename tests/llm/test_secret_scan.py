"""Tests for grammar inference and secret scanning. All credentials are synthetic."""

import math
import random
import string
from collections import Counter
from itertools import product

import pytest

from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    create_df,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)
from worthline.llm import secret_scan
from worthline.llm.grammar import infer_automaton

HEX = "0123456789abcdef"


def make_vendor_key(seed: int) -> str:
    rng = random.Random(seed)
    return "zz_" + "-".join(
        "".join(rng.choices(string.ascii_uppercase + string.digits, k=6))
        for _ in range(4)
    )


def test_merges_equivalent_states():
    rng = random.Random(0)
    examples = Counter("ab" * int(rng.expovariate(0.4)) + "c" for _ in range(3000))
    automaton = infer_automaton(examples, "abc")
    assert len(automaton.steps) == 3
    assert math.exp(automaton.log_likelihood("abc")) == pytest.approx(
        examples["abc"] / 3000, abs=0.02
    )
    assert automaton.log_likelihood("ab" * 40 + "c") > automaton.log_likelihood("bbac")


def test_automaton_probabilities_sum_to_one():
    automaton = infer_automaton({"a": 400, "ab": 300, "b": 200, "": 100}, "ab")
    strings = (
        "".join(symbols)
        for length in range(11)
        for symbols in product("ab", repeat=length)
    )
    assert sum(
        math.exp(automaton.log_likelihood(text)) for text in strings
    ) == pytest.approx(1, abs=1e-3)


@pytest.fixture(scope="module")
def formats(spark):
    negatives = [
        (None, prose(seed, 9).replace(" ", "").replace("\n", "")) for seed in range(300)
    ]
    keys = [("vendor", make_vendor_key(seed)) for seed in range(300)] + [
        ("vendor", None),
        ("vendor", ""),
        ("vendor", "é!"),
    ]
    return secret_scan.learn_formats(
        spark.createDataFrame(negatives + keys, "kind string, value string")
    )


def scan_spans(spark, formats, texts: list) -> list[list[tuple]]:
    rows = sorted(
        secret_scan.scan_secrets(create_df(spark, documents(texts)), formats).collect()
    )
    return [
        [(span.kind, span.start, span.end, span.inferred) for span in row.secrets]
        for row in rows
    ]


def test_learned_format_matches_unseen_keys_but_not_long_words(spark, formats):
    keys = [f"é {make_vendor_key(seed)}." for seed in range(1000, 1040)]
    negatives = [
        "internationalisation",
        "UNCHARACTERISTICALLY",
        "docs.example.com/a/long/path",
        prose(5, 3000),
    ]
    assert (
        scan_spans(spark, formats, keys + negatives)
        == [[("vendor", 2, 32, True)]] * 40 + [[]] * 4
    )


@pytest.mark.parametrize("lengths", [(12, 13, 14, 15), (257, 300, 800, 2000)])
def test_learns_and_detects_short_and_long_keys_without_keyword(spark, lengths):
    # These keys are synthetic.
    rng = random.Random(0)
    alphabet = string.ascii_uppercase + string.digits
    keys = [
        "zz_" + "".join(rng.choices(alphabet, k=length - 3)) for length in lengths * 50
    ]
    examples = [("vendor", key) for key in keys[4:]] + [
        (None, prose(seed, 1) * 6) for seed in range(200)
    ]
    learned_formats = secret_scan.learn_formats(
        spark.createDataFrame(examples, "kind string, value string")
    )
    spans = scan_spans(
        spark,
        learned_formats,
        [*[f"use {key}." for key in keys[:4]], "a straightforward conversation"],
    )
    assert spans == [*[[("vendor", 4, 4 + length, True)] for length in lengths], []]


def test_base_rules(spark, formats):
    cases = {
        f'\U0001f600 API_Key" = "{HEX}"': [
            ("assign", 2, 30, False),
            ("hex", 14, 30, False),
        ],
        "token=elevenchars": [],
        "token=twelve.chars": [("assign", 0, 18, False)],
        "secret=token: twelve.chars": [],
        "toKen: twelve.chars": [],
        "AKIA" + "Z" * 13: [],
        "xAKIA" + "1" * 16: [("access", 1, 21, False), ("hex", 5, 21, False)],
        HEX[1:]: [],
        " " * 200_000 + HEX: [("hex", 200_000, 200_016, False)],
    }
    assert scan_spans(spark, formats, list(cases)) == list(cases.values())


def test_redaction_masks_values_and_rescan_finds_no_secrets(spark, formats):
    texts = [
        f'é token = "{HEX}" and {make_vendor_key(2000)}, {HEX}',
        "nothing here",
        "",
        None,
    ]
    redacted_df = secret_scan.redact(create_df(spark, documents(texts)), formats)
    rows = sorted(secret_scan.scan_secrets(redacted_df, formats).collect())
    assert [row.text for row in rows] == [
        'é token = "[SECRET]" and [SECRET], [SECRET]',
        *texts[1:],
    ]
    assert not any(row.secrets for row in rows)


def test_edge_case_rows_have_no_secrets(spark):
    docs = with_clashing_columns(
        create_df(spark, make_edge_case_documents()), "secrets", "tokens"
    )
    empty_formats = secret_scan.learn_formats(secret_scan.labelled_tokens(docs))
    rows = secret_scan.redact(docs, empty_formats).collect()
    assert not empty_formats.kinds and [row.secrets for row in rows] == [[]] * len(
        make_edge_case_documents()
    )
    assert_clashing_columns_preserved(rows)
