"""Test cross-parsing against brute-force substring search, and language identification on held-out synthetic text."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    create_df,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)
from worthline.llm import language

# The first two languages have identical letter frequencies.
SYLLABLES = {
    "ka": "ka lo mi nu pe",
    "ak": "ok il um en ap",
    "cy": "да но ми ру ше",
    "ha": "山 川 日 月 火",
}


def count_phrases_brute_force(reference: str, text: str) -> int:
    num_phrases = 0
    while text:
        length = max(
            length for length in range(len(text) + 1) if text[:length] in reference
        )
        num_phrases, text = num_phrases + 1, text[max(length, 1) :]
    return num_phrases


@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=5),
)
@settings(deadline=None, max_examples=300)
def test_suffix_automaton_phrase_counts_match_brute_force(reference, texts):
    windows = np.array(
        [list(text.ljust(30, "a").encode()) for text in texts], np.uint8
    ).T
    counts = language.SuffixAutomaton.of(reference.encode()).count_phrases(
        windows, np.array(list(map(len, texts)))
    )
    assert counts.tolist() == [
        count_phrases_brute_force(reference, text) for text in texts
    ]


@pytest.fixture(scope="module")
def automata(spark):
    sizes = {"ka": 200, "ak": 4, "cy": 20, "ha": 20}
    rows = [
        {"text": prose(seed, 80, SYLLABLES[lang]), "lang": lang}
        for lang in sizes
        for seed in range(sizes[lang])
    ]
    invalid_rows = [
        {},
        {"text": "no label"},
        {"lang": "empty"},
        {"lang": "digits", "text": "1 2 3"},
    ]
    return language.train(
        with_clashing_columns(create_df(spark, rows + invalid_rows)),
        max_documents=100,
        reference_bytes=1 << 14,
    )


def test_reference_texts_respect_byte_limit(automata):
    assert set(automata) == set(SYLLABLES) and all(
        automaton.reference_bytes <= 1 << 14 for automaton in automata.values()
    )


def test_identifies_held_out_texts_of_varying_length(spark, automata):
    rows = [
        {"text": prose(900 + n, n, SYLLABLES[lang]).title(), "lang": lang}
        for lang in SYLLABLES
        for n in range(5, 300, 9)
    ]
    rows.append(
        {
            "text": prose(1, 2000, SYLLABLES["ka"]) + prose(2, 30_000, SYLLABLES["ak"]),
            "lang": "ak",
        }
    )
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1
        for row in language.identify_language(
            create_df(spark, rows), automata
        ).collect()
    )


def test_edge_case_rows_without_letters_are_undetermined(spark, automata):
    rows = language.identify_language(
        with_clashing_columns(
            create_df(spark, make_edge_case_documents()), "score", "lang_pred"
        ),
        automata,
    ).collect()
    assert {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"} == {
        (doc_id, 0) for doc_id in (0, 1, 2, 4, None)
    }
    assert len(rows) == len(make_edge_case_documents()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert_clashing_columns_preserved(rows)


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(
    spark, automata
):
    docs = create_df(spark, documents(["kalo"]))
    assert language.identify_language(
        docs, {"b": automata["ka"], "a": automata["ka"]}
    ).first()[-2:] == ("a", 0.5)
    assert language.identify_language(docs, {}).first()[-2:] == ("und", 0)


def test_train_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.train(
            create_df(spark, [{"text": "a", "lang": lang} for lang in "abc"]),
            max_languages=2,
        )
