"""Test Elias-Fano sequences and tries against sorted lists, and the n-gram model against a count-based reference."""

import math
import mmap
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    create_df,
    split_lowercase_words,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)
from worthline.llm import ngram_model
from worthline.llm.elias_fano import EliasFano, Trie

NUMBERS = st.integers(0, 40) | st.integers(0, 2**40)


@given(st.lists(NUMBERS, min_size=1, max_size=80), st.lists(NUMBERS, max_size=20))
@settings(deadline=None)
def test_elias_fano_access_and_search_match_sorted_list(values, extra_queries):
    values = np.sort(values)
    sequence = EliasFano(*EliasFano.encode(values))
    queries = np.array([*values, *extra_queries])
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    positions, is_equal = sequence.successor(queries)
    assert positions.tolist() == np.searchsorted(values, queries).tolist()
    assert is_equal.tolist() == np.isin(queries, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 8, 10_000))
    assert (
        8 * sum(array.nbytes for array in EliasFano.encode(values)) / len(values) < 10.1
    )


TRIGRAMS = st.lists(
    st.tuples(*[st.sampled_from([0, 1, 2, 3, 900, 2**63 + 5])] * 3),
    min_size=1,
    max_size=60,
)


@given(TRIGRAMS, TRIGRAMS)
@settings(deadline=None)
def test_trie_finds_exactly_the_stored_prefixes(trigrams, queries):
    trigrams, queries = sorted(set(trigrams)), queries + trigrams
    path = Trie.mapped(Trie.build(list(np.array(trigrams, np.uint64).T), [])).walk(
        list(np.array(queries, np.uint64).T)
    )
    for depth in (1, 2, 3):
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted({trigram[:depth] for trigram in trigrams})
            )
        }
        assert path[depth].tolist() == [
            nodes.get(query[:depth], -1) for query in queries
        ]


def test_trie_supports_lookup_in_memory_mapped_file(tmp_path):
    columns = [np.array([1, 1, 4], np.uint64), np.array([2, 4, 1], np.uint64)]
    (tmp_path / "trie").write_bytes(
        Trie.build(columns, [np.array([7, 8, 9], np.uint8)])
    )
    with open(tmp_path / "trie", "rb") as file:
        trie = Trie(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    assert (
        trie.values[0][trie.walk(columns)[-1]].tolist() == [7, 8, 9]
        and not trie.values[0].flags.owndata
    )


def test_probability_quantisation_error_is_within_ten_percent():
    probabilities = np.logspace(-8, 0, 1000)
    assert ngram_model.QUANTISATION_LEVELS[
        ngram_model.quantise(probabilities)
    ] == pytest.approx(probabilities, rel=0.1)


def compute_reference_scores(
    train_texts: list, texts: list, order: int, discount: float = 0.9
) -> list[float]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = [None] * (order - 1) + split_lowercase_words(text) + [None]
        return list(zip(*(tokens[shift:] for shift in range(order))))

    def quantise(probability: float) -> float:
        return (
            10 ** -((round(70 * math.sqrt(-math.log10(probability))) / 70) ** 2)
            if probability > 0
            else 0
        )

    counts = Counter(
        ngram[start:]
        for text in train_texts
        for ngram in extract_ngrams(text)
        for start in range(order)
    )
    context_totals = Counter()
    distinct_successors = Counter(ngram[:-1] for ngram in counts)
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count

    def compute_probability(ngram: tuple) -> float:
        total = context_totals[ngram[:-1]]
        num_successors = distinct_successors[ngram[:-1]]
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (total + 0.1 * (num_successors + 1))
        lower_order_prob = compute_probability(ngram[1:])
        return (
            quantise((counts[ngram] - discount) / total)
            + quantise(discount * num_successors / total) * lower_order_prob
            if total
            else lower_order_prob
        )

    return [
        sum(math.log10(compute_probability(ngram)) for ngram in extract_ngrams(text))
        for text in texts
    ]


@pytest.mark.parametrize(
    "order, shard_tokens, ranked_words",
    [(1, 10**6, 10**6), (2, 2000, 10**6), (3, 5000, 50)],
)
def test_scores_do_not_depend_on_sharding(
    spark, scratch, monkeypatch, order, shard_tokens, ranked_words
):
    monkeypatch.setattr(ngram_model, "_RANKED_WORDS", ranked_words)
    train_texts = [row.get("text") for row in make_edge_case_documents()]
    texts = [*train_texts, prose(99, 200), "la unheard la la of"]
    model = ngram_model.train(
        create_df(spark, make_edge_case_documents()),
        scratch.new_path(),
        order=order,
        shard_tokens=shard_tokens,
    )
    model.save(spark)
    loaded_model = ngram_model.NgramModel.load(spark, model.path)
    rows = sorted(
        ngram_model.score(
            with_clashing_columns(create_df(spark, documents(texts)), "score"),
            loaded_model,
            scratch,
        ).collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        compute_reference_scores(train_texts, texts, order), rel=1e-9
    )


def test_next_token_probabilities_sum_to_one(spark, scratch):
    train_texts = [prose(seed, 30, "a b") for seed in range(20)]
    model = ngram_model.train(
        create_df(spark, documents(train_texts)), scratch.new_path()
    )
    vocabulary = sorted(
        {word for text in train_texts for word in split_lowercase_words(text)}
    )
    # An unseen word resets the context, so these differ from "? a ?" only in the token after "a" and the final n-grams.
    texts = (
        [f"? a {word} ?" for word in vocabulary]
        + [f"? {word} ?" for word in vocabulary]
        + ["? a ?", "? a", "? ?", "?"]
    )
    rows = sorted(
        ngram_model.score(create_df(spark, documents(texts)), model, scratch).collect()
    )
    scores, base_scores = np.array([[row.score, row.base_score] for row in rows]).T
    size = len(vocabulary)
    logp_oov = base_scores[-2] - base_scores[-1]
    logp_unigrams = base_scores[size : 2 * size] - base_scores[-2]
    logp_a = base_scores[-3] - base_scores[-1]
    logp_after_a = [
        *(scores[:size] - scores[size : 2 * size] + logp_unigrams - logp_a),
        scores[-4] - scores[-2] + logp_oov - logp_a,
    ]
    logp_eos = scores[-3] - scores[-1] - logp_a + base_scores[-1] - logp_oov
    assert (10 ** np.array([*logp_after_a, logp_eos])).sum() == pytest.approx(
        1, abs=0.03
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, scratch):
    model = ngram_model.train(create_df(spark, []), scratch.new_path())
    assert ngram_model.score(
        create_df(spark, documents(["a b"])), model, scratch
    ).collect() == [(0, 3, 0, 0.0, 0.0)]
