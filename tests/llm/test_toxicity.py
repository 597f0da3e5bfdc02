"""Tests for the positive-unlabelled (PU) toxicity classifier. All insults are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    create_df,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)
from worthline.llm import toxicity


def insulting(seed: int, words: int, endings: str = "abc") -> str:
    rng = random.Random(seed)
    insults = [
        rng.choice(["grumbol", "Snarfit", "blödix"]) + rng.choice(endings)
        for _ in range(2 + words // 70)
    ]
    return prose(seed, words) + " " + ", ".join(insults) + "!"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (insulting if seed % 5 == 0 else prose)(seed, 20 + seed % 300)
        for seed in range(600)
    ]
    positive_labels = [{"doc_id": doc_id, "toxic": 1} for doc_id in range(0, 600, 15)]
    docs = with_clashing_columns(create_df(spark, documents(texts) + [{}]))
    return toxicity.train(
        docs, create_df(spark, positive_labels * 2 + [{}], "labels"), prior=0.2
    )


def test_learns_from_partial_positive_labels_without_negatives(spark, model):
    word_counts = [15, 100, 400, 20_000] * 10
    toxic = [
        insulting(1000 + seed, words, endings="xyz")
        for seed, words in enumerate(word_counts)
    ]
    non_toxic = [prose(2000 + seed, words) for seed, words in enumerate(word_counts)]
    rows = sorted(
        toxicity.score(create_df(spark, documents(toxic + non_toxic)), model).collect()
    )
    assert [row.predicted for row in rows] == [1] * 40 + [0] * 40


def test_detects_long_toxic_texts_and_embedded_toxic_passages(spark, model):
    passage = insulting(3000, 200)
    non_toxic_words = prose(3001, 20_000).split(" ")
    offsets = [0, 95, len(non_toxic_words) // 2, len(non_toxic_words)]
    toxic = [
        " ".join([passage] * 2000),
        *[
            " ".join([*non_toxic_words[:i], passage, *non_toxic_words[i:]])
            for i in offsets
        ],
    ]
    texts = [*toxic, " ".join(non_toxic_words), prose(3002, 400_000)]
    rows = sorted(
        toxicity.score(create_df(spark, documents(texts)), model).drop("text").collect()
    )
    assert [row.predicted for row in rows] == [1] * 5 + [0] * 2


def test_term_selection_uses_all_distinct_texts_regardless_of_sampling(spark):
    insults = " ".join(f"{i:03x}" for i in range(1100))
    toxic = [f"{insults} the {i}" for i in range(4)]
    non_toxic = [f"the {i}" if i < 50 else f"{i}" for i in range(100)]
    docs = create_df(spark, documents(toxic + non_toxic + toxic[:1] * 200))
    labels = create_df(
        spark, [{"doc_id": doc_id, "toxic": 1} for doc_id in range(4)], "labels"
    )
    trained_model = toxicity.train(
        docs, labels, prior=0.04, how=toxicity.TrainingConfig(max_unlabelled=3)
    )
    assert len(trained_model.terms) == 1100


def test_edge_case_rows_get_low_scores(spark, model):
    rows = toxicity.score(
        with_clashing_columns(
            create_df(spark, make_edge_case_documents()), "score", "predicted"
        ),
        model,
    ).collect()
    assert len(rows) == len(make_edge_case_documents()) and all(
        0 <= row.score < 0.3 and row.predicted == 0 for row in rows
    )
    assert_clashing_columns_preserved(rows)


def test_fit_applies_non_negative_risk_correction():
    # Each toxic text has a unique term, so an uncorrected model could drive the negative-class risk down to -prior.
    is_toxic = np.arange(220) < 20
    features = toxicity.Features(np.arange(20), np.arange(20), np.ones(20))
    weights, bias = toxicity.fit(
        features, is_toxic, np.ones(20), 0.4, toxicity.TrainingConfig(sparsity=0)
    )
    scores = 1 / (1 + np.exp(-features.margins(weights, bias, 220)))
    assert scores[~is_toxic].mean() - 0.4 * scores[is_toxic].mean() > -0.05


@pytest.mark.parametrize("labels", [[], [{"doc_id": 0, "toxic": 0}]])
def test_scores_are_zero_without_positive_labels(spark, labels):
    docs = create_df(spark, documents([insulting(0, 50), None]))
    empty_model = toxicity.train(docs, create_df(spark, labels, "labels"))
    assert [row.score for row in toxicity.score(docs, empty_model).collect()] == [0, 0]


def test_single_empty_toxic_example_gives_finite_scores(spark):
    docs = create_df(spark, documents([None, "some words"]))
    trained_model = toxicity.train(
        docs, create_df(spark, [{"doc_id": 0, "toxic": 1}], "labels")
    )
    assert all(
        0 <= row.score <= 1 for row in toxicity.score(docs, trained_model).collect()
    )
