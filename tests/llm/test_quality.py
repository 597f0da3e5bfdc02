"""Test gradient-boosted trees and the quality classifier built on them. Low-quality examples are synthetic."""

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
from worthline.llm import quality
from worthline.llm.boosting import Forest, fit_forest

RNG = np.random.default_rng(0)
TEXT_CORRUPTIONS = [
    str,
    str,
    str,
    str.upper,
    lambda text: text.replace(" ", "## "),
    lambda text: text.replace(" ", "! "),
]


def predict_reference(forest: Forest, row: np.ndarray) -> float:
    margin = forest.bias
    for node in forest.roots:
        while forest.left[node] != node:
            node = forest.left[node] + (
                0 if row[forest.feature[node]] <= forest.threshold[node] else 1
            )
        margin += forest.value[node]
    return 1 / (1 + np.exp(-margin))


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    features = RNG.random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    forest = fit_forest(features[:2000], labels[:2000], np.zeros(3, int))
    assert ((forest.predict(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.98
    assert forest.predict(features[:50]) == pytest.approx(
        [predict_reference(forest, row) for row in features[:50]]
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_with_non_monotonic_labels(direction):
    features = RNG.random((2000, 3))
    labels = (
        direction * features[:, 0] + np.sin(12 * features[:, 0]) / 2 + features[:, 1]
        > (1 + direction) / 2
    )
    grid = np.repeat(RNG.random((100, 3)), 50, axis=0)
    grid[:, 0] = np.tile(np.linspace(-0.1, 1.1, 50), 100)

    def compute_deltas(constraints: list[int]) -> np.ndarray:
        return direction * np.diff(
            fit_forest(features, labels, np.array(constraints))
            .predict(grid)
            .reshape(100, 50)
        )

    assert (
        compute_deltas([direction, 0, 0]).min() >= -1e-12
        and compute_deltas([direction, 0, 0]).max() > 0.05
    )
    assert compute_deltas([0, 0, 0]).min() < -0.05


def test_text_statistics_match_hand_computed_values(spark):
    text = "a b c #é\na b c #é\n \n \na b c #é\r\nx 1!"
    row = quality.with_statistics(create_df(spark, documents([text]))).first()
    assert [row[name] for name in quality.COUNT_COLUMNS] == [
        14,
        18,
        3,
        1,
        12,
        4,
        14,
        0,
        1,
        1,
        0,
    ]


def test_rejects_corrupted_text_and_keeps_clean_text_on_held_out_data(spark):
    docs = create_df(
        spark,
        documents(
            [
                TEXT_CORRUPTIONS[seed % 6](prose(seed, 50 + 3 * seed))
                for seed in range(400)
            ]
        ),
    )
    labels = [{"doc_id": seed, "quality": int(seed % 6 < 3)} for seed in range(200)]
    forest = quality.train(docs, create_df(spark, labels, "labels"), max_examples=150)
    rows = quality.score_quality(docs.filter("doc_id >= 200"), forest).collect()
    assert [row.kept for row in rows] == [row.doc_id % 6 < 3 for row in rows]


def test_edge_case_rows_fall_back_to_baseline_rules_without_labels(spark):
    docs = with_clashing_columns(
        create_df(spark, make_edge_case_documents()), "kept", "score", "n_words"
    )
    rows = quality.score_quality(
        docs, quality.train(docs, create_df(spark, [], "labels"))
    ).collect()
    assert all(row.score == 0.5 and row.kept != row.base_failed for row in rows)
    assert {row.doc_id for row in rows if row.base_failed} == {
        0,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        None,
    }
    assert_clashing_columns_preserved(rows)
