"""Test multi-index hashing and nearest-neighbour search against brute force."""

import numpy as np
import pytest

from tests.llm.corpora import create_df, with_clashing_columns
from worthline.llm import neighbours
from worthline.llm.hamming import MultiIndex, directions, fit_encoder

RNG = np.random.default_rng(0)
VECTOR_DATASETS = {
    "uniform": directions(RNG.normal(size=(3000, 64))),
    "clustered": RNG.normal(size=(20, 300))[np.arange(3000) % 20]
    + 0.5 * RNG.normal(size=(3000, 300)),
    "uneven_lengths": RNG.normal(size=(3000, 24)) * RNG.lognormal(size=(3000, 1)),
    "flat_and_off_centre": RNG.normal(size=(3000, 2)) + 2,
}


def embeddings(spark, vectors):
    rows = vectors if isinstance(vectors, list) else enumerate(vectors.tolist())
    return create_df(
        spark,
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows],
        "embeddings",
    )


def test_probe_finds_all_codes_within_radius_with_few_false_positives():
    codes = RNG.integers(0, 1 << 12, (5000, 3)).astype(np.uint16)
    index = MultiIndex.of(codes)
    queries = codes[:50] ^ np.uint16(1)
    candidate_mask = np.zeros((50, 5000), bool)
    exact_distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    assert (
        index.distances(queries, *np.nonzero(~candidate_mask)).tolist()
        == exact_distances.ravel().tolist()
    )
    for bit_flips in range(5):
        candidate_mask |= index.probe(queries, bit_flips)
        assert candidate_mask[exact_distances <= index.reach(bit_flips)].all() and (
            bit_flips > 2 or candidate_mask.mean() < 0.1
        )


def test_learned_rotation_is_orthogonal_and_quantises_better_than_random():
    unit_vectors = directions(VECTOR_DATASETS["clustered"][:, :48])
    rotation = fit_encoder(unit_vectors, 4, 0.98).rotations
    random_rotation = np.linalg.qr(RNG.normal(size=(48, 48)))[0]
    assert rotation.T @ rotation == pytest.approx(np.eye(48), abs=1e-9)
    assert (
        np.abs(unit_vectors @ rotation).sum()
        > 1.05 * np.abs(unit_vectors @ random_rotation).sum()
    )


@pytest.mark.parametrize("space", VECTOR_DATASETS)
def test_recall_against_brute_force(spark, scratch, space):
    vectors = VECTOR_DATASETS[space].astype(np.float32).astype(float)
    df = embeddings(spark, vectors)
    index = neighbours.build_index(df, scratch.new_path(), segment_rows=1500)
    results = neighbours.search(
        index, df.filter("vec_id % 20 = 0"), 20, block_rows=80
    ).collect()
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 20)
        for vec_id in np.argsort(-dot_products[query_id])[:20]
    }
    assert len(results) == len(expected) and len(
        expected & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.95 * len(results)
    assert [row.score for row in results] == pytest.approx(
        [dot_products[row.query_id, row.vec_id] for row in results], rel=1e-12
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark, scratch):
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 1]),
        (2, [2, 1]),
        (2, [2, 1]),
        (1, [-1, 0]),
        (4, [0, 5]),
        (4, [-9, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [1, 1, 1],
    ]
    df = with_clashing_columns(
        embeddings(
            spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9, 9])]
        ),
        "vector",
        "score",
    )
    index = neighbours.build_index(df, scratch.new_path(), segment_rows=2)
    results = neighbours.search(
        index, df.filter("vec_id NOT BETWEEN 1 AND 4"), 20
    ).collect()
    assert sorted(results) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, 0.0),
        (0, 4, 1, -1.0),
    ]


def test_duplicate_vectors_are_distributed_across_segments(spark, scratch):
    df = embeddings(spark, np.tile(VECTOR_DATASETS["uniform"][:1], (900, 1)))
    index = neighbours.build_index(df, scratch.new_path(), segment_rows=100)
    assert index.segments.count() == 9
    assert [
        row.vec_id
        for row in sorted(
            neighbours.search(index, df.filter("vec_id = 1"), 3).collect()
        )
    ] == [0, 2, 3]
