"""Test weighted MinHash and near-duplicate clustering against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    create_df,
    split_lowercase_words,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)
from worthline.llm import near_duplicates
from worthline.llm.weighted_minhash import WeightedSampler


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def cluster_brute_force(texts: list) -> list[int]:
    def count_shingles(words: list[str]) -> Counter:
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    term_freqs = [count_shingles(split_lowercase_words(text)) for text in texts]
    doc_freqs = Counter(shingle for counts in term_freqs for shingle in counts)
    idf = {
        shingle: 1 + math.log(len(texts) / freq) / math.log(len(texts))
        for shingle, freq in doc_freqs.items()
    }
    weights = [
        {shingle: (1 + math.log(n)) * idf[shingle] for shingle, n in counts.items()}
        for counts in term_freqs
    ]
    cluster_ids, totals = list(range(len(texts))), [
        sum(doc_weights.values()) for doc_weights in weights
    ]
    for a, b in combinations(range(len(texts)), 2):
        intersection = sum(
            min(weights[a][shingle], weights[b][shingle])
            for shingle in weights[a].keys() & weights[b].keys()
        )
        if intersection >= 0.8 * (totals[a] + totals[b] - intersection):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize("size", [5, 2000])
def test_minhash_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedSampler(2000)
    elements, (weights_a, weights_b) = rng.integers(
        0, 2**64, size, np.uint64
    ), rng.lognormal(size=(2, size))
    match_rate = (
        sampler.sample(elements, weights_a)
        == sampler.sample(elements[::-1], weights_b[::-1])
    ).mean()
    assert match_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.035,
    )


def test_clusters_match_brute_force(spark, scratch):
    original = prose(0, 200)
    passage = prose(1, 120)
    chain = [prose(2, 200)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 3, step))
    variants = [
        apply_random_edits(original, seed % 8, seed) for seed in range(100, 220)
    ]
    extended_variants = [
        apply_random_edits(f"{original} {prose(3, 45)}", seed % 4, seed)
        for seed in range(300, 360)
    ]
    partial_overlaps = [f"{passage} {prose(seed, 25)}" for seed in range(400, 430)] * 2
    texts = [
        *variants,
        *variants[::5],
        *chain,
        *extended_variants,
        *partial_overlaps,
        original.upper(),
        "a b",
        "a  B",
        "b a",
        None,
        "",
        "\n",
    ]
    random.Random(0).shuffle(texts)
    config = near_duplicates.DeduplicationConfig(shard_bytes=30_000)
    rows = sorted(
        near_duplicates.find_duplicate_clusters(
            create_df(spark, documents(texts)), scratch, settings=config
        ).collect()
    )
    expected = cluster_brute_force(texts)
    assert [(row.class_id, row.class_size) for row in rows] == [
        (cluster_id, expected.count(cluster_id)) for cluster_id in expected
    ]


def test_large_cluster_requires_linear_number_of_comparisons(
    spark, scratch, monkeypatch
):
    pair_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    texts = [apply_random_edits(prose(0, 300), 1, seed) for seed in range(1500)] + [
        prose(1, 100)
    ] * 1500
    clusters_df = near_duplicates.find_duplicate_clusters(
        create_df(spark, documents(texts)), scratch
    )
    assert sorted(
        clusters_df.select("class_id", "class_size").distinct().collect()
    ) == [(0, 1500), (1500, 1500)]
    assert sum(pair_counts) < 5 * 1500


def test_clusters_sharing_buckets_are_separated_without_pairwise_comparison(
    spark, scratch, monkeypatch
):
    counts = []
    original_filter = near_duplicates._families_in_reach

    def filter_spy(unlinked_df, *args):
        candidates_df = original_filter(unlinked_df, *args)
        counts.extend([unlinked_df.count(), candidates_df.count()])
        return candidates_df

    monkeypatch.setattr(near_duplicates, "_families_in_reach", filter_spy)
    originals = [f"{prose(0, 410)} {prose(seed, 90)}" for seed in (1, 2)]
    texts = [apply_random_edits(originals[seed // 400], 1, seed) for seed in range(800)]
    clusters_df = near_duplicates.find_duplicate_clusters(
        create_df(spark, documents(texts)), scratch
    )
    assert sorted(
        clusters_df.select("class_id", "class_size").distinct().collect()
    ) == [(0, 400), (400, 400)]
    count_before_pruning, count_after_pruning = counts
    assert count_before_pruning >= 300 and count_after_pruning == 0


def test_deduplicate_keeps_one_row_per_cluster_on_edge_cases(spark, scratch):
    docs = with_clashing_columns(
        create_df(spark, make_edge_case_documents()), "class_id", "node"
    )
    deduplicated_df = near_duplicates.deduplicate(docs, scratch)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in rows) == Counter(
        [0, *range(3, 29), 11, None, None]
    )
    assert_clashing_columns_preserved(rows)
