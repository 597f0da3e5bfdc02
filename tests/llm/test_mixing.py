"""Test per-source targets, recursive quota splitting and corpus mixing."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    create_df,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
    split_words,
)
from worthline.llm import mixing
from worthline.llm.mixing import MixConfig


def create_sized_df(spark, sizes_by_source: dict[str | None, list[int]]):
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    indexed_rows = [(row_id, *values, row_id) for row_id, values in enumerate(rows)]
    return spark.createDataFrame(
        indexed_rows, "row long, source string, size long, identity long"
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000])
def test_blocks_are_sampled_without_replacement(size):
    permutation = mixing.permute(
        np.arange(size), np.full(size, size), np.full(size, -7)
    ).tolist()
    assert sorted(permutation) == list(range(size)) and (
        size < 17 or permutation != sorted(permutation)
    )


def test_quota_splits_sum_exactly_and_match_hypergeometric_moments():
    rng = np.random.default_rng(0)
    quotas = np.array([600, 300, 100, 0])
    splits = np.array([mixing.split_quotas(quotas, 500, rng) for _ in range(3000)])
    assert (splits.sum(axis=1) == 500).all() and splits.mean(axis=0) == pytest.approx(
        quotas / 2, rel=0.01
    )
    assert splits[:, 0].var() == pytest.approx(500 * 0.6 * 0.4 * 500 / 999, rel=0.1)
    assert (
        mixing.split_quotas(quotas * 10**7, 4 * 10**9 + 1, rng).sum() == 4 * 10**9 + 1
    )


def test_excess_quota_is_redistributed_until_no_source_exceeds_its_cap(spark, scratch):
    # Weights are 5, 2, 1, 5, 2. "B" exceeds its cap immediately, "a" only after redistribution, and "c" is empty.
    sizes_df = create_sized_df(
        spark, {"B": [10], "a": [50, 40], "b": [100] * 6, "c": [0], None: [100] * 3}
    )
    plan_df, sources_df = mixing.plan(sizes_df, MixConfig([5, 2, 1]), scratch)
    expected_targets = {"B": 30, "a": 270, "b": 700 / 3, "c": 0, None: 1400 / 3}
    assert {row.source: row.target for row in sources_df.collect()} == pytest.approx(
        expected_targets
    )
    words_by_source = plan_df.join(sizes_df, "row").groupBy("source").sum("words")
    assert dict(words_by_source.collect()) == {"B": 30, "a": 270, "b": 233, None: 467}


def test_deep_split_tree_produces_balanced_mixed_shards(spark, scratch):
    sizes_df = create_sized_df(
        spark, {"hot": [10] * 4000, "cold": [10] * 2000, "unwanted": [10] * 6000}
    )
    config = MixConfig(
        {"hot": 1, "cold": 1}, share=0.5, block_words=10, shard_words=200
    )
    chunks = mixing.plan(sizes_df, config, scratch)[0].join(sizes_df, "row").collect()
    assert Counter(chunk.shard for chunk in chunks) == dict.fromkeys(range(300), 20)
    sample_counts = Counter((chunk.source, chunk.row) for chunk in chunks)
    assert Counter((source, n) for (source, _), n in sample_counts.items()) == {
        ("hot", 1): 3000,
        ("cold", 1): 1000,
        ("cold", 2): 1000,
    }
    assert np.bincount(
        [chunk.shard for chunk in chunks if chunk.source == "hot"]
    ).var() == pytest.approx(5, rel=0.3)


def test_edge_case_mix_meets_exact_word_targets_regardless_of_partitioning(
    spark, scratch
):
    docs = with_clashing_columns(
        create_df(spark, make_edge_case_documents()), "shard", "order"
    )
    config = MixConfig({"web": 1, None: 1}, shard_words=20_000)
    rows = mixing.mix_documents(docs, config, scratch).collect()
    total_words = sum(
        len(split_words(row.get("text"))) for row in make_edge_case_documents()
    )
    words_by_source = Counter()
    for row in rows:
        words_by_source[row.source] += len(split_words(row.text))
    assert words_by_source == {None: 3 * 140, "web": total_words - 3 * 140}
    assert Counter(
        mixing.mix_documents(docs.repartition(3), config, scratch).collect()
    ) == Counter(rows)
    assert_clashing_columns_preserved(rows)


def test_whole_document_mode_rounds_targets_to_nearest_document(spark, scratch):
    docs = [
        {"doc_id": doc_id, "text": prose(doc_id, 40), "source": "ab"[doc_id % 2]}
        for doc_id in range(100)
    ]
    rows = mixing.mix_documents(
        create_df(spark, docs), MixConfig([2, 1], whole_documents=True), scratch
    ).collect()
    assert Counter(row.source for row in rows) == {"a": 67, "b": 33}
    assert all(row.text == docs[row.doc_id]["text"] for row in rows)
    assert len({row.source for row in rows[:20]}) == 2


def test_rejects_negative_weights(spark, scratch):
    with pytest.raises(ValueError, match="negative"):
        mixing.plan(create_sized_df(spark, {"a": [1]}), MixConfig([-1]), scratch)
