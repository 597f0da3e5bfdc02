"""Tests for jump consistent hashing and shard writing."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    create_df,
    make_edge_case_documents,
    with_clashing_columns,
)
from worthline.llm import sharding


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


KEYS = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)


@pytest.mark.parametrize("shards", [1, 2, 24, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.append(KEYS[:300], np.array([0, 2**64 - 1], np.uint64))
    assert sharding.jump_hash(keys, shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys.tolist()
    ]


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard():
    before = sharding.jump_hash(KEYS, 24)
    after = sharding.jump_hash(KEYS, 25)
    assert set(after[before != after]) == {24}
    assert np.bincount(after) == pytest.approx(len(KEYS) / 25, rel=0.15)


def test_rows_are_reassigned_only_to_new_shards(spark):
    reassigned = sharding.find_reassigned_rows(
        spark.range(2000), 8, 10, key="id"
    ).collect()
    assert {row.new_shard for row in reassigned} == {8, 9} and len(
        reassigned
    ) == pytest.approx(400, rel=0.2)


def test_writes_all_edge_case_rows_with_contiguous_slots(spark, tmp_path):
    docs = with_clashing_columns(
        create_df(spark, make_edge_case_documents()), "shard", "slot"
    )
    rows = sharding.write_shards(docs, f"{tmp_path}/one", 3).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        row[:5] for row in docs.collect()
    )
    assert_clashing_columns_preserved(rows)
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert Counter(
        sharding.write_shards(docs.repartition(5), f"{tmp_path}/two", 3).collect()
    ) == Counter(rows)


def test_duplicate_rows_are_distributed_across_tasks(cluster_like, tmp_path):
    docs = create_df(cluster_like, documents(["the same"]) * 4000).coalesce(1)
    rows = sharding.write_shards(docs, f"{tmp_path}/shards", 24).collect()
    assert sorted(row.slot for row in rows) == list(range(4000))
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 1500
    )


def test_rejects_zero_shards():
    with pytest.raises(ValueError, match="positive"):
        sharding.shard_of("doc_id", 0)
