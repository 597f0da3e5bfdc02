"""Tests that Bloom filters keep valid rows out of shuffles and produce no false negatives."""

import pytest

from tests.rows import make_holding_history, shares
from tests.support import assert_rows, count_shuffled_rows
from worthline.audits.snapshots import snapshot_key_audit
from worthline.operators import sieve


@pytest.mark.parametrize("most_words", [1, 64, sieve.MOST_WORDS])
def test_all_duplicates_are_candidates_regardless_of_bloom_filter_saturation(
    spark, scratch, monkeypatch, most_words
):
    monkeypatch.setattr(sieve, "MOST_WORDS", most_words)
    df = spark.range(3000).selectExpr("id", "nullif(id % 2500, 0) AS key")
    bloom_filter = sieve.BloomFilter.of_repeats(df, ["key"], scratch)

    candidates_df = bloom_filter.candidates(df)
    excluded_df = bloom_filter.ruled_out(df)

    assert bloom_filter.words.count() <= most_words
    assert candidates_df.filter("coalesce(key, 0) < 500").count() == 1000
    assert_rows(
        candidates_df.union(excluded_df), "id", [(row_id,) for row_id in range(3000)]
    )


def test_key_audit_does_not_shuffle_valid_rows(cluster_like, tables):
    history = make_holding_history()
    audit_df = snapshot_key_audit(
        cluster_like,
        tables(stock_snapshots=[*history, history[0], shares(None, 0, 1, 5.0)]),
    )
    assert count_shuffled_rows([audit_df], "name") < 20
    assert_rows(
        audit_df,
        "fault key_count row_count affected_value",
        [("copies", 1, 2, 200.0), ("null_key", 1, 1, 5.0)],
    )
