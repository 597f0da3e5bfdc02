"""Tests for shuffle volume and deduplication during compaction."""

from tests.rows import make_holding_history
from tests.support import assert_same_rows, count_shuffled_rows
from worthline.plans.compaction import compact
from worthline.sources.inputs import Inputs
from worthline.warehouse.layout import Warehouse


def test_each_row_is_shuffled_once(cluster_like, tables, tmp_path, written_frames):
    history = make_holding_history(owners=100, days=3)
    snapshots_df = Inputs(
        cluster_like, tables(stock_snapshots=history + history[::7])
    ).snapshots("stock")
    table = Warehouse(cluster_like, str(tmp_path)).table("stock").create(snapshots_df)

    compact(table)

    assert_same_rows(table.read().collect(), snapshots_df.distinct().collect())
    assert count_shuffled_rows(written_frames[-1:], "name") <= snapshots_df.count()


def test_heavily_duplicated_rows_are_aggregated_before_shuffle(
    spark, tables, tmp_path, written_frames
):
    snapshots_df = Inputs(
        spark, tables(stock_snapshots=make_holding_history(days=1))
    ).snapshots("stock")
    duplicates_df = snapshots_df.limit(1).crossJoin(spark.range(60_000)).drop("id")
    table = (
        Warehouse(spark, str(tmp_path))
        .table("stock")
        .create(snapshots_df.union(duplicates_df))
    )

    compact(table)

    assert_same_rows(table.read().collect(), snapshots_df.collect())
    assert count_shuffled_rows(written_frames[-1:], "name") < 100
