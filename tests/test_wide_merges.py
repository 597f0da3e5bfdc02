"""Tests for merging batches that span many date partitions."""

import pytest

from tests.rows import make_holding_history, shares
from tests.support import assert_rows, assert_same_rows, count_shuffled_rows
from worthline.operators.merge import merge_rows
from worthline.sources.inputs import Inputs
from worthline.warehouse.layout import Warehouse
from worthline.warehouse.upsert import upsert_with_actions


def test_upsert_shuffles_rows_once_and_writes_one_file_per_small_partition(
    spark, tables, tmp_path, written_frames
):
    history = make_holding_history(days=5)
    updates = [*history[10:], shares("New", 0, 1, 1.0), shares("New", 5, 1, 1.0)]
    target, batch = (
        Inputs(spark, tables(stock_snapshots=rows)).snapshots("stock")
        for rows in (history, updates)
    )
    table = Warehouse(spark, str(tmp_path)).table("stock").create(target)
    written_frames.clear()

    action_counts = upsert_with_actions(table, batch).groupBy("action").count()

    assert_rows(
        action_counts, "action count", [("kept", 10), ("updated", 240), ("inserted", 2)]
    )
    assert count_shuffled_rows(written_frames, "name") <= len(history) + len(updates)
    assert len(table.read().inputFiles()) == 6


@pytest.mark.parametrize("copies", [2, 50_000])
def test_gather_option_does_not_change_merge_result(spark, copies):
    history = [
        (1, "a", 1, 5, "x"),
        (1, "a", 2, 9, "y"),
        (1, None, 3, 5, "x"),
        (2, "a", 4, 5, "x"),
        (2, "b", 5, 5, "x"),
    ]
    target = spark.createDataFrame(
        history, "day int, name string, n int, age int, note string"
    )
    target = target.union(spark.range(copies).selectExpr("3", "'hot'", "6", "5", "'x'"))
    updates = [
        (1, "a", None, 7),
        (1, None, 7, 7),
        (2, "b", 8, 1),
        (2, "c", 9, 7),
        (2, "c", 10, 7),
        (3, "hot", 11, 7),
    ]
    batch = spark.createDataFrame(updates, "day int, name string, n int, age int")

    baseline, gathered = (
        merge_rows(target, batch, ["day", "name"], ["age"], gather)
        for gather in (False, True)
    )

    assert gathered.dtypes == baseline.dtypes and gathered.count() == copies + 8
    assert_same_rows(
        *(df.groupBy(*df.columns).count().collect() for df in (gathered, baseline))
    )
