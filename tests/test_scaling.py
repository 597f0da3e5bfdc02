"""Tests for the query plan properties that let jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.rows import day, stored
from tests.support import (
    assert_rows,
    assert_same_rows,
    physical_plan,
    collect_shuffle_nodes,
)
from worthline.functions.date_range import ALL_DATES, DateRange
from worthline.operators import skew
from worthline.operators.holdings import apply_per_holding
from worthline.operators.merge import merge_rows
from worthline.operators.relational import (
    broadcast_if_small,
    filter_latest_date,
    repartition_if_small,
    top_n_per_key,
)
from worthline.plans.daily import admit_senders
from worthline.plans.validation import validate
from worthline.reports import summary
from worthline.reports.performance import position_days
from worthline.reports.totals import total_view, compute_totals_in_ranges, totals_range
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import SNAPSHOT_SCHEMAS, TABLE_FEEDS, to_ddl
from worthline.sources.table import Table
from worthline.warehouse.layout import Warehouse


@pytest.fixture
def uneven(cluster_like):
    """Return a skewed single-date DataFrame in which a third of the rows share one key."""
    return cluster_like.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key",
        "DATE '2025-04-01' AS date",
        "md5(string(id)) AS value",
    )


def executed_plan(df) -> str:
    df.collect()
    return physical_plan(df).partition("== Initial Plan ==")[0]


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(uneven):
    assert "skew=true" in executed_plan(
        filter_latest_date(uneven, ["key"]).groupBy("key", "date").agg(F.max("value"))
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_merge_distributes_hot_key_across_tasks_without_losing_or_duplicating_rows(
    cluster_like, hot_key
):
    # The hot key appears in only five of eight partitions, so some salt values match no rows.
    target_df = cluster_like.range(0, 160_000, numPartitions=8).selectExpr(
        f"if(id < 1e5, {hot_key}, id) AS key", "0 AS n"
    )
    batch_df = cluster_like.createDataFrame(
        [(0, 1), (None, 1), (150_000, 1), (-1, 1)], "key bigint, n int"
    )

    merged_df = merge_rows(target_df, batch_df, ["key"])

    updated_count, inserted_count = (100_001, 2) if hot_key == "0" else (1, 3)
    expected = [
        ("kept", 0, 160_000 - updated_count),
        ("updated", 1, updated_count),
        ("inserted", 1, inserted_count),
    ]
    assert_rows(merged_df.groupBy("action", "n").count(), "action n count", expected)
    task_counts_df = (
        merged_df.withColumn("task", F.spark_partition_id())
        .filter(f"key <=> {hot_key}")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in task_counts_df.collect()) < 65_000


def test_merge_distributes_duplicates_from_single_partition_across_tasks(spark):
    target_df = spark.range(0, 400_000, numPartitions=1).selectExpr(
        "0L AS key", "0 AS n"
    )
    merged_df = merge_rows(
        target_df, spark.createDataFrame([(0, 1)], "key bigint, n int"), ["key"]
    )
    task_counts = [
        row["count"]
        for row in merged_df.filter("n = 1")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(task_counts) == 400_000 and max(task_counts) <= 200_000


def test_many_hot_keys_are_all_salted(spark, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    target_df = spark.range(1500 * 25).selectExpr("id % 1500 AS key", "0L AS n")
    assert skew.hot_keys(target_df, ["key"]).count() == 1500
    merged_df = merge_rows(
        target_df, spark.range(1000, 2000).selectExpr("id AS key", "1L AS n"), ["key"]
    )
    expected = [("kept", 0, 25_000), ("updated", 1, 12_500), ("inserted", 1, 500)]
    assert_rows(merged_df.groupBy("action", "n").count(), "action n count", expected)


def test_summary_aggregates_two_days_per_owner_and_matches_non_broadcast_fallback(
    spark, sample_dir, monkeypatch
):
    holdings_df = Inputs(spark, sample_dir).holdings()
    recent_df = summary.sum_recent_category_cents(holdings_df)
    assert re.search(
        r"partial_sum.*BroadcastHashJoin[^\n]*date_sub",
        physical_plan(recent_df),
        re.DOTALL,
    )
    monkeypatch.setattr(summary, "is_small", lambda _: False)
    assert_same_rows(
        summary.sum_recent_category_cents(holdings_df)
        .select(*recent_df.columns)
        .collect(),
        recent_df.collect(),
    )


def test_owner_filter_on_totals_is_pushed_down_to_every_scan(spark, sample_dir):
    plan = physical_plan(
        totals_range(spark, sample_dir, {"all": ALL_DATES}).filter("owner_id = 3")
    )
    assert plan.count("EqualTo(owner_id,3)") == plan.count("FileScan") == 4


def test_position_history_uses_one_shuffle(spark, sample_dir):
    positions_df = apply_per_holding(
        Inputs(spark, sample_dir).snapshot_tables("stock"), position_days
    )
    assert physical_plan(positions_df).count("Exchange") == 1


def test_skewed_position_is_aggregated_before_shuffle_without_losing_values(spark):
    snapshots_df = spark.range(100_000).selectExpr(
        "if(id < 99990, 0, id) AS owner_id",
        "DATE '2025-04-01' + int(id % 2) AS date",
        "'Main' AS source",
        "'Share' AS name",
        "id % 10 AS amount",
        "1 AS current_value",
        "1 AS portfolio_value",
    )
    positions_df = apply_per_holding(
        {
            "stock": snapshots_df.to(
                StructType.fromDDL(to_ddl(SNAPSHOT_SCHEMAS["stock"]))
            )
        },
        position_days,
    )

    assert "LeftSemi" in physical_plan(positions_df) and positions_df.count() == 12
    assert_rows(
        positions_df.filter("owner_id = 0"),
        "amount amount_before value",
        [(20.0, None, 5.0), (25.0, 20.0, 5.0)],
    )


def test_top_n_applies_partial_limit_before_shuffle(uneven):
    plan = physical_plan(top_n_per_key(uneven, ["key"], ["value"], 3))
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_large_date_partition_is_written_by_multiple_tasks(
    cluster_like, uneven, tmp_path
):
    assert (
        len(
            Table(cluster_like, str(tmp_path), dict(uneven.dtypes))
            .create(uneven)
            .read()
            .inputFiles()
        )
        > 3
    )


def test_partitioned_write_uses_bypass_merge_sort_shuffle_to_avoid_buffering(
    cluster_like, uneven, tmp_path, written_frames
):
    Table(cluster_like, str(tmp_path), dict(uneven.dtypes)).create(uneven)
    (date_shuffle,) = collect_shuffle_nodes(*written_frames)
    assert (
        date_shuffle.shuffleDependency().shuffleHandle().getClass().getSimpleName()
        == "BypassMergeSortShuffleHandle"
    )


def test_lookup_is_broadcast_only_if_its_size_is_known_and_small(
    cluster_like, uneven, tmp_path
):
    in_memory_df = cluster_like.range(10).toDF("key")
    in_memory_df.write.parquet(str(tmp_path / "a lookup"))
    parquet_df = cluster_like.read.parquet(str(tmp_path / "a lookup"))
    lookups = [
        broadcast_if_small(parquet_df),
        broadcast_if_small(parquet_df, 100),
        broadcast_if_small(in_memory_df),
    ]
    assert [
        "Broadcast" in physical_plan(uneven.join(lookup_df, "key"))
        for lookup_df in lookups
    ] == [True, False, False]


def test_repartitions_only_sizeable_inputs_with_too_few_files(spark, uneven, scratch):
    cores = spark.sparkContext.defaultParallelism
    input_dfs = [
        uneven.coalesce(1),
        uneven.limit(9).coalesce(1),
        uneven.repartition(cores),
    ]
    plans = [physical_plan(repartition_if_small(scratch.stage(df))) for df in input_dfs]
    assert ["Exchange" in plan for plan in plans] == [cores > 1, False, False]


def test_building_candidates_shuffles_raw_payloads_at_most_once(
    cluster_like, sample_dir, tmp_path, scratch
):
    inputs = Inputs(cluster_like, sample_dir)
    warehouse = Warehouse(cluster_like, str(tmp_path))
    collectors = admit_senders(
        inputs, warehouse, validate(inputs, warehouse), ALL_DATES, scratch
    )
    for category, feeds in TABLE_FEEDS.items():
        for feed in feeds:
            plan = physical_plan(
                collectors.candidates(feed, category, inputs.payloads(feed))
            )
            assert len(re.findall("SortMergeJoin|ShuffledHashJoin", plan)) == 1


def test_totals_read_three_columns_of_each_snapshot_table(spark, sample_dir):
    schemas = re.findall(
        r"ReadSchema: struct<(owner_id:bigint,date.*?)>",
        physical_plan(total_view(spark, sample_dir)),
    )
    assert [schema.count(":") for schema in schemas] == [3, 3, 3]


def test_date_range_prunes_partitions(spark, tables, tmp_path):
    inputs = Inputs(spark, tables(bank_snapshots=[stored(), stored(on=1)]))
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.set_up(inputs)
    totals_df = compute_totals_in_ranges(
        warehouse.holdings(),
        inputs.read("owner_configs"),
        {"new": DateRange(str(day(1)))},
    )
    assert re.search(rf"PartitionFilters: \[[^]]*>= {day(1)}", physical_plan(totals_df))
