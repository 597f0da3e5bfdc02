"""Compact snapshot tables: sort by date and source and remove exact duplicates left by reruns."""

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from worthline.functions.money import sum_money
from worthline.operators.holdings import union_holdings
from worthline.operators.relational import union_all
from worthline.operators.skew import hot_keys
from worthline.session import run_concurrently
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import CATEGORIES, SNAPSHOT_KEY
from worthline.sources.scratch import resolve_output_folder
from worthline.sources.table import Table
from worthline.warehouse.layout import Warehouse


class CompactionError(RuntimeError):
    """The compacted files failed row count validation. The table is left unchanged."""


class CompactionResult(NamedTuple):
    """The rows of the selected partitions before compaction, and as read back from the new files."""

    before: DataFrame
    after: DataFrame


def compact(table: Table, dates: Collection[str] | None = None) -> CompactionResult:
    """Compact the given date partitions (all by default).

    The new files are published only if the observed row counts match both the original and the new files.
    """
    base_version = table.current()
    stored_df = table.read(dates, base_version)
    if not (stored_count := stored_df.count()):
        return CompactionResult(stored_df, stored_df)
    observation = Observation()
    deduplicated_df = _count_and_sort_rows(stored_df)
    folders = table.write(
        deduplicated_df.observe(
            observation, F.sum("count").alias("stored"), F.count("*").alias("written")
        ),
        rebalance=False,
    )
    written_df = table.read_folders(folders)
    actual_counts = {"stored": stored_count, "written": written_df.count()}
    if actual_counts != observation.get:
        raise CompactionError(
            f"Compacting {table.path} handled {observation.get} rows, but the files hold {actual_counts}"
        )
    table.publish(base_version, folders)
    return CompactionResult(stored_df, written_df)


def compact_warehouse(warehouse: Warehouse) -> DataFrame:
    """Compact all three tables and return before and after row counts per category, owner and date."""

    def compact_category(category: str) -> DataFrame:
        before, after = (
            union_holdings({category: df}) for df in compact(warehouse.table(category))
        )
        return before.withColumn("rewritten", F.lit(False)).unionByName(
            after.withColumn("rewritten", F.lit(True))
        )

    return (
        union_all(
            run_concurrently(
                warehouse.spark,
                [partial(compact_category, category) for category in CATEGORIES],
            )
        )
        .groupBy("category", "owner_id", "date")
        .agg(
            F.count_if(~F.col("rewritten")).alias("rows_before"),
            F.count_if("rewritten").alias("rows_after"),
            sum_money("if(rewritten, value, NULL)").alias("value_after"),
        )
    )


def snapshot_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact a copy of the stored history."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    warehouse.set_up(Inputs(spark, data_dir))
    return compact_warehouse(warehouse)


def _count_and_sort_rows(df: DataFrame) -> DataFrame:
    """Return each distinct row with its `count`, sorted by date and source, using one shuffle and one sort.

    To handle skew, rows with hot keys are pre-aggregated before that shuffle and salted across partitions.
    """
    counted_df = df.withColumns(
        {"_key": F.xxhash64(*SNAPSHOT_KEY), "_salt": F.lit(0), "count": F.lit(1)}
    )
    range_columns = ["date", "source", "name", "owner_id"]
    if (hot_keys_df := hot_keys(counted_df, ["_key"])) is not None:
        skewed_df = (
            counted_df.join(hot_keys_df, "_key", "left_semi")
            .groupBy(*df.columns)
            .count()
        )
        salted_df = skewed_df.withColumn("_salt", F.hash(*df.columns))
        counted_df = union_all(
            [counted_df.join(hot_keys_df, "_key", "left_anti"), salted_df]
        )
        range_columns = [*range_columns, "_salt"]
    partitioned_df = counted_df.repartitionByRange(*range_columns)
    dedup_window = Window.partitionBy(
        *dict.fromkeys([*range_columns, *df.columns])
    ).orderBy("count")
    total_count = F.sum("count").over(
        dedup_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered_df = partitioned_df.select(
        *df.columns,
        total_count.alias("count"),
        F.row_number().over(dedup_window).alias("_copy"),
    )
    return numbered_df.filter("_copy = 1").drop("_copy")
