"""Materialised totals, refreshed incrementally after a merge to avoid re-aggregating the full history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.date_range import is_date_in
from worthline.functions.money import sum_money_or_null
from worthline.operators.holdings import union_holdings
from worthline.operators.relational import skew_safe_join, union_all
from worthline.plans.collect import collect_feed
from worthline.reports.summary import filter_last_two_days
from worthline.reports.totals import sum_category_cents
from worthline.session import run_concurrently
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import CATEGORIES
from worthline.sources.scratch import resolve_output_folder
from worthline.sources.table import Table, collect_distinct_dates
from worthline.warehouse.layout import Warehouse

_OWNER_DATE_KEY = ["owner_id", "date"]
_RECENT_TOTALS_SCHEMA = {
    "owner_id": "bigint",
    "date": "date",
    "category": "string",
    "cents": "double",
    "today": "date",
}


def refresh_recent_totals(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the category totals for each owner's last two days.

    Only partitions changed since the last refresh are read. Merges never delete rows, so an owner's latest date
    never decreases, and a date that has aged out of these totals can reappear only if its partition changes.
    """
    totals_table = Table(
        warehouse.spark,
        f"{warehouse.root}/recent_totals",
        _RECENT_TOTALS_SCHEMA,
        date_column=None,
    )
    base_version = totals_table.current()
    versions = {
        category: warehouse.table(category).current() for category in CATEGORIES
    }

    def compute_category_totals(category: str) -> DataFrame:
        table = warehouse.table(category)
        version = versions[category]
        changed_dates = version.changed_since(
            table.version(base_version.progress.get(category, 0))
        )
        unchanged_totals = totals_table.read(version=base_version).filter(
            (F.col("category") == category) & ~is_date_in(changed_dates)
        )
        return sum_category_cents(
            union_holdings({category: table.read(changed_dates, version)})
        ).unionByName(unchanged_totals.drop("today"))

    recent_totals = filter_last_two_days(
        union_all(
            run_concurrently(
                warehouse.spark,
                [partial(compute_category_totals, category) for category in CATEGORIES],
            )
        )
    )
    processed_versions = {
        category: version.number for category, version in versions.items()
    }
    return totals_table.read(
        version=totals_table.replace(
            recent_totals, None, base_version, processed_versions
        )
    )


def get_totals_table(warehouse: Warehouse) -> Table:
    """Return the warehouse's table of daily bank totals."""
    schema = {"owner_id": "bigint", "date": "date", "total_balance": "double"}
    return Table(warehouse.spark, f"{warehouse.root}/bank_totals", schema)


def bank_totals(bank_df: DataFrame) -> DataFrame:
    """Sum balances per owner and date. The total is null if all balances are null."""
    return bank_df.groupBy(*_OWNER_DATE_KEY).agg(
        sum_money_or_null("balance").alias("total_balance")
    )


def refresh_totals(
    totals_table: Table, bank_table: Table, merged_df: DataFrame
) -> None:
    """Recompute the totals for the owners and dates in `merged_df`. Other partitions are neither read nor written."""
    base_version = totals_table.current()
    dates = collect_distinct_dates(merged_df)
    if not dates:
        return
    affected_keys = merged_df.select(*_OWNER_DATE_KEY).distinct()
    updated_totals = bank_totals(
        skew_safe_join(
            bank_table.read(dates), affected_keys, _OWNER_DATE_KEY, "left_semi"
        )
    )
    unchanged_totals = totals_table.read(dates, base_version).join(
        affected_keys, _OWNER_DATE_KEY, "left_anti"
    )
    totals_table.replace(
        unchanged_totals.unionByName(updated_totals), dates, base_version
    )


def totals_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the bank totals, collect the bank feed, and return each total before and after a refresh."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    totals_table, merged_df = run_concurrently(
        spark,
        [
            lambda: get_totals_table(warehouse).create(
                bank_totals(inputs.snapshots("bank"))
            ),
            lambda: collect_feed(inputs, warehouse, "bank", "bank"),
        ],
    )
    previous_totals = totals_table.read().withColumnRenamed(
        "total_balance", "previous_total"
    )
    refresh_totals(totals_table, warehouse.table("bank"), merged_df)

    affected_keys = (
        merged_df.select(*_OWNER_DATE_KEY)
        .distinct()
        .withColumn("refreshed", F.lit(True))
    )
    return (
        totals_table.read()
        .join(previous_totals, _OWNER_DATE_KEY, "left")
        .join(affected_keys, _OWNER_DATE_KEY, "left")
        .fillna({"refreshed": False})
    )
