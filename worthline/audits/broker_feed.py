"""Data quality checks for broker positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.operators.relational import skew_safe_join, top_n_per_key
from worthline.sources.broker_entries import (
    POSITION_ENTRIES,
    explode_positions,
    is_held,
)
from worthline.sources.inputs import Inputs

# Absolute tolerance (one cent of rounding) plus relative tolerance for comparing a reported value to size * price.
VALUE_SLACK, VALUE_SLACK_SHARE = 0.011, 0.01


def parse_typed_positions(fetches: DataFrame) -> DataFrame:
    """Pivot position entries into typed columns and flag values that are not within tolerance of size * price."""
    expected = F.col("quantity") * F.col("price")
    is_mismatch = F.abs(
        F.col("reported_value") - expected
    ) > VALUE_SLACK + VALUE_SLACK_SHARE * F.abs(expected)
    entry_names = F.coalesce(F.array_compact("entry_names"), F.array())
    other_entries = F.sort_array(
        F.array_except(entry_names, F.lit(list(POSITION_ENTRIES.values())))
    )
    positions = explode_positions(fetches).filter("present")
    return positions.select(
        "fetch_id",
        "position",
        "product_id",
        *POSITION_ENTRIES,
        other_entries.alias("other_entries"),
        is_mismatch.alias("value_mismatch"),
    )


def find_intraday_sales(payloads: DataFrame) -> DataFrame:
    """Find products held in an earlier fetch but not in the latest fetch of the same day.

    Positions are parsed only for the few days with multiple fetches. The input does not need to be deduplicated.
    """
    daily_key = ("owner_id", "date", "source")
    fetch_order = F.struct("fetched_at", "fetch_id")
    valid_payloads = payloads.filter("positions IS NOT NULL")
    multi_fetch_days = (
        valid_payloads.groupBy(*daily_key)
        .agg(F.min(fetch_order).alias("oldest"), F.max(fetch_order).alias("newest"))
        .filter("oldest != newest")
        .selectExpr(*daily_key, "newest.fetch_id AS newest_fetch_id")
    )
    positions = explode_positions(
        skew_safe_join(valid_payloads, multi_fetch_days, daily_key, "inner")
    )
    held_positions = positions.filter(is_held() & F.isnotnull("product_id"))
    order_columns = ["fetched_at", "fetch_id", "position"]
    position_history = held_positions.select(
        *daily_key, "product_id", *order_columns, "quantity", "newest_fetch_id"
    )
    return (
        top_n_per_key(
            position_history,
            [*daily_key, "product_id"],
            [F.desc(name) for name in order_columns],
            1,
        )
        .filter("fetch_id != newest_fetch_id")
        .selectExpr(
            *daily_key,
            "product_id",
            "fetch_id AS last_fetch_id",
            "try_cast(quantity AS bigint) AS amount",
        )
    )


def broker_entries_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all broker positions as typed rows, including cash, closed and short positions."""
    return parse_typed_positions(Inputs(spark, data_dir).answers("broker"))


def intraday_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report positions sold between same-day runs, which remain in the daily total because upserts never delete."""
    return find_intraday_sales(Inputs(spark, data_dir).payloads("broker"))
