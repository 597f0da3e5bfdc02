"""Completeness audits for collection inputs: missing fetches and missing lookup table rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.operators.relational import (
    broadcast_if_small,
    scalar_aggregate,
    repartition_if_small,
    union_all,
)
from worthline.operators.timeline import date_window
from worthline.plans.routing import collectable_accounts
from worthline.sources.broker_entries import explode_positions
from worthline.sources.chain_lookups import with_pools, with_tokens
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import FEEDS
from worthline.sources.wallet_bodies import CHAIN_KINDS, explode_coins, parse_bodies

# Maps each chain lookup to its key column and the SQL condition that identifies a lookup miss.
_CHAIN_LOOKUP_CHECKS = {
    "denom": ("denom", "kind = 'cosmos' AND denom_symbol IS NULL"),
    "token": ("denom_symbol", "kind = 'cosmos' AND token.name IS NULL"),
    "pool": (
        "pool_id",
        "kind = 'pools' AND (first_symbol IS NULL OR second_symbol IS NULL)",
    ),
    "multiplier": ("denom", "kind = 'pools' AND multiplier IS NULL"),
}


def find_days_without_fetch(accounts: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return one row per account and day with no fetch, within the date range of all landed fetches.

    Missing days are generated by exploding the gap after each landed date, which avoids a cross join of
    accounts and days.
    """
    day_before_start = F.date_sub(scalar_aggregate(fetches, F.min("date")), 1)
    boundary_dates = union_all(
        [
            fetches.select("account_id", "date")
            .distinct()
            .withColumn("last_landed_date", F.col("date")),
            accounts.select("account_id", day_before_start.alias("date")),
        ]
    )
    gaps = (
        boundary_dates.withColumn(
            "resumed", F.lead("date").over(date_window("account_id"))
        )
        .withColumn(
            "gap_end",
            F.coalesce(
                F.date_sub("resumed", 1), scalar_aggregate(fetches, F.max("date"))
            ),
        )
        .filter("gap_end > date")
        .join(accounts.select("account_id", "owner_id"), "account_id")
    )
    missing_days = gaps.withColumn(
        "offset", F.expr("explode(sequence(1, datediff(gap_end, date)))")
    )
    return missing_days.withColumn("date", F.date_add("date", "offset")).selectExpr(
        "account_id",
        "date",
        "owner_id",
        "last_landed_date",
        "datediff(date, last_landed_date) AS days_stale",
    )


def find_lookup_misses(
    broker: DataFrame, crypto: DataFrame, products: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return one row per key missing from a lookup table, with counts of the affected fetches and owners."""
    fetch_columns = ("fetch_id", "owner_id", "date")
    product_misses = (
        explode_positions(broker)
        .join(broadcast_if_small(products), "product_id", "left_anti")
        .filter("position_type = 'PRODUCT'")
        .selectExpr(*fetch_columns, "'product' AS lookup", "product_id AS lookup_key")
    )
    coins = explode_coins(
        parse_bodies(crypto.filter(F.col("kind").isin(*CHAIN_KINDS)), CHAIN_KINDS)
    )
    stack_args = ", ".join(
        f"'{name}', if({cond}, {key}, NULL)"
        for name, (key, cond) in _CHAIN_LOOKUP_CHECKS.items()
    )
    chain_misses = with_pools(with_tokens(coins, lookups), lookups).selectExpr(
        *fetch_columns,
        f"stack({len(_CHAIN_LOOKUP_CHECKS)}, {stack_args}) AS (lookup, lookup_key)",
    )
    misses = product_misses.unionByName(chain_misses).filter("lookup_key IS NOT NULL")
    return misses.groupBy("lookup", "lookup_key").agg(
        F.count_distinct("fetch_id").alias("fetches"),
        F.count_distinct("owner_id").alias("owners"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def missing_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accounts and days for which a fetch was expected but no payload landed."""
    inputs = Inputs(spark, data_dir)
    fetches = union_all(
        inputs.payloads(feed).select("account_id", "date") for feed in FEEDS
    )
    return find_days_without_fetch(collectable_accounts(inputs), fetches)


def unresolved_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products, denoms and pools that are referenced in payloads but missing from the lookup tables."""
    inputs = Inputs(spark, data_dir)
    return find_lookup_misses(
        repartition_if_small(inputs.payloads("broker")),
        repartition_if_small(inputs.payloads("crypto")),
        inputs.read("broker_products"),
        inputs.read("chain_lookups"),
    )
