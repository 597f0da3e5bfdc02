"""Denom, token and liquidity pool metadata from the blockchain lookup endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.functions.text import to_number
from worthline.operators.relational import broadcast_if_small


def with_tokens(coins: DataFrame, lookups: DataFrame) -> DataFrame:
    """Look up `denom_symbol` by `denom` and add that symbol's first `token`. Unmatched values are null."""
    lookups = broadcast_if_small(lookups)
    symbols = lookups.filter("endpoint = 'denom' AND symbol != ''").selectExpr(
        "lookup_key AS denom", "symbol AS denom_symbol"
    )
    tokens = lookups.filter("endpoint = 'token'").selectExpr(
        "lookup_key AS denom_symbol", "get(coins, 0) AS token"
    )
    return coins.join(symbols, "denom", "left").join(tokens, "denom_symbol", "left")


def with_pools(coins: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add `pool_id`, `first_symbol`, `second_symbol` and `multiplier` by `denom`. Unmatched values are null."""
    lookups = broadcast_if_small(lookups)
    pools = lookups.filter("endpoint = 'pool'").selectExpr(
        "lookup_key AS pool_id",
        "get(coins, 0).symbol AS first_symbol",
        "get(coins, 1).symbol AS second_symbol",
    )
    multipliers = lookups.filter("endpoint = 'multiplier'").select(
        F.col("lookup_key").alias("denom"),
        to_number(F.col("multiplier")).alias("multiplier"),
    )
    return (
        coins.withColumn("pool_id", F.substring_index("denom", "/", -1))
        .join(pools, "pool_id", "left")
        .join(multipliers, "denom", "left")
    )


def get_pool_members(lookups: DataFrame) -> DataFrame:
    """Return one row per `pool_id` and member `symbol`."""
    members = lookups.filter("endpoint = 'pool'").selectExpr(
        "lookup_key AS pool_id", "explode(array_distinct(coins.symbol)) AS symbol"
    )
    return members.filter("symbol IS NOT NULL")
