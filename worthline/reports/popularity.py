"""Stock and coin popularity: rankings, holder counts, frequent pairs and portfolio similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.money import sum_money
from worthline.operators.holdings import INVESTMENT_CATEGORIES
from worthline.operators.relational import (
    number_rows,
    filter_latest_date,
    scalar_aggregate,
    skew_safe_join,
)
from worthline.operators.similarity import find_similar_sets
from worthline.operators.timeline import date_window, previous_day_value
from worthline.sources.files import write_and_read
from worthline.sources.inputs import Inputs
from worthline.sources.scratch import Scratch, resolve_output_folder

# Minimum support for an asset pair: both an absolute holder count and a fraction (1 in N) of all owners.
FEWEST_HOLDERS, HOLDERS_ONE_IN = 3, 100

SMALLEST_PORTFOLIO, LEAST_SIMILARITY = 5, 0.6

# 2^14 buckets: a standard error of 0.8% in a sketch of at most 16 KiB.
_SKETCH_BITS = 14


def league(holdings: DataFrame, scratch: Scratch, top_n: int = 20) -> DataFrame:
    """Return the `top_n` symbols by holder count per category and date, with their previous day's rank.

    The previous rank may fall outside the top N, so all symbols are ranked after aggregating holder counts.
    """
    symbol_stats = (
        holdings.filter("symbol IS NOT NULL")
        .groupBy("category", "date", "symbol")
        .agg(
            F.count_distinct("owner_id").alias("holders"),
            sum_money("if(currency = 'EUR', value, NULL)").alias("eur_value"),
        )
    )
    return (
        number_rows(
            symbol_stats,
            ["category", "date"],
            [F.desc("holders"), F.desc("eur_value"), "symbol"],
            scratch,
        )
        .withColumn("position", F.col("position").cast("int"))
        .withColumn(
            "previous_position",
            previous_day_value("position", date_window("category", "symbol")),
        )
        .filter(F.col("position") <= top_n)
        .select(
            "category",
            "date",
            "position",
            "symbol",
            "holders",
            "eur_value",
            "previous_position",
        )
    )


def baskets(holdings: DataFrame) -> DataFrame:
    """Return one row per owner and `asset` (category:symbol) held on the owner's latest date."""
    latest = filter_latest_date(holdings.filter("symbol IS NOT NULL"), ["owner_id"])
    return latest.selectExpr(
        "owner_id", "concat(category, ':', symbol) AS asset"
    ).distinct()


def find_frequent_pairs(owner_assets: DataFrame) -> DataFrame:
    """Find the asset pairs that meet the minimum support and compute their lift.

    A pair cannot be more frequent than either of its assets (Apriori; Agrawal and Srikant 1994), so infrequent
    assets are pruned before pairing. This also bounds the largest basket: the number of assets with at least
    1% support is at most 100 times the mean basket size.
    """
    owner_count = scalar_aggregate(owner_assets, F.count_distinct("owner_id"))
    has_min_support = (F.col("holders") >= FEWEST_HOLDERS) & (
        F.col("holders") * HOLDERS_ONE_IN >= owner_count
    )
    frequent_assets = (
        owner_assets.groupBy("asset")
        .agg(F.count("*").alias("holders"))
        .filter(has_min_support)
    )
    pairs = (
        skew_safe_join(owner_assets, frequent_assets, ["asset"], "inner")
        .groupBy("owner_id")
        .agg(F.sort_array(F.collect_list(F.struct("asset", "holders"))).alias("basket"))
        .selectExpr("basket", "posexplode(basket) AS (index, a)")
        .selectExpr("a", "explode(slice(basket, index + 2, size(basket))) AS b")
        .selectExpr(
            "a.asset AS asset_a",
            "b.asset AS asset_b",
            "a.holders AS holders_a",
            "b.holders AS holders_b",
        )
    )
    lift = (
        F.col("holders").cast("double")
        * owner_count
        / (F.col("holders_a").cast("double") * F.col("holders_b"))
    )
    frequent_pairs = (
        pairs.groupBy(*pairs.columns)
        .agg(F.count("*").alias("holders"))
        .filter(has_min_support)
    )
    return frequent_pairs.select(
        "asset_a", "asset_b", "holders", "holders_a", "holders_b", lift.alias("lift")
    )


def holder_sketches(holdings: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of owner IDs per category, symbol and date."""
    assets = holdings.filter("symbol IS NOT NULL")
    return assets.groupBy("category", "symbol", "date").agg(
        F.hll_sketch_agg("owner_id", _SKETCH_BITS).alias("sketch")
    )


def estimate_holders_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct holders per week, per month and overall by merging the daily sketches."""
    periods_sql = "stack(3, 'week', trunc(date, 'week'), 'month', trunc(date, 'month'), 'all', NULL) AS (grain, start)"
    return (
        sketches.selectExpr("*", periods_sql)
        .groupBy("category", "symbol", "grain", "start")
        .agg(
            F.min("date").alias("first_date"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("holders"),
        )
        .selectExpr(
            "category",
            "symbol",
            "grain",
            "coalesce(start, first_date) AS period_start",
            "holders",
        )
    )


def find_overlapping_portfolios(stock: DataFrame, scratch: Scratch) -> DataFrame:
    """Find pairs of owners whose latest portfolios contain similar sets of stock names."""
    latest = filter_latest_date(stock, ["owner_id"]).filter("name IS NOT NULL")
    members = scratch.stage(
        latest.selectExpr("owner_id AS id", "name AS item").distinct()
    )
    eligible_owners = (
        members.groupBy("id")
        .count()
        .filter(F.col("count") >= SMALLEST_PORTFOLIO)
        .select("id")
    )
    pairs = find_similar_sets(
        skew_safe_join(members, eligible_owners, ["id"], "left_semi"),
        LEAST_SIMILARITY,
        scratch,
    )
    return pairs.toDF("owner_a", "owner_b", "shared_names", "similarity")


def asset_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top 20 stocks and top 20 coins by holder count."""
    return league(
        Inputs(spark, data_dir).holdings(*INVESTMENT_CATEGORIES),
        Scratch(spark, "league"),
    )


def co_held_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of stocks and coins that are frequently held together."""
    owner_assets = baskets(Inputs(spark, data_dir).holdings(*INVESTMENT_CATEGORIES))
    return find_frequent_pairs(Scratch(spark, "baskets").stage(owner_assets))


def distinct_holders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches of each asset's owners and use them to estimate distinct holders per period."""
    sketches = holder_sketches(Inputs(spark, data_dir).holdings(*INVESTMENT_CATEGORIES))
    return estimate_holders_per_period(
        write_and_read(
            sketches, resolve_output_folder(spark, output_dir, "holder-sketches")
        )
    )


def similar_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of owners whose current stock portfolios largely overlap."""
    return find_overlapping_portfolios(
        Inputs(spark, data_dir).snapshots("stock"), Scratch(spark, "portfolios")
    )
