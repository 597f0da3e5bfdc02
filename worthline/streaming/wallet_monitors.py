"""Monitors for on-chain wallet fetches: page completeness and matching to follow-up pool fetches."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worthline.collectors.screening import missing_pages
from worthline.functions.utc import days_in_lookback, to_micros, time_bucket, utc_date
from worthline.operators.relational import skew_safe_join
from worthline.sources.wallet_bodies import FIRST_PAGE_KEY, parse_bodies
from worthline.streaming.ledger import Monitor

# Maximum delay between a wallet fetch and its matching pool fetch.
POOL_FETCH_DELAY = timedelta(minutes=10)


def page_facts(payloads: DataFrame) -> DataFrame:
    """Extract the metadata and coin count of each Cosmos page. All pages of a fetch have the same `day`."""
    return parse_bodies(payloads.filter("kind = 'cosmos'"), ["cosmos"]).selectExpr(
        "date AS day",
        "fetch_id",
        "page_key",
        "next_key",
        "readable",
        "array_size(coins) AS coins",
        "landed_at",
    )


def page_status(facts: DataFrame) -> DataFrame:
    """Return each fetch's received, unreadable and missing page counts, and its completion time if complete."""
    fetch_key = ["day", "fetch_id"]
    page_links = facts.withColumn(
        "next_key", F.when(F.col("readable"), F.col("next_key"))
    )
    missing_counts = (
        missing_pages(page_links, fetch_key)
        .groupBy(*fetch_key)
        .agg(F.count("*").alias("missing_pages"))
    )
    page_stats = (
        facts.distinct()
        .groupBy(*fetch_key)
        .agg(
            F.count("*").alias("page_count"),
            F.count_if(~F.col("readable")).alias("unreadable_pages"),
            F.sum("coins").alias("coins"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    return (
        page_stats.join(missing_counts, fetch_key, "left")
        .fillna(0, ["coins", "missing_pages"])
        .withColumn("complete", F.expr("unreadable_pages = 0 AND missing_pages = 0"))
        .withColumn("completed_at", F.expr("if(complete, last_landed, NULL)"))
        .drop("last_landed")
    )


def wallet_and_pool_facts(payloads: DataFrame) -> DataFrame:
    """Union wallet and pool fetches. A pool fetch just after midnight is also assigned to the previous day."""

    def select_fetches(condition: str, day: Column, is_pool: bool) -> DataFrame:
        columns = [
            day.alias("day"),
            "fetch_id",
            "account_id",
            "fetched_at",
            F.lit(is_pool).alias("is_pool"),
        ]
        return payloads.filter(condition).select(*columns)

    wallet_fetches = select_fetches(
        f"kind = 'cosmos' AND page_key = '{FIRST_PAGE_KEY}'",
        utc_date("fetched_at"),
        False,
    )
    return wallet_fetches.union(
        select_fetches(
            "kind = 'pools'",
            F.explode(days_in_lookback("fetched_at", POOL_FETCH_DELAY)),
            True,
        )
    )


def match_pool_fetches(facts: DataFrame) -> DataFrame:
    """Match each wallet fetch to its account's next pool fetch within `POOL_FETCH_DELAY`, if any.

    This forward as-of join avoids generating candidate pairs. One descending window runs within each account and
    minute, and another over only each minute's first pool fetch, so a skewed account is spread across many tasks.
    """
    minute_key = ["day", "account_id", "minute"]
    fetches = facts.distinct().withColumn(
        "minute", time_bucket("fetched_at", timedelta(minutes=1))
    )
    first_pool_fetch = F.min(
        F.when(F.col("is_pool"), F.struct("fetched_at", "fetch_id"))
    )
    minute_window = Window.partitionBy(*minute_key).orderBy(F.desc("fetched_at"))
    account_window = Window.partitionBy("day", "account_id").orderBy(F.desc("minute"))
    next_pool_fetches = (
        fetches.groupBy(*minute_key)
        .agg(first_pool_fetch.alias("first"))
        .select(
            *minute_key,
            F.min("first")
            .over(account_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("later"),
        )
    )
    wallet_fetches = fetches.withColumn(
        "pool", first_pool_fetch.over(minute_window)
    ).filter("NOT is_pool")
    delay_micros = F.unix_micros("pool.fetched_at") - F.unix_micros("fetched_at")
    return (
        skew_safe_join(wallet_fetches, next_pool_fetches, minute_key)
        .withColumn("pool", F.coalesce("pool", "later"))
        .withColumn(
            "pool", F.when(delay_micros <= to_micros(POOL_FETCH_DELAY), F.col("pool"))
        )
        .selectExpr(
            "day",
            "fetch_id",
            "account_id",
            "fetched_at",
            "pool.fetch_id AS pool_fetch_id",
            "pool.fetched_at AS pool_fetched_at",
        )
    )


PAGE_ASSEMBLY = Monitor(
    ("crypto_payloads",), ("day", "fetch_id"), page_facts, page_status
)
WALLET_POOL_PAIRS = Monitor(
    ("crypto_payloads",),
    ("day", "account_id"),
    wallet_and_pool_facts,
    match_pool_fetches,
)
