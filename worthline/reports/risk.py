"""One-day risk of each owner's stock and crypto holdings, estimated by historical simulation."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worthline.operators.fx import get_latest_rates
from worthline.operators.holdings import INVESTMENT_CATEGORIES, union_holdings
from worthline.operators.relational import (
    broadcast_if_small,
    filter_latest_date,
    skew_safe_join,
)
from worthline.operators.sieve import BloomFilter
from worthline.operators.timeline import date_window, previous_day_value
from worthline.session import run_concurrently
from worthline.sources.inputs import Inputs
from worthline.sources.scratch import Scratch

# Losses reach or exceed the value at risk (VaR) on one day in this many; 20 gives 95% confidence.
VAR_RETURN_PERIOD_DAYS = 20

_ASSET_KEY = ("category", "name", "symbol", "price_currency")


def get_distinct_holdings(
    tables: Mapping[str, DataFrame], scratch: Scratch
) -> DataFrame:
    """Return deduplicated holdings with a non-null name, adding `price_currency`.

    A Bloom filter limits the shuffle to possible duplicates, so the result is cheap to read several times.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        duplicate_filter = BloomFilter.of_repeats(df, df.columns, scratch)
        return duplicate_filter.ruled_out(df).union(
            duplicate_filter.candidates(df).distinct()
        )

    named_dfs = [df.filter("name IS NOT NULL") for df in tables.values()]
    distinct_dfs = run_concurrently(
        named_dfs[0].sparkSession, [partial(deduplicate, df) for df in named_dfs]
    )
    holdings = union_holdings(dict(zip(tables, distinct_dfs, strict=True)))
    return holdings.withColumn(
        "price_currency", F.expr("if(category = 'stock', original_currency, currency)")
    )


def compute_daily_returns(holdings: DataFrame) -> DataFrame:
    """Compute each asset's non-zero daily returns (`gain`) from the lower median of its prices across owners.

    Owners mostly store the same few prices, so the median is computed from pre-aggregated price counts.
    """
    day_window = Window.partitionBy(*_ASSET_KEY, "date")
    price_counts = (
        holdings.filter("price > 0").groupBy(*_ASSET_KEY, "date", "price").count()
    )
    in_upper_half = 2 * F.sum("count").over(day_window.orderBy("price")) >= F.sum(
        "count"
    ).over(day_window)
    prices = (
        price_counts.withColumn("upper", in_upper_half)
        .filter("upper")
        .groupBy(*_ASSET_KEY, "date")
    )
    gain = F.col("price") / previous_day_value("price", date_window(*_ASSET_KEY)) - 1
    return (
        prices.agg(F.min("price").alias("price"))
        .select(*_ASSET_KEY, "date", gain.alias("gain"))
        .filter("gain != 0")
    )


def compute_historical_risk(
    holdings: DataFrame, rates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute the exposure, value at risk and expected shortfall of each owner's latest holdings, in EUR.

    Each owner has one loss per historical day, which bounds the size of the sorted array. Positions are staged
    by owner so that losses are partially aggregated before the shuffle.
    """
    value_eur = F.expr("sum(coalesce(value / rate, 0)) AS worth")
    latest = filter_latest_date(holdings, ["owner_id"]).join(
        broadcast_if_small(rates), "currency", "left"
    )
    positions, returns, (num_days,) = run_concurrently(
        holdings.sparkSession,
        [
            lambda: scratch.stage(
                latest.groupBy("owner_id", "date", *_ASSET_KEY)
                .agg(value_eur)
                .hint("rebalance", "owner_id")
            ),
            lambda: scratch.stage(
                compute_daily_returns(holdings).withColumnRenamed("date", "scenario")
            ),
            holdings.agg(F.datediff(F.max("date"), F.min("date"))).first,
        ],
    )
    tail_days = -(-(num_days or 0) // VAR_RETURN_PERIOD_DAYS)
    losses = (
        skew_safe_join(positions, broadcast_if_small(returns), _ASSET_KEY, "inner")
        .groupBy("owner_id", "scenario")
        .agg(F.expr("sum(-worth * gain) AS loss"))
        .groupBy("owner_id")
        .agg(F.collect_list("loss").alias("losses"))
    )
    zero_padding = (
        f"array_repeat(0D, least({num_days or 0} - size(losses), {tail_days}))"
    )
    return (
        positions.groupBy("owner_id", "date")
        .agg(F.sum("worth").alias("exposure_eur"))
        .join(losses, "owner_id", "left")
        .withColumn("losses", F.coalesce("losses", F.array()))
        .withColumn(
            "worst",
            F.expr(
                f"slice(sort_array(concat(losses, {zero_padding}), false), 1, {tail_days})"
            ),
        )
        .selectExpr(
            *("owner_id", "date", "exposure_eur"),
            "array_min(worst) AS value_at_risk",
            f"try_divide(aggregate(worst, 0D, (total, loss) -> total + loss), {tail_days}) AS expected_shortfall",
        )
    )


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's one-day value at risk and expected shortfall at 95% confidence, in EUR."""
    inputs = Inputs(spark, data_dir)
    scratch = Scratch(spark, "risk")
    holdings = get_distinct_holdings(
        inputs.snapshot_tables(*INVESTMENT_CATEGORIES), scratch
    )
    return compute_historical_risk(
        holdings, get_latest_rates(inputs.read("fx_rates")), scratch
    )
