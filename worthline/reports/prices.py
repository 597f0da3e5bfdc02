"""Exchange rates and coin prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.utc import utc_date
from worthline.operators.fx import get_latest_rates
from worthline.operators.pairs import generate_pairs_by_block
from worthline.operators.prices import build_price_history
from worthline.operators.timeline import date_window, previous_day_value
from worthline.sources.files import write_and_read
from worthline.sources.inputs import Inputs
from worthline.sources.quotes import get_priced_quotes
from worthline.sources.scratch import Scratch, resolve_output_folder

MIN_COMMON_DAYS = 30


def compute_cross_rates(fx_rates: DataFrame) -> DataFrame:
    """Compute the latest cross rate for every ordered pair of supported currencies."""
    return generate_pairs_by_block(get_latest_rates(fx_rates), "currency").selectExpr(
        "a.currency AS from_currency",
        "b.currency AS to_currency",
        "b.rate / a.rate AS factor",
        "a.rate_date AS from_rate_date",
        "b.rate_date AS to_rate_date",
    )


def compute_daily_returns(coin_quotes: DataFrame) -> DataFrame:
    """Compute each coin's `log_return` from the EUR closing prices of consecutive UTC days."""
    closing_prices = (
        get_priced_quotes(coin_quotes.filter("currency = 'EUR'"))
        .filter("price > 0")
        .groupBy("symbol", utc_date("quoted_at").alias("date"))
        .agg(F.max_by("price", "quoted_at").alias("close"))
    )
    log_return = F.ln(
        F.col("close") / previous_day_value("close", date_window("symbol"))
    )
    return closing_prices.select(
        "symbol", "date", log_return.alias("log_return")
    ).filter("log_return IS NOT NULL")


def build_return_series(
    returns: DataFrame, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Build a null-padded daily array, starting at `first_date`, for each coin with at least `min_days` returns."""
    gap_days = F.coalesce(
        F.datediff("date", F.lag("date").over(date_window("symbol"))) - 1, F.lit(0)
    )
    padded_return = F.array_append(
        F.array_repeat(F.lit(None).cast("double"), gap_days), F.col("log_return")
    )
    return (
        returns.withColumn("slots", padded_return)
        .groupBy("symbol")
        .agg(
            F.min("date").alias("first_date"),
            F.flatten(
                F.sort_array(F.collect_list(F.struct("date", "slots")))["slots"]
            ).alias("returns"),
            F.count("*").alias("days"),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def compute_correlations(
    series: DataFrame, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Compute the Pearson correlation of each pair of return series over their common days.

    Pairing whole series rather than daily rows lets each pair be partially aggregated in the task that
    generates it, so the exploded daily rows are never shuffled.
    """

    def aligned_returns_sql(alias: str, other_alias: str) -> str:
        offset_sql = (
            f"greatest(datediff({other_alias}.first_date, {alias}.first_date), 0)"
        )
        return f"slice({alias}.returns, 1 + {offset_sql}, size({alias}.returns))"

    paired_returns = (
        generate_pairs_by_block(series, "symbol", block_size=64)
        .filter("a.symbol < b.symbol")
        .selectExpr(
            "a.symbol AS symbol_a",
            "b.symbol AS symbol_b",
            f"inline(arrays_zip({aligned_returns_sql('a', 'b')}, {aligned_returns_sql('b', 'a')})) AS (x, y)",
        )
    )
    pearson_sql = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return (
        paired_returns.filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.count("*").alias("common_days"),
            F.expr(
                f"if(min(x) < max(x) AND min(y) < max(y), {pearson_sql}, NULL)"
            ).alias("correlation"),
        )
        .filter(F.col("common_days") >= min_days)
    )


def fx_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest cross rate for every pair of supported currencies."""
    return compute_cross_rates(Inputs(spark, data_dir).read("fx_rates"))


def quote_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten raw quote responses into a price history with validity intervals, then write and return it."""
    history = build_price_history(Inputs(spark, data_dir).read("coin_quotes"))
    return write_and_read(history, resolve_output_folder(spark, output_dir, "prices"))


def coin_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pairwise correlation of daily coin returns."""
    series = build_return_series(
        compute_daily_returns(Inputs(spark, data_dir).read("coin_quotes"))
    )
    return compute_correlations(Scratch(spark, "returns").stage(series))
