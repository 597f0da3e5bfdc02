"""Portfolio holdings, valuation and exposure per owner."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worthline.functions.money import (
    from_cents,
    scaled_sum_sql,
    sum_cents,
    sum_cents_or_null,
    sum_money,
    sum_money_or_null,
)
from worthline.operators.holdings import HOLDING_KEY, SERIES_KEY
from worthline.operators.prices import QUOTE_SERIES_KEY
from worthline.operators.relational import (
    filter_latest_date,
    skew_safe_join,
    top_n_per_key,
)
from worthline.operators.timeline import date_window, previous_day_value
from worthline.sources.inputs import Inputs
from worthline.sources.quotes import get_priced_quotes


def get_latest_holdings(holdings: DataFrame) -> DataFrame:
    """Return the holdings in each source's latest snapshot, with its age relative to the owner's latest date."""
    valid_holdings = holdings.dropna(subset=["source", "name"])
    latest = (
        filter_latest_date(valid_holdings, SERIES_KEY)
        .groupBy(*HOLDING_KEY, "date")
        .agg(sum_money_or_null("value").alias("holding_value"))
    )
    max_dates = valid_holdings.groupBy("owner_id").agg(F.max("date").alias("newest"))
    return skew_safe_join(latest, max_dates, ["owner_id"]).selectExpr(
        *latest.columns, "datediff(newest, date) AS age_days"
    )


def get_largest_assets(holdings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each owner's largest assets on their latest date, with the portfolio's Herfindahl concentration index."""
    assets = (
        filter_latest_date(holdings, ["owner_id"])
        .filter("name IS NOT NULL")
        .groupBy("owner_id", "category", "name")
        .agg(sum_cents("value").alias("cents"))
        .filter("cents > 0")
    )
    portfolio_totals = assets.groupBy("owner_id").agg(
        F.sum("cents").alias("all_cents"), F.sum(F.pow("cents", 2)).alias("squares")
    )
    top_assets = top_n_per_key(
        assets, ["owner_id"], [F.desc("cents"), "category", "name"], top_n
    )
    return top_assets.join(portfolio_totals, "owner_id").select(
        "owner_id",
        "position",
        "category",
        "name",
        from_cents("cents").alias("asset_value"),
        F.expr("cents / all_cents").alias("share"),
        F.expr("squares / pow(all_cents, 2)").alias("concentration"),
    )


def get_top_movers(holdings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the holdings with the largest absolute day-over-day change in value per owner and date."""
    changes = (
        holdings.dropna(subset=["source", "name"])
        .groupBy(*HOLDING_KEY, "date")
        .agg(sum_cents_or_null("value").alias("cents"))
        .withColumn(
            "moved",
            F.col("cents") - previous_day_value("cents", date_window(*HOLDING_KEY)),
        )
        .filter("moved != 0")
    )
    order_by = [F.abs("moved").desc(), "category", "source", "name"]
    return top_n_per_key(changes, ["owner_id", "date"], order_by, top_n).select(
        "owner_id",
        "date",
        "position",
        "category",
        "source",
        "name",
        from_cents("cents").alias("line_value"),
        from_cents("moved").alias("change"),
    )


def compute_exposures(holdings: DataFrame) -> DataFrame:
    """Compute net and gross value per owner, date and underlying currency. All coins are grouped under `crypto`."""
    exposure = F.expr(
        "if(category = 'crypto', 'crypto', coalesce(original_currency, currency, 'unknown'))"
    )
    totals = holdings.groupBy("owner_id", "date", exposure.alias("exposure")).agg(
        sum_money("value").alias("net_value"), sum_cents("abs(value)").alias("gross")
    )
    share = F.try_divide(
        "gross", F.sum("gross").over(Window.partitionBy("owner_id", "date"))
    )
    return totals.withColumns(
        {"gross_value": from_cents("gross"), "share": share}
    ).drop("gross")


def compute_unrealised_gains(stock: DataFrame) -> DataFrame:
    """Compute the cost, market value and gain of stocks per owner, date and listing currency, to four decimals."""
    priced_positions = stock.dropna(
        subset=["amount", "purchase_value", "current_value", "original_currency"]
    ).distinct()
    totals = priced_positions.groupBy("owner_id", "date", "original_currency").agg(
        F.expr(scaled_sum_sql("amount * purchase_value", 4)).alias("paid"),
        F.expr(scaled_sum_sql("amount * current_value", 4)).alias("worth"),
        F.expr("count_if(current_value > purchase_value)").alias("winners"),
        F.expr("count_if(current_value < purchase_value)").alias("losers"),
    )
    return totals.selectExpr(
        "owner_id",
        "date",
        "original_currency",
        "paid / 1e4 AS cost",
        "worth / 1e4 AS market_value",
        "(worth - paid) / 1e4 AS gain",
        "if(paid > 0, (worth - paid) / paid * 100, NULL) AS gain_pct",
        "winners",
        "losers",
    )


def summarise_broker_portfolios(stock: DataFrame) -> DataFrame:
    """Compute summary statistics per broker account and date."""
    subtotals = [
        sum_money(
            f"if(original_currency = '{code}', original_portfolio_value, NULL)"
        ).alias(f"{code.lower()}_value")
        for code in ("USD", "EUR")
    ]
    return (
        stock.filter("source IS NOT NULL")
        .groupBy("owner_id", "date", "source")
        .agg(
            F.count("*").alias("positions"),
            sum_money("portfolio_value").alias("total_value"),
            *subtotals,
            F.sort_array(F.collect_set("currency")).alias("currencies"),
            F.bool_and(F.col("currency").eqNullSafe("EUR")).alias("all_eur"),
        )
    )


def revalue_wallets(crypto: DataFrame, coin_quotes: DataFrame) -> DataFrame:
    """Return each wallet's latest coin balances with their stored value and market value at the latest price."""
    latest = filter_latest_date(
        crypto.filter("source IS NOT NULL"), ["owner_id", "source"]
    )
    balances = (
        latest.filter("type = 'Balance'")
        .dropna(subset=[*QUOTE_SERIES_KEY, "amount"])
        .groupBy("owner_id", "source", *QUOTE_SERIES_KEY, "date")
        .agg(
            F.sum("amount").alias("amount"),
            sum_money("portfolio_value").alias("stored_value"),
        )
    )
    latest_prices = (
        get_priced_quotes(coin_quotes)
        .groupBy(*QUOTE_SERIES_KEY)
        .agg(
            F.max_by("price", "quoted_at").alias("price"),
            F.max("quoted_at").alias("quoted_at"),
        )
    )
    return skew_safe_join(balances, latest_prices, QUOTE_SERIES_KEY).withColumn(
        "market_value", F.expr("amount * price")
    )


def current_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each owner's current holdings, with the age of each source's snapshot."""
    return get_latest_holdings(Inputs(spark, data_dir).holdings())


def top_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each owner's five largest assets and portfolio concentration."""
    return get_largest_assets(Inputs(spark, data_dir).holdings())


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three holdings with the largest absolute change in value per owner and day."""
    return get_top_movers(Inputs(spark, data_dir).holdings())


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each owner's daily exposure to each currency."""
    return compute_exposures(Inputs(spark, data_dir).holdings())


def unrealised_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unrealised gain on each owner's stocks per day and listing currency."""
    return compute_unrealised_gains(Inputs(spark, data_dir).snapshots("stock"))


def portfolio_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position count, total value, USD and EUR subtotals and currencies per broker portfolio and day."""
    return summarise_broker_portfolios(Inputs(spark, data_dir).snapshots("stock"))


def crypto_mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue wallets at the latest prices without refetching their balances."""
    inputs = Inputs(spark, data_dir)
    return revalue_wallets(inputs.snapshots("crypto"), inputs.read("coin_quotes"))
