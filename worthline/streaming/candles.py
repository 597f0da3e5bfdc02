"""Daily open, high, low and close (OHLC) prices from the coin quote stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.functions.utc import utc_date
from worthline.sources.quotes import get_priced_quotes
from worthline.streaming.ledger import Monitor


def price_facts(coin_quotes: DataFrame) -> DataFrame:
    """Return priced quotes with their UTC date as the `day` partition column."""
    return (
        get_priced_quotes(coin_quotes)
        .drop("name")
        .withColumn("day", utc_date("quoted_at"))
    )


def candles(facts: DataFrame) -> DataFrame:
    """Aggregate deduplicated quotes into one OHLC candle per symbol, currency and day."""
    daily_quotes = facts.distinct().groupBy(
        "day", "symbol", "currency", F.col("day").alias("date")
    )
    return daily_quotes.agg(
        F.min_by("price", "quoted_at").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "quoted_at").alias("close_price"),
        F.count("*").alias("quotes"),
    )


QUOTE_CANDLES = Monitor(
    ("coin_quotes",), ("day", "symbol", "currency"), price_facts, candles
)
