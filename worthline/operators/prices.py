"""Point-in-time lookups of coin prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worthline.functions.utc import utc_date
from worthline.operators.relational import broadcast_if_small
from worthline.operators.timeline import with_next_event
from worthline.sources.quotes import read_quotes
from worthline.sources.scratch import Scratch
from worthline.sources.table import collect_distinct_dates

QUOTE_SERIES_KEY = ("symbol", "currency")


def build_price_history(coin_quotes: DataFrame) -> DataFrame:
    """Deduplicate and flatten quote responses, adding `valid_until`: the time of the next response."""
    with_next = with_next_event(coin_quotes.distinct(), QUOTE_SERIES_KEY, ["quoted_at"])
    return read_quotes(with_next).selectExpr(
        *QUOTE_SERIES_KEY,
        "quoted_at",
        "outcome",
        "name",
        "price",
        "next.quoted_at AS valid_until"
    )


def build_daily_price_lookup(
    coin_quotes: DataFrame, fetches: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the successful quotes in effect on each UTC `day` that has fetches.

    `valid_until` is null for quotes still valid at the end of the day. Each day includes its own responses and
    the latest prior one. Older responses are reduced to that one before being shuffled or parsed, and no task
    sorts more than one day of a series.
    """
    fetch_days = collect_distinct_dates(
        fetches.select(utc_date("fetched_at").alias("date"))
    )
    target_days = F.lit(fetch_days).cast("array<date>")
    responses = coin_quotes.withColumn(
        "day",
        F.greatest(utc_date("quoted_at"), F.date_sub(F.array_min(target_days), 1)),
    )
    forward_fill_days = F.filter(
        target_days,
        lambda day: (day > F.col("day")) & (day <= F.coalesce("next_day", day)),
    )
    opening_quotes = (
        responses.groupBy(*QUOTE_SERIES_KEY, "day")
        .agg(
            F.max("quoted_at").alias("quoted_at"),
            F.max_by("body", "quoted_at").alias("body"),
        )
        .withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy(*QUOTE_SERIES_KEY).orderBy("day")),
        )
        .select(*coin_quotes.columns, F.explode(forward_fill_days).alias("day"))
    )
    intraday_window = Window.partitionBy(*QUOTE_SERIES_KEY, "day").orderBy("quoted_at")
    effective_quotes = (
        opening_quotes.unionByName(
            responses.filter(F.array_contains(target_days, F.col("day"))).distinct()
        )
        .withColumn("valid_until", F.lead("quoted_at").over(intraday_window))
        .transform(read_quotes)
    )
    return scratch.stage(effective_quotes.filter("name IS NOT NULL").drop("outcome"))


def with_quotes(coins: DataFrame, price_lookup: DataFrame) -> DataFrame:
    """Add `quote_name` and `price` for `quote_symbol` in `owner_currency`, as of `fetched_at` on `fetch_day`.

    Both are null if the latest response at that time was unsuccessful; a successful one without a price gives 0.
    Coins are joined only to quotes for the same day, and are never sorted or grouped by symbol.
    """
    as_of_condition = F.expr("""
        quote_symbol = quote.symbol AND owner_currency = quote.currency AND fetch_day = quote.day
        AND fetched_at >= quote.quoted_at AND (quote.valid_until IS NULL OR fetched_at < quote.valid_until)
        """)
    joined = coins.alias("coin").join(
        broadcast_if_small(price_lookup).alias("quote"), as_of_condition, "left"
    )
    return joined.selectExpr(
        "coin.*",
        "quote.name AS quote_name",
        "if(quote.name IS NULL, NULL, coalesce(quote.price, 0D)) AS price",
    )
