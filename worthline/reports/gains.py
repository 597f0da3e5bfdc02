"""Capital gains: share sales inferred from snapshots and matched to purchase lots in FIFO order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.operators.relational import skew_safe_join
from worthline.operators.timeline import date_window
from worthline.sources.inputs import Inputs

_SOURCE_KEY = ("owner_id", "source")
_POSITION_KEY = (*_SOURCE_KEY, "name", "original_currency")


def build_position_snapshots(stock: DataFrame) -> DataFrame:
    """Return each position on its source's valid dates, with the adjacent valid dates in `before` and `after`.

    A date is skipped if any of the source's rows is incomplete, as it would imply a spurious sale and repurchase.
    """
    rows = stock.filter("source IS NOT NULL")
    is_complete = "name IS NOT NULL AND original_currency IS NOT NULL AND current_value IS NOT NULL AND amount > 0"
    valid_dates = (
        rows.groupBy(*_SOURCE_KEY, "date")
        .agg(F.expr(f"bool_and(({is_complete}) IS TRUE) AS sound"))
        .filter("sound")
    )
    calendar = valid_dates.withColumns(
        {
            "before": F.lag("date").over(date_window(*_SOURCE_KEY)),
            "after": F.lead("date").over(date_window(*_SOURCE_KEY)),
        }
    )
    positions = (
        rows.distinct()
        .groupBy(*_POSITION_KEY, "date")
        .agg(
            F.sum("amount").alias("held"),
            F.max("current_value").alias("price"),
            F.max("purchase_value").alias("paid"),
        )
    )
    return skew_safe_join(positions, calendar, [*_SOURCE_KEY, "date"], "inner")


def infer_trades(snapshots: DataFrame) -> DataFrame:
    """Infer trades (`date`, `change`, `price`) from snapshots. A position that disappears is sold at its last price."""
    window = date_window(*_POSITION_KEY)
    previous_shares = F.when(
        F.lag("date").over(window) == F.col("before"), F.lag("held").over(window)
    ).otherwise(0)
    is_closing = F.isnotnull("after") & ~F.lead("date").over(window).eqNullSafe(
        F.col("after")
    )
    trades_sql = """
        stack(2,
            date, held - carried_in, if(before IS NULL, coalesce(paid, price), price),
            after, if(vanishes, -held, 0L), price
        ) AS (date, change, price)
    """
    annotated = snapshots.withColumns(
        {"carried_in": previous_shares, "vanishes": is_closing}
    )
    return annotated.selectExpr(*_POSITION_KEY, trades_sql).filter("change != 0")


def match_lots_fifo(trades: DataFrame) -> DataFrame:
    """Match sales to purchase lots in FIFO order, returning one row per sale and matched lot.

    A sale matches the lots whose range of cumulative shares bought overlaps its range of cumulative shares sold.
    A position trades at most once a day, which bounds the size of its lot array.
    """
    window = date_window(*_POSITION_KEY)
    cum_bought, cum_sold = (
        F.sum(F.greatest(sign * F.col("change"), F.lit(0))).over(window)
        for sign in (1, -1)
    )
    lot = F.expr(
        "if(change > 0, struct(date, price, bought - change AS first, bought AS last), NULL)"
    )
    matched_lots = (
        trades.withColumns({"bought": cum_bought, "sold": cum_sold})
        .withColumn("lots", F.collect_list(lot).over(window))
        .filter("change < 0")
        .withColumn(
            "lot",
            F.expr(
                "explode(filter(lots, lot -> lot.first < sold AND lot.last > sold + change))"
            ),
        )
        .withColumn(
            "shares",
            F.expr("least(lot.last, sold) - greatest(lot.first, sold + change)"),
        )
    )
    # The inner round removes floating-point error, which could otherwise change how ties are rounded.
    prices = {"cost": "lot.price", "proceeds": "price", "gain": "(price - lot.price)"}
    amounts = [
        f"round(round(shares * {price}, 7), 4) AS {name}"
        for name, price in prices.items()
    ]
    return matched_lots.selectExpr(
        *_POSITION_KEY, "date AS sale_date", "lot.date AS lot_date", "shares", *amounts
    )


def realised_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost, proceeds and gain per sale and matched purchase lot, in the listing currency."""
    return match_lots_fifo(
        infer_trades(
            build_position_snapshots(Inputs(spark, data_dir).snapshots("stock"))
        )
    )
