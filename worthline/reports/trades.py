"""Buys, sells and transfers, as far as they can be inferred from consecutive snapshots."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.money import from_cents
from worthline.operators.holdings import (
    INVESTMENT_CATEGORIES,
    HOLDING_KEY,
    SERIES_KEY,
    get_account_balances,
    apply_per_holding,
    union_holdings,
)
from worthline.operators.relational import number_rows, skew_safe_join
from worthline.operators.skew import apply_per_key
from worthline.operators.timeline import date_window, previous_day_value
from worthline.sources.inputs import Inputs
from worthline.sources.scratch import Scratch

AMOUNT_DECIMALS = 6
MIN_TRANSFER_CENTS = 1000


def build_share_intervals(stock: DataFrame) -> DataFrame:
    """Collapse consecutive days with an unchanged share count into `valid_from`/`valid_to` intervals per position."""
    series_key = ["owner_id", "source"]
    position_key = ["owner_id", "source", "name"]
    position_window = date_window(*position_key)

    def collapse_to_intervals(df: DataFrame) -> DataFrame:
        is_interval_start = ~F.col("amount").eqNullSafe(
            previous_day_value("amount", position_window)
        )
        return (
            df.distinct()
            .groupBy(*position_key, "date")
            .agg(F.sum("amount").alias("amount"))
            .withColumn("start", F.when(is_interval_start, F.col("date")))
            .withColumn("valid_from", F.max("start").over(position_window))
            .groupBy(*position_key, "valid_from", "amount")
            .agg(F.max("date").alias("valid_to"))
        )

    valid_df = stock.dropna(subset=["source", "name", "amount"])
    last_dates = valid_df.groupBy(*series_key).agg(F.max("date").alias("last_date"))
    return skew_safe_join(
        apply_per_key(valid_df, position_key, collapse_to_intervals),
        last_dates,
        series_key,
    ).selectExpr(
        *position_key,
        "valid_from",
        "valid_to",
        "amount",
        "valid_to = last_date AS is_current",
    )


def run_edges(holdings: DataFrame) -> DataFrame:
    """Return each position's daily `amount` with lag and lead columns, dropping days inside a run of equal amounts."""
    holding_window = date_window(*HOLDING_KEY)
    amounts = holdings.groupBy(*HOLDING_KEY, "date").agg(
        F.round(F.sum("amount"), AMOUNT_DECIMALS).alias("amount")
    )
    lag_lead_columns = {
        "last_seen": F.lag("date").over(holding_window),
        "last_amount": F.lag("amount").over(holding_window),
        "next_seen": F.lead("date").over(holding_window),
    }
    return amounts.withColumns(lag_lead_columns).filter(
        "NOT (amount <=> last_amount AND datediff(next_seen, last_seen) <=> 2)"
    )


def detect_position_changes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Detect positions opened, closed, increased or decreased between consecutive snapshots of their source.

    `tables` maps categories to snapshot tables; exact duplicates count once. A position can only change at the
    boundaries of a run of equal amounts, so only those rows are joined to the source's snapshot dates.
    """
    valid_tables = {
        category: df.dropna(subset=["source", "name", "amount"])
        for category, df in tables.items()
    }
    edges = apply_per_holding(valid_tables, run_edges)
    series_window = date_window(*SERIES_KEY)
    calendar = (
        union_holdings(valid_tables)
        .select(*SERIES_KEY, "date")
        .distinct()
        .withColumns(
            {
                "before": F.lag("date").over(series_window),
                "after": F.lead("date").over(series_window),
            }
        )
    )
    opened_or_changed_sql = """
        CASE
            WHEN before IS NULL THEN NULL
            WHEN NOT last_seen <=> before THEN 'opened'
            WHEN amount > last_amount THEN 'increased'
            WHEN amount < last_amount THEN 'decreased'
        END
    """
    closed_sql = "CASE WHEN NOT next_seen <=> after THEN 'closed' END"
    changes_sql = f"""
        stack(
            2,
            date, before, {opened_or_changed_sql}, if(last_seen <=> before, last_amount, 0D), amount,
            after, date, {closed_sql}, amount, 0D
        ) AS (date, previous_date, move, old_amount, new_amount)
    """
    return (
        skew_safe_join(edges, calendar, [*SERIES_KEY, "date"])
        .selectExpr(*HOLDING_KEY, changes_sql)
        .filter("move IS NOT NULL")
    )


def transfers(bank: DataFrame, scratch: Scratch) -> DataFrame:
    """Match pairs of an owner's EUR accounts with equal and opposite balance changes on the same day.

    Debits and credits of the same amount are paired one-to-one in order of source and name. Only the few
    amounts that occur in both directions are sorted.
    """
    match_key = ["owner_id", "date", "cents"]
    changes = scratch.stage(
        get_account_balances(bank.filter("currency = 'EUR'"))
        .selectExpr(
            "owner_id",
            "date",
            "source",
            "name",
            "abs(change_cents) AS cents",
            "change_cents > 0 AS rose",
        )
        .filter(F.col("cents") >= MIN_TRANSFER_CENTS)
    )
    matched_keys = (
        changes.groupBy(*match_key)
        .agg(F.expr("min(rose) != max(rose) AS both_ways"))
        .filter("both_ways")
    )
    ranked = number_rows(
        skew_safe_join(changes, matched_keys, match_key, "left_semi"),
        [*match_key, "rose"],
        ["source", "name"],
        scratch,
    )
    account = F.struct("source", "name")
    is_credit = F.col("rose")
    pairs = (
        ranked.groupBy(*match_key, "position")
        .agg(
            F.max(F.when(~is_credit, account)).alias("payer"),
            F.max(F.when(is_credit, account)).alias("payee"),
        )
        .dropna(subset=["payer", "payee"])
    )
    return pairs.withColumn("amount", from_cents("cents")).selectExpr(
        "owner_id",
        "date",
        "payer.source AS from_source",
        "payer.name AS from_name",
        "payee.source AS to_source",
        "payee.name AS to_name",
        "amount",
    )


def holding_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily stock snapshots collapsed into intervals of unchanged share counts."""
    return build_share_intervals(Inputs(spark, data_dir).snapshots("stock"))


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer buys and sells from the stock and crypto snapshots."""
    return detect_position_changes(
        Inputs(spark, data_dir).snapshot_tables(*INVESTMENT_CATEGORIES)
    )


def own_transfer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers between an owner's own accounts, which are neither spending nor income."""
    return transfers(
        Inputs(spark, data_dir).snapshots("bank"), Scratch(spark, "transfers")
    )
