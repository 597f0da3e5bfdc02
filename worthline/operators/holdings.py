"""Views of the snapshot tables shared by several reports and models."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.functions.money import to_cents
from worthline.operators.relational import union_all
from worthline.operators.skew import apply_per_key
from worthline.operators.timeline import date_window, previous_day_value
from worthline.sources.schemas import SNAPSHOT_KEY, VALUE_COLUMN

INVESTMENT_CATEGORIES = ("stock", "crypto")

# Key columns for a source's snapshot series, a holding within that series, and a bank account.
SERIES_KEY = ("owner_id", "category", "source")
HOLDING_KEY = (*SERIES_KEY, "name")
BANK_ACCOUNT_KEY = ("owner_id", "source", "name")


def union_holdings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union snapshot tables, keyed by category, into a common schema.

    Each row has `category`, the snapshot key, `value`, `currency`, `original_value` and `original_currency`.
    Stock and crypto rows also have `symbol`, `amount` and the unit `price`.
    """

    def normalize_schema(category: str, df: DataFrame) -> DataFrame:
        value_col = VALUE_COLUMN[category]
        columns = [
            f"{value_col} AS value",
            "currency",
            f"original_{value_col} AS original_value",
            "original_currency",
        ]
        if category in INVESTMENT_CATEGORIES:
            columns += [
                "symbol",
                "CAST(amount AS double) AS amount",
                "current_value AS price",
            ]
        return df.selectExpr(f"'{category}' AS category", *SNAPSHOT_KEY, *columns)

    return union_all(normalize_schema(category, df) for category, df in tables.items())


def apply_per_holding(
    tables: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply per-holding aggregations and window functions to snapshot tables, keyed by category.

    Rows are deduplicated on all of their table's columns, and rows with a null source or name are dropped.
    """

    def transform_table(category: str) -> DataFrame:
        keys = [name for name in HOLDING_KEY if name != "category"]
        return apply_per_key(
            tables[category],
            keys,
            lambda df: transform(union_holdings({category: df.distinct()})),
        )

    return union_all(map(transform_table, tables))


def get_account_balances(bank: DataFrame) -> DataFrame:
    """Return each bank account's `balance` per date, with `change_cents` since the previous calendar day.

    Dates on which an account has conflicting balances are dropped rather than resolved arbitrarily.
    """
    balances = (
        bank.dropna(subset=["source", "name", "balance"])
        .groupBy(*BANK_ACCOUNT_KEY, "date")
        .agg(F.min("balance").alias("balance"), F.max("balance").alias("highest"))
        .filter("balance = highest")
        .drop("highest")
    )
    change = F.col("balance") - previous_day_value(
        "balance", date_window(*BANK_ACCOUNT_KEY)
    )
    return balances.withColumn("change_cents", to_cents(change))
