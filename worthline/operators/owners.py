"""Per-owner settings and their defaults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthline.functions.choices import case_sql
from worthline.operators.relational import skew_safe_join
from worthline.sources.schemas import CATEGORIES

DEFAULT_CURRENCY = "EUR"

# Display labels for the three categories and their total.
DEFAULT_LABELS = {
    "bank": "bank-accounts",
    "stock": "stocks",
    "crypto": "crypto",
    "total": "total",
}


def with_owner_currency(df: DataFrame, configs: DataFrame) -> DataFrame:
    """Add `owner_currency`, the preferred display currency of the row's owner."""
    preferences = configs.selectExpr("owner_id", "preferred_currency AS owner_currency")
    joined = skew_safe_join(
        df, preferences.filter(f"owner_currency != '{DEFAULT_CURRENCY}'"), ["owner_id"]
    )
    return joined.withColumn(
        "owner_currency", F.coalesce("owner_currency", F.lit(DEFAULT_CURRENCY))
    )


def label_sql(name: str) -> str:
    """Return SQL for the owner's label for a category or the total. Rows must be joined with the configs."""
    return f"coalesce({name}_label, '{DEFAULT_LABELS[name]}')"


def category_label_sql() -> str:
    """Return SQL that maps the row's `category` to the owner's label."""
    return case_sql(
        "category", {category: label_sql(category) for category in CATEGORIES}
    )


def is_flag_set(flag: str) -> Column:
    """Check whether a configuration flag is true, treating null as false."""
    return F.col(flag).eqNullSafe(True)
