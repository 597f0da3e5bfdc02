"""Per-account outlier detection for daily bank balance changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worthline.functions.money import from_cents
from worthline.operators.holdings import BANK_ACCOUNT_KEY, get_account_balances
from worthline.sources.inputs import Inputs

MIN_CHANGES = 20

# An outlier's deviation from the median must exceed both this amount and this multiple of the MAD.
MIN_DEVIATION_CENTS = 50_000
MAD_MULTIPLIER = 10


def find_outlier_changes(bank_snapshots: DataFrame) -> DataFrame:
    """Find outliers in daily changes using each account's exact median and median absolute deviation (MAD).

    Exact medians are cheap to compute because an account has at most one change per calendar day.
    """
    account_window = Window.partitionBy(*BANK_ACCOUNT_KEY)
    changes = (
        get_account_balances(bank_snapshots)
        .filter("change_cents IS NOT NULL")
        .withColumns(
            {
                "changes": F.count("*").over(account_window),
                "median": F.median("change_cents").over(account_window),
            }
        )
        .filter(F.col("changes") >= MIN_CHANGES)
        .withColumn("distance", F.abs(F.col("change_cents") - F.col("median")))
        .withColumn("mad", F.median("distance").over(account_window))
    )
    return changes.filter(
        f"distance > greatest({MIN_DEVIATION_CENTS}, {MAD_MULTIPLIER} * mad)"
    ).select(
        *BANK_ACCOUNT_KEY,
        "date",
        from_cents("change_cents").alias("change"),
        from_cents("median").alias("median_change"),
        from_cents("mad").alias("mad"),
    )


def balance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily bank balance changes that are outliers relative to the account's history."""
    return find_outlier_changes(Inputs(spark, data_dir).snapshots("bank"))
