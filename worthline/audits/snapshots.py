"""Data quality audits for issues in the stored snapshots that would lead to incorrect totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.money import sum_money
from worthline.operators import fx
from worthline.operators.holdings import SERIES_KEY
from worthline.operators.owners import with_owner_currency
from worthline.operators.relational import scalar_aggregate, union_all
from worthline.operators.sieve import BloomFilter
from worthline.operators.timeline import date_window
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import SNAPSHOT_KEY, VALUE_COLUMN


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count keys with nulls, conflicting rows or exact duplicates, per category, owner and date."""
    versions = union_all(
        _prefilter_key_violations(df)
        .groupBy(*df.columns)
        .count()
        .selectExpr(
            f"'{category}' AS category",
            *SNAPSHOT_KEY,
            "count",
            f"{VALUE_COLUMN[category]} AS value",
        )
        for category, df in tables.items()
    )
    key_stats = versions.groupBy("category", *SNAPSHOT_KEY).agg(
        F.count("*").alias("versions"),
        F.sum("count").alias("rows"),
        F.expr("sum(value * count)").alias("value"),
    )
    violation_type = (
        F.when(F.isnull("source") | F.isnull("name"), "null_key")
        .when(F.col("versions") > 1, "conflict")
        .when(F.col("rows") > 1, "copies")
    )
    return (
        key_stats.withColumn("fault", violation_type)
        .filter("fault IS NOT NULL")
        .groupBy("category", "owner_id", "date", "fault")
        .agg(
            F.count("*").alias("key_count"),
            F.sum("rows").alias("row_count"),
            sum_money("value").alias("affected_value"),
        )
    )


def find_date_gaps(holdings: DataFrame) -> DataFrame:
    """Return the date ranges in which a source has no snapshots, up to the latest date of any holding."""
    daily_totals = (
        holdings.filter("source IS NOT NULL")
        .groupBy(*SERIES_KEY, "date")
        .agg(sum_money("value").alias("last_value"))
        .withColumn("resumed", F.lead("date").over(date_window(*SERIES_KEY)))
    )
    gap_end = F.coalesce(
        F.date_sub("resumed", 1), scalar_aggregate(holdings, F.max("date"))
    )
    return (
        daily_totals.withColumn("gap_end", gap_end)
        .filter("gap_end > date")
        .selectExpr(
            *SERIES_KEY,
            "date_add(date, 1) AS gap_start",
            "gap_end",
            "datediff(gap_end, date) AS gap_days",
            "resumed IS NULL AS ongoing",
            "last_value",
        )
    )


def find_mixed_currency_totals(
    holdings: DataFrame, configs: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return daily totals that include foreign currency amounts, both as reported and after conversion."""
    holdings_with_fx = fx.with_conversion(
        with_owner_currency(holdings, configs), rates, "owner_currency"
    )
    return (
        holdings_with_fx.withColumn("corrected", fx.converted("value"))
        .groupBy("owner_id", "date", "category")
        .agg(
            sum_money("value").alias("reported_total"),
            F.count_if(F.col("conversion") != fx.SAME).alias("foreign_rows"),
            F.count_if(F.col("conversion") == fx.UNSUPPORTED).alias(
                "unconvertible_rows"
            ),
            sum_money("corrected").alias("corrected_total"),
        )
        .filter("foreign_rows > 0")
    )


def find_account_renames(bank_snapshots: DataFrame) -> DataFrame:
    """Return the dates on which an IBAN's account name changes, ignoring dates on which it has multiple names."""
    account_key = ("owner_id", "source", "iban")
    daily_names = (
        bank_snapshots.filter("source IS NOT NULL AND name IS NOT NULL AND iban != ''")
        .groupBy(*account_key, "date")
        .agg(F.min("name").alias("new_name"), F.max("name").alias("last_name"))
        .filter("new_name = last_name")
    )
    return daily_names.select(
        *account_key,
        "date",
        F.lag("date").over(date_window(*account_key)).alias("previous_date"),
        F.lag("new_name").over(date_window(*account_key)).alias("old_name"),
        "new_name",
    ).filter("old_name != new_name")


def snapshot_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshot keys that break the merge: null keys never match, and duplicate keys inflate totals."""
    return find_key_violations(Inputs(spark, data_dir).snapshot_tables())


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date gaps in each source's snapshots, including gaps that are still ongoing."""
    return find_date_gaps(Inputs(spark, data_dir).holdings())


def mixed_currency_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily totals that mix currencies, along with their corrected values."""
    inputs = Inputs(spark, data_dir)
    return find_mixed_currency_totals(
        inputs.holdings(),
        inputs.read("owner_configs"),
        fx.get_latest_rates(inputs.read("fx_rates")),
    )


def account_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report renamed bank accounts, whose history is split because the name is part of the snapshot key."""
    return find_account_renames(Inputs(spark, data_dir).snapshots("bank"))


def _prefilter_key_violations(df: DataFrame) -> DataFrame:
    """Return rows with a null key column or a duplicate key, plus a few Bloom filter false positives.

    For all other rows, only the key hash is shuffled.
    """
    is_suspect = F.expr(
        "count(*) > 1 OR bool_or(source IS NULL OR name IS NULL) AS suspect"
    )
    suspect_hashes = (
        df.groupBy(F.xxhash64(*SNAPSHOT_KEY))
        .agg(is_suspect)
        .filter("suspect")
        .drop("suspect")
    )
    return BloomFilter.of_hashes(suspect_hashes, SNAPSHOT_KEY).candidates(df)
