"""Audits of bank account ingestion and currency conversion. Both reports expect deduplicated fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.operators import fx
from worthline.operators.owners import with_owner_currency
from worthline.sources.bank_accounts import explode_accounts
from worthline.sources.inputs import Inputs

FINDING_CONDITIONS = {
    "no_variant": "variant IS NULL",
    "inactive": "variant IS NOT NULL AND NOT active",
    "name_fallback": "active AND description IS NULL",
    "no_iban": "active AND iban IS NULL",
    "balance_zeroed": "active AND balance IS NULL",
    "account_currency": "active AND balance_currency IS NULL AND account_currency IS NOT NULL",
    "default_currency": "active AND balance_currency IS NULL AND account_currency IS NULL",
}


def find_account_issues(fetches: DataFrame) -> DataFrame:
    """Return one row per fetched account and issue that causes ingestion to skip it or apply a default."""
    findings = F.array(
        *[
            F.when(F.expr(condition), finding)
            for finding, condition in FINDING_CONDITIONS.items()
        ]
    )
    return (
        explode_accounts(fetches)
        .filter("position IS NOT NULL")
        .select(
            "fetch_id",
            "position",
            F.explode(findings).alias("finding"),
            "owner_id",
            "variant",
        )
        .filter("finding IS NOT NULL")
    )


def count_conversion_outcomes(
    fetches: DataFrame, owner_configs: DataFrame, rates: DataFrame
) -> DataFrame:
    """Count active accounts per fetch that need no conversion, are converted, or have no exchange rate."""
    accounts = fx.with_conversion(
        explode_accounts(with_owner_currency(fetches, owner_configs)),
        rates,
        "owner_currency",
    )
    outcome = F.when(F.col("active"), F.col("conversion"))
    unsupported_currencies = F.collect_set(
        F.when(outcome == fx.UNSUPPORTED, F.col("currency"))
    )
    return accounts.groupBy("fetch_id", "owner_id", "date").agg(
        *[
            F.count_if(outcome == name).alias(name)
            for name in (fx.SAME, fx.CONVERTED, fx.UNSUPPORTED)
        ],
        F.sort_array(unsupported_currencies).alias("unsupported_currencies"),
    )


def bank_account_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bank accounts that are skipped or given default values during ingestion."""
    return find_account_issues(Inputs(spark, data_dir).answers("bank"))


def fx_conversion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count currency conversion outcomes for each bank fetch."""
    inputs = Inputs(spark, data_dir)
    rates = fx.get_latest_rates(inputs.read("fx_rates"))
    return count_conversion_outcomes(
        inputs.answers("bank"), inputs.read("owner_configs"), rates
    )
