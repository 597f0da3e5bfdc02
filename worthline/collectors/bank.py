"""Transform bank account lists into balances in the owner's currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.collectors.screening import UNREADABLE, select_candidates
from worthline.operators.fx import apply_conversion, with_conversion
from worthline.sources.bank_accounts import explode_accounts

BANK_JOB = "bank_collect"


def build_account_candidates(payloads: DataFrame, rates: DataFrame) -> DataFrame:
    """Build a candidate row for each active account, converted to the payload's `owner_currency`.

    Missing names and balances get default values. Invalid accounts are skipped individually; a fetch fails only
    if its response has no account list.
    """
    accounts = explode_accounts(payloads).withColumns(
        {
            "job": F.lit(BANK_JOB),
            "fetch_source": F.col("source"),
            "fault": F.when(~F.col("listed"), UNREADABLE),
            "kept": F.col("active"),
            "precedence": F.col("position"),
            "name": F.coalesce("description", F.concat(F.lit("Account "), "position")),
            "balance": F.coalesce("balance", F.lit(0.0)),
        }
    )
    accounts_with_fx = with_conversion(accounts, rates, "owner_currency")
    return select_candidates(
        apply_conversion(accounts_with_fx, ["balance"], "owner_currency"),
        "bank",
        "bank",
    )
