"""Classify bank accounts by purpose, based on account names and balance activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worthline.functions.text import without_accents
from worthline.operators.holdings import BANK_ACCOUNT_KEY, get_account_balances
from worthline.sources.inputs import Inputs

DAILY_SPENDING = "daily_spending"
BILLS = "bills"
SAVINGS = "savings"
DORMANT, UNKNOWN = "dormant", "unknown"

# Lower-case account name keywords in English, Dutch, German, French and Japanese. The first matching purpose
# takes precedence, so "tax reserve" maps to taxes. A trailing * marks a prefix match.
NAME_KEYWORDS = {
    "broker_cash": "flatex broker* invest* trading depot beleg*",
    "taxes": "tax taxes vat belasting* btw steuer* impôt*",
    BILLS: "bill bills rent mortgage utilities insurance subscription* huur hypothe* miete loyer facture*",
    DAILY_SPENDING: "main everyday daily checking current spending household groceries food café cafe"
    " boodschappen huishoud* haushalt* giro* courant courses",
    "goal_savings": "holiday* vacation trip travel car roof house home renovation wedding study college kids"
    " children gift gifts party parties vakantie* urlaub* vacances auto",
    SAVINGS: "saving savings buffer rainy emergency reserve pension spaar* spar* rücklage* épargne livret 貯金*",
}

# Minimum number of daily balance changes needed to infer behaviour.
MIN_CHANGES = 14
# Minimum share of days with a debit for a spending account.
SPENDING_DAY_SHARE = 0.3
# Minimum share of outflow that recurs monthly for a bills account.
BILLS_OUTFLOW_SHARE = 0.8
# A debit is recurring if another is MONTH_DAYS away (a range, to allow for weekends) and the relative
# difference in amount is at most BILL_VARIATION.
MONTH_DAYS, BILL_VARIATION = (26, 34), 0.2


def infer_purpose_from_name(name: Column) -> Column:
    """Return the purpose matching the name, or null. Ignores case, accents and surrounding digits or symbols."""
    normalised_name = without_accents(F.lower(name))

    def matches_keywords(keywords: str) -> Column:
        pattern = "|".join(keywords.split()).replace("*", r"\p{L}*")
        return F.rlike(
            normalised_name,
            without_accents(F.lit(rf"(?<!\p{{L}})({pattern})(?!\p{{L}})")),
        )

    return F.coalesce(
        *[
            F.when(matches_keywords(keywords), purpose)
            for purpose, keywords in NAME_KEYWORDS.items()
        ]
    )


def compute_account_activity(bank_snapshots: DataFrame) -> DataFrame:
    """Compute each account's debit and credit frequency and the share of its outflow that recurs monthly."""
    debit = F.col("debit")
    account_window = Window.partitionBy(*BANK_ACCOUNT_KEY).orderBy(F.unix_date("date"))
    min_days, max_days = MONTH_DAYS
    adjacent_month_debits = [
        F.collect_list(debit).over(account_window.rangeBetween(*bounds))
        for bounds in ((-max_days, -min_days), (min_days, max_days))
    ]
    changes = (
        get_account_balances(bank_snapshots)
        .withColumn("debit", F.expr("if(change_cents < 0, -change_cents, NULL)"))
        .withColumn("others", F.concat(*adjacent_month_debits))
        .withColumn(
            "recurs",
            F.exists(
                "others", lambda other: F.abs(other - debit) <= BILL_VARIATION * debit
            ),
        )
    )
    return changes.groupBy(*BANK_ACCOUNT_KEY).agg(
        F.count("change_cents").alias("days_compared"),
        F.expr("try_divide(count(debit), count(change_cents))").alias(
            "debit_day_share"
        ),
        F.expr("try_divide(count_if(change_cents > 0), count(change_cents))").alias(
            "credit_day_share"
        ),
        F.expr("try_divide(sum(if(recurs, debit, 0)), sum(debit))").alias(
            "monthly_outflow_share"
        ),
    )


def classify_account_purposes(bank_snapshots: DataFrame) -> DataFrame:
    """Return one row per account with its `purpose`, the `basis` for it, and the name and activity signals.

    Daily spending and monthly bills are reliably detected from balances and override the name. Low-activity
    accounts are indistinguishable by behaviour, so the name is used if it implies a low-activity purpose. When
    name and behaviour conflict, behaviour takes precedence and the basis is `clash`.
    """
    behaviour = (
        F.when(F.col("days_compared") < MIN_CHANGES, UNKNOWN)
        .when(F.col("debit_day_share") >= SPENDING_DAY_SHARE, DAILY_SPENDING)
        .when(F.col("monthly_outflow_share") >= BILLS_OUTFLOW_SHARE, BILLS)
        .when(F.col("debit_day_share") + F.col("credit_day_share") == 0, DORMANT)
        .otherwise(SAVINGS)
    )
    activity = compute_account_activity(bank_snapshots)
    signals = activity.withColumns(
        {"named_as": infer_purpose_from_name(F.col("name")), "used_as": behaviour}
    )
    named_as = F.col("named_as")
    used_as = F.col("used_as")
    prefer_behaviour = used_as.isin(DAILY_SPENDING, BILLS) | named_as.isin(
        DAILY_SPENDING, BILLS
    ) & (used_as != UNKNOWN)
    purpose = F.when(prefer_behaviour, used_as).otherwise(F.coalesce(named_as, used_as))
    basis = (
        F.when(named_as == used_as, "both")
        .when(purpose == named_as, "name")
        .when(named_as.isNotNull(), "clash")
        .when(purpose != UNKNOWN, "behaviour")
        .otherwise("none")
    )
    metric_cols = [name for name in activity.columns if name not in BANK_ACCOUNT_KEY]
    return signals.select(
        *BANK_ACCOUNT_KEY,
        purpose.alias("purpose"),
        basis.alias("basis"),
        named_as,
        used_as,
        *metric_cols,
    )


def account_purpose_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify bank accounts by purpose, such as daily spending, bills or savings."""
    return classify_account_purposes(Inputs(spark, data_dir).snapshots("bank"))
