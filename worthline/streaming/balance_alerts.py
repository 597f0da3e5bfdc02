"""Alerts for sharp drops in a bank login's total EUR balance between consecutive fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.functions.money import from_cents, to_cents
from worthline.functions.text import to_number
from worthline.functions.utc import utc_date
from worthline.operators.timeline import with_next_event
from worthline.sources.bank_accounts import account_currency, first_variant, is_active
from worthline.streaming.ledger import Monitor

# A drop must meet both the absolute and the percentage threshold to trigger an alert.
MIN_DROP_CENTS = 5000
MIN_DROP_PCT = 10

# Sentinel date for an account's latest fetch, which stays open indefinitely until the next one arrives.
_OPEN_END_DATE = "9999-12-31"


def fetch_balances(payloads: DataFrame) -> DataFrame:
    """Sum the active EUR account balances of each fetch into `cents`. Fetches without any are dropped."""
    accounts = F.filter(
        F.transform("accounts", first_variant),
        lambda account: is_active(account) & (account_currency(account) == "EUR"),
    )
    balances = F.transform(
        accounts, lambda account: to_number(account["balance"]["value"])
    )
    null_double = F.lit(None).cast("double")
    total = F.aggregate(
        balances,
        null_double,
        lambda acc, balance: F.coalesce(acc + balance, acc, balance),
    )
    return payloads.select(
        utc_date("fetched_at").alias("day"),
        "account_id",
        "fetched_at",
        "fetch_id",
        to_cents(total).alias("cents"),
    ).filter("cents IS NOT NULL")


def link_fetches(facts: DataFrame) -> DataFrame:
    """Link each fetch to its account's `next` fetch and assign it to that fetch's `day` partition.

    This ensures that a new fetch's predecessor is always in a reprocessed partition, however old it is.
    """
    fetches = facts.drop("day").distinct()
    linked = with_next_event(
        fetches, ["account_id"], ["fetched_at", "fetch_id", "cents"]
    )
    return linked.withColumn(
        "day", F.coalesce(utc_date("next.fetched_at"), F.to_date(F.lit(_OPEN_END_DATE)))
    )


def sharp_drops(linked: DataFrame) -> DataFrame:
    """Return the fetches whose drop from a positive previous balance meets both alert thresholds."""
    prev_cents = F.col("cents")
    drop_cents = F.col("cents") - F.col("next.cents")
    is_sharp_drop = (
        (prev_cents > 0)
        & (drop_cents >= MIN_DROP_CENTS)
        & (drop_cents * 100 >= prev_cents * MIN_DROP_PCT)
    )
    return linked.filter(is_sharp_drop).select(
        "day",
        "next.fetch_id",
        "account_id",
        "next.fetched_at",
        from_cents("next.cents").alias("balance"),
        F.col("fetch_id").alias("previous_fetch_id"),
        from_cents("cents").alias("previous_balance"),
    )


BALANCE_ALERTS = Monitor(
    ("bank_payloads",),
    ("account_id",),
    fetch_balances,
    sharp_drops,
    refile=link_fetches,
)
