"""Parse the account lists in bank API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthline.functions.text import null_if_empty, to_number
from worthline.sources.schemas import ACCOUNT_VARIANTS

DEFAULT_ACCOUNT_CURRENCY = "EUR"


def first_variant(element: Column) -> Column:
    """Return the first non-null account variant in a list element."""
    return F.coalesce(*[element[variant] for variant in ACCOUNT_VARIANTS])


def is_active(account: Column) -> Column:
    """Return whether the account's status is exactly ACTIVE."""
    return account["status"].eqNullSafe("ACTIVE")


def account_currency(account: Column) -> Column:
    """Return the balance currency, falling back to the account currency and then to EUR."""
    currencies = (
        null_if_empty(account["balance"]["currency"]),
        null_if_empty(account["currency"]),
    )
    return F.coalesce(*currencies, F.lit(DEFAULT_ACCOUNT_CURRENCY))


def explode_accounts(payloads: DataFrame) -> DataFrame:
    """Explode `accounts` into one flat row per element. A null or empty list yields one row with a null `position`.

    `description`, `iban`, `balance`, `balance_currency` and `account_currency` are null if missing or invalid.
    `currency` coalesces the last two, defaulting to EUR. `listed` is false if the API call failed.
    """
    passthrough_columns = [name for name in payloads.columns if name != "accounts"]
    element = F.col("element")
    account = F.col("account")
    exploded = payloads.select(
        *passthrough_columns,
        F.isnotnull("accounts").alias("listed"),
        F.posexplode_outer("accounts").alias("index", "element"),
    ).withColumn("account", first_variant(element))

    first_iban = F.get(
        F.filter(account["alias"], lambda alias: alias["type"] == "IBAN"), 0
    )
    return exploded.select(
        *passthrough_columns,
        "listed",
        (F.col("index") + 1).alias("position"),
        F.coalesce(
            *[F.when(element[name].isNotNull(), name) for name in ACCOUNT_VARIANTS]
        ).alias("variant"),
        is_active(account).alias("active"),
        null_if_empty(account["description"]).alias("description"),
        first_iban["value"].alias("iban"),
        to_number(account["balance"]["value"]).alias("balance"),
        null_if_empty(account["balance"]["currency"]).alias("balance_currency"),
        null_if_empty(account["currency"]).alias("account_currency"),
        account_currency(account).alias("currency"),
    )
