"""Transform broker portfolios into share positions, and broker totals into cash balances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.collectors.screening import (
    BAD_NUMBER,
    MISSING_ENTRY,
    MISSING_LOOKUP,
    UNREADABLE,
    select_candidates,
)
from worthline.functions.money import round_amount
from worthline.functions.text import to_number
from worthline.operators.fx import (
    BASE_CURRENCY,
    apply_conversion,
    conversion_fails,
    skip_conversion,
    with_conversion,
)
from worthline.operators.owners import with_owner_currency
from worthline.operators.relational import broadcast_if_small, skew_safe_join
from worthline.sources.broker_entries import explode_positions, is_held, get_last_entry
from worthline.sources.schemas import POSITION_AMOUNT_COLUMNS

POSITIONS_JOB = "broker_positions_collect"
CASH_JOB = "broker_cash_collect"

# The account name for broker cash, and the `totals` entries that hold its amount and currency.
CASH_ACCOUNT_NAME = "Flatex"
CASH_ENTRY = "totalCash"
CASH_CURRENCY_ENTRY = "cashFundCompensationCurrency"


def build_position_candidates(
    payloads: DataFrame, products: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build a candidate row for each whole-share position, valued in EUR regardless of the owner's currency.

    Per-share prices stay in the listing currency, as does the position value if that currency has no FX rate.
    """
    positions = (
        explode_positions(payloads)
        .join(broadcast_if_small(products), "product_id", "left")
        .join(broadcast_if_small(rates.select("currency", "rate")), "currency", "left")
        .withColumnRenamed("currency", "original_currency")
        .withColumns(
            {"kept": is_held(), "amount": F.col("quantity").try_cast("bigint")}
        )
    )
    is_kept = F.col("kept")
    price = F.col("price")
    no_rate = F.isnull("rate")
    failure_reason = (
        F.when(~F.col("listed"), UNREADABLE)
        .when(is_kept & F.isnull("name"), MISSING_LOOKUP)
        .when(
            F.isnotnull("position") & F.isnull("quantity")
            | is_kept & F.expr("amount * price IS NULL"),
            BAD_NUMBER,
        )
    )
    valued_positions = positions.withColumns(
        {
            "job": F.lit(POSITIONS_JOB),
            "fetch_source": F.col("source"),
            "fault": failure_reason,
            "precedence": F.col("position"),
            "purchase_value": F.col("break_even_price"),
            "current_value": price,
            "portfolio_value": round_amount("amount * price / coalesce(rate, 1)"),
            "currency": F.when(no_rate, F.col("original_currency")).otherwise(
                BASE_CURRENCY
            ),
            "original_purchase_value": F.when(no_rate, F.col("break_even_price")),
            "original_current_value": F.when(no_rate, price),
            "original_portfolio_value": round_amount("amount * price"),
        }
    )
    return select_candidates(valued_positions, "broker", "stock")


def convert_mixed_currency_fetches(
    positions: DataFrame, configs: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert staged position candidates to the owner's currency, for fetches that are not entirely in EUR.

    `gate_open` flags those fetches. A null in any amount that needs conversion fails the fetch with `BAD_NUMBER`.
    """
    mixed_fetches = positions.filter(
        f"kept AND currency != '{BASE_CURRENCY}'"
    ).selectExpr("fetch_id", "true AS gate_open")
    flagged = skew_safe_join(positions, mixed_fetches.distinct(), ["fetch_id"]).fillna(
        {"gate_open": False}
    )
    positions_with_fx = with_conversion(
        with_owner_currency(flagged, configs), rates, "owner_currency"
    )
    positions_with_fx = skip_conversion(
        positions_with_fx, F.expr("(gate_open AND kept) IS NOT TRUE")
    )
    validated = positions_with_fx.withColumn(
        "fault",
        F.coalesce(
            "fault", F.when(conversion_fails(POSITION_AMOUNT_COLUMNS), BAD_NUMBER)
        ),
    )
    return apply_conversion(
        validated, POSITION_AMOUNT_COLUMNS, "owner_currency"
    ).select(*positions.columns, "gate_open")


def build_cash_candidates(payloads: DataFrame, rates: DataFrame) -> DataFrame:
    """Build a cash candidate row for each fetch, converted to the payload's `owner_currency`.

    Cash is collected even if the fetch's positions are invalid. Cash in EUR is never converted.
    """
    entries = payloads.withColumns(
        {
            "cash": get_last_entry("totals", CASH_ENTRY),
            "cash_currency": get_last_entry("totals", CASH_CURRENCY_ENTRY),
        }
    )
    cash = entries.withColumns(
        {
            "balance": to_number(F.col("cash.value")),
            "currency": F.col("cash_currency.value"),
        }
    )
    cash_with_fx = with_conversion(cash, rates, "owner_currency")
    failure_reason = (
        F.when(F.isnull("totals"), UNREADABLE)
        .when(F.isnull("cash") | F.isnull("currency"), MISSING_ENTRY)
        .when(conversion_fails(["balance"]), BAD_NUMBER)
    )
    candidates = skip_conversion(
        cash_with_fx, F.col("currency") == BASE_CURRENCY
    ).withColumns(
        {
            "job": F.lit(CASH_JOB),
            "fetch_source": F.col("source"),
            "fault": failure_reason,
            "kept": F.lit(True),
            "position": F.lit(1),
            "precedence": F.lit(1),
            "name": F.lit(CASH_ACCOUNT_NAME),
        }
    )
    return select_candidates(
        apply_conversion(candidates, ["balance"], "owner_currency"), "broker", "bank"
    )
