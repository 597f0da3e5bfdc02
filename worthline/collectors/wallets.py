"""Parse wallet responses of all five kinds into priced coins in a single pass over the feed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.collectors.screening import (
    BAD_NUMBER,
    MISSING_LOOKUP,
    UNREADABLE,
    select_candidates,
)
from worthline.functions.choices import case_sql
from worthline.functions.money import round_amount
from worthline.functions.text import to_number
from worthline.functions.utc import utc_date
from worthline.operators.prices import with_quotes
from worthline.sources.chain_lookups import with_pools, with_tokens
from worthline.sources.wallet_bodies import KINDS, explode_coins, parse_bodies

# Holdings at or below this value (in the owner's currency, before rounding) are treated as dust.
DUST_LIMIT = 1

WALLET_JOBS = {
    "exchange": "exchange_wallet_collect",
    "evm": "evm_wallet_collect",
    "solana": "solana_wallet_collect",
    "cosmos": "cosmos_wallet_collect",
    "pools": "pool_collect",
}


@dataclass(frozen=True)
class WalletRules:
    """Rules for one wallet kind, as SQL expressions over a coin row, its lookups and its quote.

    `number` is the coin's raw amount if that is numeric. A coin whose `quote_symbol` is null, or has no
    quote, gets a null `price` and is dropped.
    """

    amount: str = "number"
    quote_symbol: str = "symbol"
    kept: str = f"amount * price > {DUST_LIMIT}"
    lacks_lookup: str = "false"
    needs_number: str = "price IS NOT NULL"
    source: str = "source"
    name: str = "quote_name"
    symbol: str = "quote_symbol"
    type: str = "'Balance'"
    precedence: str = "struct('' AS text, CAST(position AS double) AS number)"


RULES = {
    "exchange": WalletRules(needs_number="true"),
    "evm": WalletRules(
        amount="number / power(10, coalesce(decimals, 0))",
        quote_symbol="if(possible_spam, NULL, symbol)",
        kept=f"amount * price > {DUST_LIMIT} OR price = 0",
        source="concat(source, ' ', upper(chain))",
    ),
    "solana": WalletRules(),
    "cosmos": WalletRules(
        amount="try_divide(number, power(10, coalesce(token.exponent, 0)))",
        quote_symbol="token.symbol",
        lacks_lookup="denom_symbol IS NOT NULL AND token.name IS NULL",
        name="token.name",
        # Pages are unordered, so a coin's list position cannot determine precedence.
        precedence="struct(denom AS text, amount AS number)",
    ),
    "pools": WalletRules(
        # A pool share is valued at twice its portion of the pool's second coin, which has six decimals.
        amount="number * multiplier * 2 / 1e6",
        quote_symbol="second_symbol",
        lacks_lookup="first_symbol IS NULL OR second_symbol IS NULL OR multiplier IS NULL",
        needs_number="true",
        name="concat(first_symbol, ' / ', second_symbol, ' Pool')",
        symbol="concat(first_symbol, '/', second_symbol)",
        type="'DeFi'",
    ),
}


def price_coins(
    payloads: DataFrame,
    quote_book: DataFrame,
    lookups: DataFrame | None,
    kinds: Sequence[str],
) -> DataFrame:
    """Return every coin in fetches of the given kinds, with its scaled `amount` and its quote in `owner_currency`.

    `lookups` is required only for the cosmos and pools kinds.
    """
    fetches = payloads.filter(F.col("kind").isin(*kinds)).withColumn(
        "fetch_day", utc_date("fetched_at")
    )
    coins = explode_coins(parse_bodies(fetches, kinds)).withColumn(
        "number", to_number(F.col("raw_amount"))
    )
    if "cosmos" in kinds:
        coins = with_tokens(coins, lookups)
    if "pools" in kinds:
        coins = with_pools(coins, lookups)
    scaled_coins = coins.withColumns(
        {
            rule: F.expr(_rule_by_kind_sql(rule, kinds))
            for rule in ("amount", "quote_symbol")
        }
    )
    return with_quotes(scaled_coins, quote_book)


def build_coin_candidates(
    payloads: DataFrame,
    quote_book: DataFrame,
    lookups: DataFrame | None,
    kinds: Sequence[str] = KINDS,
) -> DataFrame:
    """Build candidate coin rows for the given kinds. EVM fetches without a chain have no source and are dropped."""
    fetch_exprs = {
        "job": case_sql("kind", {kind: f"'{WALLET_JOBS[kind]}'" for kind in kinds}),
        "fetch_source": "source",
        "source": _rule_by_kind_sql("source", kinds),
        "type": _rule_by_kind_sql("type", kinds),
    }
    coin_exprs = {
        **{
            rule: _rule_by_kind_sql(rule, kinds)
            for rule in ("kept", "name", "symbol", "precedence")
        },
        "fault": f"""
            CASE
                WHEN NOT readable THEN '{UNREADABLE}'
                WHEN position IS NULL THEN NULL
                WHEN {_rule_by_kind_sql("lacks_lookup", kinds)} THEN '{MISSING_LOOKUP}'
                WHEN number IS NULL AND {_rule_by_kind_sql("needs_number", kinds)} THEN '{BAD_NUMBER}'
            END
        """,
        "current_value": "price",
        "currency": "owner_currency",
        # One row per page is enough to check that a paginated fetch is complete.
        "page_key": "if(kind = 'cosmos' AND coalesce(position, 1) = 1, page_key, NULL)",
    }
    fetches = _with_sql_columns(
        payloads.filter("kind != 'evm' OR chain IS NOT NULL"), fetch_exprs
    )
    coins = _with_sql_columns(
        price_coins(fetches, quote_book, lookups, kinds), coin_exprs
    )
    valued_coins = coins.withColumn("portfolio_value", round_amount("amount * price"))
    return select_candidates(
        valued_coins,
        "crypto",
        "crypto",
        extra=["page_key", "next_key"] if "cosmos" in kinds else [],
    )


def _rule_by_kind_sql(rule: str, kinds: Sequence[str]) -> str:
    """Build SQL that evaluates a rule according to each row's wallet kind.

    Kinds with the same expression as the first kind share the default branch. This keeps Spark's generated
    code for a coin below the JVM's size limit for JIT compilation.
    """
    sql_by_kind = {kind: getattr(RULES[kind], rule) for kind in kinds}
    default_sql = sql_by_kind[kinds[0]]
    return case_sql(
        "kind",
        {kind: sql for kind, sql in sql_by_kind.items() if sql != default_sql},
        default_sql,
    )


def _with_sql_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})
