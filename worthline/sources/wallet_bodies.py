"""The JSON bodies that the five kinds of wallet provider answer with, read into one shape."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.functions.choices import case_sql
from worthline.functions.strict_json import parse_json_sql, with_struct_fields

# The common shape of a listed coin. A kind leaves the fields it does not send null.
COIN_SCHEMA = {
    "symbol": "string",
    "token_name": "string",
    "denom": "string",
    "raw_amount": "string",
    "decimals": "int",
    "possible_spam": "boolean",
}


@dataclass(frozen=True)
class BodyFormat:
    """Where one kind of body keeps its list of coins, and what the list's elements look like."""

    list_field: str | None
    element: Mapping[str, str]
    coin_paths: Mapping[str, str]
    paged: bool = False

    def schema(self, element_type: str | None = None) -> str:
        """The body's declared type, optionally with another type for its elements."""
        declared = ", ".join(
            f"{name}: {data_type}" for name, data_type in self.element.items()
        )
        elements = f"array<{element_type or f'struct<{declared}>'}>"
        cursor = ", pagination: struct<next_key: string>" if self.paged else ""
        return (
            f"struct<{self.list_field}: {elements}{cursor}>"
            if self.list_field
            else elements
        )

    def list_sql(self) -> str:
        """SQL for the list inside the parsed `document`."""
        return f"document.{self.list_field}" if self.list_field else "document"


FORMATS = {
    "exchange": BodyFormat(
        list_field="accounts",
        element={"available_balance": "struct<value: string, currency: string>"},
        coin_paths={
            "symbol": "available_balance.currency",
            "raw_amount": "available_balance.value",
        },
    ),
    "evm": BodyFormat(
        list_field=None,
        element={
            "symbol": "string",
            "name": "string",
            "decimals": "int",
            "possible_spam": "boolean",
            "balance": "string",
        },
        coin_paths={
            "symbol": "symbol",
            "token_name": "name",
            "decimals": "decimals",
            "possible_spam": "possible_spam",
            "raw_amount": "balance",
        },
    ),
    "solana": BodyFormat(
        list_field="tokens",
        element={"symbol": "string", "amount": "string"},
        coin_paths={"symbol": "symbol", "raw_amount": "amount"},
    ),
    "cosmos": BodyFormat(
        list_field="balances",
        element={"denom": "string", "amount": "string"},
        coin_paths={"denom": "denom", "raw_amount": "amount"},
        paged=True,
    ),
    "pools": BodyFormat(
        list_field="total_delegated_coins",
        element={"denom": "string", "amount": "string"},
        coin_paths={"denom": "denom", "raw_amount": "amount"},
    ),
}
KINDS = tuple(FORMATS)

# The kinds whose coins carry their own symbol, and those that need the chain's lookups to make sense of a denom.
SYMBOL_KINDS = ("exchange", "evm", "solana")
CHAIN_KINDS = ("cosmos", "pools")

FIRST_PAGE_KEY = ""


def parse_bodies(payloads: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Replace `body` by `readable`, `coins` and `next_key`, in one pass over a mix of kinds.

    A body is unreadable if it is null, is not valid JSON as a whole, lacks its list, or is of another kind
    than those given.
    """
    parsed = case_sql("kind", {kind: _parse_page_sql(FORMATS[kind]) for kind in kinds})
    return (
        with_struct_fields(payloads, parsed)
        .drop("body")
        .withColumn("readable", F.isnotnull("coins"))
    )


def explode_coins(bodies: DataFrame) -> DataFrame:
    """One row per listed coin; an unreadable or empty body leaves one row with a null `position`.

    `present` is false for a null element.
    """
    header = [name for name in bodies.columns if name != "coins"]
    return bodies.select(
        *header, F.posexplode_outer("coins").alias("index", "coin")
    ).selectExpr(
        *header, "index + 1 AS position", "coin IS NOT NULL AS present", "coin.*"
    )


def extract_evm_tokens(answers: DataFrame) -> DataFrame:
    """One row per token listed in the readable evm answers."""
    return explode_coins(parse_bodies(answers.filter("kind = 'evm'"), ["evm"])).filter(
        "present"
    )


def _parse_page_sql(body: BodyFormat) -> str:
    fields = {
        name: f"CAST(NULL AS {data_type})" for name, data_type in COIN_SCHEMA.items()
    }
    fields |= {name: f"element.{path}" for name, path in body.coin_paths.items()}
    coin = ", ".join(f"{field} AS {name}" for name, field in fields.items())
    coins = f"transform({body.list_sql()}, element -> if(element IS NULL, NULL, struct({coin})))"
    next_key = "document.pagination.next_key" if body.paged else "CAST(NULL AS string)"
    return parse_json_sql(
        "body", body.schema(), f"struct({coins} AS coins, {next_key} AS next_key)"
    )
