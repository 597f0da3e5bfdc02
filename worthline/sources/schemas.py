"""Input table schemas, declared as mappings from column name to Spark type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

CATEGORIES = ("bank", "stock", "crypto")
FEEDS = ("bank", "broker", "crypto")

# The feeds that populate each category's table. Broker cash counts as a bank balance.
TABLE_FEEDS = {"bank": ("bank", "broker"), "stock": ("broker",), "crypto": ("crypto",)}

_KEY_SCHEMA = {
    "owner_id": "bigint",
    "date": "date",
    "source": "string",
    "name": "string",
}
SNAPSHOT_KEY = tuple(_KEY_SCHEMA)

SNAPSHOT_SCHEMAS: Mapping[str, Schema] = {
    "bank": {
        **_KEY_SCHEMA,
        "iban": "string",
        "balance": "double",
        "currency": "string",
        "original_balance": "double",
        "original_currency": "string",
    },
    "stock": {
        **_KEY_SCHEMA,
        "symbol": "string",
        "amount": "bigint",
        "purchase_value": "double",
        "current_value": "double",
        "portfolio_value": "double",
        "currency": "string",
        "original_purchase_value": "double",
        "original_current_value": "double",
        "original_portfolio_value": "double",
        "original_currency": "string",
    },
    "crypto": {
        **_KEY_SCHEMA,
        "type": "string",
        "symbol": "string",
        "amount": "double",
        "current_value": "double",
        "portfolio_value": "double",
        "currency": "string",
        "original_current_value": "double",
        "original_portfolio_value": "double",
        "original_currency": "string",
    },
}

# The column of each snapshot table that counts towards net worth.
VALUE_COLUMN = {
    "bank": "balance",
    "stock": "portfolio_value",
    "crypto": "portfolio_value",
}

# The monetary columns of a stock position.
POSITION_AMOUNT_COLUMNS = ("purchase_value", "current_value", "portfolio_value")

# Columns identifying the fetch that produced each row. A greater (fetched_at, fetch_id) pair is a newer fetch.
PROVENANCE_SCHEMA = {"fetched_at": "timestamp", "fetch_id": "bigint"}

# The leading metadata columns of every payload. All are non-null.
FETCH_SCHEMA = {
    "fetch_id": "bigint",
    "owner_id": "bigint",
    "account_id": "bigint",
    "source": "string",
    "date": "date",
    "fetched_at": "timestamp",
    "landed_at": "timestamp",
}

# The bank account variants in a payload, in order of precedence.
ACCOUNT_VARIANTS = ("bank", "savings", "joint", "light", "external", "investment")

_ACCOUNT_TYPE = (
    "struct<status: string, description: string, currency: string,"
    " balance: struct<value: string, currency: string>,"
    " alias: array<struct<type: string, value: string>>>"
)
_ACCOUNT_VARIANT_FIELDS = ", ".join(
    f"`{variant}`: {_ACCOUNT_TYPE}" for variant in ACCOUNT_VARIANTS
)
_ENTRIES_TYPE = "array<struct<name: string, value: string>>"

PAYLOAD_SCHEMAS: Mapping[str, Schema] = {
    "bank": {**FETCH_SCHEMA, "accounts": f"array<struct<{_ACCOUNT_VARIANT_FIELDS}>>"},
    "broker": {
        **FETCH_SCHEMA,
        "positions": f"array<struct<id: string, value: {_ENTRIES_TYPE}>>",
        "totals": _ENTRIES_TYPE,
        "iban": "string",
    },
    "crypto": {
        **FETCH_SCHEMA,
        "kind": "string",
        "chain": "string",
        "page_key": "string",
        "body": "string",
    },
}

# Deduplication keys: payload rows that share a key are deliveries of the same response.
RESPONSE_KEYS = {
    "bank": ("fetch_id",),
    "broker": ("fetch_id",),
    "crypto": ("fetch_id", "page_key"),
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "owner_configs": {
        "owner_id": "bigint",
        "preferred_currency": "string",
        "project_id": "string",
        "schema_id": "string",
        "bank_enabled": "boolean",
        "stock_enabled": "boolean",
        "crypto_enabled": "boolean",
        "wallet_key_present": "boolean",
        "bank_label": "string",
        "stock_label": "string",
        "crypto_label": "string",
        "total_label": "string",
        "send_summary": "boolean",
        "report_url": "string",
    },
    "account_registry": {
        "account_id": "bigint",
        "owner_id": "bigint",
        "category": "string",
        "name": "string",
        "type": "string",
        "credential_present": "boolean",
        "wallet_address": "string",
        "chains": "array<string>",
        "network": "string",
    },
    "coin_quotes": {
        "symbol": "string",
        "currency": "string",
        "quoted_at": "timestamp",
        "body": "string",
    },
    "fx_rates": {"currency": "string", "rate_date": "date", "rate": "double"},
    "broker_products": {
        "product_id": "string",
        "name": "string",
        "symbol": "string",
        "currency": "string",
    },
    "chain_lookups": {
        "lookup_key": "string",
        "endpoint": "string",
        "symbol": "string",
        "coins": "array<struct<name: string, symbol: string, exponent: int>>",
        "multiplier": "string",
    },
    "config_files": {"owner_id": "bigint", "text": "string", "env": _ENTRIES_TYPE},
    "rate_files": {"file_id": "bigint", "fetched_at": "timestamp", "text": "string"},
    **{f"{feed}_payloads": schema for feed, schema in PAYLOAD_SCHEMAS.items()},
    **{
        f"{category}_snapshots": schema for category, schema in SNAPSHOT_SCHEMAS.items()
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
