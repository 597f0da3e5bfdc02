"""Builders for small input tables. All names, addresses and amounts are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from worthline.sources.schemas import TABLE_SCHEMAS, to_ddl

DAY = date(2025, 4, 1)
NOON = datetime(2025, 4, 1, 12, tzinfo=UTC)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write dict rows to a single Parquet file. Omitted columns default to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table])))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    assert set(rows) <= set(TABLE_SCHEMAS)
    for table in TABLE_SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, rows.get(table, []))
    return str(data_dir)


def owner(owner_id: int = 1, **changes) -> dict:
    """Build a valid config row for an owner with a bank account."""
    return {
        "owner_id": owner_id,
        "project_id": "p",
        "schema_id": "s",
        "bank_enabled": True,
        **changes,
    }


def make_registry_row(account_id: int = 1, **changes) -> dict:
    defaults = {
        "owner_id": 1,
        "category": "bank",
        "name": "Main",
        "type": "bunq",
        "credential_present": True,
    }
    return {"account_id": account_id, **defaults, **changes}


def stored(name: str | None = "A", on: int = 0, **columns) -> dict:
    """Build a snapshot row dated `on` days after DAY."""
    return {
        "owner_id": 1,
        "date": day(on),
        "source": "Main",
        "name": name,
        "currency": "EUR",
        **columns,
    }


def make_payload_row(fetch_id: int, minutes: float = 0, **columns) -> dict:
    """Build a payload row fetched `minutes` after noon on DAY."""
    header = {
        "fetch_id": fetch_id,
        "owner_id": 1,
        "account_id": 1,
        "source": "Main",
        "date": DAY,
    }
    return {
        **header,
        "fetched_at": minutes_after_noon(minutes),
        "landed_at": minutes_after_noon(minutes + 1),
        **columns,
    }


def account(
    description: str | None, value: str | None, currency: str | None = "EUR", **changes
) -> dict:
    fields = {
        "status": "ACTIVE",
        "description": description,
        "balance": {"value": value, "currency": currency},
    }
    return {"bank": {**fields, **changes}}


def entries(*pairs: tuple[str | None, str | None], **fields: str | None) -> list[dict]:
    return [{"name": name, "value": value} for name, value in (*pairs, *fields.items())]


def position(product_id: str, size: str | None, price: str | None = "10") -> dict:
    return {
        "id": product_id,
        "value": entries(positionType="PRODUCT", size=size, price=price),
    }


def make_wallet_payload(
    fetch_id: int, kind: str, body: object, minutes: float = 0, **columns
) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return make_payload_row(
        fetch_id, minutes, **{"kind": kind, "page_key": "", "body": text, **columns}
    )


def page(
    fetch_id: int, key: str, next_key: str | None, minutes: float = 0, **balances: str
) -> dict:
    """Build one page of a Cosmos fetch, with balances passed as denom=amount."""
    coins = [{"denom": denom, "amount": amount} for denom, amount in balances.items()]
    return make_wallet_payload(
        fetch_id,
        "cosmos",
        {"balances": coins, "pagination": {"next_key": next_key}},
        minutes,
        page_key=key,
    )


def quote(
    symbol: str,
    price: float | None,
    minutes: float = -60,
    currency: str = "EUR",
    name: str = "",
) -> dict:
    body = {
        "data": {
            symbol: {
                "name": name or symbol.title(),
                "quote": {currency: {"price": price}},
            }
        }
    }
    return {
        "symbol": symbol,
        "currency": currency,
        "quoted_at": minutes_after_noon(minutes),
        "body": json.dumps(body),
    }


def make_token_lookups(denom: str, symbol: str, exponent: int | None = 0) -> list[dict]:
    """Build the two lookup rows that resolve a denom to its token metadata."""
    token = {"name": symbol.title(), "symbol": symbol, "exponent": exponent}
    return [
        {"lookup_key": denom, "endpoint": "denom", "symbol": symbol},
        {"lookup_key": symbol, "endpoint": "token", "coins": [token]},
    ]


def rate(currency: str, per_euro: float | None, on: int = -30) -> dict:
    return {"currency": currency, "rate_date": day(on), "rate": per_euro}


def shares(name: str, on: int, amount: float, price: float, **columns) -> dict:
    """Build a stock or crypto snapshot row valued at `amount * price`."""
    values = {
        "amount": amount,
        "current_value": price,
        "portfolio_value": amount * price,
        "original_currency": "EUR",
    }
    return stored(name, on, **values | columns)


def product(product_id: str, currency: str = "EUR") -> dict:
    return {
        "product_id": product_id,
        "name": f"Share {product_id}",
        "currency": currency,
    }


def make_holding_history(
    owners: int = 10, names: int = 5, days: int = 40
) -> list[dict]:
    """Build one valid stock or crypto snapshot row per owner, name and day."""
    return [
        shares(f"Share {name}", day_offset, 1, 100.0 + day_offset, owner_id=owner_id)
        for day_offset in range(days)
        for owner_id in range(owners)
        for name in range(names)
    ]
