"""Small edge-case tables: nulls, ties, duplicates, key collisions, malformed JSON and pagination cycles.

All data is synthetic, including the corrupted responses. Values are sampled from short lists to
maximize key collisions and tied amounts.
"""

import json
from random import Random

from tests.rows import minutes_after_noon, day
from worthline.sources.schemas import ACCOUNT_VARIANTS

OWNERS = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8]
SOURCES = ["Main", "Main", "main", "Main ETH", "*", "Unknown"]
NAMES = [
    "A",
    "A",
    "B",
    "a",
    "",
    " ",
    "Flatex",
    "Café",
    "Café",
    'x,"y"\r\n#z\\',
    "～",
    "😀",
    "Coin AAA",
]
CURRENCIES = ["EUR"] * 6 + ["USD", "USD", "GBP", "usd", "XAU", "", None]
SYMBOLS = ["AAA", "AAA", "BBB", "aaa", "C.E", "FLAT", "NULLS", "GONE"]
NUMBERS = [
    "1",
    "2",
    "3.25",
    "10",
    "150",
    " 42 ",
    "+7.",
    ".5",
    "1e3",
    "-4",
    "0",
    "2500000",
    "987.13",
    "0.99",
]
INVALID_NUMBERS = [None, "", "n/a", "NaN", "Infinity", "1.234,56", "1d", "0x1p3", "1e"]
DENOMS = ["ua", "ua2", "ub", "uc", "unamed", "uempty", "unknown", None]
POOL_DENOMS = ["gamm/pool/1"] * 6 + [
    "gamm/pool/2",
    "2",
    "gamm/pool/3",
    "gamm/pool/9",
    "x/",
    None,
]
PAYLOAD_DAYS = [0, 0, 2]
HISTORY_DAYS = range(-36, 1)


class EdgeCaseRowGenerator(Random):
    """Random generator of edge-case rows for each input table."""

    def maybe(self, value: object, null_probability: float = 0.08) -> object:
        return None if self.random() < null_probability else value

    def some(self, factory, max_items: int = 4) -> list:
        return [self.maybe(factory(), 0.02) for _ in range(self.randint(0, max_items))]

    def number(self) -> str | None:
        return self.choice(INVALID_NUMBERS if self.random() < 0.06 else NUMBERS)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def body(self, response: object) -> str | None:
        text = json.dumps(
            response, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        invalid_bodies = [
            None,
            "",
            "null",
            "<html>",
            '{"code": 429}',
            "[[]]" * 2,
            text[:-1],
            text + "}",
            text + " x",
        ]
        return (
            self.choice([*invalid_bodies, text.replace('"', "'")])
            if self.random() < 0.1
            else text
        )

    def config(self, owner_id: int) -> dict:
        flags = (
            "bank_enabled",
            "stock_enabled",
            "crypto_enabled",
            "wallet_key_present",
            "send_summary",
        )
        labels = ("bank_label", "stock_label", "crypto_label", "total_label")
        is_valid = owner_id < 5
        return {
            "owner_id": owner_id,
            "preferred_currency": [None, "EUR", "USD", None, "GBP", "XAU", "", "EUR"][
                owner_id
            ],
            **{
                name: "x" if is_valid else self.choice([" ", "", None])
                for name in ("project_id", "schema_id")
            },
            **{flag: is_valid or self.choice([True, False, None]) for flag in flags},
            **{
                label: self.choice([None, "crypto", "One, two", "One, two", "100%", ""])
                for label in labels
            },
            "report_url": self.choice([None, "", "https://report.example/?a=1,2"]),
        }

    def registration(self, account_id: int) -> dict:
        providers = [
            ("bank", "bunq"),
            ("bank", "BUNQ"),
            ("stock", "DeGiro"),
            ("stock", "degiro"),
            ("stock", "bunq"),
        ]
        providers += [
            ("crypto", name)
            for name in ("coinbase", "web3", "Web3-Solana", "cosmos", " web3")
        ]
        category, provider = self.choice(providers)
        return {
            "account_id": account_id,
            "owner_id": self.choice([*OWNERS, 100 + account_id]),
            "category": category,
            "name": self.maybe(self.choice(SOURCES)),
            "type": self.maybe(provider, 0.03),
            "credential_present": self.maybe(self.random() < 0.95),
            "wallet_address": self.maybe(
                self.choice(["0xAb", "0Xab", "Ab", "ab", "ZZ"]) * self.randint(0, 9)
            ),
            "chains": self.maybe(
                [
                    self.maybe(chain, 0.2)
                    for chain in self.choices(["eth", "Bsc", ""], k=3)
                ]
            ),
            "network": self.choice([None, None, "Osmosis", "devnet", ""]),
        }

    def header(self, fetch_id: int) -> dict:
        offset = self.choice(PAYLOAD_DAYS)
        minutes = offset * 1440 + self.choice(
            [0, 0, 10, 30, 60, 690, 715, 720, 725, 750.5, -720, -1e-4]
        )
        return {
            "fetch_id": fetch_id,
            "owner_id": self.choice(OWNERS),
            "account_id": self.choice([1, 2, 3, self.randint(1, 62)]),
            "source": self.choice(SOURCES),
            "date": day(offset),
            "fetched_at": minutes_after_noon(minutes),
            "landed_at": minutes_after_noon(
                minutes + self.choice([0, 1, 10, 11, 3000])
            ),
        }

    def bank_fetch(self, fetch_id: int) -> dict:
        def make_alias() -> dict:
            return {
                "type": self.choice(["IBAN", "iban", None]),
                "value": self.maybe(self.choice("XYZ"), 0.3),
            }

        def make_account() -> dict:
            return {
                "status": self.choice(["ACTIVE"] * 8 + ["active", None]),
                "description": self.maybe(self.choice(NAMES)),
                "currency": self.choice(CURRENCIES),
                "balance": self.maybe(
                    {"value": self.number(), "currency": self.choice(CURRENCIES)}
                ),
                "alias": self.maybe(self.some(make_alias)),
            }

        def make_account_variants() -> dict:
            return {
                variant: make_account()
                for variant in self.sample(
                    ACCOUNT_VARIANTS, self.choice([0, 1, 1, 1, 2])
                )
            }

        return {
            **self.header(fetch_id),
            "accounts": self.maybe(self.some(make_account_variants, 5)),
        }

    def entries(self, **factories) -> list:
        names = [
            name
            for name in factories
            for _ in range(self.choice([0] + [1] * 25 + [2] * 5))
        ]
        items = [{"name": name, "value": factories[name]()} for name in names]
        items += self.sample(
            [None, {"name": None}, {"name": "Size", "value": "9"}, {"name": "extra"}], 2
        )
        self.shuffle(items)
        return self.maybe(items, 0.03)

    def broker_fetch(self, fetch_id: int) -> dict:
        def make_position() -> dict:
            number_factories = dict.fromkeys(
                ("size", "price", "breakEvenPrice", "value"), self.number
            )
            items = self.entries(
                positionType=lambda: self.choice(["PRODUCT"] * 6 + ["CASH", None]),
                **number_factories,
            )
            return {"id": self.choice([*"123456" * 5, "404", None]), "value": items}

        return {
            **self.header(fetch_id),
            "positions": self.maybe(self.some(make_position)),
            "totals": self.entries(
                totalCash=self.number,
                cashFundCompensationCurrency=lambda: self.choice(CURRENCIES),
            ),
            "iban": self.maybe("ZZ1"),
        }

    def wallet_pages(self, fetch_id: int) -> list[dict]:
        def make_symbol() -> str | None:
            return self.maybe(self.choice(SYMBOLS), 0.04)

        def make_token() -> dict:
            fields = {
                "symbol": make_symbol(),
                "name": self.maybe(self.choice(NAMES)),
                "balance": self.number(),
            }
            optional = {
                "decimals": self.choice([0, 1, 2, 255, None]),
                "possible_spam": self.maybe(self.random() < 0.2),
            }
            optional["logo"] = self.choice([None, {"url": []}, 3, "null"])
            return fields | dict(
                self.sample(sorted(optional.items()), self.randint(1, 3))
            )

        def make_exchange_account() -> dict:
            return {
                "available_balance": self.maybe(
                    {"value": self.number(), "currency": make_symbol()}, 0.02
                ),
                "name": 7,
            }

        def make_coins(denoms: list) -> list:
            return self.some(
                lambda: {"denom": self.choice(denoms), "amount": self.number()}, 3
            )

        kind = self.choice(["exchange", "evm", "solana", "cosmos", "cosmos", "pools"])
        header = {**self.header(fetch_id), "kind": kind}
        if kind != "cosmos":
            response = {
                "exchange": lambda: {"accounts": self.some(make_exchange_account)},
                "evm": lambda: self.some(make_token, 6),
                "solana": lambda: {
                    "tokens": self.some(
                        lambda: {"symbol": make_symbol(), "amount": self.number()}
                    )
                },
                "pools": lambda: {"total_delegated_coins": make_coins(POOL_DENOMS)},
            }[kind]()
            chain = (
                self.maybe(self.choice(["eth", "ETH", "bsc"]))
                if kind == "evm"
                else None
            )
            return [
                {**header, "chain": chain, "page_key": "", "body": self.body(response)}
            ]

        keys = ["", "k", "K", "m", "n"][: self.choice([1, 1, 2, 2, 3, 5])]
        pages = []
        for key, next_key in zip(keys, [*keys[1:], None]):
            next_key = (
                self.choice([None, "lost", *keys]) if self.random() < 0.15 else next_key
            )
            response = {
                "balances": make_coins(DENOMS[:4] * 6 + DENOMS),
                "pagination": {"next_key": next_key},
            }
            landed_at = self.header(fetch_id)["landed_at"]
            pages.append(
                {
                    **header,
                    "page_key": key,
                    "landed_at": landed_at,
                    "body": self.body(response),
                }
            )
        return [page for page in pages if self.random() > 0.05]

    def quotes(self) -> list[dict]:
        rows = []
        for symbol in sorted(set(SYMBOLS) - {"GONE"}):
            for currency, first_day in (("EUR", -40), ("USD", 0)):
                for minutes in range(first_day * 1440, 2 * 1440, 360):
                    price = {"FLAT": 1, "NULLS": None}.get(
                        symbol, self.choice([2, 4, 0.5**0.5, 3**0.5, 0, -1, None])
                    )
                    coin = {
                        "name": self.maybe(f"Coin {symbol.upper()}"),
                        "quote": {currency: {"price": price}},
                    }
                    response = self.choice(
                        [{"data": {symbol: coin}}] * 15
                        + [{"data": {"Aaa": coin}}, {"data": []}]
                    )
                    request = {
                        "symbol": symbol,
                        "currency": currency,
                        "quoted_at": minutes_after_noon(minutes),
                    }
                    rows.append({**request, "body": self.body(response)})
        return rows

    def rates(self) -> list[dict]:
        return [
            {
                "currency": currency,
                "rate_date": day(offset),
                "rate": self.choice([self.uniform(0.5, 2), 0, -1, None]),
            }
            for currency in ("EUR", "USD", "GBP", "CHF")
            for offset in range(-30, 3)
        ]

    def snapshots(self, num_series: int, make_values) -> list[dict]:
        """Generate daily snapshot series with slowly changing values, gaps, late starts and early ends."""
        rows = []
        for _ in range(num_series):
            key = {
                "owner_id": self.choice(OWNERS),
                "source": self.maybe(self.choice(SOURCES)),
            }
            values = {"name": self.maybe(self.choice(NAMES)), **make_values()}
            for offset in HISTORY_DAYS[
                self.choice([0, 0, 0, 20]) : self.choice([None, None, None, -1, -2, 8])
            ]:
                if self.random() < 0.6:
                    values = values | dict(
                        self.sample(sorted(make_values().items())[::2], 2)
                    )
                if self.random() < 0.92 and (
                    key["owner_id"] != 3 or not -25 < offset < -12
                ):
                    rows.append({**key, "date": day(offset), **values})
        return rows

    def money(self) -> float | None:
        return self.maybe(
            self.choice(
                [0, 10, 20, 20, 100.1, 110.1, -90, 0.005, 1.005, 2.675, 12.5, 9000.49]
            ),
            0.04,
        )

    def bank_values(self) -> dict:
        return {
            "balance": self.money(),
            "currency": self.choice(CURRENCIES),
            "iban": self.choice(["ZZ", "zz", "", None, "ZZ1"]),
            "original_balance": self.maybe(self.money(), 0.6),
            "original_currency": self.maybe(self.choice(CURRENCIES), 0.6),
        }

    def investment_values(self, amounts: list) -> dict:
        return {
            "amount": self.maybe(self.choice(amounts)),
            "currency": self.choice(CURRENCIES),
            "current_value": self.maybe(self.choice([0, 1.25, 2, 2.5, 3.3333])),
            "original_currency": self.choice(CURRENCIES),
            "original_portfolio_value": self.money(),
            "original_purchase_value": self.maybe(1.0, 0.8),
            "portfolio_value": self.money(),
            "purchase_value": self.maybe(self.choice([0, 2, 2.0001])),
            "symbol": self.maybe(self.choice(SYMBOLS)),
            "type": self.choice(["Balance", "Balance", "DeFi", None]),
        }


def _make_lookup_rows() -> list[dict]:
    def make_coins(*symbols: str | None) -> list[dict]:
        return [{"symbol": symbol} for symbol in symbols]

    symbols = {
        "ua": "A",
        "ua2": "A",
        "ub": "B",
        "uc": "C",
        "unamed": "NAMELESS",
        "uempty": "",
    }
    tokens = {
        "A": [
            {"name": "Coin AAA", "symbol": "AAA", "exponent": 1},
            {"name": "Old", "symbol": "BBB"},
        ],
        "B": [{"name": "B", "symbol": "BBB"}],
        "C": [{"name": "No symbol", "exponent": 0}],
        "NAMELESS": [{"symbol": "AAA"}],
    }
    pools = {
        "1": make_coins("P", "AAA"),
        "2": make_coins("Q", "BBB", "P"),
        "3": make_coins("R"),
        "4": [*make_coins("Q", None, "S", "S"), None],
        "5": make_coins("S", "T"),
        "6": make_coins("P", "U", "S"),
        "7": make_coins("V", "NULLS"),
        "8": None,
    }
    multipliers = {
        "gamm/pool/1": "1e6",
        "gamm/pool/2": "n/a",
        "2": " 3 ",
        "gamm/pool/3": "1",
    }
    column_by_endpoint = {
        "denom": "symbol",
        "token": "coins",
        "pool": "coins",
        "multiplier": "multiplier",
    }
    return [
        {"endpoint": endpoint, "lookup_key": key, column: response}
        for (endpoint, column), responses in zip(
            column_by_endpoint.items(), (symbols, tokens, pools, multipliers)
        )
        for key, response in responses.items()
    ]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    gen = EdgeCaseRowGenerator(seed)
    listings = [
        ("A", "EUR"),
        ("A", "USD"),
        ("B", "GBP"),
        ("C", "XAU"),
        ("D", "EUR"),
        ("E", "usd"),
    ]
    return {
        "owner_configs": [gen.config(owner_id) for owner_id in range(1, 8)],
        "account_registry": [
            gen.registration(account_id) for account_id in range(1, 61)
        ],
        "bank_payloads": gen.with_copies(
            [gen.bank_fetch(fetch_id) for fetch_id in range(150)]
        ),
        "broker_payloads": gen.with_copies(
            [gen.broker_fetch(fetch_id) for fetch_id in range(150)]
        ),
        "crypto_payloads": gen.with_copies(
            [page for fetch_id in range(500) for page in gen.wallet_pages(fetch_id)]
        ),
        "coin_quotes": gen.with_copies(gen.quotes()),
        "fx_rates": gen.rates(),
        "broker_products": [
            {
                "product_id": str(product_id),
                "name": name,
                "symbol": gen.maybe(name),
                "currency": currency,
            }
            for product_id, (name, currency) in enumerate(listings, start=1)
        ],
        "chain_lookups": _make_lookup_rows(),
        "bank_snapshots": gen.with_copies(gen.snapshots(60, gen.bank_values)),
        "stock_snapshots": gen.with_copies(
            gen.snapshots(90, lambda: gen.investment_values([0, 1, 2, 2, 5, -1]))
        ),
        "crypto_snapshots": gen.with_copies(
            gen.snapshots(60, lambda: gen.investment_values([0.1, 0.2, 0.3, 1e-7]))
        ),
    }
