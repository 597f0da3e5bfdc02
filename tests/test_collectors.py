"""Tests for collector business rules, using small handwritten API responses."""

import pytest

from tests.rows import (
    account,
    make_token_lookups,
    day,
    entries,
    make_payload_row,
    owner,
    page,
    position,
    quote,
    stored,
    make_wallet_payload,
)
from tests.support import assert_rows, assert_same_rows
from worthline.collectors.feeds import Collectors
from worthline.collectors.screening import get_latest_valid_rows
from worthline.operators.relational import union_all
from worthline.plans import collect
from worthline.plans.quarantine import export_failed_fetches
from worthline.sources.inputs import Inputs
from worthline.warehouse.layout import Warehouse

RATES = [
    {"currency": "USD", "rate_date": day(-2), "rate": 4.0},
    {"currency": "USD", "rate_date": day(-1), "rate": 2.0},
    {"currency": "USD", "rate_date": day(0), "rate": None},
]


def test_bank_collect_applies_defaults_and_converts_when_fx_rate_exists(spark, tables):
    accounts = [
        account("Closed", "1", status="CANCELLED"),
        account("", "n/a", currency=None),
        account("Dollars", "0.25", "USD"),
        account("Gold", "1.234", "XAU"),
    ]
    data_dir = tables(
        bank_payloads=[make_payload_row(1, accounts=accounts)], fx_rates=RATES
    )
    assert_rows(
        collect.bank_collect(spark, data_dir),
        "name balance currency original_balance original_currency",
        [
            ("Account 2", 0.0, "EUR", None, None),
            ("Dollars", 0.12, "EUR", 0.25, "USD"),
            ("Gold", 1.234, "XAU", 1.234, "XAU"),
        ],
    )


def test_deduplicates_each_key_by_latest_fetch_then_last_element(spark, tables):
    newer = make_payload_row(1, 5, accounts=[account("A", "2"), account("A", "3")])
    payloads = [
        make_payload_row(2, accounts=[account("A", "1"), account("B", "1")]),
        newer,
        newer,
        make_payload_row(3, 9, accounts=None),
    ]
    assert_rows(
        collect.bank_collect(spark, tables(bank_payloads=payloads)),
        "name balance",
        [("A", 3.0), ("B", 1.0)],
    )


def test_positions_are_valued_in_euros_and_invalid_position_fails_only_its_fetch(
    spark, tables
):
    data_dir = tables(
        owner_configs=[owner(preferred_currency="USD")],
        fx_rates=RATES,
        broker_products=[
            {"product_id": code, "name": code, "currency": code}
            for code in ("USD", "XAU")
        ],
        broker_payloads=[
            make_payload_row(
                1,
                positions=[
                    position("USD", "2.9"),
                    position("XAU", "1"),
                    position("unknown", "0.5"),
                ],
            ),
            make_payload_row(
                2, 5, positions=[position("USD", "7"), position("unknown", "1")]
            ),
        ],
    )
    assert_rows(
        collect.broker_positions_collect(spark, data_dir),
        "name amount portfolio_value currency original_current_value original_portfolio_value",
        [("USD", 2, 10.0, "EUR", None, 20.0), ("XAU", 1, 10.0, "XAU", 10.0, 10.0)],
    )


def test_broker_cash_in_euros_is_never_converted_and_needs_no_positions(spark, tables):
    totals = entries(
        ("totalCash", "1"), totalCash="5", cashFundCompensationCurrency="EUR"
    )
    data_dir = tables(
        owner_configs=[owner(preferred_currency="USD")],
        fx_rates=RATES,
        broker_payloads=[make_payload_row(1, totals=totals)],
    )
    assert_rows(
        collect.broker_cash_collect(spark, data_dir),
        "name balance currency",
        [("Flatex", 5.0, "EUR")],
    )


@pytest.mark.parametrize(("last_listed", "expected"), [("1", 5.0), ("7", 7.0)])
def test_greater_value_breaks_fetch_time_ties_across_feeds(
    spark, tables, scratch, last_listed, expected
):
    data_dir = tables(
        bank_payloads=[
            make_payload_row(
                1, accounts=[account("Flatex", "9"), account("Flatex", last_listed)]
            )
        ],
        broker_payloads=[
            make_payload_row(
                1, totals=entries(totalCash="5", cashFundCompensationCurrency="EUR")
            )
        ],
    )
    inputs = Inputs(spark, data_dir)
    collectors = Collectors(inputs, scratch)
    candidates_df = union_all(
        collectors.candidates(feed, "bank", inputs.payloads(feed))
        for feed in ("bank", "broker")
    )
    assert_rows(get_latest_valid_rows(candidates_df, "bank"), "balance", [(expected,)])


def test_evm_drops_spam_dust_and_unquoted_tokens_but_keeps_unpriced_ones(spark, tables):
    tokens = [
        {"symbol": "KEPT", "balance": "1001", "decimals": 3},
        {"symbol": "DUST", "balance": "1"},
        {"symbol": "FREE", "balance": "5"},
        {"symbol": "KEPT", "balance": "n/a", "possible_spam": True},
        {"symbol": "UNLISTED", "balance": "n/a"},
    ]
    data_dir = tables(
        crypto_payloads=[make_wallet_payload(1, "evm", tokens, chain="eth")],
        coin_quotes=[quote("KEPT", 1), quote("DUST", 1), quote("FREE", None)],
    )
    assert_rows(
        collect.evm_wallet_collect(spark, data_dir),
        "source name amount portfolio_value",
        [("Main ETH", "Kept", 1.001, 1.0), ("Main ETH", "Free", 5.0, 0.0)],
    )


def test_uses_latest_quote_as_of_fetch_time_even_if_quote_failed(spark, tables):
    quotes = [
        quote("OLD", 2, -900_000),
        quote("OLD", 9, 1),
        quote("NOW", 9, -1),
        quote("NOW", 3, 0),
    ]
    quotes += [quote("LOST", 9, -2), {**quote("LOST", 9, -1), "body": None}]
    tokens = [{"symbol": symbol, "amount": "1"} for symbol in ("OLD", "NOW", "LOST")]
    data_dir = tables(
        crypto_payloads=[make_wallet_payload(1, "solana", {"tokens": tokens})],
        coin_quotes=quotes,
    )
    assert_rows(
        collect.solana_wallet_collect(spark, data_dir),
        "symbol current_value",
        [("OLD", 2.0), ("NOW", 3.0)],
    )


def test_forward_fills_prices_across_days_without_quotes_or_fetches(spark, tables):
    minutes_per_day = 1440
    quotes = [
        quote("A", price, days * minutes_per_day + 1)
        for days, price in [(-1, 2), (0, 3), (2, 4), (3, 5), (20_001, 6)]
    ]
    holdings = {"tokens": [{"symbol": "A", "amount": "1"}]}
    payloads = [
        make_wallet_payload(
            days, "solana", holdings, days * minutes_per_day, date=day(days)
        )
        for days in (0, 1, 5, 20_000)
    ]
    result_df = collect.solana_wallet_collect(
        spark, tables(crypto_payloads=payloads, coin_quotes=quotes * 2)
    )
    assert_rows(
        result_df,
        "date current_value",
        [(day(0), 2.0), (day(1), 3.0), (day(5), 5.0), (day(20_000), 5.0)],
    )


@pytest.mark.parametrize(
    ("job", "category"),
    [
        (collect.bank_collect, "bank"),
        (collect.broker_positions_collect, "stock"),
        (collect.pool_collect, "crypto"),
    ],
)
def test_collect_job_preserves_history_and_is_idempotent(
    spark, odd_dir, tmp_path, job, category
):
    table = Warehouse(spark, str(tmp_path)).table(category)
    result_df = job(spark, odd_dir, str(tmp_path))
    first_run_df = table.read()
    job(spark, odd_dir, str(tmp_path))

    key_columns = ["owner_id", "date", "source", "name"]
    assert (
        Inputs(spark, odd_dir)
        .snapshots(category)
        .select(key_columns)
        .exceptAll(first_run_df.select(key_columns))
        .isEmpty()
    )
    assert result_df.subtract(first_run_df.select(result_df.columns)).isEmpty()
    assert_same_rows(table.read().collect(), first_run_df.collect())


def test_pool_share_is_valued_at_twice_its_second_coin(spark, tables):
    data_dir = tables(
        crypto_payloads=[
            make_wallet_payload(
                1,
                "pools",
                {"total_delegated_coins": [{"denom": "gamm/pool/7", "amount": "3e6"}]},
            )
        ],
        chain_lookups=[
            {
                "endpoint": "pool",
                "lookup_key": "7",
                "coins": [{"symbol": "A"}, {"symbol": "B"}],
            },
            {
                "endpoint": "multiplier",
                "lookup_key": "gamm/pool/7",
                "multiplier": "0.5",
            },
        ],
        coin_quotes=[quote("A", 100), quote("B", 2)],
    )
    expected = [("A / B Pool", "A/B", "DeFi", 3.0, 6.0)]
    assert_rows(
        collect.pool_collect(spark, data_dir),
        "name symbol type amount portfolio_value",
        expected,
    )


def test_fetch_is_quarantined_until_missing_page_arrives(spark, tables, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    pages = [page(1, "", "k", ua="5"), page(1, "k", None)]

    def collect_pages(landed_pages):
        data_dir = tables(
            crypto_payloads=landed_pages,
            chain_lookups=make_token_lookups("ua", "A"),
            coin_quotes=[quote("A", 1)],
            crypto_snapshots=[stored("Sold", amount=1.0)],
        )
        collect.cosmos_wallet_collect(spark, data_dir, warehouse.root)

    for _ in range(2):
        collect_pages(pages[:1])
        assert_rows(
            warehouse.quarantine("crypto").read(),
            "fetch_id reason",
            [(1, "missing_page")],
        )
        assert_rows(warehouse.table("crypto").read(), "name", [("Sold",)])
    for _ in range(2):
        collect_pages(pages)
        assert warehouse.quarantine("crypto").read().isEmpty()
        assert_rows(
            warehouse.table("crypto").read(), "name amount", [("Sold", 1.0), ("A", 5.0)]
        )


def test_failed_fetch_export_is_deduplicated_and_partitioned_by_job_and_date(
    spark, tables, tmp_path, scratch
):
    failed_payload = make_wallet_payload(1, "solana", "<html>")
    data_dir = tables(
        crypto_payloads=[
            failed_payload,
            failed_payload,
            make_wallet_payload(2, "solana", {"tokens": []}),
        ]
    )
    export_failed_fetches(Inputs(spark, data_dir), str(tmp_path), scratch)
    exported_df = spark.read.parquet(
        f"{tmp_path}/crypto/job=solana_wallet_collect/date={day(0)}"
    )
    assert_rows(exported_df, "fetch_id body reason", [(1, "<html>", "unreadable")])


def test_rejects_malformed_json_that_closes_parser_wrapper(spark, tables, tmp_path):
    # The malformed bodies are synthetic.
    body = '{"tokens":[{"symbol":"A","amount":"5"}]}'
    suffixes = ['],"x":[1', '],"closed":true} <html>', ",{}]}", ",null", "]}"]
    payloads = [
        make_wallet_payload(fetch_id, "solana", body + suffix)
        for fetch_id, suffix in enumerate(suffixes)
    ]
    data_dir = tables(crypto_payloads=payloads, coin_quotes=[quote("A", 1)])
    assert collect.solana_wallet_collect(spark, data_dir, str(tmp_path)).isEmpty()
    assert_rows(
        Warehouse(spark, str(tmp_path)).quarantine("crypto").read(),
        "reason",
        [("unreadable",)] * len(suffixes),
    )
