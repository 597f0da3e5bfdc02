"""Tests for ingestion and currency conversion against hand-calculated results."""

from tests.rows import (
    account,
    minutes_after_noon,
    day,
    entries,
    make_payload_row,
    owner,
    position,
    product,
    quote,
    rate,
    shares,
    stored,
    make_wallet_payload,
)
from tests.support import assert_rows
from worthline.jobs import JOBS
from worthline.operators.fx import get_latest_rates
from worthline.plans import conversion
from worthline.sources.inputs import Inputs
from worthline.warehouse.layout import Warehouse

RATES = [
    rate("USD", 4.0, -40),
    rate("USD", 2.0),
    rate("USD", None, -1),
    rate("CHF", 0.5),
]
AMOUNT_COLUMNS = "purchase_value current_value portfolio_value currency"
ORIGINAL_AMOUNT_COLUMNS = " ".join(
    f"original_{name}" for name in AMOUNT_COLUMNS.split()
)


def converted(spark, data_dir, convert_fn, output_dir):
    inputs = Inputs(spark, data_dir)
    positions = convert_fn(
        inputs.snapshots("stock"),
        inputs.read("owner_configs"),
        get_latest_rates(inputs.read("fx_rates")),
    )
    return conversion.write_conversion(positions, str(output_dir / "converted"))


def test_exchange_keeps_quoted_coins_above_dust_and_quarantines_fetch_with_invalid_number(
    spark, tables, tmp_path
):
    def make_exchange_payload(fetch_id, minutes, **balances):
        accounts = [
            {"available_balance": {"value": value, "currency": symbol}}
            for symbol, value in balances.items()
        ]
        return make_wallet_payload(
            fetch_id, "exchange", {"accounts": accounts}, minutes
        )

    data_dir = tables(
        coin_quotes=[
            quote("A", 2),
            quote("A", 9, 1),
            quote("DUST", 0.5),
            quote("FREE", None),
            quote("EDGE", 1),
        ],
        crypto_payloads=[
            make_exchange_payload(
                1, 0, A="1.0625", DUST="2", FREE="9", EDGE="1.001", NONE="9"
            ),
            make_exchange_payload(2, 5, A="7", NONE="x"),
        ],
        crypto_snapshots=[stored("Sold")],
    )
    for _ in range(2):
        result = JOBS["exchange_wallet_collect"](spark, data_dir, str(tmp_path))
        assert_rows(
            result,
            "name type current_value portfolio_value",
            [("A", "Balance", 2.0, 2.12), ("Edge", "Balance", 1.0, 1.0)],
        )
        warehouse = Warehouse(spark, str(tmp_path))
        assert_rows(
            warehouse.table("crypto").read(), "name", [("A",), ("Edge",), ("Sold",)]
        )
        assert_rows(
            warehouse.quarantine("crypto").read(),
            "fetch_id reason",
            [(2, "bad_number")],
        )


def test_positions_are_converted_passed_through_or_quarantined_by_batch(
    spark, tables, tmp_path
):
    def make_position(name, currency, purchase_value=1.005, **columns):
        return shares(
            name,
            0,
            1,
            3.0,
            purchase_value=purchase_value,
            original_portfolio_value=0.25,
            original_currency=currency,
            **columns,
        )

    rows = [
        make_position("Own", "EUR"),
        make_position("Dollar", "USD"),
        make_position("Dollar", "USD"),
        make_position("Odd", "XXX"),
    ]
    invalid_batch = [
        make_position("Null", "USD", None, source=None),
        make_position("Innocent", "EUR", source=None),
    ]
    result = converted(
        spark,
        tables(stock_snapshots=rows + invalid_batch, fx_rates=RATES),
        conversion.convert_positions,
        tmp_path,
    )

    expected = [
        ("Own", 1.005, 3.0, 0.25, "EUR", *[None] * 4),
        ("Odd", *(1.005, 3.0, 0.25, "XXX") * 2),
    ]
    expected += [("Dollar", 0.5, 1.5, 0.12, "EUR", 1.005, 3.0, 0.25, "USD")] * 2
    assert_rows(
        result.rows, f"name {AMOUNT_COLUMNS} {ORIGINAL_AMOUNT_COLUMNS}", expected
    )
    assert_rows(
        result.quarantined,
        "name current_value currency",
        [("Null", 3.0, "USD"), ("Innocent", 3.0, "EUR")],
    )
    assert result.converted_rows == 2


def test_only_batches_with_non_eur_positions_are_reconverted(spark, tables, tmp_path):
    rows = [
        shares("Closed", 0, 2, 10.0, purchase_value=8.0),
        shares("Euro", 0, 2, 10.0, purchase_value=8.0, source="Mixed"),
        shares("Odd", 0, 2, 10.0, source="Mixed", currency="XXX"),
        shares("Own", 0, 2, 10.0, source="Broken", currency="CHF"),
        shares("Null", 0, 2, 10.0, source="Broken"),
    ]
    data_dir = tables(
        stock_snapshots=rows,
        fx_rates=RATES,
        owner_configs=[owner(preferred_currency="CHF")],
    )
    result = converted(spark, data_dir, conversion.convert_mixed_batches, tmp_path)

    expected = [
        ("Closed", 8.0, 10.0, 20.0, "EUR", None, None, None, "EUR", False),
        ("Euro", 4.0, 5.0, 10.0, "CHF", 8.0, 10.0, 20.0, "EUR", True),
        ("Odd", *(None, 10.0, 20.0, "XXX") * 2, True),
    ]
    assert_rows(
        result.rows,
        f"name {AMOUNT_COLUMNS} {ORIGINAL_AMOUNT_COLUMNS} gate_open",
        expected,
    )
    assert_rows(result.quarantined, "name", [("Own",), ("Null",)])
    assert result.converted_rows == 1


def test_broker_collect_converted_quarantines_unconvertible_fetch(
    spark, tables, tmp_path
):
    eur_position = {
        "id": "1",
        "value": entries(
            positionType="PRODUCT", size="2", price="10", breakEvenPrice="8"
        ),
    }
    fetches = [
        make_payload_row(1, positions=[eur_position], source="Closed"),
        make_payload_row(2, positions=[eur_position, position("2", "1")]),
        make_payload_row(3, 5, positions=[position("1", "9"), position("2", "9")]),
    ]
    lookups = {
        "broker_products": [product("1"), product("2", "XXX")],
        "fx_rates": RATES,
    }
    data_dir = tables(
        broker_payloads=fetches,
        owner_configs=[owner(preferred_currency="CHF")],
        **lookups,
    )
    assert_rows(
        JOBS["broker_collect_converted"](spark, data_dir, str(tmp_path)),
        f"fetch_id gate_open {AMOUNT_COLUMNS}",
        [
            (1, False, 8.0, 10.0, 20.0, "EUR"),
            (2, True, 4.0, 5.0, 10.0, "CHF"),
            (2, True, None, 10.0, 10.0, "XXX"),
        ],
    )
    assert_rows(
        Warehouse(spark, str(tmp_path)).quarantine("stock").read(),
        "fetch_id reason",
        [(3, "bad_number")],
    )


def test_history_rebase_uses_as_of_rates_across_extreme_date_range(spark, tables):
    min_date, max_date = day(0).min, day(0).max
    rows = [
        *[
            stored(date=date, balance=10.0)
            for date in (min_date, day(-35), day(-30), max_date)
        ],
        stored(date=min_date, balance=1.005, currency="USD"),
        stored(
            date=max_date, balance=99.0, original_balance=1.0, original_currency="CHF"
        ),
        stored(date=max_date, balance=5.0, currency="XXX"),
    ]
    totals = JOBS["history_rebase"](spark, tables(bank_snapshots=rows, fx_rates=RATES))
    expected = [
        (min_date, 1.01, 1),
        (day(-35), 40.0, 0),
        (day(-30), 20.0, 0),
        (max_date, 24.0, 1),
    ]
    assert_rows(totals, "date total_usd skipped_rows", expected)


def test_cross_rates_use_latest_positive_rate_and_fix_eur_at_one(spark, tables):
    factors = JOBS["fx_cross_rates"](
        spark, tables(fx_rates=[*RATES[:3], rate("EUR", 7.0), rate("XXX", 0.0)])
    )
    assert_rows(
        factors,
        "from_currency to_currency factor from_rate_date",
        [
            ("EUR", "EUR", 1.0, None),
            ("EUR", "USD", 2.0, None),
            ("USD", "EUR", 0.5, day(-30)),
            ("USD", "USD", 1.0, day(-30)),
        ],
    )


def test_conversions_are_counted_per_fetch(spark, tables):
    accounts = [
        account("A", "1", currency)
        for currency in ("EUR", "", "USD", "usd", "XXX", "XXX")
    ]
    payload = make_payload_row(
        1, accounts=[*accounts, account("A", "1", "USD", status="CLOSED")]
    )
    counts = JOBS["fx_conversion_counts"](
        spark,
        tables(bank_payloads=[payload, payload, make_payload_row(2)], fx_rates=RATES),
    )
    columns = "fetch_id same_currency converted unsupported unsupported_currencies"
    assert_rows(counts, columns, [(1, 2, 1, 3, ["XXX", "usd"]), (2, 0, 0, 0, [])])


def test_quotes_are_flattened_and_valid_until_next_response_regardless_of_outcome(
    spark, tables
):
    case_mismatch = {**quote("A.B", 1, 4000), "body": quote("a.b", 1)["body"]}
    payloads = [quote("A.B", 1.5, 0)] * 2 + [
        quote("A.B", None, 1),
        case_mismatch,
        {**quote("A.B", 1, 4001), "body": "{"},
    ]
    assert_rows(
        JOBS["quote_extract"](spark, tables(coin_quotes=payloads)),
        "outcome name price valid_until",
        [
            ("priced", "A.B", 1.5, minutes_after_noon(1)),
            ("unpriced", "A.B", None, minutes_after_noon(4000)),
            ("not_found", None, None, minutes_after_noon(4001)),
            ("unreadable", None, None, None),
        ],
    )
