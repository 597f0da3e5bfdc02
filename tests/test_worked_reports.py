"""Tests for the report jobs against hand-calculated results."""

from datetime import date

import pytest

from tests.rows import minutes_after_noon, day, quote, rate, shares, stored
from tests.support import assert_rows


def test_portfolio_statistics(job):
    rows = [
        shares("A", 0, 1, 10.0, original_portfolio_value=12.0, original_currency="USD"),
        *[shares(None, 0, 1, 5.0, original_portfolio_value=5.0)] * 2,
        stored(source="Blank", currency=None),
        stored(source=None),
    ]
    assert_rows(
        job("portfolio_stats", stock_snapshots=rows),
        "source positions total_value usd_value eur_value currencies all_eur",
        [
            ("Main", 3, 20.0, 12.0, 10.0, ["EUR"], True),
            ("Blank", 1, 0.0, 0.0, 0.0, [], False),
        ],
    )


def test_holding_interval_ends_on_amount_change_or_date_gap(job):
    rows = [
        stored(on=offset, amount=amount)
        for offset, amount in [(0, 5), (0, 5), (1, 2), (1, 3), (3, 5), (4, 6)]
    ]
    expected = [
        (day(0), day(1), 5, False),
        (day(3), day(3), 5, False),
        (day(4), day(4), 6, True),
    ]
    assert_rows(
        job("holding_intervals", stock_snapshots=rows),
        "valid_from valid_to amount is_current",
        expected,
    )


def test_mark_to_market_uses_latest_valid_price(job):
    def make_holding(symbol, offset=0, holding_type="Balance"):
        return shares(symbol, offset, 2.0, 1.0, symbol=symbol, type=holding_type)

    valuations = job(
        "crypto_mark_to_market",
        crypto_snapshots=[
            make_holding("A"),
            make_holding("A"),
            make_holding("B"),
            make_holding("Sold", -1),
            make_holding("Pool", holding_type="DeFi"),
        ],
        coin_quotes=[
            quote("A", 9, 0),
            quote("A", 3, 1),
            quote("A", None, 2),
            quote("B", 1, currency="USD"),
        ],
    )
    expected = [
        ("A", 4.0, 4.0, 3.0, minutes_after_noon(1), 12.0),
        ("B", 2.0, 2.0, None, None, None),
    ]
    assert_rows(
        valuations, "symbol amount stored_value price quoted_at market_value", expected
    )


def test_current_holdings_use_latest_date_per_source(job):
    rows = [
        stored("Gone", -1, balance=9.0),
        *[stored(balance=1.0)] * 2,
        stored("Stale", -4, source="Old"),
        stored(None, 9),
    ]
    expected = [("A", day(0), 2.0, 0), ("Stale", day(-4), None, 4)]
    assert_rows(
        job("current_holdings", bank_snapshots=rows),
        "name date holding_value age_days",
        expected,
    )


def test_stale_source_is_forward_filled_for_seven_days(job):
    rows = [
        stored(balance=10.0),
        stored(on=1, balance=1.0, source="Other"),
        stored(on=10, balance=2.0, source="Other"),
    ]
    daily_metrics = [
        (10.0, 1, 0),
        (11.0, 1, 1),
        *[(11.0, 0, 2)] * 6,
        (1.0, 0, 1),
        (0.0, 0, 0),
        (2.0, 1, 0),
    ]
    expected = [(day(offset), *metrics) for offset, metrics in enumerate(daily_metrics)]
    assert_rows(
        job("net_worth_carried", bank_snapshots=rows),
        "date net_worth fresh_sources carried_sources",
        expected,
    )


def test_trend_uses_calendar_day_moving_averages_and_earliest_peak_date(job):
    rows = [
        stored(on=offset, balance=balance)
        for offset, balance in [(0, -20.0), (6, 100.0), (7, 100.0), (30, 40.0)]
    ]
    assert_rows(
        job("net_worth_trend", bank_snapshots=rows),
        "date mean_7d mean_30d peak peak_date drawdown_pct",
        [
            (day(0), -20.0, -20.0, -20.0, day(0), None),
            (day(6), 40.0, 40.0, 100.0, day(6), 0.0),
            (day(7), 100.0, 60.0, 100.0, day(6), 0.0),
            (day(30), 40.0, 80.0, 100.0, day(6), 60.0),
        ],
    )


def test_month_end_rollup_uses_latest_date_per_owner_and_month(job):
    bank = [
        stored(on=-1, balance=5.0),
        stored(on=3, balance=7.0),
        stored(on=3, balance=1.0, source=None),
    ]
    march = [
        (level, source, 5.0, None)
        for level, source in [("source", "Main"), ("category", "*"), ("owner", "*")]
    ]
    april = [
        ("source", "Main", 7.0, 2.0),
        ("source", "Unknown", 1.0, None),
        ("category", "*", 8.0, 3.0),
        ("owner", "*", 8.0, 3.0),
    ]
    assert_rows(
        job(
            "month_end_rollup",
            bank_snapshots=bank,
            stock_snapshots=[shares("Early", -2, 1, 99.0)],
        ),
        "month_start level source closing_value change",
        [(date(2025, 3, 1), *row) for row in march]
        + [(date(2025, 4, 1), *row) for row in april],
    )


def test_top_holdings_share_is_relative_to_total_positive_assets(job):
    rows = [stored(name, balance=10.0) for name in "FFFFFEDCBA"] + [
        stored("Debt", balance=-9.0),
        stored("Old", -1, balance=99.0),
    ]
    expected = [
        (1, "F", 0.5, 0.3),
        *[(rank, name, 0.1, 0.3) for rank, name in enumerate("ABCD", start=2)],
    ]
    assert_rows(
        job("top_holdings", bank_snapshots=rows),
        "position name share concentration",
        expected,
    )


def test_top_movers_are_ranked_by_absolute_change(job):
    current_balances = {"A": 11.0, "B": 4.0, "C": 16.0, "D": 12.0, "E": 10.0}
    rows = [stored(name, -1, balance=10.0) for name in current_balances] + [
        stored(name, balance=value) for name, value in current_balances.items()
    ]
    movers = job("top_movers", bank_snapshots=[*rows, stored("New", balance=99.0)])
    assert_rows(
        movers, "position name change", [(1, "B", -6.0), (2, "C", 6.0), (3, "D", 2.0)]
    )


def test_unrealised_gains_per_listing_currency(job):
    rows = [shares("Up", 0, 2, 15.0, purchase_value=10.0)] * 2 + [
        shares("Down", 0, 1, 25.0, purchase_value=30.0)
    ]
    rows += [
        shares("Unknown", 0, 1, 9.0),
        shares("Gift", 0, 1, 3.0, purchase_value=0.0, original_currency="USD"),
    ]
    assert_rows(
        job("unrealised_gains", stock_snapshots=rows),
        "original_currency cost market_value gain gain_pct winners losers",
        [("EUR", 50.0, 55.0, 5.0, 10.0, 1, 1), ("USD", 0.0, 3.0, 3.0, None, 1, 0)],
    )


def test_realised_gains_use_fifo_lot_matching(job):
    holdings = [
        shares("A", 0, 10, 5.0, purchase_value=4.0),
        shares("A", 1, 15, 6.0),
        shares("A", 3, 3, 8.0),
        shares("A", 5, 1, 9.0),
    ]
    other_holdings = [
        shares("B", 2, 1, 1.0),
        stored("Incomplete", 2),
        shares("B", 4, 1, 1.0),
        shares("B", 5, 1, 2.0),
    ]
    assert_rows(
        job("realised_gains", stock_snapshots=holdings + holdings[:1] + other_holdings),
        "name sale_date lot_date shares cost proceeds gain",
        [
            ("A", day(3), day(0), 10, 40.0, 80.0, 40.0),
            ("A", day(3), day(1), 2, 12.0, 16.0, 4.0),
            ("A", day(4), day(1), 3, 18.0, 24.0, 6.0),
        ],
    )


def test_value_at_risk_is_second_largest_loss_in_40_days(job):
    # The daily lower median prices are 100, 90 and 45, giving returns of -10% and -50%.
    prices = [(0, 100.0), (0, 500.0), (1, 1.0), (1, 90.0), (1, 95.0), (2, 45.0)]
    market_rows = [
        shares("A", offset, 1, price, owner_id=2) for offset, price in prices
    ]
    holdings = [shares("A", 40, 10, 40.0, currency="USD")] * 2 + [
        shares("A", 40, -1, 40.0, owner_id=3)
    ]
    risk = job(
        "value_at_risk",
        stock_snapshots=market_rows + holdings,
        fx_rates=[rate("USD", 2.0)],
    )
    expected = [(1, 200.0, 20.0, 60.0), (2, 45.0, 4.5, 13.5), (3, -40.0, 0.0, 0.0)]
    assert_rows(
        risk, "owner_id exposure_eur value_at_risk expected_shortfall", expected
    )


def test_exposure_uses_original_currency_and_absolute_value_of_debt(job):
    bank = [
        stored(balance=30.0),
        stored(balance=-10.0),
        stored(balance=20.0, original_currency="USD"),
        stored(currency=None),
    ]
    assert_rows(
        job(
            "currency_exposure",
            bank_snapshots=bank,
            crypto_snapshots=[stored(portfolio_value=40.0)],
        ),
        "exposure net_value gross_value share",
        [
            ("EUR", 20.0, 40.0, 0.4),
            ("USD", 20.0, 20.0, 0.2),
            ("unknown", 0.0, 0.0, 0.0),
            ("crypto", 40.0, 40.0, 0.4),
        ],
    )


def test_asset_league_ranks_by_holders_and_keeps_previous_ranks_outside_top_20(job):
    previous_rows = [
        stored(on=-1, symbol=f"S{rank:02d}", portfolio_value=100.0 - rank)
        for rank in range(1, 23)
    ]
    current_rows = [
        stored(symbol="S22", owner_id=owner_id, portfolio_value=1.0, currency="USD")
        for owner_id in (1, 1, 2)
    ]
    rankings = job(
        "asset_league",
        stock_snapshots=[
            *previous_rows,
            *current_rows,
            stored(symbol="New", portfolio_value=9.0),
        ],
    )
    assert rankings.count() == 22
    columns = "position symbol holders eur_value previous_position"
    assert_rows(
        rankings.filter(rankings.date == day(0)),
        columns,
        [(1, "S22", 2, 0.0, 22), (2, "New", 1, 9.0, None)],
    )


def test_position_changes_compare_with_previous_date_per_source(job):
    amounts = {
        0: {"Same": 1, "Up": 1, "Down": 5, "Gone": 2},
        4: {"Same": 1, "Up": 3, "Down": 4, "New": 7},
    }
    rows = [
        stored(name, offset, amount=amount)
        for offset, holdings in amounts.items()
        for name, amount in holdings.items()
    ]
    expected = [
        ("Up", "increased", 1.0, 3.0),
        ("Down", "decreased", 5.0, 4.0),
        ("Gone", "closed", 2.0, 0.0),
        ("New", "opened", 0.0, 7.0),
    ]
    changes = job(
        "position_changes",
        stock_snapshots=rows * 2 + [stored(amount=1, source="Silent")],
    )
    assert_rows(
        changes,
        "previous_date name move old_amount new_amount",
        [(day(0), *row) for row in expected],
    )


def test_daily_change_is_attributed_to_price_quantity_opened_and_closed_positions(job):
    rows = [
        shares("A", 0, 10, 5.0),
        shares("A", 1, 12, 6.0),
        shares("Gone", 0, 1, 7.0),
        shares("New", 1, 1, 3.0),
    ]
    columns = "date change opened_value closed_value price_effect quantity_effect"
    assert_rows(
        job("change_attribution", stock_snapshots=rows),
        columns,
        [(day(1), 18.0, 3.0, 7.0, 10.0, 12.0)],
    )


def test_time_weighted_return_ignores_deposits(job):
    rows = [
        shares("A", 0, 1, 10.0),
        shares("A", 1, 100, 20.0),
        shares("A", 2, 100, 10.0),
        shares("A", 4, 1, 99.0),
    ]
    growth = job(
        "time_weighted_return",
        stock_snapshots=[*rows, shares("B", 0, 3, 10.0), shares("B", 1, 3, 10.0)],
    )
    assert_rows(
        growth,
        "date positions daily_factor growth",
        [(day(1), 2, 1.25, 1.25), (day(2), 1, 0.5, 0.625)],
    )


def test_money_weighted_return_weights_cash_flows_by_time_invested(job):
    # 100 * g + 400 * sqrt(g) = 1200 has the root g = 4. The second owner's 20x growth is outside the solver's range.
    rows = [
        shares("A", 0, 1, 100.0),
        shares("A", 5, 2, 400.0),
        shares("A", 10, 2, 600.0),
    ]
    rows += [
        shares("A", 0, 1, 1.0, owner_id=2),
        shares("A", 1, 1, 20.0, owner_id=2),
        shares("A", 0, 1, 1.0, owner_id=3),
    ]
    growth = dict(
        job("money_weighted_return", stock_snapshots=rows)
        .select("owner_id", "growth")
        .collect()
    )
    assert growth == {1: pytest.approx(4), 2: None}


def test_coins_with_reciprocal_prices_have_perfect_negative_correlation(job):
    price_fns = {
        "A": lambda n: 1 + n % 3,
        "B": lambda n: 1 / (1 + n % 3),
        "Flat": lambda n: 5,
    }
    quotes = [
        quote(symbol, price_fn(n), 1440 * n)
        for symbol, price_fn in price_fns.items()
        for n in range(31)
    ]
    quotes += [quote("A", 99, 1439)] + [
        quote("Young", 1 + n, 1440 * n) for n in range(30)
    ]
    expected = [("A", "B", 30, -1.0), ("A", "Flat", 30, None), ("B", "Flat", 30, None)]
    assert_rows(
        job("coin_return_correlation", coin_quotes=quotes),
        "symbol_a symbol_b common_days correlation",
        expected,
    )


def test_transfer_matching_pairs_equal_debits_and_credits_in_order(job):
    changes = {
        "A": -10.0,
        "B": -10.0,
        "C": -10.0,
        "D": 10.0,
        "E": 10.0,
        "F": -9.99,
        "G": 9.99,
    }
    rows = [
        stored(name, offset, balance=100 + offset * change)
        for name, change in changes.items()
        for offset in (0, 1)
    ]
    assert_rows(
        job("own_transfer_matches", bank_snapshots=rows),
        "from_name to_name amount",
        [("A", "D", 10.0), ("B", "E", 10.0)],
    )


def test_co_held_assets_require_at_least_three_owners(job):
    baskets = ["AB", "AAB", "ABC", "AC", "C", "D"]
    rows = [
        stored(owner_id=owner_id, symbol=symbol)
        for owner_id, basket in enumerate(baskets)
        for symbol in basket
    ]
    pairs = job(
        "co_held_assets", stock_snapshots=[*rows, stored(on=-1, owner_id=0, symbol="C")]
    )
    assert_rows(
        pairs,
        "asset_a asset_b holders holders_a holders_b lift",
        [("stock:A", "stock:B", 3, 4, 3, 1.5)],
    )


def test_joint_accounts_are_deduplicated_and_split_in_common_currency(job):
    joint_rows = [
        stored(iban="ZZ1", balance=100.0, source=source)
        for source in ("Main", "Main", "Second login")
    ]
    joint_rows.append(stored(iban="ZZ1", balance=200.0, currency="USD", owner_id=2))
    individual_rows = [stored("Cash", balance=7.0)] * 2 + [
        stored("Odd", balance=5.0, currency="XXX", owner_id=2)
    ]
    assert_rows(
        job(
            "joint_account_shares",
            bank_snapshots=joint_rows + individual_rows,
            fx_rates=[rate("USD", 2.0)],
        ),
        "owner_id currency bank_total joint_total own_total unvalued_accounts",
        [(1, "EUR", 107.0, 100.0, 57.0, 0), (2, "EUR", 100.0, 100.0, 50.0, 1)],
    )
