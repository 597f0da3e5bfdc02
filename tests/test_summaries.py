"""Tests for the day-over-day summary, its message and date ranges, using handwritten test data."""

import pytest

from tests.rows import owner, stored
from tests.support import assert_rows
from worthline.functions.date_range import DateRange
from worthline.reports.message import summary_message
from worthline.reports.summary import daily_summary


def test_summary_uses_previous_calendar_day_and_change_pct_requires_positive_baseline(
    spark, tables
):
    input_dir = tables(
        bank_snapshots=[stored(on=-1, balance=-10.0), stored(balance=5.0)],
        stock_snapshots=[
            stored(on=-2, portfolio_value=9.0),
            stored(portfolio_value=7.0),
        ],
        crypto_snapshots=[stored(on=-1, portfolio_value=4.0)],
    )
    assert_rows(
        daily_summary(spark, input_dir),
        "source today_balance yesterday_balance change change_pct",
        [
            ("bank-accounts", 5.0, -10.0, 15.0, 0.0),
            ("stocks", 7.0, 0.0, 7.0, 0.0),
            ("crypto", 0.0, 4.0, -4.0, -100.0),
        ],
    )


def test_message_text(spark, tables):
    labels = {
        "stock_label": "Shares, coins",
        "crypto_label": "Shares, coins",
        "total_label": "All",
    }
    input_dir = tables(
        owner_configs=[
            owner(
                send_summary=True, report_url="https://report.example/?a=1,2", **labels
            ),
            owner(2),
        ],
        bank_snapshots=[stored(balance=-0.4), stored(owner_id=2, balance=1.0)],
        stock_snapshots=[
            stored(on=-1, portfolio_value=100.0),
            stored(portfolio_value=1234566.5),
        ],
    )
    expected = (
        "<b>📊 Daily Summary</b>\n\n"
        "💰 <b>All: </b> €1.234.566\n▲ €1.234.466 (+1234466.10%)\n\n"
        "🏦 <b>bank-accounts:</b> €-0\n🔻 €0 (+0.00%)\n\n"
        "🪙 <b>Shares. coins:</b> €1.234.566\n▲ €1.234.466 (+1234466.50%)\n\n"
        '🔗 <a href="https://report.example/?a=1,2">Open Dashboard</a>'
    )
    assert_rows(summary_message(spark, input_dir), "owner_id message", [(1, expected)])


def test_percentages_round_half_to_even(spark, tables):
    today_balances = [200.01, 200.03, 200.05, 199.99, 199.97]
    rows = [
        stored(on=day_offset, owner_id=owner_id, balance=balance)
        for owner_id, today_balance in enumerate(today_balances)
        for day_offset, balance in ((-1, 200.0), (0, today_balance))
    ]
    input_dir = tables(
        owner_configs=[owner(owner_id, send_summary=True) for owner_id in range(5)],
        bank_snapshots=rows,
    )
    percentages = [
        message.split("(")[1][:5]
        for _, message in sorted(summary_message(spark, input_dir).collect())
    ]
    assert percentages == ["+0.00", "+0.02", "+0.02", "-0.00", "-0.02"]


@pytest.mark.parametrize(
    "bound", ["soon", "2025-02-30", "20250201", "2025-2-1", " ", "2025-02-01' OR '1"]
)
def test_date_range_rejects_invalid_bound(bound):
    with pytest.raises(ValueError):
        DateRange(end=bound)


def test_date_range_with_empty_bounds_is_unbounded(spark):
    assert spark.range(1).filter(DateRange("", "").holds_date()).count() == 1
