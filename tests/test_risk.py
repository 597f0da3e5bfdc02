"""Tests for value at risk over a long holdings history."""

from tests.rows import make_holding_history, shares
from tests.support import assert_rows, count_shuffled_rows
from worthline.reports.risk import value_at_risk


def test_historical_holdings_are_not_shuffled(cluster_like, tables, written_frames):
    history = make_holding_history()
    risk_df = value_at_risk(
        cluster_like, tables(stock_snapshots=[*history, history[-1]])
    )
    assert_rows(
        risk_df,
        "owner_id exposure_eur",
        [(owner_id, 5 * 139.0) for owner_id in range(10)],
    )
    for column in ("portfolio_value", "value"):
        assert count_shuffled_rows(written_frames, column) < len(history) / 10


def test_duplicates_do_not_affect_median_price(job):
    snapshots = [
        shares("A", 0, 1, 100.0),
        shares("A", 1, 1, 90.0),
        *[shares("A", 1, 1, 95.0, owner_id=2)] * 3,
    ]
    risk_df = job("value_at_risk", stock_snapshots=snapshots)
    assert_rows(
        risk_df, "owner_id exposure_eur value_at_risk", [(1, 90.0, 9.0), (2, 95.0, 9.5)]
    )
