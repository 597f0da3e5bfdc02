"""Tests comparing approximate reports with exact results."""

from collections import defaultdict

import pytest

from tests.support import run_sql
from worthline.reports.net_worth import PERCENTILES, net_worth_percentiles
from worthline.reports.popularity import (
    distinct_holders,
    holder_sketches,
    estimate_holders_per_period,
    similar_portfolios,
)
from worthline.specs import load_spec


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_exact_rows(spec_name: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(load_spec(spec_name), data_dir).to_pylist()
    ]


def test_percentiles_are_group_values_within_one_percent_rank_error(spark, data_dir):
    config_columns = (
        run_sql("SELECT owner_id, preferred_currency FROM owner_configs", data_dir)
        .to_pydict()
        .values()
    )
    currency_by_owner = {
        owner_id: currency
        for owner_id, currency in zip(*config_columns)
        if currency is not None
    }
    groups = defaultdict(list)
    for owner_id, date, net_worth in get_exact_rows("daily_net_worth", data_dir):
        groups[date, currency_by_owner.get(owner_id, "EUR")].append(net_worth)

    rows = net_worth_percentiles(spark, data_dir).collect()

    assert len(rows) == len(groups) * len(PERCENTILES)
    for date, currency, percentile, owner_count, estimate in rows:
        values = groups[date, currency]
        assert owner_count == len(values) and estimate in values
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 1) / 100 * owner_count
        )
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 1) / 100 * owner_count
        )


def test_holder_estimates_are_close_to_exact_counts(spark, data_dir):
    exact = {row[:4]: row[4] for row in get_exact_rows("exact_holders", data_dir)}
    estimates = {row[:4]: row[4] for row in distinct_holders(spark, data_dir).collect()}
    assert estimates == pytest.approx(exact, rel=0.05, abs=1)


def test_holder_estimates_stay_accurate_at_high_cardinality(spark):
    holdings = spark.range(600_000).selectExpr(
        "'crypto' AS category",
        "'X' AS symbol",
        "id DIV 3 AS owner_id",
        "DATE '2025-04-01' + int(id % 5) AS date",
    )
    estimates = [
        row.holders
        for row in estimate_holders_per_period(holder_sketches(holdings)).collect()
    ]
    assert estimates == pytest.approx([200_000] * 3, rel=0.03)


def test_similar_portfolios_has_no_false_positives_and_high_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected_pairs = set(get_exact_rows("all_similar_portfolios", data_dir))
    actual_pairs = {tuple(row) for row in similar_portfolios(spark, data_dir).collect()}
    assert (
        {pair for pair in expected_pairs if pair[3] == 1}
        <= actual_pairs
        <= expected_pairs
    )
    assert len(actual_pairs) >= 0.95 * len(expected_pairs) > 0
