"""Tests for the models: holdout accuracy on sample data, and handcrafted cases with known results."""

import hashlib
from datetime import timedelta
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.rows import day, quote, stored, make_wallet_payload
from tests.support import assert_rows, assert_same_table, run_sql
from worthline.models.account_purposes import account_purpose_groups
from worthline.models.asset_identity import asset_identity_resolution
from worthline.models.cash_forecast import cash_forecast
from worthline.models.segments import FEATURES, owner_segments
from worthline.models.spam_tokens import (
    build_token_features,
    score_tokens,
    spam_token_model,
)
from worthline.sources.inputs import Inputs
from worthline.specs import load_spec


def balances(name: str, daily_change, day_offsets=range(-89, 1)) -> list[dict]:
    """Build daily snapshot rows for an account whose balance changes by `daily_change(date)`."""
    totals = np.cumsum([daily_change(day(offset)) for offset in day_offsets])
    return [
        stored(name, offset, balance=5000.0 + float(total))
        for offset, total in zip(day_offsets, totals)
    ]


def test_spam_model_meets_holdout_auc_and_saved_model_scores_new_tokens(
    spark, larger_sample_dir, tables, tmp_path
):
    tokens = spam_token_model(
        spark, larger_sample_dir, str(tmp_path / "model")
    ).collect()

    for token in tokens:
        is_holdout = hashlib.md5(token.name.encode()).hexdigest()[0] in "0123"
        assert token["split"] == (
            "unlabelled" if token.label is None else "test" if is_holdout else "train"
        )
    spam_scores, non_spam_scores = (
        [t.score for t in tokens if t["split"] == "test" and t.label is label]
        for label in (True, False)
    )
    assert np.greater.outer(spam_scores, non_spam_scores).mean() >= 0.85

    # Both tokens are synthetic.
    new_tokens = [
        {
            "symbol": "$WINX",
            "name": "Claim 1000 at win.example",
            "decimals": 18,
            "balance": "1000000",
        },
        {
            "symbol": "PLAI",
            "name": "Plain Network",
            "decimals": 6,
            "balance": "48213977120",
        },
    ]
    features = build_token_features(
        Inputs(
            spark, tables(crypto_payloads=[make_wallet_payload(1, "evm", new_tokens)])
        ).answers("crypto")
    )
    scored = score_tokens(features, PipelineModel.load(str(tmp_path / "model")))
    assert_rows(scored, "symbol predicted", [("$WINX", True), ("PLAI", False)])


@pytest.mark.parametrize(
    ("flags", "label"),
    [
        ([None], None),
        ([False], False),
        ([True, False, None], True),
        ([True, False, False], False),
    ],
)
def test_spam_model_labels_by_majority_vote_and_scores_with_fewer_than_two_classes(
    spark, tables, flags, label
):
    token_entries = [
        {"symbol": "", "name": "A", "possible_spam": flag} for flag in flags
    ]
    (token,) = spam_token_model(
        spark, tables(crypto_payloads=[make_wallet_payload(1, "evm", token_entries)])
    ).collect()
    assert token.label is label and 0 <= token.score <= 1


def test_edge_case_tokens_are_labelled_and_scored(spark, odd_dir):
    tokens = spam_token_model(spark, odd_dir).toArrow()
    assert_same_table(
        tokens.drop(["score", "predicted"]),
        run_sql(load_spec("labelled_tokens"), odd_dir),
    )
    assert tokens and all(0 <= score <= 1 for score in tokens["score"].to_pylist())


def test_edge_case_owners_with_funds_get_exact_features_and_a_segment(spark, odd_dir):
    owners = owner_segments(spark, odd_dir).toArrow()
    assert_same_table(
        owners.drop(["segment"]), run_sql(load_spec("owner_features"), odd_dir)
    )
    assert owners and set(owners["segment"].to_pylist()) <= set(range(5))


def test_segments_converge_and_beat_rule_based_baseline(spark, data_root, tmp_path):
    owners = owner_segments(
        spark, str(data_root / "sf0.1"), str(tmp_path / "centres")
    ).toPandas()
    points = owners[list(FEATURES)].to_numpy()
    segments = owners["segment"].to_numpy()
    bank, stock, crypto, _ = points.T
    baseline_segments = np.select(
        [bank >= 0.9, bank >= 0.6, stock >= 0.6, crypto >= 0.6], range(4), 4
    )

    def compute_squared_distances(labels):
        means = np.array([points[labels == label].mean(axis=0) for label in range(5)])
        return ((points[:, None] - means) ** 2).sum(axis=2)

    def compute_cost(labels):
        return compute_squared_distances(labels)[range(len(points)), labels].sum()

    assert (
        compute_squared_distances(segments).argmin(axis=1) == segments
    ).mean() >= 0.99
    assert compute_cost(segments) < compute_cost(baseline_segments)
    centroids = spark.read.parquet(str(tmp_path / "centres"))
    assert_rows(centroids, "segment owners", enumerate(np.bincount(segments).tolist()))


def test_segments_empty_after_rule_based_initialisation_are_populated(spark, tables):
    snapshots = [stored(owner_id=i, balance=10.0 ** (i % 5)) for i in range(20)] + [
        stored(owner_id=99, balance=-5.0)
    ]
    segments = (
        owner_segments(spark, tables(bank_snapshots=snapshots))
        .groupBy("segment", "wealth")
        .count()
    )
    assert_rows(segments, "segment count", [(segment, 4) for segment in range(5)])


def test_forecast_beats_last_balance_baseline_and_reports_both_errors(
    spark, larger_sample_dir, tmp_path
):
    forecasts = cash_forecast(
        spark, larger_sample_dir, str(tmp_path / "errors")
    ).toPandas()
    errors = [
        (forecasts[column] - forecasts["actual"]).abs().mean()
        for column in ("forecast", "last_balance")
    ]
    assert np.isfinite(forecasts["forecast"]).all() and errors[0] <= 0.7 * errors[1]
    metrics = spark.read.json(str(tmp_path / "errors")).first()
    assert [metrics.forecast_error, metrics.last_balance_error] == pytest.approx(errors)


def test_forecast_predicts_salary_ignores_one_off_income_and_avoids_holdout_leakage(
    spark, tables
):
    def daily_change(date):
        return {28: 2000}.get(date.day, 0) + {(1, 27): 900, (3, 30): -333}.get(
            (date.month, date.day), 0
        )

    rows = [
        *balances("Pay", daily_change),
        *balances("Closed", daily_change, range(-30, -7)),
        stored("New", -7, balance=1.0),
    ]
    forecasts = cash_forecast(spark, tables(bank_snapshots=rows))

    assert_rows(
        forecasts.where("name != 'Pay'"),
        "name actual forecast",
        [("New", None, 1.0)] * 7,
    )
    pay_rows = forecasts.where("name = 'Pay'").orderBy("date").collect()
    assert {row.last_balance for row in pay_rows} == {5000 + 2 * 2000 + 900}
    assert [row.forecast - row.last_balance for row in pay_rows] == [0] * 2 + [2000] * 5
    assert [row.actual - row.last_balance for row in pay_rows] == [0] * 2 + [
        2000
    ] * 2 + [2000 - 333] * 3


def test_purpose_uses_unambiguous_behaviour_and_falls_back_to_account_name(
    spark, tables
):
    def monthly_deposit(date):
        return 50 * (date.day == 9)

    accounts = [
        ("Savings", lambda date: -date.day, "daily_spending", "clash"),
        ("Groceries", monthly_deposit, "savings", "clash"),
        ("Account 2", lambda date: -800 * (date.day == 3), "bills", "behaviour"),
        ("RÜCKLAGE II", monthly_deposit, "savings", "both"),
        ("Tax reserve (new)", monthly_deposit, "taxes", "name"),
        ("Holiday 🏖", monthly_deposit, "goal_savings", "name"),
        ("Taxi card", monthly_deposit, "savings", "behaviour"),
        (" ", lambda date: 0, "dormant", "behaviour"),
    ]
    rows = [
        row
        for name, daily_change, *_ in accounts
        for row in balances(name, daily_change)
    ]
    purposes = account_purpose_groups(
        spark, tables(bank_snapshots=[*rows, stored("Fresh", balance=1.0)])
    )
    expected = [(name, *outcome) for name, _, *outcome in accounts] + [
        ("Fresh", "unknown", "none")
    ]
    assert_rows(purposes, "name purpose basis", expected)


def test_purpose_recall_on_noisy_synthetic_accounts_with_unknown_names(spark, tables):
    rng = np.random.default_rng(0)

    def sample_transaction(probability, amount):
        return amount * rng.lognormal() * (rng.random() < probability)

    def make_monthly_payment(amount):
        """Return a daily change function for a noisy monthly payment, moving weekend due dates to Monday."""
        due_dates = [
            day(0).replace(month=month, day=1) + timedelta(days=offset)
            for offset in [int(rng.integers(27))]
            for month in (1, 2, 3)
        ]
        payment_dates = {
            date + timedelta(days={5: 2, 6: 1}.get(date.weekday(), 0))
            for date in due_dates
        }
        return lambda date: amount * rng.uniform(0.93, 1.07) * (date in payment_dates)

    def make_daily_change(purpose):
        income = make_monthly_payment(2000)
        bills = [make_monthly_payment(-amount) for amount in (900, 120, 40)]
        spend_probability = rng.uniform(0.35, 0.9)
        return {
            "daily_spending": lambda date: income(date)
            + bills[0](date)
            - sample_transaction(spend_probability, 25),
            "bills": lambda date: income(date)
            + sum(bill(date) for bill in bills)
            - sample_transaction(0.02, 40),
            "savings": lambda date: income(date) / 10
            + sample_transaction(0.05, 5)
            - sample_transaction(0.02, 300),
            "dormant": lambda date: 0,
        }[purpose]

    ground_truth = {
        f"Zorp {i}": purpose
        for i, purpose in enumerate(
            ["daily_spending", "bills", "savings", "dormant"] * 60
        )
    }
    rows = [
        row
        for name, purpose in ground_truth.items()
        for row in balances(name, make_daily_change(purpose))
    ]
    predictions = account_purpose_groups(spark, tables(bank_snapshots=rows)).collect()
    for purpose in set(ground_truth.values()):
        assert (
            np.mean(
                [
                    row.purpose == purpose
                    for row in predictions
                    if ground_truth[row.name] == purpose
                ]
            )
            >= 0.85
        ), purpose


def test_edge_case_accounts_with_a_balance_get_exactly_one_purpose(spark, odd_dir):
    accounts_sql = """
        SELECT DISTINCT owner_id, source, name FROM bank_snapshots WHERE source IS NOT NULL AND name IS NOT NULL
        GROUP BY owner_id, source, name, date HAVING count(DISTINCT balance) = 1
    """
    purposes = account_purpose_groups(spark, odd_dir).dropna(
        subset=["purpose", "basis"]
    )
    assert_same_table(
        purposes.select("owner_id", "source", "name").toArrow(),
        run_sql(accounts_sql, odd_dir),
    )


def test_each_edge_case_holding_maps_to_one_asset_with_one_preferred_name(
    spark, odd_dir
):
    mentions = asset_identity_resolution(spark, odd_dir).collect()
    holdings = (
        Inputs(spark, odd_dir)
        .holdings("stock", "crypto")
        .dropna(how="all", subset=["name", "symbol"])
    )
    holding_counts = [
        (row.category, row.name, row.symbol, row.holding_rows)
        for row in mentions
        if row.holding_rows
    ]
    assert_rows(
        holdings.groupBy("category", "name", "symbol").count(),
        "category name symbol count",
        holding_counts,
    )
    preferred_asset_ids = sorted(
        row.asset_id for row in mentions if row.relation == "preferred"
    )
    assert preferred_asset_ids == sorted({row.asset_id for row in mentions})


def test_identity_resolution_merges_aliases_but_not_lookalikes(spark, tables):
    # All assets are synthetic. The lookalike symbols differ by case, a Cyrillic homoglyph or a zero-width space.
    stock_assets = [
        {
            ("Acme Mills", "ACM"),
            ("ACME MILLS", "4AM"),
            ("Acme Mills, Ltd", "ACM"),
            ("Acme Mills", None),
            (None, "4AM"),
        },
        {("Acme Freight", "ACM")},
        {(None, "ACM")},
    ]
    crypto_assets = [
        {
            ("Zed Network", "ZED"),
            ("Zed", "ZED"),
            ("Zed Network", "ZED.e"),
            (None, "ZED"),
        },
        *[{("Zed Network", symbol)} for symbol in ("zed", "ZЕD", "ZED​")],
        {("Claim your Zed", "ZEDX")},
        {("Zed (old)", "ZED.old")},
        {("Acme Mills", "ACM")},
    ]
    input_dir = tables(
        stock_snapshots=[
            stored(name, symbol=symbol)
            for asset in stock_assets
            for name, symbol in asset
        ],
        crypto_snapshots=[
            stored(name, symbol=symbol)
            for asset in crypto_assets
            for name, symbol in asset
        ]
        + [stored("Zed Network", symbol="ZED")],
        coin_quotes=[quote("ZED", 1, name="Zed Network")],
    )

    mentions = asset_identity_resolution(spark, input_dir)

    aliases_by_asset = defaultdict(set)
    for row in mentions.collect():
        aliases_by_asset[row.category, row.asset_id].add((row.name, row.symbol))
    for category, assets in (("stock", stock_assets), ("crypto", crypto_assets)):
        assert {
            frozenset(aliases)
            for key, aliases in aliases_by_asset.items()
            if key[0] == category
        } == set(map(frozenset, assets))
    bridged_token = mentions.where("symbol = 'ZED.e'")
    assert_rows(
        bridged_token,
        "asset_name asset_symbol relation aliases",
        [("Zed Network", "ZED", "bridged_twin", 4)],
    )
