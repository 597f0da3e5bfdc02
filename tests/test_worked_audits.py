"""Tests for the audit jobs against hand-calculated results."""

from tests.rows import (
    account,
    day,
    entries,
    make_payload_row,
    owner,
    page,
    position,
    product,
    quote,
    rate,
    make_registry_row,
    stored,
    make_wallet_payload,
)
from tests.support import assert_rows


def token(symbol, balance="5", **fields):
    return {"symbol": symbol, "balance": balance, **fields}


def test_bank_account_findings(job):
    iban = [{"type": "IBAN", "value": "ZZ1"}]
    unnamed_account = {
        "savings": {
            "status": "ACTIVE",
            "description": "",
            "currency": "USD",
            "alias": [{"type": "IBAN"}, *iban],
        }
    }
    accounts = [
        account(" ", "1", alias=iban),
        None,
        account("", "x", status="active"),
        unnamed_account,
        account("A", "1", "", alias=iban),
    ]
    findings = job(
        "bank_account_audit",
        bank_payloads=[make_payload_row(1, accounts=accounts)] * 2
        + [make_payload_row(2)],
    )
    unnamed_findings = [
        (4, finding, "savings")
        for finding in (
            "name_fallback",
            "no_iban",
            "balance_zeroed",
            "account_currency",
        )
    ]
    expected = [
        (2, "no_variant", None),
        (3, "inactive", "bank"),
        *unnamed_findings,
        (5, "default_currency", "bank"),
    ]
    assert_rows(findings, "position finding variant", expected)


def test_broker_pivot_keeps_last_entry_per_name_and_allows_one_percent_tolerance(job):
    positions = [
        {
            "id": "1",
            "value": entries(
                ("size", "9"), size="2.5", price="40", value="101", b="", a=None
            ),
        },
        None,
        {"id": "2", "value": entries(size="-1", price="100", value="-101.02")},
        {"id": "3", "value": entries(("price", "9"), size="1", price=None, value="9")},
    ]
    assert_rows(
        job(
            "broker_entries_pivot",
            broker_payloads=[make_payload_row(1, positions=positions)] * 2,
        ),
        "position quantity price other_entries value_mismatch",
        [
            (1, 2.5, 40.0, ["a", "b"], False),
            (3, -1.0, 100.0, [], True),
            (4, 1.0, None, [], None),
        ],
    )


def test_tokens_are_counted_under_first_matching_filter(job):
    tokens = [
        token("A", "x", possible_spam=True),
        token("B", "x"),
        token(None),
        token("A", "x"),
        token("FREE"),
    ]
    payloads = [
        make_wallet_payload(
            1,
            "evm",
            [
                *tokens,
                token("A", "100", decimals=2),
                token("A", "101", decimals=2),
                token("A"),
            ],
            chain="eth",
        ),
        make_wallet_payload(
            2, "solana", {"tokens": [{"symbol": "FREE", "amount": "5"}]}
        ),
    ]
    evm_counts = [
        ("spam", 1),
        ("no_quote", 2),
        ("bad_amount", 1),
        ("unpriced_kept", 1),
        ("dust", 1),
        ("kept", 2),
    ]
    assert_rows(
        job(
            "token_filter_audit",
            crypto_payloads=payloads * 2,
            coin_quotes=[quote("A", 1), quote("FREE", None)],
        ),
        "kind outcome tokens symbols",
        [
            ("solana", "dust", 1, 1),
            *[("evm", *outcome_count, 1) for outcome_count in evm_counts],
        ],
    )


def test_unresolved_lookups(job):
    pools = make_wallet_payload(
        3, "pools", {"total_delegated_coins": [{"denom": "gamm/pool/7", "amount": "1"}]}
    )
    misses = job(
        "unresolved_lookups",
        broker_payloads=[
            make_payload_row(
                n, date=day(n), positions=[position("1", "1"), position("9", "0")]
            )
            for n in (0, 2)
        ],
        broker_products=[product("1")],
        crypto_payloads=[page(1, "", None, ua="1", ub="1"), pools],
        chain_lookups=[{"lookup_key": "ub", "endpoint": "denom", "symbol": "B"}],
    )
    crypto_misses = [
        (*miss, 1, 1, day(0))
        for miss in [
            ("denom", "ua"),
            ("token", "B"),
            ("pool", "7"),
            ("multiplier", "gamm/pool/7"),
        ]
    ]
    assert_rows(
        misses,
        "lookup lookup_key fetches owners last_date",
        [("product", "9", 2, 1, day(2)), *crypto_misses],
    )


def test_schema_drift_reports_new_null_and_missing_fields(job):
    drifted = make_wallet_payload(
        2,
        "solana",
        {"tokens": [{"symbol": None, "logo": {"x": 1}}, {"symbol": "A"}, None]},
        date=day(1),
    )
    assert_rows(
        job(
            "payload_field_drift",
            crypto_payloads=[
                make_wallet_payload(1, "solana", {"tokens": [{"symbol": "A"}]}),
                drifted,
                drifted,
            ],
        ),
        "date field present null_values absent first_date expected",
        [
            (day(0), "symbol", 1, 0, 0, day(0), True),
            (day(1), "symbol", 2, 1, 0, day(0), True),
            (day(1), "logo", 1, 0, 1, day(1), False),
        ],
    )


def test_missing_collections_reports_dates_without_payloads_for_eligible_accounts(job):
    missing = job(
        "missing_collections",
        owner_configs=[owner()],
        account_registry=[
            make_registry_row(1),
            make_registry_row(2),
            make_registry_row(3, credential_present=False),
        ],
        bank_payloads=[
            make_payload_row(1),
            make_payload_row(2, account_id=2, date=day(2)),
        ],
    )
    expected = [
        (1, day(1), day(0), 1),
        (1, day(2), day(0), 2),
        (2, day(0), None, None),
        (2, day(1), None, None),
    ]
    assert_rows(missing, "account_id date last_landed_date days_stale", expected)


def test_finds_positions_missing_from_latest_daily_fetch(job):
    fetches = [
        make_payload_row(
            1, 0, positions=[position("1", "5"), position("2", "5"), position("3", "5")]
        ),
        make_payload_row(2, 1, positions=[position("1", "7"), position("1", "3.9")]),
        make_payload_row(3, 2, positions=[position("1", "0.5"), position("3", "1")]),
        make_payload_row(4, 3, positions=None),
    ]
    assert_rows(
        job("intraday_leftovers", broker_payloads=fetches),
        "product_id last_fetch_id amount",
        [("1", 2, 3), ("2", 1, 5)],
    )


def test_key_audit_reports_null_conflicting_and_duplicate_keys(job):
    rows = [
        stored("Sound", balance=9.0),
        stored("Conflict"),
        stored("Conflict", balance=2.0),
    ]
    rows += [
        stored(None, balance=1.0),
        stored("Copy", balance=3.0),
        stored("copy", balance=0.5),
    ] * 2
    assert_rows(
        job("snapshot_key_audit", bank_snapshots=rows),
        "fault key_count row_count affected_value",
        [("null_key", 1, 2, 2.0), ("conflict", 1, 2, 2.0), ("copies", 2, 4, 7.0)],
    )


def test_gaps_extend_to_latest_date_across_tables(job):
    gaps = job(
        "snapshot_gaps",
        bank_snapshots=[stored(balance=2.0)] * 2 + [stored(on=3)],
        stock_snapshots=[stored(on=4)],
    )
    expected = [(day(1), day(2), 2, False, 4.0), (day(4), day(4), 1, True, 0.0)]
    assert_rows(gaps, "gap_start gap_end gap_days ongoing last_value", expected)


def test_mixed_currency_totals_are_corrected(job):
    rows = [
        stored(balance=10.0, currency=currency)
        for currency in ("EUR", "USD", "XXX", None)
    ] + [stored(on=1, balance=1.0)]
    totals = job(
        "mixed_currency_totals", bank_snapshots=rows, fx_rates=[rate("USD", 4.0)]
    )
    assert_rows(
        totals,
        "reported_total foreign_rows unconvertible_rows corrected_total",
        [(40.0, 3, 2, 12.5)],
    )


def test_account_renames_skip_dates_with_multiple_names(job):
    name_history = [
        ("Old", 0),
        ("Old", 0),
        ("X", 1),
        ("Y", 1),
        ("old", 5),
        ("Old", 6),
        ("Old", 7),
    ]
    renames = job(
        "account_renames",
        bank_snapshots=[
            stored(*entry, iban=iban) for entry in name_history for iban in ("ZZ1", "")
        ],
    )
    assert_rows(
        renames,
        "previous_date date old_name new_name",
        [(day(0), day(5), "Old", "old"), (day(5), day(6), "old", "Old")],
    )


def test_outliers_require_deviation_above_500_and_at_least_20_changes(job):
    def make_history(name, num_days):
        return [
            stored(name, n, balance=10.0 * n + 500 * (n >= 5) + 500.01 * (n >= 9))
            for n in range(num_days)
        ]

    outliers = job(
        "balance_outliers",
        bank_snapshots=make_history("Long", 21) + make_history("Short", 20),
    )
    assert_rows(
        outliers,
        "name date change median_change mad",
        [("Long", day(9), 510.01, 10.0, 0.0)],
    )


def test_frequent_tokens_per_chain(job):
    tokens = [token("A")] * 992 + [token("a")] * 5 + [token("Rare")] * 3 + [token(None)]
    payloads = [
        make_wallet_payload(1, "evm", tokens[:500], chain="eth"),
        *[make_wallet_payload(2, "evm", tokens[500:], chain="ETH")] * 2,
    ]
    expected = [("eth", "A", 992, 1000), ("eth", "a", 5, 1000)]
    assert_rows(
        job("frequent_tokens", crypto_payloads=payloads),
        "chain symbol occurrences chain_tokens",
        expected,
    )


def test_collection_report_distinguishes_failed_and_empty_fetches(job):
    fetches = [
        make_payload_row(1, accounts=[account("A", "1")]),
        make_payload_row(2, accounts=[]),
        *[make_payload_row(3, owner_id=2)] * 2,
    ]
    columns = "job fetches failed_fetches empty_fetches owners owners_with_failures"
    assert_rows(
        job("collection_report", bank_payloads=fetches),
        columns,
        [("bank_collect", 3, 1, 1, 2, 1)],
    )


def test_refetch_list_includes_unreadable_and_missing_fetches(job):
    fetches = [
        make_payload_row(1, account_id=1, date=day(1), accounts=[]),
        make_payload_row(2, 9, account_id=1, date=day(1)),
        make_payload_row(3, account_id=2, accounts=[]),
        make_payload_row(4, account_id=2, date=day(1)),
        make_payload_row(5, account_id=3),
    ]
    registry = [make_registry_row(account_id) for account_id in (1, 2, 3)]
    retries = job(
        "refetch_list",
        owner_configs=[owner()],
        account_registry=registry,
        bank_payloads=fetches,
    )
    assert_rows(
        retries,
        "account_id date reason last_success_date",
        [(2, day(1), "unreadable", day(0)), (3, day(1), "not_landed", None)],
    )
