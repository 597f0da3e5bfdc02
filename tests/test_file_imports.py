"""Tests for CSV, JSON and YAML imports. All settings, addresses and malformed lines are synthetic."""

import json
import uuid

import pytest

from tests.rows import (
    account,
    minutes_after_noon,
    day,
    entries,
    make_payload_row,
    owner,
    rate,
    make_registry_row,
    stored,
)
from tests.support import assert_rows, assert_same_rows
from worthline import cli
from worthline.plans.routing import account_routing, source_expansion
from worthline.sources.config_files import config_file_import
from worthline.sources.csv_import import import_csv
from worthline.sources.inputs import Inputs
from worthline.sources.json_landing import get_landing_tables
from worthline.sources.rate_files import rate_file_import
from worthline.sources.table import Table
from worthline.warehouse.layout import Warehouse

CSV = """note,balance,name,date,owner_id
x,1.5," a,""b""\r\nc ",2025-04-01,1
x,1e-7,"",2025-04-01,1
x,,,2025-04-01,1
x,,,2025-04-01,1
x,n/a,Bad number,2025-04-01,1
x,1,No date,,1
x,1,Long,2025-04-01,1,extra
"""

SETTINGS = """
global: {preferred_currency: CHF}
database:
  project_id: home
  schema_id: 2025
  table_names: {accounts: Cash}
logging:
  type: telegram
  telegram: {send_summary: yes, dashboard_url: "https://example.org/money"}
bank:
  enabled: true
  accounts:
    - {id: 70, name: Shared, type: Bunq, api_key_env: SHARED_KEY}
    - {name: Keyless, type: bunq}
crypto:
  enabled: true
  moralis_api_key_env: WALLET_KEY
  accounts:
    - {name: Hot, type: web3, wallet_address_env: HOT, chains: [eth, base]}
    - {name: Staked, type: cosmos, wallet_address: osmo1madeup}
"""


@pytest.fixture
def files(tmp_path):
    (tmp_path / "files").mkdir()
    return tmp_path / "files"


def test_csv_import_maps_columns_by_name_is_idempotent_and_rejects_invalid_rows(
    spark, tmp_path, files
):
    (files / "balances.csv").write_bytes(CSV.encode())
    table = Warehouse(spark, str(tmp_path)).table("bank")
    for _ in range(2):
        rejected = import_csv(str(files), table, str(tmp_path / "rejected")).read()

        expected_rows = [(' a,"b"\r\nc ', 1.5), ("", 1e-7), (None, None), (None, None)]
        assert_rows(
            table.read(),
            "date iban name balance",
            [(day(0), None, *row) for row in expected_rows],
        )
        expected_errors = [
            ("Bad number", ["balance"]),
            ("No date", ["date"]),
            ("Long", ["number of cells"]),
        ]
        assert_rows(rejected, "name faults", expected_errors)
        assert (
            json.loads(rejected.filter("name = 'Bad number'").first().raw)["balance"]
            == "n/a"
        )


def test_only_new_and_changed_csv_files_are_loaded(spark, tmp_path, files):
    table = Warehouse(spark, str(tmp_path)).table("bank")
    expected_rows = []
    for filename, name in [
        ("a [1].csv", "First"),
        ("b.csv", "Second"),
        ("b.csv", "Written anew"),
    ]:
        (files / filename).write_text(f"date,name\n2025-04-01,{name}\nnever,{name}\n")
        rejected = import_csv(str(files), table, str(tmp_path / "rejected"))
        expected_rows.append((name,))
        assert_rows(table.read(), "name", expected_rows)
        assert_rows(rejected.read(), "name", expected_rows)


def test_json_ingestion_is_idempotent_and_quarantines_corrupt_lines(
    spark, tmp_path, files
):
    def to_json(row):
        return json.dumps(row, default=lambda value: value.isoformat())

    valid_line = to_json(
        make_payload_row(1, 1e-6 / 60, accounts=[account('"A"\n', "1"), None])
    )
    corrupt_lines = [
        to_json(make_payload_row(2))[:-1],
        to_json(make_payload_row(3)) + "}",
        to_json(make_payload_row(4, accounts="none")),
        '{"fetch_id": 5}',
    ]
    (files / "answers.json").write_text(
        "\n".join([valid_line, valid_line, "", *corrupt_lines])
    )
    for _ in range(2):
        assert (
            cli.main(["ingest-json", "bank", str(files), "--inputs", str(tmp_path)])
            == 0
        )

        payloads = Inputs(spark, str(tmp_path)).payloads("bank")
        assert_rows(
            payloads,
            "fetch_id fetched_at accounts.bank.description",
            [(1, minutes_after_noon(1e-6 / 60), ['"A"\n', None])],
        )
        _, quarantine = get_landing_tables(spark, str(tmp_path), "bank")
        assert_rows(quarantine.read(), "line", [(line,) for line in corrupt_lines])


def test_config_import_replaces_owner_configs_and_skips_invalid_files(
    spark, tables, files
):
    pytest.importorskip("yaml")
    input_dir = tables(
        owner_configs=[owner(1), owner(2), owner(3)],
        account_registry=[
            make_registry_row(i, owner_id=i, name=f"Old {i}") for i in (1, 2, 3)
        ],
        bank_snapshots=[stored(balance=1.0)],
    )
    file_contents = {
        "1.yml": SETTINGS,
        "2.yml": "bank: [",
        "3.yml": "bank: {accounts: none}",
        "notes.yml": SETTINGS,
    }
    for filename, text in file_contents.items():
        (files / filename).write_text(text)
    database = f"test_{uuid.uuid4().hex}"

    for _ in range(2):
        assert cli.main(["setup", "--inputs", input_dir, "--database", database]) == 0
        assert cli.main(["import-configs", str(files), "--inputs", input_dir]) == 1

    assert_rows(
        Inputs(spark, input_dir).read("owner_configs"),
        "owner_id preferred_currency schema_id stock_enabled send_summary",
        [
            (1, "CHF", "2025", None, True),
            (2, None, "s", None, None),
            (3, None, "s", None, None),
        ],
    )
    expanded_sources = source_expansion(spark, input_dir)
    expected_sources = [
        "Shared",
        "Hot ETH",
        "Hot BASE",
        "Staked",
        "Staked",
        "Old 2",
        "Old 3",
    ]
    assert_rows(expanded_sources, "source", [(source,) for source in expected_sources])
    assert_rows(expanded_sources.filter("account_id = 70"), "source", [("Shared",)])
    assert_rows(
        account_routing(spark, input_dir).filter("decision != 'collect'"),
        "source",
        [("Keyless",)],
    )
    assert_rows(spark.table(f"{database}.total"), "source", [("Cash",)])


def test_rate_history_is_unpivoted_and_upserted(spark, tables, files):
    existing_rates = [
        {"currency": "USD", "rate_date": day(offset), "rate": 9.0} for offset in (-5, 0)
    ]
    input_dir = tables(fx_rates=existing_rates)
    (files / "1.csv").write_text(
        "Date,USD,JPY,\n2025-04-02,1.1,160,\n2025-04-01,1.2,N/A,\n"
    )
    (files / "2.csv").write_text("Date,USD,JPY,\n2025-04-02,1.3,161,\n")

    assert cli.main(["import-rates", str(files), "--inputs", input_dir]) == 0

    expected = [("USD", -5, 9.0), ("USD", 0, 1.2), ("USD", 1, 1.3), ("JPY", 1, 161.0)]
    rates = Inputs(spark, input_dir).read("fx_rates")
    assert_rows(
        rates,
        "currency rate_date rate",
        [(currency, day(offset), rate) for currency, offset, rate in expected],
    )


def test_rate_file_import_deduplicates_merges_idempotently_and_quarantines_errors(
    spark, tables, tmp_path
):
    file_contents = [
        "Date,USD,JPY\n2025-04-01,1.1,160\n2025-04-02,1.5,N/A",
        "\ufeff\r\n Date , JPY,EUR,USD,USD,\r\n2025-04-01,0,2,1.2, 1.3,\r\n2025-02-30,1,1,1,1,\r\nThe end\r\n",
        "<html>",
        None,
    ]
    downloads = [
        {"file_id": i, "fetched_at": minutes_after_noon(0), "text": text}
        for i, text in enumerate(file_contents)
    ]
    input_dir = tables(
        rate_files=downloads,
        fx_rates=[rate("USD", None, 0), rate("JPY", 160.0, 0), rate("CHF", 1.0, 0)],
    )
    merged_rows = [
        ("USD", 1.3, 1, 3),
        ("USD", 1.5, 0, 1),
        ("JPY", 160.0, 0, 1),
        ("CHF", 1.0, None, 0),
    ]
    for actions in (["updated", "inserted", "kept", "kept"], ["kept"] * 4):
        expected = [(action, *row) for action, row in zip(actions, merged_rows)]
        assert_rows(
            rate_file_import(spark, input_dir, str(tmp_path)),
            "action currency rate file_id readings",
            expected,
        )
        assert Table.open(spark, f"{tmp_path}/fx_rates").current().number == 1
        expected_errors = [
            ("2025-02-30,1,1,1,1,", "bad_date"),
            ("The end", "number_of_cells"),
            ("<html>", "no_header"),
            (None, "no_header"),
        ]
        assert_rows(
            Table.open(spark, f"{tmp_path}/quarantine/rate_files").read(),
            "raw reason",
            expected_errors,
        )


def test_config_import_resolves_env_vars_without_persisting_secrets(
    spark, tables, tmp_path
):
    pytest.importorskip("yaml")
    env = entries(
        ("HOT", "0xold"),
        (None, "stray"),
        HOT="0xmadeup",
        SHARED_KEY="made-up-secret",
        WALLET_KEY="",
    )
    merge_key_yaml = "x: &usual {type: COINBASE, key_file: k}\ncrypto: {accounts: [{<<: *usual, name: A}, {type: other}]}"
    file_contents = [
        SETTINGS,
        merge_key_yaml,
        "unknown: 1",
        None,
        "[1]",
        "a: !odd 1",
        "a: 1\n---\nb: 2",
        "bank:",
        "bank: {accounts: [~]}",
    ]
    input_dir = tables(
        config_files=[
            {"owner_id": i, "text": text, "env": None if i else [None, *env]}
            for i, text in enumerate(file_contents)
        ]
    )

    rows = sorted(config_file_import(spark, input_dir, str(tmp_path)).collect())

    assert [row.status for row in rows] == ["loaded"] * 3 + ["unreadable"] * 4 + [
        "misshapen"
    ] * 2
    assert rows[0][2:10] == ("CHF", "home", "2025", True, False, True, False, "Cash")
    assert [entry[3:5] for entry in rows[0].accounts] == [
        (True, None),
        (False, None),
        (None, "0xmadeup"),
        (None, ""),
    ]
    assert [entry[:4] for entry in rows[1].accounts] == [
        ("crypto", "A", "COINBASE", True),
        ("crypto", None, "other", None),
    ]
    assert rows[2][2:] == (
        "EUR",
        "",
        "",
        *[False] * 4,
        "bank-accounts",
        "stocks",
        "crypto",
        "total",
        False,
        "",
        [],
    )
    assert {value for row in rows[3:] for value in row[2:]} == {None}
    assert_rows(
        Table.open(spark, f"{tmp_path}/quarantine/config_files").read(),
        "raw",
        [(text,) for text in file_contents[3:]],
    )

    target = Inputs(spark, str(tmp_path))
    registry = target.read("account_registry").collect()
    assert len(
        {row.account_id for row in registry}
    ) == 6 and "made-up-secret" not in repr([rows, registry])
    config_file_import(spark, input_dir, str(tmp_path))
    assert_same_rows(target.read("account_registry").collect(), registry)
