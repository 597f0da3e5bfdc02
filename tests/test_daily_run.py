"""Tests for the daily run, catch-up after an interruption, and the CLI."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.rows import (
    account,
    day,
    entries,
    make_payload_row,
    owner,
    position,
    product,
    quote,
    rate,
    make_registry_row,
    stored,
    make_wallet_payload,
    write_table,
)
from tests.support import assert_rows, count_shuffled_rows
from worthline import cli
from worthline.collectors.feeds import Collectors
from worthline.functions.date_range import DateRange
from worthline.jobs import JOBS
from worthline.plans import daily
from worthline.plans.collect import screen
from worthline.sources.inputs import Inputs
from worthline.sources.scratch import Scratch
from worthline.sources.table import Table
from worthline.streaming.jobs import STREAM_NAMES
from worthline.warehouse.layout import Warehouse

CASH = entries(totalCash="5", cashFundCompensationCurrency="EUR")
PRODUCT_ENTRIES = entries(
    positionType="PRODUCT", size="2", price="10", breakEvenPrice="8"
)
ROWS = {
    "owner_configs": [
        owner(1, stock_enabled=True, send_summary=True),
        owner(2, project_id=""),
    ],
    "account_registry": [
        make_registry_row(1),
        make_registry_row(2, category="stock", type="DeGiro"),
        make_registry_row(3, credential_present=False),
        make_registry_row(4, owner_id=2),
    ],
    "broker_products": [{"product_id": "1", "name": "Share", "currency": "EUR"}],
    "bank_snapshots": [stored(on=-1, balance=50.0), stored(balance=60.0)],
    "bank_payloads": [
        make_payload_row(1, accounts=[account("A", "100")]),
        make_payload_row(2, 1440, date=day(1), accounts=[account("A", "210")]),
        make_payload_row(3, 1441, date=day(1), accounts=None),
        make_payload_row(4, account_id=3, accounts=[account("No credential", "1")]),
        make_payload_row(
            5, account_id=4, owner_id=2, accounts=[account("Invalid owner", "1")]
        ),
    ],
    "broker_payloads": [
        make_payload_row(1, account_id=2, positions=[position("1", "2")], totals=CASH)
    ],
}
HOLDINGS = [
    (day(-1), "A", 50.0),
    (day(0), "A", 100.0),
    (day(0), "Flatex", 5.0),
    (day(0), "Share", 20.0),
    (day(1), "A", 210.0),
]


@pytest.fixture
def inputs(spark, tables):
    return Inputs(spark, tables(**ROWS))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def report(warehouse, name):
    return Table.open(warehouse.spark, f"{warehouse.root}/reports/{name}").read()


def test_run_collects_eligible_fetches_and_reports_skipped_and_failed_ones(
    inputs, warehouse
):
    for _ in range(2):
        status, summary = daily.run(inputs, warehouse)

        assert status == daily.EXIT_INVALID_CONFIGURATION
        assert_rows(warehouse.holdings(), "date name value", HOLDINGS)
        assert_rows(
            summary,
            "source change change_pct",
            [("bank-accounts", 105.0, 100.0), ("stocks", -20.0, -100.0)],
        )
        assert_rows(
            report(warehouse, "config_faults"), "owner_id rule", [(2, "no_project_id")]
        )
        skipped = report(warehouse, "account_routing").filter("decision != 'collect'")
        assert_rows(skipped, "account_id decision", [(3, "no_credential")])
        assert_rows(
            warehouse.quarantine("bank").read(), "fetch_id reason", [(3, "unreadable")]
        )
        assert_rows(report(warehouse, "outbox/summaries"), "owner_id", [(1,)])
        message = "⚠️ Collecting Main for 2025-04-02 failed: the provider gave no readable answer."
        assert_rows(
            report(warehouse, "outbox/failures"), "owner_id message", [(1, message)]
        )


def test_daily_run_creates_total_view_over_merged_tables(spark, inputs, tmp_path):
    daily.daily_run(spark, inputs.folder, str(tmp_path))
    view = spark.table(
        f"{Warehouse.with_own_database(spark, str(tmp_path)).database}.total"
    )
    assert_rows(
        view,
        "date total_balance",
        [(day(-1), 50.0), (day(0), 105.0), (day(0), 20.0), (day(1), 210.0)],
    )


def test_unused_feeds_are_optional_but_present_feeds_require_lookup_tables(
    spark, tmp_path
):
    inputs = Inputs(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        inputs.payloads("bank")
    for table in ("owner_configs", "account_registry", "bank_payloads", "fx_rates"):
        write_table(tmp_path / f"{table}.parquet", table, ROWS.get(table, []))

    assert_rows(
        daily.run(inputs, Warehouse(spark, inputs.folder)).summary,
        "source change",
        [("bank-accounts", 110.0)],
    )

    write_table(tmp_path / "broker_payloads.parquet", "broker_payloads", [])
    with pytest.raises(AnalysisException):
        inputs.read("broker_products")


def test_date_range_limits_collection_and_failure_notifications(inputs, warehouse):
    daily.run(inputs, warehouse, dates=DateRange(end=str(day(0))))
    assert_rows(warehouse.holdings(), "date name value", HOLDINGS[:4])
    assert report(warehouse, "outbox/failures").isEmpty()


def test_catch_up_handles_date_split_across_read_batches(
    inputs, warehouse, monkeypatch
):
    monkeypatch.setattr(daily, "STEPS_PER_READ", 1)
    assert len(daily.catch_up(inputs, warehouse).steps) == 3
    assert_rows(warehouse.holdings(), "date name value", HOLDINGS)


def test_daily_run_restart_collects_one_date_at_a_time(
    spark, inputs, warehouse, monkeypatch
):
    date_ranges = []
    admit_senders = daily.admit_senders

    def spy_admit_senders(inputs, warehouse, validation, dates, scratch):
        date_ranges.append(dates)
        return admit_senders(inputs, warehouse, validation, dates, scratch)

    monkeypatch.setattr(daily, "admit_senders", spy_admit_senders)
    daily.daily_run_restart(spark, inputs.folder, warehouse.root)
    assert date_ranges == [
        DateRange(str(day(offset)), str(day(offset))) for offset in (0, 0, 1)
    ]
    assert_rows(warehouse.holdings(), "date name value", HOLDINGS)


def test_catch_up_routes_accounts_once_for_all_dates(inputs, warehouse):
    daily.catch_up(inputs, warehouse, read_ahead=False)
    assert (
        Table.open(warehouse.spark, f"{warehouse.root}/reports/account_routing")
        .current()
        .number
        == 1
    )
    assert_rows(warehouse.holdings(), "date name value", HOLDINGS)


def test_single_input_file_is_repartitioned_for_parsing(
    spark, tables, tmp_path, written_frames
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    body = {"accounts": [{"available_balance": {"value": "5", "currency": "A"}}]}
    input_dir = tables(
        owner_configs=[owner(bank_enabled=False, crypto_enabled=True)],
        account_registry=[make_registry_row(category="crypto", type="coinbase")],
        crypto_payloads=[
            make_wallet_payload(i, "exchange", body, source=f"Wallet {i}")
            for i in range(200)
        ],
        coin_quotes=[quote("A", 2)],
    )
    inputs = Inputs(session, input_dir)
    warehouse = Warehouse(session, str(tmp_path))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Scratch, "remove", lambda _: None)
        daily.catch_up(inputs, warehouse, read_ahead=False)

    (candidates,) = (df for df in written_frames if "precedence" in df.columns)
    partition_counts = (
        candidates.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 100
    assert (
        count_shuffled_rows([candidates], "body") == warehouse.holdings().count() == 200
    )


def test_join_with_failed_fetches_does_not_shuffle_candidates(
    cluster_like, tables, tmp_path, written_frames
):
    fetches = [
        make_payload_row(i, owner_id=i, positions=[position("1", "2")])
        for i in range(20)
    ]
    fetches += [
        make_payload_row(
            20, owner_id=20, positions=[position("1", "2"), position("Unknown", "2")]
        )
    ]
    inputs = Inputs(
        cluster_like, tables(broker_payloads=fetches, broker_products=[product("1")])
    )
    warehouse = Warehouse(cluster_like, str(tmp_path))
    scratch = Scratch(cluster_like, "test")
    candidates = scratch.stage(
        Collectors(inputs, scratch).candidates(
            "broker", "stock", inputs.payloads("broker")
        )
    )

    assert_rows(
        screen(warehouse, "stock", candidates, scratch),
        "owner_id",
        [(i,) for i in range(20)],
    )
    assert_rows(
        warehouse.quarantine("stock").read(),
        "fetch_id reason",
        [(20, "missing_lookup")],
    )
    assert count_shuffled_rows(written_frames, "name") == 20


def test_catch_up_resumes_without_rewriting_older_partitions(inputs, warehouse):
    warehouse.set_up(inputs)
    initial_version = warehouse.table("bank").current()

    steps_per_run = [
        daily.catch_up(inputs, warehouse, max_steps).steps
        for max_steps in (1, None, None)
    ]

    first_date, second_date = str(day(0)), str(day(1))
    assert [[step[:2] for step in steps] for steps in steps_per_run] == [
        [(first_date, "bank")],
        [(first_date, "stock"), (second_date, "bank")],
        [],
    ]
    assert_rows(warehouse.holdings(), "date name value", HOLDINGS)
    assert warehouse.table("bank").current().changed_since(initial_version) == [
        first_date,
        second_date,
    ]


def test_crash_between_write_and_publish_causes_no_data_loss_or_duplicates(
    inputs, warehouse, monkeypatch
):
    publish = Table.publish

    def crash_on_stock(table, base, changes, progress=None):
        if progress and table.path.endswith("stock"):
            raise OSError("simulated crash")
        return publish(table, base, changes, progress)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "publish", crash_on_stock)
        daily.catch_up(inputs, warehouse)
    assert_rows(warehouse.holdings(), "date name value", HOLDINGS[:3])

    daily.catch_up(inputs, warehouse)
    assert_rows(warehouse.holdings(), "date name value", HOLDINGS)


def test_late_arriving_fetch_reprocesses_completed_date(
    spark, tables, inputs, warehouse
):
    daily.catch_up(inputs, warehouse)
    updated_payloads = [
        *ROWS["bank_payloads"],
        make_payload_row(6, 9, accounts=[account("Late", "7")]),
    ]
    steps = daily.catch_up(
        Inputs(spark, tables(**{**ROWS, "bank_payloads": updated_payloads})), warehouse
    ).steps
    assert [step[:2] for step in steps] == [(str(day(0)), "bank")]
    assert_rows(
        warehouse.holdings(), "date name value", [*HOLDINGS, (day(0), "Late", 7.0)]
    )


def test_outbox_retains_unsent_messages_without_duplicates(
    spark, tables, inputs, warehouse
):
    def catch_up_and_read_outboxes(input_dir):
        assert (
            cli.main(["catch-up", "--inputs", input_dir, "--warehouse", warehouse.root])
            == 1
        )
        return [
            set(report(warehouse, f"outbox/{kind}").collect())
            for kind in ("summaries", "failures")
        ]

    initial = catch_up_and_read_outboxes(inputs.folder)
    assert (
        list(map(len, initial)) == [1, 1]
        and catch_up_and_read_outboxes(inputs.folder) == initial
    )

    new_payloads = [
        make_payload_row(6, 2880, date=day(2), accounts=[account("A", "1")]),
        make_payload_row(7, 2880, date=day(2)),
    ]
    updated = catch_up_and_read_outboxes(
        tables(**{**ROWS, "bank_payloads": ROWS["bank_payloads"] + new_payloads})
    )
    assert all(
        old < new and len({row.message_id for row in new}) == 2
        for old, new in zip(initial, updated)
    )


@pytest.mark.parametrize(
    "options, currency", [([], "EUR"), (["--convert-positions"], "CHF")]
)
def test_convert_positions_flag_converts_to_preferred_currency(
    tables, warehouse, options, currency
):
    input_dir = tables(
        owner_configs=[
            owner(bank_enabled=False, stock_enabled=True, preferred_currency="CHF")
        ],
        account_registry=[make_registry_row(category="stock", type="degiro")],
        broker_products=[product("1"), product("2", "XXX")],
        broker_payloads=[
            make_payload_row(
                1,
                positions=[{"id": "1", "value": PRODUCT_ENTRIES}, position("2", "1")],
                totals=CASH,
            )
        ],
        fx_rates=[rate("CHF", 0.5)],
    )
    assert (
        cli.main(
            ["run", "--inputs", input_dir, "--warehouse", warehouse.root, *options]
        )
        == 0
    )
    assert_rows(warehouse.table("stock").read(), "currency", [(currency,), ("XXX",)])


def test_export_prints_all_rows_unless_filtered_by_owner(tables, warehouse, capsys):
    warehouse.set_up(
        Inputs(
            warehouse.spark,
            tables(bank_snapshots=[stored(owner_id=i) for i in range(50)]),
        )
    )
    for options, row_count in (([], 50), (["--owner", "7"], 1)):
        assert cli.main(["export", f"{warehouse.root}/bank", *options]) == 0
        assert len(capsys.readouterr().out.splitlines()) == 1 + row_count


def test_validate_only_sets_exit_status_and_writes_only_reports(
    inputs, tables, tmp_path
):
    valid_dir = tables(owner_configs=[owner()], account_registry=[make_registry_row()])
    for input_dir, status in ((inputs.folder, 1), (valid_dir, 0)):
        assert (
            cli.main(
                [
                    "run",
                    "--validate-only",
                    "--inputs",
                    input_dir,
                    "--warehouse",
                    str(tmp_path),
                ]
            )
            == status
        )
    assert [path.name for path in tmp_path.iterdir()] == ["reports"]


def test_commands_share_one_directory_and_reports_include_collected_data(
    spark, inputs, tmp_path
):
    def run_and_read_output(*args):
        output_dir = str(tmp_path / args[0])
        assert cli.main([*args, "--output", output_dir]) == 0
        return spark.read.parquet(output_dir)

    input_args = ["--inputs", inputs.folder]
    assert cli.main(["catch-up", *input_args]) == daily.EXIT_INVALID_CONFIGURATION
    assert cli.main(["compact", *input_args, "--to", str(day(0))]) == 0
    assert_rows(
        run_and_read_output("totals", *input_args, "--from", str(day(1))),
        "total_balance",
        [(210.0,)],
    )
    assert_rows(
        run_and_read_output("job", "net_worth_history", *input_args),
        "net_worth",
        [(50.0,), (125.0,), (210.0,)],
    )
    assert_rows(
        run_and_read_output("export", f"{inputs.folder}/stock"),
        "name fetch_id",
        [("Share", 1)],
    )


def test_job_honours_keep_in_and_format_options_and_cleans_up_scratch(
    spark, inputs, tmp_path
):
    scratch_root = Path(Scratch(spark, "probe").path.removeprefix("file:")).parent
    scratch_before = set(scratch_root.glob("*"))
    tables_dir = str(tmp_path / "kept")
    output_dir = str(tmp_path / "csv")
    export_args = [
        "--output",
        output_dir,
        "--format",
        "csv",
        "--option",
        "header",
        "true",
    ]

    assert (
        cli.main(
            [
                "job",
                "broker_cash_collect",
                "--inputs",
                inputs.folder,
                "--keep-in",
                tables_dir,
                *export_args,
            ]
        )
        == 0
    )

    assert_rows(
        spark.read.csv(output_dir, header=True), "name balance", [("Flatex", "5.0")]
    )
    assert Table.open(spark, f"{tables_dir}/bank").read().count() == 3
    assert set(scratch_root.glob("*")) == scratch_before


def test_failed_command_returns_distinct_exit_status(inputs):
    assert (
        cli.main(["totals", "--inputs", inputs.folder, "--from", "yesterday"])
        == cli.EXIT_FAILED
    )


def test_readme_lists_every_job_and_stream():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in (*JOBS, *STREAM_NAMES) if f"`{name}`" not in readme] == []
