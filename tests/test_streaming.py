"""Tests for streaming jobs with late data, duplicate deliveries, replays and crashes.

Each delivery is processed by a new job instance, so it also exercises resuming from the checkpoint.
"""

import json
import shutil
import uuid
from functools import partial
from itertools import permutations
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import (
    account,
    minutes_after_noon,
    make_token_lookups,
    day,
    entries,
    make_payload_row,
    page,
    position,
    product,
    quote,
    stored,
    make_wallet_payload,
    write_table,
)
from tests.support import assert_rows, assert_same_rows
from worthline import cli
from worthline.session import run_concurrently
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import TABLE_SCHEMAS, to_ddl
from worthline.sources.table import Table
from worthline.streaming.jobs import STREAM_NAMES, build_stream_job
from worthline.warehouse.layout import Warehouse

MINUTES_PER_DAY = 1440
MINUTES_TO_MIDNIGHT = 720


class StreamingHarness:
    """Test harness that uses one folder as both the landing zone and the warehouse."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        for table in TABLE_SCHEMAS:
            (folder / f"{table}.parquet").mkdir(parents=True)

    def land(self, **rows: list[dict]) -> None:
        for table, table_rows in rows.items():
            write_table(
                self.folder / f"{table}.parquet" / f"{uuid.uuid4().hex}.parquet",
                table,
                table_rows,
            )

    def deliver(
        self, job: str, files_per_batch: int | None = None, **rows: list[dict]
    ) -> None:
        self.land(**rows)
        inputs_and_warehouse = Inputs(self.spark, str(self.folder)), Warehouse(
            self.spark, str(self.folder)
        )
        build_stream_job(job, *inputs_and_warehouse, files_per_batch).catch_up()

    def rows_ever_written(self) -> int:
        return sum(
            pq.read_metadata(file).num_rows
            for file in self.folder.glob("**/commit=*/**/*.parquet")
        )

    def read(self, table: str):
        return Table.open(self.spark, str(self.folder / table)).read()

    def report_after(self, job: str, **rows: list[dict]):
        self.deliver(job, **rows)
        return self.read(f"streams/{job}/report")


@pytest.fixture
def site(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that, given a table path suffix, fails that table's next change just before publishing."""

    def inject_failure(path_suffix: str) -> None:
        original_publish = Table.publish

        def failing_publish(table, base, changes, progress=None):
            if (
                changes
                and table.path.endswith(path_suffix)
                and "quarantine" not in table.path
            ):
                monkeypatch.setattr(Table, "publish", original_publish)
                raise OSError("simulated crash")
            return original_publish(table, base, changes, progress)

        monkeypatch.setattr(Table, "publish", failing_publish)

    return inject_failure


def test_bank_stream_upserts_history_but_late_older_fetch_only_inserts(site):
    newer_payload = make_payload_row(2, 5, accounts=[account("A", "2")])
    site.land(
        bank_snapshots=[stored("A", balance=0.0)] * 2,
        bank_payloads=[newer_payload, make_payload_row(3, accounts=None)],
    )
    assert cli.main(["stream", "bank", "--inputs", str(site.folder)]) == 0
    site.deliver(
        "bank",
        bank_payloads=[
            make_payload_row(1, accounts=[account("A", "1"), account("B", "1")])
        ],
    )
    site.deliver(
        "bank", bank_payloads=[newer_payload, make_payload_row(3, accounts=None)]
    )

    assert_rows(site.read("bank"), "name balance", [("A", 2.0), ("A", 2.0), ("B", 1.0)])
    assert_rows(site.read("quarantine/bank"), "fetch_id", [(3,)])


def test_bank_and_broker_streams_share_bank_table_and_read_date_partitioned_input(
    spark, site
):
    payloads = [
        make_payload_row(day_offset, date=day(day_offset), accounts=[account("A", "1")])
        for day_offset in (0, 1)
    ]
    writer = (
        spark.createDataFrame(payloads, to_ddl(TABLE_SCHEMAS["bank_payloads"]))
        .write.mode("append")
        .partitionBy("date")
    )
    writer.parquet(str(site.folder / "bank_payloads.parquet"))
    site.land(
        broker_payloads=[
            make_payload_row(
                1, totals=entries(totalCash="5", cashFundCompensationCurrency="EUR")
            )
        ]
    )

    run_concurrently(
        spark, [lambda: site.deliver("bank"), lambda: site.deliver("broker")]
    )

    assert_rows(
        site.read("bank"),
        "date name",
        [(day(0), "A"), (day(1), "A"), (day(0), "Flatex")],
    )


def test_broker_stream_recovers_from_crash_between_table_commits(site, crash_once):
    site.land(broker_products=[{"product_id": "1", "name": "Share", "currency": "EUR"}])
    payload = make_payload_row(
        1,
        positions=[position("1", "2")],
        totals=entries(totalCash="5", cashFundCompensationCurrency="EUR"),
    )
    crash_once("/bank")
    with pytest.raises(StreamingQueryException):
        site.deliver("broker", broker_payloads=[payload])
    assert site.read("stock").count() == 1

    site.deliver("broker")
    assert_rows(site.read("stock"), "name portfolio_value", [("Share", 20.0)])
    assert_rows(site.read("bank"), "name balance", [("Flatex", 5.0)])


def test_wallet_stream_buffers_pages_and_retracts_fetch_invalidated_by_orphan_page(
    site,
):
    site.land(
        chain_lookups=make_token_lookups("ua", "A") + make_token_lookups("ub", "B"),
        coin_quotes=[quote("A", 1), quote("B", 1)],
    )

    site.deliver(
        "wallets",
        crypto_payloads=[page(1, "", None, ua="5"), page(2, "k", None, 9, ua="7")],
    )
    assert_rows(site.read("crypto"), "name amount", [("A", 5.0)])
    assert_rows(
        site.read("quarantine/crypto"), "fetch_id reason", [(2, "missing_page")]
    )

    site.deliver("wallets", crypto_payloads=[page(2, "", "k", 9, ub="3")])
    assert_rows(site.read("crypto"), "name amount", [("A", 7.0), ("B", 3.0)])
    assert site.read("quarantine/crypto").isEmpty()

    site.deliver(
        "wallets",
        crypto_payloads=[make_wallet_payload(2, "cosmos", None, 9, page_key="stray")],
    )
    assert_rows(site.read("crypto"), "name amount", [("A", 5.0)])
    assert_rows(site.read("quarantine/crypto"), "fetch_id reason", [(2, "unreadable")])


def test_invalid_fetch_preserves_history_regardless_of_arrival_order(spark, tmp_path):
    def replay(run_index, pages):
        harness = StreamingHarness(spark, tmp_path / str(run_index))
        harness.land(
            chain_lookups=make_token_lookups("ua", "A") + make_token_lookups("ub", "B"),
            coin_quotes=[quote("A", 1), quote("B", 1)],
        )
        harness.land(crypto_snapshots=[stored("A", amount=3.0)] * 2)
        Warehouse(spark, str(harness.folder), tracked=True).set_up(
            Inputs(spark, str(harness.folder))
        )
        for payload in pages:
            harness.deliver("wallets", crypto_payloads=[payload])
        assert_rows(harness.read("crypto"), "name amount", [("A", 3.0)] * 2)

    arrival_orders = permutations(
        [
            page(1, "", None, ua="5", ub="5"),
            make_wallet_payload(1, "cosmos", None, page_key="stray"),
        ]
    )
    run_concurrently(
        spark,
        [
            partial(replay, *indexed_order)
            for indexed_order in enumerate(arrival_orders)
        ],
    )


def test_streams_share_outbox_and_notice_ids_are_stable_until_retracted(site):
    site.deliver("bank", bank_payloads=[make_payload_row(1)])
    site.deliver(
        "wallets",
        crypto_payloads=[
            make_wallet_payload(1, "evm", None, chain="eth"),
            page(2, "", "k"),
            page(3, "", "k"),
        ],
    )
    initial_notices = site.read("reports/outbox/notices").collect()
    assert len(initial_notices) == 4

    site.deliver("bank", bank_payloads=[make_payload_row(1)])
    site.deliver(
        "wallets",
        crypto_payloads=[
            page(2, "k", None),
            make_wallet_payload(3, "cosmos", None, page_key="k"),
        ],
    )
    active_notices_df = site.read("reports/outbox/notices")
    assert_rows(
        active_notices_df,
        "fetch_id source reason",
        [
            (fetch_id, source, "unreadable")
            for fetch_id, source in [(1, "Main"), (1, "Main ETH"), (3, "Main")]
        ],
    )
    assert {row.message_id for row in active_notices_df.collect()} == {
        row.message_id for row in initial_notices if row.fetch_id != 2
    }


def make_stream_payloads(
    owner_id: int, fetch_id: int, minutes: float
) -> dict[str, list[dict]]:
    """Build one row for each streaming source table."""
    common_fields = {
        "owner_id": owner_id,
        "account_id": owner_id,
        "date": day(int(minutes // MINUTES_PER_DAY)),
    }
    cash = entries(totalCash="5", cashFundCompensationCurrency="EUR")
    return {
        "bank_payloads": [
            make_payload_row(
                fetch_id,
                minutes,
                accounts=[account("A", str(fetch_id * 7919 % 1000))],
                **common_fields,
            )
        ],
        "broker_payloads": [
            make_payload_row(
                fetch_id,
                minutes,
                positions=[position("1", "2")],
                totals=cash,
                **common_fields,
            )
        ],
        "crypto_payloads": [page(fetch_id, "", None, minutes, ua="5") | common_fields],
        "bank_snapshots": [
            stored(
                owner_id=owner_id, date=common_fields["date"], balance=float(fetch_id)
            )
        ],
    }


def test_late_row_has_bounded_write_amplification_on_large_state(spark, tmp_path):
    initial_payloads = [
        make_stream_payloads(fetch_id % 300, fetch_id, fetch_id * 5)
        for fetch_id in range(1, 900)
    ]

    def count_incremental_rows(job: str) -> int:
        harness = StreamingHarness(spark, tmp_path / job)
        harness.land(
            chain_lookups=make_token_lookups("ua", "A"),
            coin_quotes=[quote("A", 1)],
            broker_products=[product("1")],
        )
        harness.deliver(
            job,
            **{
                table: [rows[table][0] for rows in initial_payloads]
                for table in initial_payloads[0]
            },
        )
        initial_count = harness.rows_ever_written()
        harness.deliver(job, **make_stream_payloads(7, 1000, 36))
        return harness.rows_ever_written() - initial_count

    jobs = [name for name in STREAM_NAMES if name != "quote_candles"]
    rows_written = dict(
        zip(
            jobs,
            run_concurrently(
                spark, [partial(count_incremental_rows, job) for job in jobs]
            ),
        )
    )
    assert all(0 < row_count <= 30 for row_count in rows_written.values()), rows_written


def test_results_are_independent_of_micro_batch_size(spark, tmp_path):
    rng = Random(0)
    deliveries = [
        make_stream_payloads(
            rng.randrange(3),
            fetch_id,
            rng.randrange(3) * MINUTES_PER_DAY + rng.randrange(680, 760),
        )
        for fetch_id in range(26)
    ]
    deliveries += rng.sample(deliveries, 4)

    def run_and_collect(job: str, table: str, files_per_batch: int) -> list:
        harness = StreamingHarness(spark, tmp_path / f"{job}-{files_per_batch}")
        for rows in deliveries:
            harness.land(**rows)
        harness.deliver(job, files_per_batch)
        return harness.read(table).collect()

    reports = {
        job: f"streams/{job}/report"
        for job in ("daily_summary", "run_sessions", "landing_health")
    }
    runs = [
        partial(run_and_collect, *job_and_table, batch_size)
        for job_and_table in {**reports, "bank": "bank"}.items()
        for batch_size in (1, 10)
    ]
    results = run_concurrently(spark, runs)
    for small_batch_rows, large_batch_rows in zip(results[::2], results[1::2]):
        assert large_batch_rows
        assert_same_rows(small_batch_rows, large_batch_rows)


def test_wallet_stream_reads_json_lines_and_quarantines_corrupt_records(
    site, tmp_path_factory
):
    site.land(chain_lookups=make_token_lookups("ua", "A"), coin_quotes=[quote("A", 1)])
    first_line, last_line = (
        json.dumps(row, default=str)
        for row in (page(1, "", "k", ua="5"), page(1, "k", None))
    )
    landing_dir = tmp_path_factory.mktemp("lines")

    # The truncated line is synthetic test data.
    for file_index, (lines, expected) in enumerate(
        [([first_line, last_line[:-1]], []), ([last_line], [("A", 5.0)])]
    ):
        (landing_dir / f"{file_index}.json").write_text("\n".join(lines))
        assert (
            cli.main(
                [
                    "stream",
                    "wallets",
                    "--inputs",
                    str(site.folder),
                    "--json",
                    str(landing_dir),
                ]
            )
            == 0
        )
        assert_rows(site.read("crypto"), "name amount", expected)
        assert_rows(site.read("quarantine/crypto_lines"), "line", [(last_line[:-1],)])


def test_stream_fails_on_missing_checkpoint_instead_of_skipping_or_duplicating_rows(
    site,
):
    site.deliver("daily_summary", bank_snapshots=[stored(balance=1.0)])
    shutil.rmtree(site.folder / "streams/daily_summary/checkpoint")
    with pytest.raises(StreamingQueryException, match="outlived its checkpoint"):
        site.deliver("daily_summary", bank_snapshots=[stored("B", balance=2.0)])


def test_summary_includes_late_rows_advances_date_and_ignores_replayed_batch(site):
    columns = "date total_today total_yesterday total_change_pct"
    site.deliver(
        "daily_summary",
        bank_snapshots=[stored(balance=0.004), stored(on=-2, balance=99.0)],
    )
    late_rows = [stored(portfolio_value=15.002)] * 2 + [
        stored(on=-1, portfolio_value=20.0)
    ]
    assert_rows(
        site.report_after("daily_summary", stock_snapshots=late_rows),
        columns,
        [(day(0), 30.01, 20.0, 50.05)],
    )

    inputs = Inputs(site.spark, str(site.folder))
    build_stream_job(
        "daily_summary", inputs, Warehouse(site.spark, inputs.folder)
    ).absorb(inputs.holdings(), 1)
    next_day_df = site.report_after("daily_summary", crypto_snapshots=[stored(on=1)])
    assert_rows(next_day_df, columns, [(day(1), 0.0, 30.01, -100.0)])


def test_page_status_completes_when_last_missing_page_arrives(site):
    columns = "page_count coins missing_pages complete completed_at"
    last_page = page(1, "k2", None, ua="1")
    status_df = site.report_after("page_assembly", crypto_payloads=[last_page])
    assert_rows(status_df, columns, [(1, 1, 1, False, None)])
    all_pages = [
        last_page,
        page(1, "", "k1", ua="1", ub="1"),
        {**page(1, "k1", "k2"), "landed_at": minutes_after_noon(9 * MINUTES_PER_DAY)},
    ]
    assert_rows(
        site.report_after("page_assembly", crypto_payloads=all_pages),
        columns,
        [(3, 3, 0, True, minutes_after_noon(9 * MINUTES_PER_DAY))],
    )


def test_quote_arriving_months_late_updates_candle_and_rewrites_only_its_partition(
    site,
):
    site.deliver(
        "quote_candles",
        coin_quotes=[quote("A", 2, 0), quote("A", 5, 100 * MINUTES_PER_DAY)],
    )
    report = Table.open(site.spark, f"{site.folder}/streams/quote_candles/report")
    previous_version = report.current()

    candles_df = site.report_after(
        "quote_candles",
        coin_quotes=[quote("A", 2, 0), quote("A", 3, -1), quote("A", None, 1)],
    )

    expected = [(day(0), 3.0, 3.0, 2.0, 2.0, 2), (day(100), 5.0, 5.0, 5.0, 5.0, 1)]
    assert_rows(
        candles_df, "date open_price high_price low_price close_price quotes", expected
    )
    assert report.current().changed_since(previous_version) == [str(day(0))]


def test_late_fetch_retracts_one_alert_and_adds_another(site, crash_once):
    def make_balance_payload(fetch_id, day_offset, balance):
        return make_payload_row(
            fetch_id,
            day_offset * MINUTES_PER_DAY,
            accounts=[account("A", balance), account("Dollars", "9", "USD")],
        )

    columns = "previous_fetch_id fetch_id"
    site.deliver("balance_alerts", bank_payloads=[make_balance_payload(1, 0, "1000")])
    alerts_df = site.report_after(
        "balance_alerts",
        bank_payloads=[
            make_balance_payload(3, 300, "900"),
            make_balance_payload(5, 400, "890"),
        ],
    )
    assert_rows(alerts_df, columns, [(1, 3)])

    crash_once("/report")
    with pytest.raises(StreamingQueryException):
        site.deliver(
            "balance_alerts",
            bank_payloads=[
                make_balance_payload(2, 100, "950"),
                make_balance_payload(4, 350, "2000"),
            ],
        )
    assert_rows(
        site.report_after(
            "balance_alerts", bank_payloads=[make_balance_payload(5, 400, "890")]
        ),
        columns,
        [(4, 5)],
    )


def test_late_fetch_merges_two_sessions_across_midnight(site):
    columns = "run_start run_end fetches accounts feeds"
    before_midnight = make_payload_row(1, MINUTES_TO_MIDNIGHT - 20)
    after_midnight = make_payload_row(2, MINUTES_TO_MIDNIGHT + 40, account_id=2)
    assert (
        site.report_after(
            "run_sessions", bank_payloads=[before_midnight, after_midnight]
        ).count()
        == 2
    )
    sessions_df = site.report_after(
        "run_sessions", broker_payloads=[make_payload_row(1, MINUTES_TO_MIDNIGHT + 10)]
    )
    assert_rows(
        sessions_df,
        columns,
        [
            (
                minutes_after_noon(MINUTES_TO_MIDNIGHT - 20),
                minutes_after_noon(MINUTES_TO_MIDNIGHT + 40),
                3,
                2,
                2,
            )
        ],
    )
    sessions_df = site.report_after(
        "run_sessions",
        bank_payloads=[
            after_midnight,
            make_payload_row(3, MINUTES_TO_MIDNIGHT + 70.001),
        ],
    )
    assert_rows(sessions_df, "fetches", [(3,), (1,)])


def test_health_windows_span_midnight_and_count_replayed_batch_once(site, crash_once):
    late_failure = {
        **make_payload_row(1, MINUTES_TO_MIDNIGHT + 15),
        "landed_at": minutes_after_noon(MINUTES_TO_MIDNIGHT + 26),
    }
    site.deliver("landing_health", bank_payloads=[late_failure])
    crash_once("/report")
    with pytest.raises(StreamingQueryException):
        site.deliver("landing_health", bank_payloads=[late_failure])
    assert_rows(
        site.report_after("landing_health"),
        "window_start deliveries answers late_answers failed_answers",
        [
            (minutes_after_noon(MINUTES_TO_MIDNIGHT + minutes), 2, 1, 1, 1)
            for minutes in (-30, -15, 0, 15)
        ],
    )


def test_pool_fetch_matches_across_midnight_and_is_replaced_by_late_earlier_fetch(site):
    columns = "fetch_id pool_fetch_id"
    wallet_pages = [
        page(1, "", None, MINUTES_TO_MIDNIGHT - 5),
        page(2, "", None, MINUTES_TO_MIDNIGHT - 6),
        page(3, "", None, MINUTES_TO_MIDNIGHT + 6),
    ]
    site.deliver("wallet_pool_pairs", crypto_payloads=wallet_pages)
    pairs_df = site.report_after(
        "wallet_pool_pairs",
        crypto_payloads=[
            make_wallet_payload(8, "pools", None, MINUTES_TO_MIDNIGHT + 5)
        ],
    )
    assert_rows(pairs_df, columns, [(1, 8), (2, None), (3, None)])
    pairs_df = site.report_after(
        "wallet_pool_pairs",
        crypto_payloads=[
            make_wallet_payload(9, "pools", None, MINUTES_TO_MIDNIGHT - 5)
        ],
    )
    assert_rows(pairs_df, columns, [(1, 9), (2, 9), (3, None)])
