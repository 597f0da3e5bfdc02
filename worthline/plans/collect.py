"""Ingestion jobs that validate a feed's fetches, quarantine failures and upsert the rest into a table.

Each entry point runs one job on all landed fetches and returns the upserted rows. `output_dir` is the warehouse
path and defaults to a new scratch folder. Missing tables are initialized from the stored history.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from worthline.collectors.feeds import Collectors
from worthline.collectors.screening import failed_fetches, get_latest_valid_rows
from worthline.operators.relational import broadcast_if_small
from worthline.session import run_concurrently
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import PROVENANCE_SCHEMA
from worthline.sources.scratch import Scratch, resolve_output_folder
from worthline.sources.table import Table, collect_distinct_dates, redone_on_conflict
from worthline.sources.wallet_bodies import KINDS
from worthline.warehouse.layout import Warehouse
from worthline.warehouse.revision import Revision
from worthline.warehouse.upsert import upsert


def screen(
    warehouse: Warehouse,
    category: str,
    candidates: DataFrame,
    scratch: Scratch,
    *by: str,
    staged: bool = True,
) -> DataFrame:
    """Quarantine the failed fetches in the materialized `candidates` and return the latest valid row per key.

    If `staged`, the result is staged, partitioned by the `by` columns. Failures are computed once and staged
    so that they can be broadcast when small, which avoids shuffling the candidates for the join.
    """
    failed = scratch.stage(failed_fetches(candidates))
    latest_valid = get_latest_valid_rows(
        candidates, category, broadcast_if_small(failed)
    )
    rows, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: scratch.stage(latest_valid, *by) if staged else latest_valid,
            lambda: update_quarantine(
                warehouse.quarantine(category), candidates, scratch, failed
            ),
        ],
    )
    return rows


@redone_on_conflict
def update_quarantine(
    quarantine: Table,
    candidates: DataFrame,
    scratch: Scratch,
    failed: DataFrame | None = None,
) -> None:
    """Record the failed fetches in `candidates`. Pass `failed` to reuse a precomputed `failed_fetches` result.

    A previously failed fetch that is now valid, because a page or lookup arrived late, is removed from quarantine.
    """
    if dates := collect_distinct_dates(candidates):
        revision = Revision(
            quarantine, dates, candidates.select("job", "fetch_id"), scratch
        )
        revision.replace_by(failed_fetches(candidates) if failed is None else failed)


def collect_feed(
    inputs: Inputs,
    warehouse: Warehouse,
    feed: str,
    category: str,
    wallet_kinds: Sequence[str] = KINDS,
) -> DataFrame:
    """Idempotently upsert a feed's rows into a category's table, and return those rows."""
    return _collect(inputs, warehouse, feed, category, wallet_kinds=wallet_kinds).drop(
        *PROVENANCE_SCHEMA
    )


def bank_collect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the balances of all active bank accounts, in the owner's currency, into the bank table."""
    return collect_feed(
        *_open_inputs_and_warehouse(spark, data_dir, output_dir), "bank", "bank"
    )


def broker_positions_collect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert share positions, valued in EUR, into the stock table."""
    return collect_feed(
        *_open_inputs_and_warehouse(spark, data_dir, output_dir), "broker", "stock"
    )


def broker_collect_converted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert share positions into the stock table, in the owner's currency unless their fetch is entirely in EUR."""
    return _collect(
        *_open_inputs_and_warehouse(spark, data_dir, output_dir),
        "broker",
        "stock",
        convert_positions=True,
    ).drop("fetched_at")


def broker_cash_collect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one cash balance per broker account and day into the bank table."""
    return collect_feed(
        *_open_inputs_and_warehouse(spark, data_dir, output_dir), "broker", "bank"
    )


def exchange_wallet_collect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert priced exchange balances, excluding dust, into the crypto table."""
    return collect_feed(
        *_open_inputs_and_warehouse(spark, data_dir, output_dir),
        "crypto",
        "crypto",
        ["exchange"],
    )


def evm_wallet_collect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert scaled and priced tokens per EVM chain, excluding spam and dust, into the crypto table."""
    return collect_feed(
        *_open_inputs_and_warehouse(spark, data_dir, output_dir),
        "crypto",
        "crypto",
        ["evm"],
    )


def solana_wallet_collect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert priced Solana tokens, excluding dust, into the crypto table."""
    return collect_feed(
        *_open_inputs_and_warehouse(spark, data_dir, output_dir),
        "crypto",
        "crypto",
        ["solana"],
    )


def cosmos_wallet_collect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert priced balances from all pages of each complete Cosmos chain fetch into the crypto table."""
    return collect_feed(
        *_open_inputs_and_warehouse(spark, data_dir, output_dir),
        "crypto",
        "crypto",
        ["cosmos"],
    )


def pool_collect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert liquidity pool shares, valued by the pool's second coin, into the crypto table."""
    return collect_feed(
        *_open_inputs_and_warehouse(spark, data_dir, output_dir),
        "crypto",
        "crypto",
        ["pools"],
    )


def _collect(
    inputs: Inputs, warehouse: Warehouse, feed: str, category: str, **options
) -> DataFrame:
    spark = inputs.spark

    def load_valid_rows() -> DataFrame:
        with Scratch(spark, "candidates") as scratch:
            candidates = Collectors(inputs, scratch, **options).candidates(
                feed, category, inputs.payloads(feed)
            )
            return screen(
                warehouse,
                category,
                scratch.stage(candidates),
                Scratch(spark, "collected"),
            )

    rows, table = run_concurrently(
        spark, [load_valid_rows, partial(warehouse.set_up_table, category, inputs)]
    )
    upsert(table, rows, unique_keys=True)
    return rows


def _open_inputs_and_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Inputs, Warehouse]:
    return Inputs(spark, data_dir), Warehouse(
        spark, resolve_output_folder(spark, output_dir, "warehouse")
    )
