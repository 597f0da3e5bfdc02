"""Streaming upserts of provider responses into the snapshot tables.

The jobs apply the same fetch validation as the batch collectors. Rows carry fetch provenance, so a
late-arriving older fetch never overwrites a newer one, and batch processing is idempotent.
Each batch writes only the rows it changes. Each failed fetch adds a notification to the `notices` outbox.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from worthline.collectors.feeds import Collectors
from worthline.collectors.screening import failed_fetches
from worthline.operators.merge import merge_rows
from worthline.operators.relational import skew_safe_join
from worthline.plans.collect import screen
from worthline.plans.notices import post_fetch_notices
from worthline.session import run_concurrently
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import PROVENANCE_SCHEMA, SNAPSHOT_KEY
from worthline.sources.scratch import Scratch
from worthline.sources.table import Table, collect_distinct_dates, redone_on_conflict
from worthline.streaming.ledger import build_batch_progress, is_batch_committed
from worthline.streaming.runner import StreamJob
from worthline.warehouse.layout import Warehouse
from worthline.warehouse.revision import Revision

# Identifies one wallet's rows for one day. Only that wallet's fetches can overwrite them.
_WALLET_DAY_KEY = ("owner_id", "date", "source")


def bank_upserts(
    payloads: DataFrame, inputs: Inputs, warehouse: Warehouse
) -> StreamJob:
    """Upsert a stream of bank payloads into the bank table. `inputs` supplies configurations and rates."""
    return _build_unpaginated_feed_job("bank", payloads, inputs, warehouse, ["bank"])


def broker_upserts(
    payloads: DataFrame, inputs: Inputs, warehouse: Warehouse
) -> StreamJob:
    """Upsert a stream of broker payloads into two tables: positions into stock and cash into bank.

    If the job stops between the two writes, the batch stays uncommitted and its replay updates the remaining table.
    """
    return _build_unpaginated_feed_job(
        "broker", payloads, inputs, warehouse, ["stock", "bank"]
    )


def wallet_upserts(
    payloads: DataFrame, inputs: Inputs, warehouse: Warehouse
) -> StreamJob:
    """Upsert a mixed stream of wallet payloads into the crypto table.

    Each page is parsed and priced once, and its coins are stored in a ledger. The wallets and dates affected by a
    batch are then validated using all pages received so far. A fetch is quarantined until it is complete. If an
    unexpected page later invalidates it, its rows are rolled back to the next most recent fetch or, failing that,
    to the table's original rows, which the stream backs up in a baseline table.
    """
    spark, warehouse = warehouse.spark, replace(warehouse, tracked=True)
    state_dir = f"{warehouse.root}/streams/wallets"
    table = warehouse.table("crypto")
    baseline = Table(spark, f"{state_dir}/found", table.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch(spark, "wallet-batch") as scratch:
            coins = scratch.stage(
                Collectors(inputs, scratch).candidates("crypto", "crypto", batch)
            )
            ledger = Table(spark, f"{state_dir}/ledger", dict(coins.dtypes))
            affected_keys = coins.select(*_WALLET_DAY_KEY)
            if is_batch_committed(ledger, batch_id) or not (
                dates := collect_distinct_dates(coins)
            ):
                return
            existing_coins = Revision(ledger, dates, affected_keys, scratch).rows
            if not is_batch_committed(baseline, batch_id):
                new_keys = affected_keys.subtract(
                    existing_coins.select(*_WALLET_DAY_KEY)
                )
                baseline.append(
                    Revision(table, dates, new_keys, scratch).rows,
                    build_batch_progress(baseline, batch_id),
                )
            candidates = existing_coins.unionByName(coins)
            valid_rows = _validate_and_notify(warehouse, "crypto", candidates, scratch)
            _roll_back_and_merge(
                table,
                affected_keys,
                failed_fetches(candidates),
                baseline.read(dates),
                valid_rows,
                scratch,
            )
            ledger.append(coins, build_batch_progress(ledger, batch_id))

    return StreamJob(payloads, process_batch, f"{state_dir}/checkpoint")


@redone_on_conflict
def _roll_back_and_merge(
    table: Table,
    touched: DataFrame,
    failures: DataFrame,
    found: DataFrame,
    rows: DataFrame,
    scratch: Scratch,
) -> None:
    """Roll back rows from failed fetches to the baseline in `found` and upsert the new rows, in a single commit."""
    revision = Revision(table, collect_distinct_dates(touched), touched, scratch)
    failed_ids = scratch.stage(failures.select("fetch_id"))
    invalidated = skew_safe_join(revision.rows, failed_ids, ["fetch_id"], "left_semi")
    retained = skew_safe_join(revision.rows, failed_ids, ["fetch_id"], "left_anti")
    restored = skew_safe_join(
        found, invalidated.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi"
    )
    revision.change_to(
        merge_rows(
            retained.unionByName(restored), rows, SNAPSHOT_KEY, tuple(PROVENANCE_SCHEMA)
        )
    )


@redone_on_conflict
def _merge(table: Table, rows: DataFrame, scratch: Scratch) -> None:
    if dates := collect_distinct_dates(rows):
        revision = Revision(table, dates, rows.select(*SNAPSHOT_KEY).dropna(), scratch)
        revision.replace_by(
            merge_rows(revision.rows, rows, SNAPSHOT_KEY, tuple(PROVENANCE_SCHEMA))
        )


def _validate_and_notify(
    warehouse: Warehouse, category: str, candidates: DataFrame, scratch: Scratch
) -> DataFrame:
    notify = partial(post_fetch_notices, warehouse, candidates)
    return run_concurrently(
        warehouse.spark,
        [partial(screen, warehouse, category, candidates, scratch), notify],
    )[0]


def _build_unpaginated_feed_job(
    feed: str,
    payloads: DataFrame,
    inputs: Inputs,
    warehouse: Warehouse,
    categories: Sequence[str],
) -> StreamJob:
    """Build a job for a feed with one row per fetch, where each batch can be validated independently."""
    spark, warehouse = warehouse.spark, replace(warehouse, tracked=True)

    def upsert_category(batch: DataFrame, category: str) -> None:
        with Scratch(spark, f"{feed}-batch") as scratch:
            candidates = scratch.stage(
                Collectors(inputs, scratch).candidates(feed, category, batch)
            )
            _merge(
                warehouse.table(category),
                _validate_and_notify(warehouse, category, candidates, scratch),
                scratch,
            )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        run_concurrently(
            spark,
            [partial(upsert_category, batch, category) for category in categories],
        )

    return StreamJob(
        payloads, process_batch, f"{warehouse.root}/streams/{feed}/checkpoint"
    )
