"""Build streaming jobs by name and connect them to landing folders and a warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame

from worthline.sources.inputs import Inputs
from worthline.sources.json_landing import get_landing_tables, read_lines, route_lines
from worthline.sources.schemas import CATEGORIES
from worthline.streaming.balance_alerts import BALANCE_ALERTS
from worthline.streaming.candles import QUOTE_CANDLES
from worthline.streaming.feed_monitors import LANDING_HEALTH, RUN_SESSIONS
from worthline.streaming.runner import (
    StreamJob,
    build_stream_reader,
    read_parquet_stream,
)
from worthline.streaming.summary import build_summary_job
from worthline.streaming.upserts import bank_upserts, broker_upserts, wallet_upserts
from worthline.streaming.wallet_monitors import PAGE_ASSEMBLY, WALLET_POOL_PAIRS
from worthline.warehouse.layout import Warehouse

# Jobs that upsert into the snapshot tables: job name -> (job builder, source feed).
UPSERT_JOBS = {
    "bank": (bank_upserts, "bank"),
    "broker": (broker_upserts, "broker"),
    "wallets": (wallet_upserts, "crypto"),
}

MONITORS = {
    "page_assembly": PAGE_ASSEMBLY,
    "wallet_pool_pairs": WALLET_POOL_PAIRS,
    "quote_candles": QUOTE_CANDLES,
    "balance_alerts": BALANCE_ALERTS,
    "landing_health": LANDING_HEALTH,
    "run_sessions": RUN_SESSIONS,
}
SUMMARY_JOB_NAME = "daily_summary"
STREAM_NAMES = (*UPSERT_JOBS, *MONITORS, SUMMARY_JOB_NAME)


def build_stream_job(
    name: str, inputs: Inputs, warehouse: Warehouse, files_per_batch: int | None = None
) -> StreamJob:
    """Build the named job over the input table folders, with its state under `<warehouse>/streams/<name>`."""

    def read_stream(table_name: str) -> DataFrame:
        return read_parquet_stream(
            inputs.spark, inputs.path(table_name), table_name, files_per_batch
        )

    state_dir = f"{warehouse.root}/streams/{name}"
    if name in UPSERT_JOBS:
        build_job, feed = UPSERT_JOBS[name]
        return build_job(read_stream(f"{feed}_payloads"), inputs, warehouse)
    if name in MONITORS:
        return MONITORS[name].job(state_dir, *map(read_stream, MONITORS[name].tables))
    if name == SUMMARY_JOB_NAME:
        return build_summary_job(
            state_dir,
            {category: read_stream(f"{category}_snapshots") for category in CATEGORIES},
        )
    raise ValueError(
        f"There is no stream {name!r}; the streams are {', '.join(STREAM_NAMES)}"
    )


def build_json_stream_job(
    name: str,
    landing_dir: str,
    inputs: Inputs,
    warehouse: Warehouse,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Build an upsert job that reads JSON Lines responses from `landing_dir` and quarantines corrupt lines."""
    if name not in UPSERT_JOBS:
        raise ValueError(
            f"Only the streams {', '.join(UPSERT_JOBS)} can read JSON lines"
        )
    build_job, feed = UPSERT_JOBS[name]
    job = build_job(
        read_lines(
            build_stream_reader(inputs.spark, files_per_batch), landing_dir, feed
        ),
        inputs,
        warehouse,
    )
    _, quarantine = get_landing_tables(inputs.spark, warehouse.root, feed)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        route_lines(lines, lambda payloads: job.absorb(payloads, batch_id), quarantine)

    return replace(job, absorb=process_batch)
