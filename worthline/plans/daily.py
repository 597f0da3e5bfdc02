"""The daily pipeline: validate, set up, collect every enabled account, merge and report.

`run` processes all landed dates at once. `catch_up` incrementally processes unmerged data, date by date, and is
the entry point to schedule.
"""

import logging
from collections.abc import Container, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.collectors.feeds import ACCOUNT_OWNER_KEY, Collectors
from worthline.functions.date_range import ALL_DATES, DateRange, is_date_in
from worthline.functions.money import sum_money_or_null
from worthline.operators.owners import with_owner_currency
from worthline.operators.relational import union_all
from worthline.plans.collect import screen
from worthline.plans.notices import render_notices
from worthline.plans.routing import COLLECT, account_routing
from worthline.plans.stored_totals import refresh_recent_totals
from worthline.plans.validation import ValidationResult, validate
from worthline.reports.message import render_messages
from worthline.reports.summary import summarise
from worthline.session import run_concurrently
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import CATEGORIES, FEEDS, TABLE_FEEDS
from worthline.sources.scratch import Scratch, resolve_output_folder
from worthline.warehouse.deliveries import deliveries
from worthline.warehouse.layout import Warehouse
from worthline.warehouse.outbox import post
from worthline.warehouse.upsert import upsert

log = logging.getLogger(__name__)

EXIT_OK = 0
EXIT_INVALID_CONFIGURATION = 1

# Catch-up steps per read of the feeds (about a month of data). An interruption wastes at most one such read.
STEPS_PER_READ = 90


class RunResult(NamedTuple):
    """A run's exit status and its written day-over-day summary (None for a validation-only run)."""

    exit_status: int
    summary: DataFrame | None


class MergeStep(NamedTuple):
    """A merge of one date into one table. `landed` records the payload count and latest arrival time."""

    date: str
    category: str
    landed: str


class CatchUpResult(NamedTuple):
    """A catch-up run's exit status and completed merge steps."""

    exit_status: int
    steps: list[MergeStep]


def run(
    inputs: Inputs,
    warehouse: Warehouse,
    validate_only: bool = False,
    dates: DateRange = ALL_DATES,
    convert_positions: bool = False,
) -> RunResult:
    """Collect all landed dates in the range as one batch, then write each owner's summary and the outbox.

    An invalid configuration sets the exit status and excludes only the affected owner from collection.
    With `convert_positions`, portfolios that are not entirely in EUR are stored in the owner's currency.
    """
    spark = inputs.spark
    validation = validate(inputs, warehouse)
    if validate_only:
        return RunResult(_exit_status(validation), None)
    with Scratch(spark, "daily-run") as scratch:

        def collect_batches() -> dict[str, DataFrame]:
            collectors = admit_senders(inputs, warehouse, validation, dates, scratch)
            collectors = replace(collectors, convert_positions=convert_positions)
            return _collect_valid_rows(
                collectors, warehouse, dict.fromkeys(CATEGORIES, dates.holds_date())
            )

        batches, _ = run_concurrently(
            spark, [collect_batches, partial(warehouse.set_up, inputs)]
        )
        run_concurrently(
            spark,
            [
                partial(_merge_all_dates, warehouse, category, rows)
                for category, rows in batches.items()
            ],
        )
    return RunResult(_exit_status(validation), write_reports(inputs, warehouse, dates))


def catch_up(
    inputs: Inputs,
    warehouse: Warehouse,
    max_steps: int | None = None,
    dates: DateRange = ALL_DATES,
    convert_positions: bool = False,
    read_ahead: bool = True,
) -> CatchUpResult:
    """Merge one pending date at a time, oldest first, running at most `max_steps` steps.

    Each table checkpoints a date in the same commit that publishes its rows, so an interrupted run can
    resume from table state alone. A completed date is reprocessed if late-arriving data has landed for it.
    With `read_ahead`, the feeds are read once for many dates; otherwise each date is read just before its merge.
    """
    spark = inputs.spark
    validation = validate(inputs, warehouse)
    warehouse.set_up(inputs)
    steps = find_pending_steps(inputs, warehouse, dates)[:max_steps]
    for step_batch in _batch_steps(steps, read_ahead):
        validation = _with_routing(inputs, warehouse, validation)
        with Scratch(spark, "catch-up") as scratch:
            batch_dates = DateRange(step_batch[0].date, step_batch[-1].date)
            collectors = admit_senders(
                inputs, warehouse, validation, batch_dates, scratch
            )
            collectors = replace(
                collectors, convert_positions=convert_positions, clustered=True
            )
            # A single date is merged directly; multiple dates must first be staged and split by date.
            has_multiple_dates = step_batch[0].date != step_batch[-1].date
            batches = _collect_valid_rows(
                collectors,
                warehouse,
                _build_date_filters(step_batch),
                "date",
                staged=has_multiple_dates,
            )
            for _, date_steps in groupby(step_batch, key=lambda step: step.date):
                run_concurrently(
                    spark,
                    [
                        partial(_merge_step, warehouse, step, batches[step.category])
                        for step in date_steps
                    ],
                )
    return CatchUpResult(_exit_status(validation), steps)


def find_pending_steps(
    inputs: Inputs, warehouse: Warehouse, dates: DateRange = ALL_DATES
) -> list[MergeStep]:
    """Return a merge step for each date and table with unmerged payloads, oldest first."""
    feed_stats = run_concurrently(
        inputs.spark, [partial(deliveries, inputs, warehouse, feed) for feed in FEEDS]
    )
    stats_by_feed = dict(zip(FEEDS, feed_stats, strict=True))
    delivery_stats = union_all(
        stats_by_feed[feed]
        .filter("answers > 0")
        .filter(dates.holds_date())
        .withColumn("category", F.lit(category))
        for category, feeds in TABLE_FEEDS.items()
        for feed in feeds
    )
    partition_stats = delivery_stats.groupBy("date", "category").agg(
        F.sum("answers"), F.max(F.unix_micros("last_landed_at"))
    )
    steps = [
        MergeStep(str(date), category, f"{payload_count} until {last_landed_at}")
        for date, category, payload_count, last_landed_at in partition_stats.collect()
    ]
    checkpoints = {
        category: warehouse.table(category).current().progress
        for category in CATEGORIES
    }
    return sorted(
        step
        for step in steps
        if checkpoints[step.category].get(step.date) != step.landed
    )


def admit_senders(
    inputs: Inputs,
    warehouse: Warehouse,
    validation: ValidationResult,
    dates: DateRange,
    scratch: Scratch,
) -> Collectors:
    """Build collectors restricted to the collectable accounts and valid owners with payloads in `dates`.

    The `account_routing` report records why other accounts are skipped. Routing, validity and currency are
    resolved on the IDs alone, so the raw payloads need only one join.
    """
    routing = _with_routing(inputs, warehouse, validation).routing
    eligible_accounts = (
        union_all(
            inputs.payloads(feed).filter(dates.holds_date()).select(*ACCOUNT_OWNER_KEY)
            for feed in FEEDS
        )
        .distinct()
        .join(routing.filter(F.col("decision") == COLLECT), "account_id", "left_semi")
        .join(validation.faults, "owner_id", "left_anti")
    )
    staged_accounts = scratch.stage(
        with_owner_currency(eligible_accounts, inputs.read("owner_configs"))
    )
    return Collectors(inputs, scratch, admitted=staged_accounts)


def write_reports(
    inputs: Inputs, warehouse: Warehouse, collected_dates: Container[str] = ALL_DATES
) -> DataFrame:
    """Write and return the `daily_summary` report, and add messages to the outbox without sending them.

    Failure notices cover only the fetches that failed on `collected_dates`.
    """
    configs = inputs.read("owner_configs")

    def publish_summaries() -> DataFrame:
        summary = warehouse.publish_report(
            "daily_summary", summarise(refresh_recent_totals(warehouse), configs)
        )
        owner_dates = summary.select("owner_id", "date").distinct()
        post(
            warehouse,
            "summaries",
            owner_dates.join(render_messages(summary, configs), "owner_id"),
            owner_dates.columns,
        )
        return summary

    def post_failure_notices() -> None:
        failures = union_all(
            quarantine.read(
                [
                    date
                    for date in quarantine.current().folders
                    if date in collected_dates
                ]
            )
            for quarantine in map(warehouse.quarantine, CATEGORIES)
        )
        post(
            warehouse,
            "failures",
            render_notices(failures),
            ["owner_id", "date", "source"],
        )

    return run_concurrently(inputs.spark, [publish_summaries, post_failure_notices])[0]


def daily_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline into a warehouse (new by default) and return each owner's day-over-day summary."""
    warehouse = Warehouse.with_own_database(
        spark, resolve_output_folder(spark, output_dir, "warehouse")
    )
    return run(Inputs(spark, data_dir), warehouse).summary


def daily_run_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: stop a catch-up after its first merge, resume it, and return row counts and totals."""
    inputs = Inputs(spark, data_dir)
    root = resolve_output_folder(spark, output_dir, "warehouse")
    catch_up(inputs, Warehouse(spark, root), max_steps=1, read_ahead=False)
    catch_up(inputs, Warehouse(spark, root), read_ahead=False)
    return (
        Warehouse(spark, root)
        .holdings()
        .groupBy("owner_id", "category", "date")
        .agg(
            F.count("*").alias("row_count"),
            sum_money_or_null("value").alias("total_value"),
        )
    )


def _exit_status(validation: ValidationResult) -> int:
    return EXIT_OK if validation.all_valid else EXIT_INVALID_CONFIGURATION


def _with_routing(
    inputs: Inputs, warehouse: Warehouse, validation: ValidationResult
) -> ValidationResult:
    """Publish and attach the account routing report unless already present. Routing is the same for every date."""
    if validation.routing is not None:
        return validation
    routing = warehouse.publish_report(
        "account_routing", account_routing(inputs.spark, inputs.folder)
    )
    return validation._replace(routing=routing)


def _batch_steps(
    steps: Sequence[MergeStep], read_ahead: bool
) -> list[Sequence[MergeStep]]:
    """Split the steps into batches whose payloads are collected together."""
    if read_ahead:
        return [
            steps[start : start + STEPS_PER_READ]
            for start in range(0, len(steps), STEPS_PER_READ)
        ]
    return [
        list(date_steps) for _, date_steps in groupby(steps, key=lambda step: step.date)
    ]


def _build_date_filters(steps: Sequence[MergeStep]) -> dict[str, Column]:
    categories = {step.category for step in steps}
    return {
        category: is_date_in([step.date for step in steps if step.category == category])
        for category in categories
    }


def _collect_valid_rows(
    collectors: Collectors,
    warehouse: Warehouse,
    payload_filters: Mapping[str, Column],
    *partition_columns: str,
    staged: bool = True,
) -> dict[str, DataFrame]:
    """Return valid rows by category, from the payloads matching each filter. Failed fetches are quarantined."""
    inputs = collectors.inputs
    scratch = collectors.scratch

    def collect_category(category: str) -> tuple[str, DataFrame]:
        candidates = union_all(
            collectors.candidates(
                feed, category, inputs.payloads(feed).filter(payload_filters[category])
            )
            for feed in TABLE_FEEDS[category]
        )
        return category, screen(
            warehouse,
            category,
            scratch.stage(candidates),
            scratch,
            *partition_columns,
            staged=staged,
        )

    return dict(
        run_concurrently(
            inputs.spark,
            [partial(collect_category, category) for category in payload_filters],
        )
    )


def _merge_all_dates(warehouse: Warehouse, category: str, rows: DataFrame) -> None:
    upsert(warehouse.table(category), rows, unique_keys=True)
    log.info("Merged all collected dates into %s", category)


def _merge_step(warehouse: Warehouse, step: MergeStep, rows: DataFrame) -> None:
    partition_df = rows.filter(f"date = DATE '{step.date}'")
    upsert(
        warehouse.table(step.category),
        partition_df,
        {step.date: step.landed},
        unique_keys=True,
    )
    log.info("Merged %s into %s", step.date, step.category)
