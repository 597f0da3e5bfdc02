"""Audits of fetch outcomes and of the provider calls that need a retry."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.collectors.feeds import Collectors
from worthline.collectors.screening import (
    summarize_fetch_outcomes,
    highest_priority_reason,
)
from worthline.operators.relational import scalar_aggregate, skew_safe_join, union_all
from worthline.plans.quarantine import find_feed_failures
from worthline.plans.routing import collectable_accounts, expand_calls
from worthline.session import run_concurrently
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import FEEDS, TABLE_FEEDS
from worthline.sources.scratch import Scratch

NOT_LANDED = "not_landed"

_CALL_KEY = ("account_id", "kind", "chain")
_HEADER_COLUMNS = ("fetch_id", "account_id", "date", "fetched_at")


def count_fetch_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count total, failed and empty fetches, plus owners and owners with failures, per job and date."""
    per_owner = outcomes.groupBy("job", "date", "owner_id").agg(
        F.count("*").alias("fetches"),
        F.count("reason").alias("failed_fetches"),
        F.expr("count_if(reason IS NULL AND NOT kept)").alias("empty_fetches"),
    )
    return per_owner.groupBy("job", "date").agg(
        *[
            F.sum(name).alias(name)
            for name in ("fetches", "failed_fetches", "empty_fetches")
        ],
        F.count("*").alias("owners"),
        F.expr("count_if(failed_fetches > 0)").alias("owners_with_failures"),
    )


def find_pending_calls(
    calls: DataFrame, fetches: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return calls with no successful fetch on the latest landed date, with the `reason` and last success date.

    `fetches` holds the call key and date for each `feed` and `fetch_id`. `failures` holds the failure reasons of
    fetches rejected by any job. Chains are matched in upper case, as they are stored.
    """
    fetch_key = ["feed", "fetch_id"]
    rejected = failures.groupBy(*fetch_key).agg(
        highest_priority_reason("reason").alias("reason")
    )
    call_history = (
        skew_safe_join(
            fetches.withColumn("chain", F.upper("chain")), rejected, fetch_key
        )
        .groupBy(*_CALL_KEY)
        .agg(
            F.expr("max(date) FILTER (WHERE reason IS NULL)").alias(
                "last_success_date"
            ),
            F.expr("max(struct(date, fetched_at, fetch_id, reason))").alias(
                "last_attempt"
            ),
        )
    )
    distinct_calls = calls.selectExpr(
        "account_id", "kind", "upper(chain) AS chain", "owner_id", "source"
    ).distinct()
    return (
        skew_safe_join(distinct_calls, call_history, _CALL_KEY)
        .withColumn("date", scalar_aggregate(fetches, F.max("date")))
        .filter("NOT last_success_date <=> date")
        .selectExpr(
            *distinct_calls.columns,
            "date",
            f"if(last_attempt.date = date, last_attempt.reason, '{NOT_LANDED}') AS reason",
            "last_success_date",
        )
    )


def collection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of processed, failed and empty fetches, and of owners, for each collection job."""
    inputs = Inputs(spark, data_dir)
    collectors = Collectors(inputs, Scratch(spark, "prices"))
    outcomes = union_all(
        summarize_fetch_outcomes(
            collectors.candidates(feed, category, inputs.payloads(feed))
        )
        for category, feeds in TABLE_FEEDS.items()
        for feed in feeds
    )
    return count_fetch_outcomes(outcomes)


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the calls to retry because their fetch for the latest date failed or never landed."""
    inputs = Inputs(spark, data_dir)
    scratch = Scratch(spark, "prices")

    def read_headers(feed: str) -> DataFrame:
        call_exprs = (
            ["kind", "if(kind = 'evm', chain, NULL) AS chain"]
            if feed == "crypto"
            else [f"'{feed}' AS kind"]
        )
        return inputs.payloads(feed).selectExpr(
            f"'{feed}' AS feed", *_HEADER_COLUMNS, *call_exprs
        )

    def stage_failures(feed: str) -> DataFrame:
        return scratch.stage(
            find_feed_failures(inputs, feed, scratch).selectExpr(
                f"'{feed}' AS feed", "fetch_id", "reason"
            )
        )

    tasks = [
        lambda: scratch.stage(union_all(map(read_headers, FEEDS))),
        *[partial(stage_failures, feed) for feed in FEEDS],
    ]
    headers, *feed_failures = run_concurrently(spark, tasks)
    return find_pending_calls(
        expand_calls(collectable_accounts(inputs)), headers, union_all(feed_failures)
    )
