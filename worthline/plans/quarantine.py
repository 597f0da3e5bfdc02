"""Quarantine the fetches rejected by collect jobs, with their raw responses, for inspection and retry."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from worthline.collectors.feeds import Collectors
from worthline.collectors.screening import failed_fetches
from worthline.operators.relational import skew_safe_join, union_all
from worthline.session import run_concurrently
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import RESPONSE_KEYS, FEEDS, TABLE_FEEDS
from worthline.sources.scratch import Scratch, resolve_output_folder


def find_feed_failures(inputs: Inputs, feed: str, scratch: Scratch) -> DataFrame:
    """Return one row per job and rejected fetch, across all jobs that read the feed."""
    collectors = Collectors(inputs, scratch)
    payloads = inputs.payloads(feed)
    categories = [category for category, feeds in TABLE_FEEDS.items() if feed in feeds]
    return union_all(
        failed_fetches(collectors.candidates(feed, category, payloads))
        for category in categories
    )


def export_failed_fetches(inputs: Inputs, folder: str, scratch: Scratch) -> DataFrame:
    """Write the failed fetches' raw rows to `<folder>/<feed>/job=/date=`, and return one row per failure."""

    def export_feed(feed: str) -> DataFrame:
        failures = scratch.stage(find_feed_failures(inputs, feed, scratch))
        reasons = failures.select("fetch_id", "job", "reason")
        failed_payloads = skew_safe_join(
            inputs.payloads(feed), reasons, ["fetch_id"], "inner"
        )
        deduplicated_df = failed_payloads.dropDuplicates(
            ["job", *RESPONSE_KEYS[feed]]
        ).hint("rebalance", "job", "date")
        deduplicated_df.write.partitionBy("job", "date").parquet(f"{folder}/{feed}")
        return failures

    return union_all(
        run_concurrently(inputs.spark, [partial(export_feed, feed) for feed in FEEDS])
    )


def fetch_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw responses of fully rejected fetches, and return those fetches with their failure reasons."""
    folder = resolve_output_folder(spark, output_dir, "quarantine")
    return export_failed_fetches(
        Inputs(spark, data_dir), folder, Scratch(spark, "failures")
    )
