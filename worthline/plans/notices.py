"""Build notices for owners whose sources could not be collected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.collectors.screening import (
    BAD_NUMBER,
    MISSING_ENTRY,
    MISSING_LOOKUP,
    MISSING_PAGE,
    UNREADABLE,
    failed_fetches,
)
from worthline.functions.choices import map_value
from worthline.operators.relational import union_all
from worthline.plans.quarantine import find_feed_failures
from worthline.sources.files import write_and_read
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import FEEDS
from worthline.sources.scratch import Scratch, resolve_output_folder
from worthline.warehouse.layout import FAILED_FETCH_SCHEMA, Warehouse
from worthline.warehouse.outbox import outbox, post

FAILURE_MESSAGES = {
    UNREADABLE: "the provider gave no readable answer",
    MISSING_PAGE: "part of the answer never arrived",
    MISSING_ENTRY: "the answer lacks the cash balance or its currency",
    MISSING_LOOKUP: "a product, token or pool is unknown",
    BAD_NUMBER: "an amount or price is not a number",
}


def render_notices(failures: DataFrame) -> DataFrame:
    """Render one `message` per owner, date and source with failed fetches, regardless of retries."""
    explanation = map_value(F.col("reason"), FAILURE_MESSAGES)
    failures_by_source = failures.groupBy("owner_id", "date", "source").agg(
        F.count_distinct("fetch_id").alias("failed_fetches"),
        F.array_join(F.sort_array(F.collect_set(explanation)), "; ").alias("why"),
    )
    message = F.format_string(
        "⚠️ Collecting %s for %s failed: %s.",
        "source",
        F.col("date").cast("string"),
        "why",
    )
    return failures_by_source.withColumn("message", message).drop("why")


def post_fetch_notices(warehouse: Warehouse, candidates: DataFrame) -> None:
    """Post an outbox notice for each failed fetch in `candidates`, and retract notices for successful fetches.

    Notices use the stored source name, which includes the chain.
    """
    failures = failed_fetches(candidates.withColumn("fetch_source", F.col("source")))
    template = "⚠️ [%s] could not be stored for %s: %s"
    notices = failures.withColumn(
        "message",
        F.format_string(template, "source", F.col("date").cast("string"), "reason"),
    )
    post(warehouse, "notices", notices, ["job", "fetch_id"], reviewed=candidates)


def read_active_notices(warehouse: Warehouse) -> DataFrame:
    """Read the notices that streaming jobs have posted and not retracted."""
    return outbox(
        warehouse, "notices", {**FAILED_FETCH_SCHEMA, "message": "string"}
    ).read()


def failure_notices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an outbox notice for each source and date with a failed fetch. Nothing is sent."""
    with Scratch(spark, "notices") as scratch:
        failures = union_all(
            find_feed_failures(Inputs(spark, data_dir), feed, scratch) for feed in FEEDS
        )
        return write_and_read(
            render_notices(failures), resolve_output_folder(spark, output_dir, "outbox")
        )
