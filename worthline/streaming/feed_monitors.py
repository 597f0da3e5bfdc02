"""Monitors across all three feeds: ingestion health and sessionized collection runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worthline.functions.utc import (
    days_in_lookback,
    subtract_duration,
    to_micros,
    time_bucket,
    utc_date,
)
from worthline.operators.relational import skew_safe_join, union_all
from worthline.sources.schemas import FEEDS
from worthline.sources.wallet_bodies import parse_bodies
from worthline.streaming.ledger import Monitor

HEALTH_WINDOW = timedelta(hours=1)
HEALTH_SLIDE = timedelta(minutes=15)
LATENESS_THRESHOLD = timedelta(minutes=10)

# Maximum gap between consecutive fetches in the same run.
SESSION_GAP = timedelta(minutes=30)

_PAYLOAD_TABLES = tuple(f"{feed}_payloads" for feed in FEEDS)

# Window metrics as SQL aggregates over distinct responses, where `count` is each response's delivery count.
_COUNT_AGGREGATES = {
    "deliveries": "sum(count)",
    "answers": "count(*)",
    "late_answers": "count_if(late)",
    "failed_answers": "count_if(failed)",
}


def deliveries(bank: DataFrame, broker: DataFrame, crypto: DataFrame) -> DataFrame:
    """Return each delivered row's metadata, once for each day on which one of its windows starts."""
    payloads = union_all(
        [
            bank.selectExpr("*", "'bank' AS feed", "accounts IS NULL AS failed"),
            broker.selectExpr("*", "'broker' AS feed", "positions IS NULL AS failed"),
            parse_bodies(crypto).selectExpr(
                "*", "'crypto' AS feed", "NOT readable AS failed"
            ),
        ]
    )
    is_late = subtract_duration("landed_at", LATENESS_THRESHOLD) > F.col("fetched_at")
    days = F.explode(days_in_lookback("fetched_at", HEALTH_WINDOW - HEALTH_SLIDE))
    return payloads.select(
        days.alias("day"),
        "feed",
        "fetch_id",
        "page_key",
        "fetched_at",
        is_late.alias("late"),
        "failed",
    )


def window_counts(facts: DataFrame) -> DataFrame:
    """Count deliveries and distinct, late and failed responses per feed and sliding window.

    Responses are pre-aggregated per slide interval, so only the counts are exploded into overlapping windows.
    """
    slide_counts = (
        facts.groupBy(*facts.columns)
        .count()
        .groupBy("day", "feed", time_bucket("fetched_at", HEALTH_SLIDE).alias("slide"))
        .agg(
            *[
                F.expr(agg_sql).alias(name)
                for name, agg_sql in _COUNT_AGGREGATES.items()
            ]
        )
    )
    first_slides = F.expr(
        f"explode(sequence(slide - {HEALTH_WINDOW // HEALTH_SLIDE - 1}, slide))"
    )
    return (
        slide_counts.withColumn("first_slide", first_slides)
        .withColumn(
            "window_start",
            F.timestamp_micros(F.col("first_slide") * to_micros(HEALTH_SLIDE)),
        )
        .filter(utc_date("window_start") == F.col("day"))
        .groupBy("day", "feed", "window_start")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_AGGREGATES])
    )


def fetches(*feeds: DataFrame) -> DataFrame:
    """Union the fetches of all feeds, setting `day` to the earliest end date of a run that each could extend."""
    columns = ("fetch_id", "owner_id", "account_id", "fetched_at")
    labeled_feeds = (
        df.selectExpr(f"'{feed}' AS feed", *columns)
        for feed, df in zip(FEEDS, feeds, strict=True)
    )
    return union_all(labeled_feeds).withColumn(
        "day", utc_date(subtract_duration("fetched_at", SESSION_GAP))
    )


def assign_runs(facts: DataFrame) -> DataFrame:
    """Sessionize fetches into runs, adding `run_start` and `run_end` and setting `day` to the run's end date.

    Fetches in the same `SESSION_GAP`-sized time bucket always share a run. Runs are therefore built from each
    owner's buckets (at most 48 per day), which avoids sorting all of an owner's fetches in a single task.
    """
    bucketed = (
        facts.drop("day")
        .distinct()
        .withColumn("slot", time_bucket("fetched_at", SESSION_GAP))
    )
    owner_window = Window.partitionBy("owner_id").orderBy("slot")
    continues_run = subtract_duration("first", SESSION_GAP) <= F.lag("last").over(
        owner_window
    )
    runs = (
        bucketed.groupBy("owner_id", "slot")
        .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
        .withColumn("opening", F.when(continues_run, None).otherwise(F.col("first")))
        .withColumn("run_start", F.max("opening").over(owner_window))
        .withColumn(
            "run_end", F.max("last").over(Window.partitionBy("owner_id", "run_start"))
        )
        .select("owner_id", "slot", "run_start", "run_end")
    )
    return (
        skew_safe_join(bucketed, runs, ["owner_id", "slot"])
        .drop("slot")
        .withColumn("day", utc_date("run_end"))
    )


def run_counts(assigned: DataFrame) -> DataFrame:
    """Count fetches, distinct accounts and distinct feeds per owner and run."""
    feed_count_sql = " + ".join(f"int(bool_or(feed = '{feed}'))" for feed in FEEDS)
    return assigned.groupBy("day", "owner_id", "run_start", "run_end").agg(
        F.count("*").alias("fetches"),
        F.count_distinct("account_id").alias("accounts"),
        F.expr(feed_count_sql).alias("feeds"),
    )


LANDING_HEALTH = Monitor(
    _PAYLOAD_TABLES,
    ("day", "feed", "fetch_id"),
    deliveries,
    window_counts,
    sums=tuple(_COUNT_AGGREGATES),
)
RUN_SESSIONS = Monitor(
    _PAYLOAD_TABLES, ("owner_id",), fetches, run_counts, refile=assign_runs
)
