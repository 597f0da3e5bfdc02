"""Incrementally update each owner's day-over-day summary as rows stream into the snapshot tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.money import exact_sum_sql, to_cents
from worthline.operators.holdings import union_holdings
from worthline.reports.summary import (
    TOTAL_COLUMNS,
    day_over_day_columns,
    filter_last_two_days,
)
from worthline.sources.scratch import Scratch
from worthline.sources.table import Table
from worthline.streaming.ledger import build_batch_progress, is_batch_committed
from worthline.streaming.runner import StreamJob
from worthline.warehouse.revision import Revision

# An owner's latest date never decreases, so these two unrounded sums are the only state needed.
_SUM_COLUMNS = ("today_sum", "yesterday_sum")
_SCHEMA = {
    "owner_id": "bigint",
    "date": "date",
    **dict.fromkeys((*TOTAL_COLUMNS, *_SUM_COLUMNS), "double"),
}


def update_summary(summary: DataFrame, holdings: DataFrame) -> DataFrame:
    """Return the summary updated with new holdings, which may be for any date."""
    existing_sums = summary.selectExpr(
        "owner_id",
        "stack(2, date, today_sum, date_sub(date, 1), yesterday_sum) AS (date, value)",
    )
    daily_sums = _compute_daily_sums(
        existing_sums.unionByName(holdings.select(*existing_sums.columns))
    )
    latest_sums = (
        filter_last_two_days(daily_sums)
        .groupBy("owner_id", "today")
        .agg(
            F.expr("sum(if(date = today, value, 0D))").alias("today_sum"),
            F.expr("sum(if(date < today, value, 0D))").alias("yesterday_sum"),
        )
    )
    metrics = day_over_day_columns(
        *[to_cents(F.col(name)) for name in _SUM_COLUMNS], TOTAL_COLUMNS
    )
    return latest_sums.select(
        "owner_id", F.col("today").alias("date"), *metrics, *_SUM_COLUMNS
    )


def build_summary_job(state_dir: str, snapshots: Mapping[str, DataFrame]) -> StreamJob:
    """Build a job that maintains the summary table under `state_dir` from one stream per snapshot category."""
    holdings = union_holdings(snapshots).select("owner_id", "date", "value")
    table = _get_summary_table(holdings.sparkSession, state_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            with Scratch(table.spark, "summary-batch") as scratch:
                updates = (
                    scratch.stage(_compute_daily_sums(batch))
                    if table.current().folders
                    else batch
                )
                revision = Revision(table, None, updates.select("owner_id"), scratch)
                revision.replace_by(
                    update_summary(revision.rows, updates),
                    build_batch_progress(table, batch_id),
                )

    return StreamJob(holdings, process_batch, f"{state_dir}/checkpoint")


def read_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the current summary under `state_dir`."""
    return _get_summary_table(spark, state_dir).read().drop(*_SUM_COLUMNS)


def _compute_daily_sums(holdings: DataFrame) -> DataFrame:
    return holdings.groupBy("owner_id", "date").agg(
        F.expr(f"coalesce({exact_sum_sql('value', 2)} / 100, 0D) AS value")
    )


def _get_summary_table(spark: SparkSession, state_dir: str) -> Table:
    return Table(spark, f"{state_dir}/report", _SCHEMA, date_column=None)
