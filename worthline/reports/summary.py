"""Day-over-day comparison of each owner's latest totals with those of the previous calendar day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worthline.functions.money import change_pct, from_cents, sum_cents
from worthline.operators.relational import is_small
from worthline.reports.totals import sum_category_cents, with_category_label
from worthline.sources.inputs import Inputs
from worthline.sources.scratch import Scratch

TOTAL_COLUMNS = ("total_today", "total_yesterday", "total_change", "total_change_pct")


def day_over_day_columns(
    today_cents: Column, yesterday_cents: Column, aliases: tuple[str, ...]
) -> list[Column]:
    """Return columns for today's amount, yesterday's amount, the change and the percent change, named by `aliases`."""
    yesterday = from_cents(yesterday_cents)
    change = from_cents(today_cents - yesterday_cents)
    metrics = (
        from_cents(today_cents),
        yesterday,
        change,
        change_pct(change, yesterday),
    )
    return [metric.alias(name) for metric, name in zip(metrics, aliases, strict=True)]


def filter_last_two_days(daily_totals: DataFrame) -> DataFrame:
    """Filter daily totals to each owner's latest date, added as `today`, and the previous calendar day."""
    latest_date = F.max("date").over(Window.partitionBy("owner_id"))
    return daily_totals.withColumn("today", latest_date).filter(
        "date >= date_sub(today, 1)"
    )


def sum_recent_category_cents(holdings: DataFrame) -> DataFrame:
    """Sum holdings by category for each owner's latest date, however old, and the previous calendar day.

    The latest dates are computed from the key columns and broadcast to filter rows before aggregation. With too
    many owners to broadcast, that join would shuffle every row, so all days are aggregated first and then filtered.
    """
    latest = holdings.groupBy("owner_id").agg(F.max("date").alias("today"))
    if not is_small(latest) and not is_small(
        latest := Scratch(holdings.sparkSession, "latest-dates").stage(latest)
    ):
        return filter_last_two_days(sum_category_cents(holdings))
    recent_holdings = holdings.join(F.broadcast(latest), "owner_id").filter(
        "date >= date_sub(today, 1)"
    )
    return sum_category_cents(recent_holdings, "today")


def summarise(recent_totals: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute the day-over-day change per owner and label, summing categories that share a label."""
    labelled = with_category_label(recent_totals, configs)
    metrics = day_over_day_columns(
        F.expr("coalesce(sum(cents) FILTER (WHERE date = today), 0D)"),
        F.expr("coalesce(sum(cents) FILTER (WHERE date < today), 0D)"),
        ("today_balance", "yesterday_balance", "change", "change_pct"),
    )
    return (
        labelled.groupBy("owner_id", "source", "today")
        .agg(*metrics)
        .withColumnRenamed("today", "date")
    )


def nest_summary(summary: DataFrame) -> DataFrame:
    """Aggregate a summary into one record per owner, with overall totals and its labels in code point order."""
    category_struct = F.expr(
        "struct(source AS name, today_balance AS today, yesterday_balance AS yesterday, change, change_pct)"
    )
    return summary.groupBy("owner_id").agg(
        *day_over_day_columns(
            sum_cents("today_balance"), sum_cents("yesterday_balance"), TOTAL_COLUMNS
        ),
        F.sort_array(F.collect_list(category_struct)).alias("categories"),
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's day-over-day change per category label."""
    inputs = Inputs(spark, data_dir)
    return summarise(
        sum_recent_category_cents(inputs.holdings()), inputs.read("owner_configs")
    )


def summary_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested day-over-day record per owner."""
    return nest_summary(daily_summary(spark, data_dir))
