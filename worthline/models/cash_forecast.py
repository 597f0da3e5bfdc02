"""Forecast bank balances one week ahead from each account's monthly seasonality.

Salary and rent recur on the same day of each month. The expected change for a day is the median of the
account's changes on that day in earlier months, with its median daily change as one extra observation. This
preserves recurring payments and dampens one-off transactions.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.money import from_cents
from worthline.operators.holdings import BANK_ACCOUNT_KEY, get_account_balances
from worthline.operators.relational import scalar_aggregate
from worthline.operators.timeline import date_window
from worthline.sources.inputs import Inputs
from worthline.sources.scratch import Scratch, resolve_output_folder

log = logging.getLogger(__name__)

HORIZON_DAYS = 7


def forecast_balances(
    balances: DataFrame, cutoff: Column, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return a daily `forecast` after the cutoff for each account with a balance on the cutoff date.

    Balances after the cutoff are used only to populate `actual`. An account has at most one balance per calendar
    day, so its history is small enough to collect into a single row.
    """
    accounts = (
        balances.withColumn("cutoff", cutoff)
        .groupBy(*BANK_ACCOUNT_KEY, "cutoff")
        .agg(
            F.expr("max(balance) FILTER (WHERE date = cutoff)").alias("last_balance"),
            F.expr(
                "collect_list(struct(day(date) AS day, change_cents))"
                " FILTER (WHERE date <= cutoff AND change_cents IS NOT NULL)"
            ).alias("past"),
            F.expr(
                "map_from_entries(collect_list(struct(date, balance)) FILTER (WHERE date > cutoff))"
            ).alias("later"),
        )
        .filter("last_balance IS NOT NULL")
        .withColumn(
            "ordinary", F.coalesce(_median(F.col("past.change_cents")), F.lit(0.0))
        )
    )
    same_day_changes = F.filter("past", lambda change: change["day"] == F.day("date"))[
        "change_cents"
    ]
    forecast_days = (
        accounts.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("date", F.date_add("cutoff", "ahead"))
        .select(
            *BANK_ACCOUNT_KEY,
            "date",
            "last_balance",
            F.try_element_at("later", "date").alias("actual"),
            _median(F.array_append(same_day_changes, F.col("ordinary"))).alias(
                "expected"
            ),
        )
    )
    cumulative_change = from_cents(
        F.sum("expected").over(date_window(*BANK_ACCOUNT_KEY))
    )
    return forecast_days.withColumn(
        "forecast", F.col("last_balance") + cumulative_change
    ).drop("expected")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of a naive last-balance baseline."""
    return forecasts.selectExpr(
        "count(actual) AS compared_rows",
        "avg(abs(forecast - actual)) AS forecast_error",
        "avg(abs(last_balance - actual)) AS last_balance_error",
    )


def cash_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the forecast on the last stored week for every EUR account, and write the error metrics."""
    bank_snapshots = Inputs(spark, data_dir).snapshots("bank")
    scratch = Scratch(spark, "forecast")
    cutoff = F.date_sub(scalar_aggregate(bank_snapshots, F.max("date")), HORIZON_DAYS)
    forecasts = scratch.stage(
        forecast_balances(
            get_account_balances(bank_snapshots.filter("currency = 'EUR'")), cutoff
        )
    )
    errors_path = resolve_output_folder(spark, output_dir, "forecast-errors")
    forecast_errors(forecasts).write.json(errors_path)
    log.info(
        "The forecast's error and that of repeating the last balance are in %s",
        errors_path,
    )
    return forecasts


def _median(values: Column) -> Column:
    """Return the median of an array, or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
