"""Stock and crypto performance, adjusted for deposits and withdrawals.

The reports take snapshot tables keyed by category. Exact duplicate rows are counted once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.money import from_cents, sum_money, to_cents
from worthline.operators.holdings import (
    INVESTMENT_CATEGORIES,
    HOLDING_KEY,
    apply_per_holding,
)
from worthline.operators.timeline import date_window, previous_day_value
from worthline.reports.trades import AMOUNT_DECIMALS
from worthline.sources.inputs import Inputs

# Growth factors that bracket the money-weighted return. Their residuals must have opposite signs and exceed
# one cent in magnitude. The interval is then bisected to the limit of double precision.
LOWEST_GROWTH, HIGHEST_GROWTH = 0.1, 10.0
_SOLVER_TOLERANCE = 0.01
_BISECTION_ITERATIONS = 56


def position_days(holdings: DataFrame) -> DataFrame:
    """Aggregate to one row per position and date, with the previous calendar day's values in `*_before`."""
    daily_positions = (
        holdings.filter("price > 0 AND value > 0")
        .groupBy(*HOLDING_KEY, "date")
        .agg(
            F.round(F.sum("amount"), AMOUNT_DECIMALS).alias("amount"),
            F.sum("value").alias("value"),
            F.max("price").alias("price"),
        )
    )
    lag_cols = {
        f"{name}_before": previous_day_value(name, date_window(*HOLDING_KEY))
        for name in ("amount", "value", "price")
    }
    return daily_positions.withColumns(lag_cols)


def attribute_changes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Attribute each category's daily change in value to price moves, trades, and opened or closed positions."""

    def build_daily_positions(holdings: DataFrame) -> DataFrame:
        held_next_day = (
            F.lead("date")
            .over(date_window(*HOLDING_KEY))
            .eqNullSafe(F.date_add("date", 1))
        )
        return position_days(holdings.filter("amount > 0")).withColumn(
            "held_next_day", held_next_day
        )

    daily_totals = (
        apply_per_holding(tables, build_daily_positions)
        .groupBy("owner_id", "category", "date")
        .agg(
            F.sum("value").alias("total"),
            sum_money("if(value_before IS NULL, value, NULL)").alias("opened_value"),
            sum_money("if(held_next_day, NULL, value)").alias("leaving_value"),
            F.expr("sum(value_before * (price - price_before) / price_before)").alias(
                "price_effect"
            ),
            F.expr("sum(try_divide(value * (amount - amount_before), amount))").alias(
                "quantity_effect"
            ),
        )
        .fillna(0.0, ["price_effect", "quantity_effect"])
    )
    window = date_window("owner_id", "category")
    return daily_totals.select(
        "owner_id",
        "category",
        "date",
        from_cents(
            to_cents(F.col("total") - previous_day_value("total", window))
        ).alias("change"),
        "opened_value",
        previous_day_value("leaving_value", window).alias("closed_value"),
        "price_effect",
        "quantity_effect",
    ).filter("change IS NOT NULL")


def compute_time_weighted_returns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute value-weighted daily return factors and their cumulative product per owner and category."""
    daily_factors = (
        apply_per_holding(tables, position_days)
        .filter("value_before IS NOT NULL")
        .groupBy("owner_id", "category", "date")
        .agg(
            F.count("*").alias("positions"),
            F.expr(
                "sum(value_before * price / price_before) / sum(value_before)"
            ).alias("daily_factor"),
        )
    )
    return daily_factors.withColumn(
        "growth", F.product("daily_factor").over(date_window("owner_id", "category"))
    )


def implied_payments(holdings: DataFrame) -> DataFrame:
    """Infer cash flows (`payment`) into each position from quantity changes, assuming it is sold on its last date."""
    window = date_window(*HOLDING_KEY)
    net_purchases = (
        (F.col("amount") - F.lag("amount", 1, 0.0).over(window))
        * F.col("value")
        / F.col("amount")
    )
    terminal_value = F.when(
        F.lead("date").over(window).isNull(), F.col("value")
    ).otherwise(0.0)
    return (
        holdings.filter("currency = 'EUR' AND amount > 0 AND value > 0")
        .groupBy(*HOLDING_KEY, "date")
        .agg(F.sum("amount").alias("amount"), F.sum("value").alias("value"))
        .withColumn("payment", net_purchases - terminal_value)
    )


def compute_money_weighted_returns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Solve for the whole-period growth factor at which each owner's cash flows have zero net future value.

    An owner has at most one cash flow per calendar day, so bisection runs on an array in the owner's row instead
    of as one Spark job per iteration.
    """
    owner_flows = (
        apply_per_holding(tables, implied_payments)
        .groupBy("owner_id", "date")
        .agg(F.sum("payment").alias("payment"))
        .groupBy("owner_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.expr(
                "sort_array(collect_list(struct(date, payment)) FILTER (WHERE payment != 0))"
            ).alias("paid"),
        )
        .filter("first_date < last_date")
    )

    def net_future_value(growth: Column) -> Column:
        def compound(flow: Column) -> Column:
            remaining_fraction = F.datediff("last_date", flow["date"]) / F.datediff(
                "last_date", "first_date"
            )
            return flow["payment"] * F.pow(growth, remaining_fraction)

        return F.aggregate("paid", F.lit(0.0), lambda acc, flow: acc + compound(flow))

    def update_lower_bound(low: Column, half_width: Column) -> Column:
        return F.when(
            net_future_value(low + half_width) < 0, low + half_width
        ).otherwise(low)

    low = F.lit(LOWEST_GROWTH)
    high = F.lit(HIGHEST_GROWTH)
    half_widths = F.transform(
        F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)),
        lambda step: (high - low) / F.pow(2, step),
    )
    is_bracketed = (net_future_value(low) < -_SOLVER_TOLERANCE) & (
        net_future_value(high) > _SOLVER_TOLERANCE
    )
    return owner_flows.withColumn(
        "growth",
        F.when(is_bracketed, F.aggregate(half_widths, low, update_lower_bound)),
    ).drop("paid")


def change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the day-over-day change in each owner's stock and crypto value, broken down by cause."""
    return attribute_changes(
        Inputs(spark, data_dir).snapshot_tables(*INVESTMENT_CATEGORIES)
    )


def time_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each owner's time-weighted stock and crypto returns, which exclude the effect of deposits and trades."""
    return compute_time_weighted_returns(
        Inputs(spark, data_dir).snapshot_tables(*INVESTMENT_CATEGORIES)
    )


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each owner's money-weighted return on stocks."""
    return compute_money_weighted_returns(
        Inputs(spark, data_dir).snapshot_tables("stock")
    )
