"""Currency conversion via joins to the FX rate table. Rates are quoted in currency units per EUR."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worthline.functions.money import round_amount
from worthline.operators.relational import (
    broadcast_if_small,
    scalar_aggregate,
    union_all,
)
from worthline.sources.scratch import Scratch

BASE_CURRENCY = "EUR"

# Conversion statuses: no conversion needed, converted, or missing a rate.
SAME = "same_currency"
CONVERTED = "converted"
UNSUPPORTED = "unsupported"


def get_latest_rates(fx_rates: DataFrame) -> DataFrame:
    """Return the latest positive `rate` and its `rate_date` for each supported `currency`. EUR is always 1."""
    latest_rates = (
        _filter_valid_rates(fx_rates)
        .groupBy("currency")
        .agg(
            F.max_by("rate", "rate_date").alias("rate"),
            F.max("rate_date").alias("rate_date"),
        )
    )
    return latest_rates.unionByName(_base_rate(fx_rates))


def get_daily_rates(fx_rates: DataFrame, df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the forward-filled `rate` for each `currency` on each `date` in `df`.

    The result is staged because its size scales with the number of dates, not with the rate table.
    """
    dates = df.select("date").distinct()
    valid_rates = _filter_valid_rates(fx_rates).withColumnRenamed("rate_date", "date")
    currencies = F.array_append(
        scalar_aggregate(valid_rates, F.collect_set("currency")), BASE_CURRENCY
    )
    date_spine = dates.withColumn("currency", currencies).withColumn(
        "currency", F.explode("currency")
    )
    currency_window = Window.partitionBy("currency").orderBy("date")
    effective_rate = F.when(F.col("currency") == BASE_CURRENCY, 1.0).otherwise(
        F.last("rate", ignorenulls=True).over(currency_window)
    )
    timeline = union_all(
        [valid_rates, date_spine.withColumn("wanted", F.lit(True))]
    ).withColumn("rate", effective_rate)
    return scratch.stage(
        timeline.filter("wanted AND rate IS NOT NULL").select(
            "currency", "date", "rate"
        )
    )


def with_conversion(
    df: DataFrame, rates: DataFrame, target_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Join the rates needed to convert from `currency` to the currency in `target_col`.

    Adds `rate`, `target_rate` and the `conversion` status. `rates` must be unique on currency and the extra
    join keys in `per`, such as the date, and must be no larger than its source files.
    """
    rates = broadcast_if_small(rates)
    source_rates = rates.select("currency", *per, "rate")
    target_rates = rates.selectExpr(
        f"currency AS {target_col}", *per, "rate AS target_rate"
    )
    joined = df.join(source_rates, ["currency", *per], "left").join(
        target_rates, [target_col, *per], "left"
    )
    return joined.withColumn("conversion", _conversion_status(F.col(target_col)))


def with_conversion_to(df: DataFrame, rates: DataFrame, currency: str) -> DataFrame:
    """Like `with_conversion`, but with a single target currency for all rows."""
    target_rate = scalar_aggregate(
        rates.filter(F.col("currency") == currency), F.max("rate")
    )
    joined = df.join(
        broadcast_if_small(rates.select("currency", "rate")), "currency", "left"
    )
    return joined.withColumn("target_rate", target_rate).withColumn(
        "conversion", _conversion_status(F.lit(currency))
    )


def skip_conversion(df: DataFrame, condition: Column) -> DataFrame:
    """Mark rows that match the condition as needing no conversion."""
    return df.withColumn(
        "conversion", F.when(condition, SAME).otherwise(F.col("conversion"))
    )


def converted(amount_col: str) -> Column:
    """Return the amount in the target currency.

    It is unchanged if no conversion is needed, rounded to cents if converted, and null otherwise.
    """
    return F.when(F.col("conversion") == SAME, F.col(amount_col)).otherwise(
        _convert_amount(amount_col)
    )


def any_null(amount_cols: Sequence[str]) -> Column:
    """Return whether any of the amount columns is null."""
    return F.expr(" OR ".join(f"{name} IS NULL" for name in amount_cols))


def conversion_fails(amount_cols: Sequence[str]) -> Column:
    """Return whether the row is marked for conversion but has a null amount."""
    return (F.col("conversion") == CONVERTED) & any_null(amount_cols)


def apply_conversion(
    df: DataFrame, amount_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Convert `amount_cols` and update `currency` using the previously joined rates and status.

    When a conversion is attempted, the `original_` columns store the input values, even if a missing rate
    leaves the amounts unchanged. Other rows keep their existing `original_` values, if any.
    """
    is_attempted = F.col("conversion") != SAME
    is_converted = F.col("conversion") == CONVERTED
    converted_values = {
        **{name: _convert_amount(name) for name in amount_cols},
        "currency": F.col(target_col),
    }
    updates = {}
    for name, converted_value in converted_values.items():
        original_col = f"original_{name}"
        existing_original = F.col(original_col) if original_col in df.columns else None
        updates[original_col] = F.when(is_attempted, F.col(name)).otherwise(
            existing_original
        )
        updates[name] = F.when(is_converted, converted_value).otherwise(F.col(name))
    return df.withColumns(updates)


def _conversion_status(target_currency: Column) -> Column:
    has_rates = F.isnotnull("rate") & F.isnotnull("target_rate")
    return (
        F.when(F.col("currency") == target_currency, SAME)
        .when(has_rates, CONVERTED)
        .otherwise(UNSUPPORTED)
    )


def _convert_amount(amount_col: str) -> Column:
    return round_amount(f"{amount_col} / rate * target_rate")


def _filter_valid_rates(fx_rates: DataFrame) -> DataFrame:
    return fx_rates.filter(f"rate > 0 AND currency != '{BASE_CURRENCY}'")


def _base_rate(fx_rates: DataFrame) -> DataFrame:
    return fx_rates.sparkSession.sql(
        f"SELECT '{BASE_CURRENCY}' AS currency, 1D AS rate, CAST(NULL AS date) AS rate_date"
    )
