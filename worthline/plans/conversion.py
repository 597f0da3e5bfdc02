"""Currency conversion jobs for stored rows. None of them modifies the snapshot tables."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.money import sum_money
from worthline.operators import fx
from worthline.operators.owners import with_owner_currency
from worthline.operators.relational import skew_safe_join
from worthline.sources.files import write_and_read
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import (
    POSITION_AMOUNT_COLUMNS,
    SNAPSHOT_KEY,
    SNAPSHOT_SCHEMAS,
)
from worthline.sources.scratch import Scratch, resolve_output_folder

log = logging.getLogger(__name__)

# Identifies the rows stored by one broker call. Conversion is all-or-nothing per batch.
_BATCH_KEY = ("owner_id", "date", "source")


class ConversionResult(NamedTuple):
    """The accepted rows, the unconverted rows of quarantined batches, and the number of rows converted."""

    rows: DataFrame
    quarantined: DataFrame
    converted_rows: int


def convert_positions(
    stock: DataFrame, configs: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert all three amounts of each position from its listing currency to the owner's currency.

    `dropped` flags batches with a null in an amount that needs conversion.
    """
    original_df = stock.selectExpr(
        *SNAPSHOT_KEY,
        "symbol",
        "amount",
        "purchase_value",
        "current_value",
        "original_portfolio_value AS portfolio_value",
        "original_currency AS currency",
    )
    with_rates_df = fx.with_conversion(
        with_owner_currency(original_df, configs), rates, "owner_currency"
    )
    failed_batches = (
        with_rates_df.filter(fx.conversion_fails(POSITION_AMOUNT_COLUMNS))
        .select(*_BATCH_KEY)
        .distinct()
    )
    flagged_df = skew_safe_join(
        with_rates_df, failed_batches.withColumn("dropped", F.lit(True)), _BATCH_KEY
    ).fillna({"dropped": False})
    converted_df = fx.apply_conversion(
        fx.skip_conversion(flagged_df, F.col("dropped")),
        POSITION_AMOUNT_COLUMNS,
        "owner_currency",
    )
    return converted_df.select(*SNAPSHOT_SCHEMAS["stock"], "conversion", "dropped")


def convert_mixed_batches(
    stock: DataFrame, configs: DataFrame, rates: DataFrame
) -> DataFrame:
    """Convert positions to the owner's currency, skipping batches that are entirely in EUR.

    `gate_open` flags the eligible batches, and `dropped` flags those among them with a null amount to convert.
    """
    with_rates_df = fx.with_conversion(
        with_owner_currency(stock, configs), rates, "owner_currency"
    )
    is_non_base_currency = ~F.col("currency").eqNullSafe(fx.BASE_CURRENCY)
    conversion_failed = fx.conversion_fails(POSITION_AMOUNT_COLUMNS)
    eligible_batches = (
        with_rates_df.filter(
            is_non_base_currency | fx.any_null(POSITION_AMOUNT_COLUMNS)
        )
        .groupBy(*_BATCH_KEY)
        .agg(
            F.bool_or(is_non_base_currency).alias("gate_open"),
            F.bool_or(conversion_failed).alias("dropped"),
        )
        .filter("gate_open")
    )
    flagged_df = skew_safe_join(with_rates_df, eligible_batches, _BATCH_KEY).fillna(
        {"gate_open": False, "dropped": False}
    )
    prepared_df = fx.skip_conversion(flagged_df, ~F.col("gate_open") | F.col("dropped"))
    converted_df = fx.apply_conversion(
        prepared_df, POSITION_AMOUNT_COLUMNS, "owner_currency"
    )
    return converted_df.select(
        *SNAPSHOT_SCHEMAS["stock"], "gate_open", "conversion", "dropped"
    )


def write_conversion(positions: DataFrame, folder: str) -> ConversionResult:
    """Write converted positions to `outcome=accepted` and dropped batches to `outcome=quarantine`, in one pass."""
    with_outcome_df = positions.withColumn(
        "outcome", F.expr("if(dropped, 'quarantine', 'accepted')")
    ).drop("dropped")
    written_df = write_and_read(with_outcome_df, folder, "outcome")
    converted_count = written_df.filter(F.col("conversion") == fx.CONVERTED).count()
    log.info("Converted %d rows into their owner's currency", converted_count)
    accepted_df, quarantined_df = (
        written_df.filter(F.col("outcome") == outcome).drop("outcome", "conversion")
        for outcome in ("accepted", "quarantine")
    )
    return ConversionResult(accepted_df, quarantined_df, converted_count)


def restate_in_currency(
    holdings: DataFrame, fx_rates: DataFrame, currency: str, scratch: Scratch
) -> DataFrame:
    """Convert each holding's `value` to `currency` at the rate for its date, or to null if it cannot be converted.

    Uses the original amount where one was recorded, to avoid double conversion.
    """
    has_original = "original_value IS NOT NULL AND original_currency IS NOT NULL"
    original_df = holdings.selectExpr(
        "category",
        *SNAPSHOT_KEY,
        f"if({has_original}, original_value, value) AS original_value",
        f"if({has_original}, original_currency, currency) AS currency",
    ).withColumn("new_currency", F.lit(currency))
    with_rates_df = fx.with_conversion(
        original_df,
        fx.get_daily_rates(fx_rates, holdings, scratch),
        "new_currency",
        per=["date"],
    )
    return with_rates_df.select(
        "category",
        *SNAPSHOT_KEY,
        fx.converted("original_value").alias("value"),
        F.col("new_currency").alias("currency"),
        "original_value",
        F.col("currency").alias("original_currency"),
    )


def fx_convert_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return stock positions with all three amounts in the owner's currency, excluding failed batches."""
    positions = convert_positions(*_read_stock_inputs(Inputs(spark, data_dir)))
    return write_conversion(
        positions, resolve_output_folder(spark, output_dir, "converted")
    ).rows


def broker_currency_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return stock positions after the second conversion, which skips batches that are entirely in EUR."""
    positions = convert_mixed_batches(*_read_stock_inputs(Inputs(spark, data_dir)))
    return write_conversion(
        positions, resolve_output_folder(spark, output_dir, "converted")
    ).rows


def history_rebase(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    currency: str = "USD",
) -> DataFrame:
    """Write all history restated in another currency, and return its totals per owner, date and category."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "restated")
    with Scratch(spark, "rates") as scratch:
        restated_df = write_and_read(
            restate_in_currency(
                inputs.holdings(), inputs.read("fx_rates"), currency, scratch
            ),
            folder,
        )
    return restated_df.groupBy("owner_id", "date", "category").agg(
        sum_money("value").alias(f"total_{currency.lower()}"),
        F.count_if(F.isnull("value")).alias("skipped_rows"),
    )


def _read_stock_inputs(inputs: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        inputs.snapshots("stock"),
        inputs.read("owner_configs"),
        fx.get_latest_rates(inputs.read("fx_rates")),
    )
