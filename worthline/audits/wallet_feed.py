"""Data quality audits for wallet provider responses. All of them expect deduplicated responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worthline.collectors.wallets import DUST_LIMIT, price_coins
from worthline.functions.choices import case_sql
from worthline.functions.strict_json import parse_json_sql
from worthline.functions.text import shift_decimal_point
from worthline.operators.owners import with_owner_currency
from worthline.operators.prices import build_daily_price_lookup
from worthline.operators.relational import skew_safe_join
from worthline.sources.inputs import Inputs
from worthline.sources.scratch import Scratch
from worthline.sources.wallet_bodies import FORMATS, SYMBOL_KINDS, extract_evm_tokens

# A symbol is a heavy hitter if it accounts for at least 1 in N of a chain's listed tokens.
HEAVY_HITTER_ONE_IN = 200


def count_filter_outcomes(
    responses: DataFrame, configs: DataFrame, price_lookup: DataFrame
) -> DataFrame:
    """Count the coins and distinct symbols that each filter drops or keeps, per owner, date and kind."""
    outcome = (
        F.when(F.col("possible_spam"), "spam")
        .when(F.isnull("price"), "no_quote")
        .when(F.isnull("amount"), "bad_amount")
        .when((F.col("kind") == "evm") & (F.col("price") == 0), "unpriced_kept")
        .when(F.col("amount") * F.col("price") <= DUST_LIMIT, "dust")
        .otherwise("kept")
    )
    return (
        price_coins(
            with_owner_currency(responses, configs), price_lookup, None, SYMBOL_KINDS
        )
        .filter("position IS NOT NULL")
        .groupBy("owner_id", "date", "kind", outcome.alias("outcome"))
        .agg(F.count("*").alias("tokens"), F.count_distinct("symbol").alias("symbols"))
    )


def compute_exact_amounts(responses: DataFrame) -> DataFrame:
    """Return each EVM token balance scaled by its decimals, as a full-precision string."""
    amount = shift_decimal_point(F.col("raw_amount"), F.coalesce("decimals", F.lit(0)))
    return extract_evm_tokens(responses).select(
        "fetch_id", "position", "symbol", amount.alias("amount")
    )


def find_heavy_hitter_symbols(
    responses: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return symbols that account for at least `1 / one_in` of a chain's listed tokens, with exact counts."""
    symbol_counts = (
        extract_evm_tokens(responses)
        .dropna(subset=["chain", "symbol"])
        .groupBy(F.lower("chain").alias("chain"), "symbol")
        .agg(F.count("*").alias("occurrences"))
    )
    chain_totals = symbol_counts.groupBy("chain").agg(
        F.sum("occurrences").alias("chain_tokens")
    )
    return skew_safe_join(symbol_counts, chain_totals, ["chain"]).filter(
        F.col("occurrences") * one_in >= F.col("chain_tokens")
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count the listed JSON objects in which each field is present, null or absent, per kind and date."""
    list_sql_by_kind = {
        kind: parse_json_sql(
            "body", body_format.schema("map<string, string>"), body_format.list_sql()
        )
        for kind, body_format in FORMATS.items()
    }
    expected_fields = [
        f"{kind}.{field}"
        for kind, body_format in FORMATS.items()
        for field in body_format.element
    ]
    # Nearly all objects of a kind have the same shape, so aggregate by shape before exploding the fields.
    shape = F.expr(
        "map_entries(transform_values(element, (name, value) -> value IS NULL))"
    )
    shape_counts = (
        responses.selectExpr(
            "kind", "date", f"explode({case_sql('kind', list_sql_by_kind)}) AS element"
        )
        .filter("element IS NOT NULL")
        .groupBy("kind", "date", shape.alias("shape"))
        .count()
    )
    field_counts = (
        shape_counts.selectExpr(
            "kind", "date", "count", "inline(array_distinct(shape)) AS (field, is_null)"
        )
        .groupBy("kind", "date", "field")
        .agg(
            F.sum("count").alias("present"),
            F.expr("sum(if(is_null, count, 0))").alias("null_values"),
        )
    )
    object_counts = shape_counts.groupBy("kind", "date").agg(
        F.sum("count").alias("objects")
    )
    return skew_safe_join(field_counts, object_counts, ["kind", "date"]).select(
        *field_counts.columns,
        (F.col("objects") - F.col("present")).alias("absent"),
        F.min("date").over(Window.partitionBy("kind", "field")).alias("first_date"),
        F.concat_ws(".", "kind", "field").isin(expected_fields).alias("expected"),
    )


def token_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many tokens the spam, quote and dust filters drop from each owner's wallets."""
    inputs = Inputs(spark, data_dir)
    price_lookup = build_daily_price_lookup(
        inputs.read("coin_quotes"), inputs.payloads("crypto"), Scratch(spark, "prices")
    )
    return count_filter_outcomes(
        inputs.wallet_answers(*SYMBOL_KINDS), inputs.read("owner_configs"), price_lookup
    )


def token_amounts_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-chain balances of arbitrary length, scaled without loss of precision."""
    return compute_exact_amounts(Inputs(spark, data_dir).wallet_answers("evm"))


def frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the heavy-hitter token symbols on each chain."""
    return find_heavy_hitter_symbols(Inputs(spark, data_dir).wallet_answers("evm"))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields that wallet providers send each day, to detect schema drift before it breaks collection."""
    return profile_fields(Inputs(spark, data_dir).answers("crypto"))
