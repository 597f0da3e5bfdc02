"""Entity resolution for the asset names and symbols reported by providers.

A matching symbol is not sufficient: unrelated companies share tickers, and scam tokens copy them on purpose. Two
mentions in the same category are linked only when

* they are stocks with the same name, regardless of ticker, as with a secondary listing; or
* their symbols match after stripping bridge affixes, and one name equals the other or is a whole-word prefix of it.

Name matching ignores case, accents and punctuation. Symbols must match exactly, so lookalikes that differ by
case, an invisible character or a homoglyph are not merged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.text import null_if_empty, without_accents
from worthline.operators.graph import connected_components
from worthline.operators.holdings import INVESTMENT_CATEGORIES
from worthline.operators.relational import skew_safe_join, union_all
from worthline.sources.inputs import Inputs
from worthline.sources.quotes import read_quotes
from worthline.sources.scratch import Scratch

# Symbol affixes that identify bridged tokens: USDC.e, USDC.axl, USDC.grv, USDC.wh, axlUSDC.
BRIDGED_TOKEN_PATTERN = r"\.(?i:e|axl|grv|wh)$|^axl(?=[A-Z])"


def extract_asset_mentions(
    holdings: DataFrame, products: DataFrame, coin_quotes: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return each distinct (category, name, symbol) with its sources (`seen_in`) and `holding_rows` count."""
    tokens = lookups.filter("endpoint = 'token'").select(F.inline("coins"))
    raw_mentions = union_all(
        df.selectExpr(
            f"{category} AS category", "name", "symbol", f"'{origin}' AS origin"
        )
        for df, category, origin in [
            (holdings, "category", "snapshots"),
            (products, "'stock'", "broker_products"),
            (
                read_quotes(coin_quotes).filter("name IS NOT NULL"),
                "'crypto'",
                "coin_quotes",
            ),
            (tokens, "'crypto'", "chain_lookups"),
        ]
    )
    return (
        raw_mentions.dropna(how="all", subset=["name", "symbol"])
        .groupBy("category", "name", "symbol", "origin")
        .count()
        .groupBy("category", "name", "symbol")
        .agg(
            F.sort_array(F.collect_list("origin")).alias("seen_in"),
            F.expr("sum(if(origin = 'snapshots', count, 0))").alias("holding_rows"),
        )
    )


def resolve_assets(mentions: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each mention an `asset_id`, the asset's canonical name and symbol, and its `relation` to them.

    The canonical mention is the complete, unbridged one with the most holding rows.
    """
    normalised_name = F.trim(
        F.regexp_replace(without_accents(F.lower("name")), r"[\p{Punct}\s]+", " ")
    )
    mentions = scratch.stage(
        mentions.withColumns(
            {
                "node": F.md5(F.to_json(F.struct("category", "name", "symbol"))),
                "plain_name": null_if_empty(normalised_name),
                "base_symbol": null_if_empty(
                    F.regexp_replace("symbol", BRIDGED_TOKEN_PATTERN, "")
                ),
            }
        )
    )
    linked = mentions.join(
        connected_components(_build_match_groups(mentions), scratch), "node", "left"
    )
    clustered = scratch.stage(
        _match_incomplete_mentions(
            linked.withColumn("component", F.coalesce("component", "node"))
        )
    )

    ranking_key = """
        struct(
            plain_name IS NOT NULL AND base_symbol IS NOT NULL AS complete, symbol <=> base_symbol AS unbridged,
            holding_rows, node, name, symbol
        )
    """
    assets = clustered.groupBy("component").agg(
        F.max(F.expr(ranking_key)).alias("best"), F.count("*").alias("aliases")
    )
    relation = (
        F.when(F.col("node") == F.col("best.node"), "preferred")
        .when(F.isnull("plain_name") | F.isnull("base_symbol"), "incomplete")
        .when(F.col("symbol") != F.col("base_symbol"), "bridged_twin")
        .when(F.col("symbol") != F.col("best.symbol"), "second_listing")
        .otherwise("name_variant")
    )
    return skew_safe_join(clustered, assets, ["component"]).select(
        "category",
        "name",
        "symbol",
        F.col("best.node").alias("asset_id"),
        F.col("best.name").alias("asset_name"),
        F.col("best.symbol").alias("asset_symbol"),
        relation.alias("relation"),
        "aliases",
        "seen_in",
        "holding_rows",
    )


def asset_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per name and symbol reported by any provider, mapped to its canonical asset."""
    inputs = Inputs(spark, data_dir)
    reference_tables = (
        inputs.read(table)
        for table in ("broker_products", "coin_quotes", "chain_lookups")
    )
    return resolve_assets(
        extract_asset_mentions(
            inputs.holdings(*INVESTMENT_CATEGORIES), *reference_tables
        ),
        Scratch(spark, "assets"),
    )


def _build_match_groups(mentions: DataFrame) -> DataFrame:
    """Build (`node`, `group`) memberships, where mentions in the same group refer to the same asset."""
    named = mentions.filter("plain_name IS NOT NULL")
    stock_groups = named.filter("category = 'stock'").selectExpr(
        "node", "array(category, plain_name) AS group"
    )
    complete = named.filter("base_symbol IS NOT NULL")
    prefix_groups = complete.selectExpr(
        "*", "explode(sequence(1, size(split(plain_name, ' ')))) AS words"
    ).selectExpr(
        "node",
        "array(category, base_symbol, substring_index(plain_name, ' ', words)) AS group",
    )
    # A prefix links two names only if some provider uses that prefix as a full name.
    full_names = complete.selectExpr(
        "array(category, base_symbol, plain_name) AS group"
    )
    return stock_groups.unionByName(
        prefix_groups.join(full_names, "group", "left_semi")
    )


def _match_incomplete_mentions(mentions: DataFrame) -> DataFrame:
    """Assign mentions missing a name or symbol to an asset if the remaining field matches exactly one."""
    complete = mentions.dropna(subset=["plain_name", "base_symbol"])
    for match_col, missing_col in (
        ("symbol", "plain_name"),
        ("plain_name", "base_symbol"),
    ):
        unique_matches = (
            complete.groupBy("category", match_col)
            .agg(F.min("component").alias("sole"), F.max("component").alias("last"))
            .filter("sole = last")
            .drop("last")
        )
        resolved_component = F.coalesce(
            F.when(F.isnull(missing_col), F.col("sole")), "component"
        )
        joined = skew_safe_join(mentions, unique_matches, ["category", match_col])
        mentions = joined.withColumn("component", resolved_component).drop("sole")
    return mentions
