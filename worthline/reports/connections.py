"""Reports based on graph traversal: linked owners, liquidity pool routes and pagination chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.money import sum_money
from worthline.operators import fx
from worthline.operators.graph import connected_components, find_nearest_sources
from worthline.operators.page_chains import order_pages
from worthline.operators.relational import skew_safe_join
from worthline.sources.chain_lookups import get_pool_members
from worthline.sources.inputs import Inputs
from worthline.sources.quotes import get_priced_quotes
from worthline.sources.scratch import Scratch
from worthline.sources.wallet_bodies import explode_coins, parse_bodies


def owner_groups(bank: DataFrame, registry: DataFrame, scratch: Scratch) -> DataFrame:
    """Group owners transitively linked by shared IBANs or wallet addresses. The group ID is the minimum owner ID."""
    ibans = bank.selectExpr(
        "owner_id AS node", "concat('iban:', nullif(iban, '')) AS group"
    )
    # Hexadecimal addresses use case only as a checksum; other encodings are case-sensitive.
    address_sql = "if(wallet_address RLIKE '^0[xX]', lower(wallet_address), nullif(wallet_address, ''))"
    wallets = registry.selectExpr(
        "owner_id AS node", f"concat('wallet:', {address_sql}) AS group"
    )
    identifiers = scratch.stage(ibans.unionByName(wallets).distinct())
    components = connected_components(identifiers.filter("group IS NOT NULL"), scratch)
    owners = identifiers.select("node").distinct().join(components, "node", "left")
    return owners.selectExpr(
        "node AS owner_id",
        "coalesce(component, node) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def compute_joint_account_shares(
    bank: DataFrame, rates: DataFrame, currency: str
) -> DataFrame:
    """Compute bank totals per owner and date in `currency`: overall, joint only, and with joint accounts split evenly.

    Accounts are keyed by IBAN, or by owner, source and name if the IBAN is missing. Each account is deduplicated
    to its maximum balance, so summing `own_total` across owners gives the total of all accounts. Accounts with
    no convertible balance are counted in `unvalued_accounts`.
    """
    with_conversion = fx.with_conversion_to(bank, rates, currency)
    balances = with_conversion.groupBy(
        "owner_id",
        "date",
        F.expr("nullif(iban, '') AS iban"),
        F.expr("if(iban != '', NULL, struct(source, name))"),
    ).agg(F.max(fx.converted("balance")).alias("seen"))
    account_key = ["iban", "date"]
    by_account = balances.filter("iban IS NOT NULL").groupBy(*account_key)
    joint_accounts = by_account.agg(
        F.count("*").alias("holders"), F.max("seen").alias("shared")
    ).filter("holders > 1")
    return (
        skew_safe_join(balances, joint_accounts, account_key)
        .groupBy("owner_id", "date", F.lit(currency).alias("currency"))
        .agg(
            sum_money("coalesce(shared, seen)").alias("bank_total"),
            sum_money("shared").alias("joint_total"),
            sum_money("coalesce(shared / holders, seen)").alias("own_total"),
            F.expr("count_if(coalesce(shared, seen) IS NULL)").alias(
                "unvalued_accounts"
            ),
        )
    )


def find_pricing_paths(
    lookups: DataFrame, coin_quotes: DataFrame, scratch: Scratch
) -> DataFrame:
    """For each coin in a liquidity pool, find the nearest coin with a EUR price and the next hop towards it."""
    pools = get_pool_members(lookups).selectExpr("symbol AS node", "pool_id AS group")
    coins = pools.select("node").distinct()
    eur_quotes = get_priced_quotes(coin_quotes.filter("currency = 'EUR'")).filter(
        "price > 0"
    )
    anchors = coins.join(
        eur_quotes.selectExpr("symbol AS node").distinct(), "node", "left_semi"
    )
    routes = coins.join(find_nearest_sources(pools, anchors, scratch), "node", "left")
    return routes.selectExpr(
        "node AS symbol", "hops", "source AS anchor", "via AS next_symbol"
    )


def order_balances_by_page(responses: DataFrame, scratch: Scratch) -> DataFrame:
    """Number the balances of each Cosmos fetch in pagination order. Pages must already be deduplicated."""
    pages = parse_bodies(responses, ["cosmos"]).filter("readable")
    pages = scratch.stage(
        pages.select(
            "fetch_id", "page_key", "next_key", F.size("coins").alias("items"), "coins"
        )
    )
    ordered_pages = pages.join(
        order_pages(pages.drop("coins"), scratch), ["fetch_id", "page_key"]
    )
    coins = explode_coins(ordered_pages).filter("position IS NOT NULL")
    return coins.selectExpr(
        "fetch_id",
        "CAST(items_before + position AS int) AS position",
        "page_number",
        "denom",
        "raw_amount AS amount",
        "complete",
    )


def linked_owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report owners linked by joint accounts or shared wallets, which a combined total would double-count."""
    inputs = Inputs(spark, data_dir)
    return owner_groups(
        inputs.snapshots("bank"),
        inputs.read("account_registry"),
        Scratch(spark, "owner-groups"),
    )


def joint_account_shares(
    spark: SparkSession, data_dir: str, currency: str = fx.BASE_CURRENCY
) -> DataFrame:
    """Report bank totals with joint accounts split among their holders, so they can be summed across owners."""
    inputs = Inputs(spark, data_dir)
    return compute_joint_account_shares(
        inputs.snapshots("bank"), fx.get_latest_rates(inputs.read("fx_rates")), currency
    )


def pool_quote_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shortest path through liquidity pools from each coin to a priced coin."""
    inputs = Inputs(spark, data_dir)
    return find_pricing_paths(
        inputs.read("chain_lookups"),
        inputs.read("coin_quotes"),
        Scratch(spark, "routes"),
    )


def page_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the balances of each paginated wallet fetch, numbered in cursor order."""
    return order_balances_by_page(
        Inputs(spark, data_dir).wallet_answers("cosmos"), Scratch(spark, "pages")
    )
