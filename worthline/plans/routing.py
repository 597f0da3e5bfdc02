"""Determine which configured accounts to collect and which provider calls each one needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.choices import map_value
from worthline.functions.text import is_null_or_empty
from worthline.operators.owners import is_flag_set
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import CATEGORIES

COLLECT = "collect"
UNNAMED_SOURCE = "Unknown"

# Maps each provider to its category and the kinds of call needed to collect an account.
PROVIDERS = {
    "bunq": ("bank", ["bank"]),
    "degiro": ("stock", ["broker"]),
    "coinbase": ("crypto", ["exchange"]),
    "web3": ("crypto", ["evm"]),
    "web3-solana": ("crypto", ["solana"]),
    "cosmos": ("crypto", ["cosmos", "pools"]),
}

# Providers that need an address instead of a credential, and those that also need the owner's wallet key.
ADDRESS_PROVIDERS = ("web3", "web3-solana", "cosmos")
WALLET_KEY_PROVIDERS = ("web3", "web3-solana")

# Default network for accounts that do not specify one. For cosmos it is the only supported network.
DEFAULT_NETWORKS = {"web3-solana": "mainnet", "cosmos": "osmosis"}


def route_accounts(registry: DataFrame, configs: DataFrame) -> DataFrame:
    """Add `source`, `route` (the provider) and the routing `decision` to each account in the registry."""
    provider = F.lower("type")
    category = F.col("category")
    route = F.col("route")
    provider_category = map_value(
        provider,
        {name: category_name for name, (category_name, _) in PROVIDERS.items()},
    )
    is_enabled = map_value(
        category, {name: F.col(f"{name}_enabled") for name in CATEGORIES}
    ).eqNullSafe(True)
    lacks_access = F.when(
        route.isin(*ADDRESS_PROVIDERS), is_null_or_empty(F.col("wallet_address"))
    ).otherwise(~is_flag_set("credential_present"))
    decision = (
        F.when(~is_enabled, "disabled")
        .when(route.isNull(), "unknown_type")
        .when(lacks_access, "no_credential")
        .when(
            route.isin(*WALLET_KEY_PROVIDERS) & ~is_flag_set("wallet_key_present"),
            "no_wallet_key",
        )
        .when(
            (route == "cosmos") & (F.lower("network") != DEFAULT_NETWORKS["cosmos"]),
            "unsupported_network",
        )
        .otherwise(COLLECT)
    )
    return (
        registry.join(configs, "owner_id", "left")
        .withColumn("route", F.when(provider_category == category, provider))
        .select(
            *registry.columns,
            F.coalesce("name", F.lit(UNNAMED_SOURCE)).alias("source"),
            "route",
            decision.alias("decision"),
        )
    )


def collectable_accounts(inputs: Inputs) -> DataFrame:
    """Return the routed accounts that are eligible for collection."""
    routed_accounts = route_accounts(
        inputs.read("account_registry"), inputs.read("owner_configs")
    )
    return routed_accounts.filter(F.col("decision") == COLLECT)


def expand_calls(accounts: DataFrame) -> DataFrame:
    """Explode routed accounts into one row per provider call. A wallet's chains are truncated at the first null."""
    route = F.col("route")
    call_kinds = map_value(
        route, {name: kinds for name, (_, kinds) in PROVIDERS.items()}
    )
    first_null_position = F.array_position(
        F.array_append(F.transform("chains", F.isnull), True), True
    )
    chains = F.when(
        F.col("kind") == "evm", F.slice("chains", 1, first_null_position - 1)
    ).otherwise(F.array(F.lit(None).cast("string")))
    network = map_value(
        route,
        {
            name: F.coalesce("network", F.lit(default))
            for name, default in DEFAULT_NETWORKS.items()
        },
    )
    calls = accounts.withColumn("kind", F.explode(call_kinds))
    return calls.select("*", F.posexplode(chains).alias("index", "chain")).select(
        "account_id",
        "kind",
        (F.col("index") + 1).alias("position"),
        "owner_id",
        F.concat_ws(" ", "source", F.upper("chain")).alias("source"),
        "chain",
        network.alias("network"),
    )


def account_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured account with its provider or the reason it is skipped."""
    inputs = Inputs(spark, data_dir)
    routed_accounts = route_accounts(
        inputs.read("account_registry"), inputs.read("owner_configs")
    )
    return routed_accounts.select(
        "account_id", "owner_id", "source", "route", "decision"
    )


def source_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily provider calls: one per collectable account, chain and kind."""
    return expand_calls(collectable_accounts(Inputs(spark, data_dir)))
