"""Load owners' YAML configuration files into the `owner_configs` and `account_registry` tables.

The source is a folder of `<owner id>.yml` files or the `config_files` table, which also has each owner's environment.
Files reference secrets by environment variable name. Without an environment, a credential counts as present if the
file references it. With one, the variable must have a value. Wallet addresses are the only resolved values stored.
"""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.choices import case_sql
from worthline.functions.strict_json import parse_json_sql
from worthline.operators.owners import DEFAULT_CURRENCY, DEFAULT_LABELS
from worthline.operators.relational import repartition_if_small
from worthline.session import run_concurrently
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import CATEGORIES, TABLE_SCHEMAS
from worthline.sources.scratch import Scratch, resolve_output_folder
from worthline.sources.table import Table

LOADED = "loaded"
UNREADABLE = "unreadable"
MISSHAPEN = "misshapen"

# Maps each `owner_configs` column to a SQL expression over the parsed settings.
OWNER_SETTINGS = {
    "preferred_currency": "global.preferred_currency",
    "project_id": "database.project_id",
    "schema_id": "database.schema_id",
    "bank_enabled": "bank.enabled",
    "stock_enabled": "stock.enabled",
    "crypto_enabled": "crypto.enabled",
    "wallet_key_present": "crypto.moralis_api_key_env != ''",
    "bank_label": "database.table_names.accounts",
    "stock_label": "database.table_names.stocks",
    "crypto_label": "database.table_names.crypto",
    "total_label": "database.table_names.total",
    "send_summary": "logging.telegram.send_summary",
    "report_url": "logging.telegram.dashboard_url",
}

# Maps each provider to the account setting that references its credential.
CREDENTIAL_SETTINGS = {
    "bunq": "api_key_env",
    "degiro": "username_env",
    "coinbase": "key_file",
}

WALLET_TYPES = ("web3", "web3-solana", "cosmos")

# Config file schema: dicts are sections, lists are repeated sections, and strings are the settings' Spark types.
_ACCOUNT_SCHEMA = {
    "id": "bigint",
    **dict.fromkeys(
        ("name", "type", "network", "wallet_address", "wallet_address_env"), "string"
    ),
    **dict.fromkeys(CREDENTIAL_SETTINGS.values(), "string"),
    "chains": "array<string>",
}
_CATEGORY_SCHEMA = {"enabled": "boolean", "accounts": [_ACCOUNT_SCHEMA]}
_CONFIG_SCHEMA = {
    "global": {"preferred_currency": "string"},
    "database": {
        "project_id": "string",
        "schema_id": "string",
        "table_names": dict.fromkeys(
            ("accounts", "stocks", "crypto", "total"), "string"
        ),
    },
    "logging": {
        "type": "string",
        "telegram": {"send_summary": "boolean", "dashboard_url": "string"},
    },
    "bank": _CATEGORY_SCHEMA,
    "stock": _CATEGORY_SCHEMA,
    "crypto": {**_CATEGORY_SCHEMA, "moralis_api_key_env": "string"},
}


def with_settings(files: DataFrame, env: Column) -> DataFrame:
    """Parse each file's `text`, adding its `status` and, if valid, its `settings`.

    Environment variable references are resolved against `env` unless it is null.
    """
    parsed = files.select("*", F.inline(F.array(_parse_yaml(F.col("text"), env))))
    settings = F.expr(
        parse_json_sql("json", _to_spark_type(_CONFIG_SCHEMA), forgive_types=False)
    )
    typed = parsed.select("*", F.explode(F.array(settings)).alias("settings"))
    status = F.coalesce(
        "fault", F.when(F.isnull("settings"), MISSHAPEN).otherwise(LOADED)
    )
    return typed.withColumn("status", status).drop("fault", "json")


def read_config_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per `file`. `owner_id` is null for an invalid file name, and `settings` for invalid content."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.yml").select(
        F.col("_metadata.file_path").alias("file"),
        F.regexp_extract("_metadata.file_name", r"^(0|[1-9][0-9]*)\.yml$", 1)
        .try_cast("bigint")
        .alias("owner_id"),
        F.col("value").alias("text"),
    )
    return with_settings(
        files, F.lit(None).cast(TABLE_SCHEMAS["config_files"]["env"])
    ).select("file", "owner_id", "settings")


def owner_configs(files: DataFrame) -> DataFrame:
    """Build `owner_configs` rows from parsed files. `send_summary` requires Telegram logging."""
    settings = OWNER_SETTINGS | {
        "send_summary": f"logging.type = 'telegram' AND {OWNER_SETTINGS['send_summary']}"
    }
    columns = [f"{setting} AS {column}" for column, setting in settings.items()]
    return files.select("owner_id", "settings.*").selectExpr("owner_id", *columns)


def account_registry(files: DataFrame) -> DataFrame:
    """Build `account_registry` rows from parsed files.

    An account without an `id` gets a hash of its owner, category and list index. A wallet whose address is in an
    environment variable gets a placeholder address, so it is still collected but not linked to other owners.
    """
    stack_args = ", ".join(
        f"'{category}', settings.{category}.accounts" for category in CATEGORIES
    )
    accounts = (
        files.selectExpr(
            "owner_id",
            f"stack({len(CATEGORIES)}, {stack_args}) AS (category, accounts)",
        )
        .selectExpr("owner_id", "category", "posexplode(accounts) AS (place, account)")
        .select("owner_id", "category", "place", "account.*")
    )
    credential_checks = {
        provider: f"{setting} != ''"
        for provider, setting in CREDENTIAL_SETTINGS.items()
    }
    return accounts.selectExpr(
        "coalesce(id, xxhash64(owner_id, category, place)) AS account_id",
        "owner_id",
        "category",
        "name",
        "type",
        f"coalesce({case_sql('lower(type)', credential_checks)}, false) AS credential_present",
        "coalesce(wallet_address, concat('env:', owner_id, ':', nullif(wallet_address_env, ''))) AS wallet_address",
        "chains",
        "network",
    )


def import_configs(folder: str, inputs: Inputs, scratch: Scratch) -> DataFrame:
    """Replace the settings and accounts of every owner with a valid file, and return the invalid files.

    All other owners keep their existing rows, so a broken file never disables an owner.
    """
    files = scratch.stage(read_config_files(inputs.spark, folder))
    is_valid = F.expr("owner_id IS NOT NULL AND settings IS NOT NULL")
    valid_files = files.filter(is_valid)
    inputs.revise(
        "account_registry",
        account_registry(valid_files),
        valid_files.select("owner_id"),
    )
    inputs.revise(
        "owner_configs", owner_configs(valid_files), valid_files.select("owner_id")
    )
    return files.filter(~is_valid).select("file")


def resolve_configs(files: DataFrame) -> DataFrame:
    """Parse each `config_files` row into a `status` plus its settings and accounts, or its `raw` text if rejected.

    Missing settings take their defaults.
    """
    defaults = {
        name: "false" if dtype == "boolean" else "''"
        for name, dtype in TABLE_SCHEMAS["owner_configs"].items()
    }
    defaults |= {f"{name}_label": repr(label) for name, label in DEFAULT_LABELS.items()}
    defaults |= {"preferred_currency": repr(DEFAULT_CURRENCY)}
    credential_checks = {
        provider: f"(one.{setting} != '') IS TRUE"
        for provider, setting in CREDENTIAL_SETTINGS.items()
    }

    def accounts_sql(category: str) -> str:
        return f"""transform({category}.accounts, one -> struct(
            '{category}' AS category, one.name AS name, one.type AS type,
            {case_sql("lower(one.type)", credential_checks)} AS credential_present,
            if(lower(one.type) IN {WALLET_TYPES!r}, coalesce(one.wallet_address_env, ''), NULL) AS wallet_address,
            one.chains AS chains, one.network AS network
        ))"""

    columns = {
        name: f"coalesce({setting}, {defaults[name]})"
        for name, setting in OWNER_SETTINGS.items()
    }
    columns["accounts"] = (
        f"flatten(array_compact(array({', '.join(map(accounts_sql, CATEGORIES))})))"
    )
    parsed = with_settings(files, F.coalesce("env", F.array())).select(
        "owner_id", "status", "text", "settings.*"
    )
    loaded_columns = [
        f"if(status = '{LOADED}', {expr}, NULL) AS {name}"
        for name, expr in columns.items()
    ]
    return parsed.selectExpr(
        "owner_id",
        "status",
        *loaded_columns,
        f"if(status = '{LOADED}', NULL, text) AS raw",
    )


def config_file_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the `config_files` table into new settings and account tables, and return each file's import result.

    Rejected files go to `quarantine/config_files`. An account's id is a hash of its owner, category and list index.
    """
    target = Inputs(spark, resolve_output_folder(spark, output_dir, "configs"))
    resolved = resolve_configs(
        repartition_if_small(Inputs(spark, data_dir).read("config_files"))
    )
    files = Scratch(spark, "resolved-configs").stage(resolved)
    loaded = files.filter(F.col("status") == LOADED)
    accounts = loaded.selectExpr(
        "owner_id", "accounts", f"explode(array{CATEGORIES!r}) AS listed_under"
    ).selectExpr(
        "owner_id",
        "posexplode(filter(accounts, one -> one.category = listed_under)) AS (place, account)",
    )
    registry = accounts.selectExpr(
        "xxhash64(owner_id, account.category, place) AS account_id",
        "owner_id",
        "account.*",
    )
    rejected = files.filter(F.col("status") != LOADED).selectExpr(
        "owner_id", "raw", "status AS reason"
    )
    quarantine = Table(
        spark,
        f"{target.folder}/quarantine/config_files",
        dict(rejected.dtypes),
        date_column=None,
    )
    tables = {
        "owner_configs": loaded.select(*TABLE_SCHEMAS["owner_configs"]),
        "account_registry": registry,
    }
    update_tasks = [
        partial(target.revise, name, df, loaded.select("owner_id"))
        for name, df in tables.items()
    ]
    run_concurrently(spark, [*update_tasks, partial(quarantine.replace, rejected)])
    return files.drop("raw")


def _to_spark_type(schema: Mapping | list | str) -> str:
    if isinstance(schema, Mapping):
        return f"struct<{', '.join(f'{key}: {_to_spark_type(field_schema)}' for key, field_schema in schema.items())}>"
    return f"array<{_to_spark_type(*schema)}>" if isinstance(schema, list) else schema


def _parse_yaml(text: Column, env: Column) -> Column:
    """Parse YAML in a UDF, as Spark has no YAML parser. Return known settings as `json`, or the error as `fault`."""
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "Reading configuration files needs PyYAML: install worthline[yaml]"
        ) from error

    def extract_settings(
        value: object, schema: dict | list | str, env_vars: dict | None, key: str = ""
    ) -> object:
        if isinstance(schema, str):
            return (
                env_vars.get(value)
                if env_vars is not None and key.endswith("_env")
                else value
            )
        if isinstance(schema, list) and (value is None or isinstance(value, list)):
            return [
                extract_settings(element, *schema, env_vars) for element in value or []
            ]
        if isinstance(schema, dict) and isinstance(value, dict):
            return {
                name: extract_settings(value[name], schema[name], env_vars, name)
                for name in schema.keys() & value.keys()
            }
        raise TypeError(key)

    def read_yaml(
        document: str | None, entries: list | None
    ) -> tuple[str | None, str | None]:
        try:
            content = yaml.safe_load(document or "")
        except (
            yaml.YAMLError,
            ValueError,
            LookupError,
            AttributeError,
            RecursionError,
        ):
            return UNREADABLE, None
        if not content or not isinstance(content, dict):
            return UNREADABLE, None
        env_vars = (
            None
            if entries is None
            else dict(entry for entry in entries if entry and entry["name"] is not None)
        )
        try:
            return None, json.dumps(
                extract_settings(content, _CONFIG_SCHEMA, env_vars), default=str
            )
        except (TypeError, ValueError):
            return MISSHAPEN, None

    return F.udf(read_yaml, "fault string, json string", useArrow=True)(text, env)
