"""Validate owner configurations before collection."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worthline.functions.text import is_null_or_empty
from worthline.operators.owners import is_flag_set
from worthline.sources.inputs import Inputs
from worthline.sources.schemas import CATEGORIES
from worthline.sources.scratch import resolve_output_folder
from worthline.warehouse.layout import Warehouse


class ValidationResult(NamedTuple):
    """The reported rule violations and whether validation passed. `routing` holds the routing report, once written."""

    faults: DataFrame
    all_valid: bool
    routing: DataFrame | None = None


def config_faults(configs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per configuration and violated rule."""
    registered_categories = registry.groupBy("owner_id").agg(
        *[
            F.bool_or(F.col("category") == category).alias(f"has_{category}")
            for category in CATEGORIES
        ]
    )
    violation_exprs = [
        F.when(
            condition,
            F.expr(
                f"struct({rule_number} AS rule_number, '{rule}' AS rule, '{message}' AS message)"
            ),
        )
        for rule_number, (rule, condition, message) in enumerate(
            _build_rules(), start=1
        )
    ]
    joined_df = configs.join(registered_categories, "owner_id", "left")
    return joined_df.select(
        "owner_id", F.inline(F.array_compact(F.array(*violation_exprs)))
    )


def validate(inputs: Inputs, warehouse: Warehouse) -> ValidationResult:
    """Write the `config_faults` report without collecting data or touching any snapshot table."""
    violations = config_faults(
        inputs.read("owner_configs"), inputs.read("account_registry")
    )
    report_df = warehouse.publish_report("config_faults", violations)
    return ValidationResult(report_df, report_df.isEmpty())


def config_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every owner's configuration and return the rule violations."""
    return validate(
        Inputs(spark, data_dir),
        Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse")),
    ).faults


def _build_rules() -> list[tuple[str, Column, str]]:
    """Return each rule's name, violation condition and message, in rule number order."""
    enabled = {category: is_flag_set(f"{category}_enabled") for category in CATEGORIES}
    return [
        (
            "no_project_id",
            is_null_or_empty(F.col("project_id")),
            "Set project_id to the project that gets the data.",
        ),
        (
            "no_schema_id",
            is_null_or_empty(F.col("schema_id")),
            "Set schema_id to the schema that gets the data.",
        ),
        (
            "nothing_enabled",
            ~F.greatest(*enabled.values()),
            "Every category is switched off.",
        ),
        *[
            (
                f"no_{category}_accounts",
                enabled[category] & ~is_flag_set(f"has_{category}"),
                f"Register a {category} account, or switch the category off.",
            )
            for category in CATEGORIES
        ],
    ]
