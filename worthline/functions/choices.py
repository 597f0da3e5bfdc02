"""CASE WHEN helpers that select an expression based on a column's value."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_value(value: Column, choices: Mapping[str, object]) -> Column:
    """Map `value` to its column or literal in `choices`, or to null if no key matches."""
    return F.coalesce(
        *[F.when(value == key, F.lit(choice)) for key, choice in choices.items()]
    )


def case_sql(column: str, choices: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a SQL CASE expression that maps a string column's values to the expressions in `choices`."""
    branches = " ".join(
        f"WHEN '{value}' THEN {result}" for value, result in choices.items()
    )
    return (
        f"CASE {column} {branches} ELSE {otherwise} END"
        if choices
        else f"({otherwise})"
    )
