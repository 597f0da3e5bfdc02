"""Parse the lists of name-value entries in broker API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthline.functions.text import to_number

# Maps each output column to its source entry name.
POSITION_ENTRIES = {
    "position_type": "positionType",
    "quantity": "size",
    "price": "price",
    "break_even_price": "breakEvenPrice",
    "reported_value": "value",
}


def get_last_entry(entries: str, name: str) -> Column:
    """Return the last entry with exactly this name as a name-value struct, or null if there is none."""
    return F.expr(
        f"get({entries}, int(size({entries}) - array_position(reverse({entries}.name), '{name}')))"
    )


def is_held() -> Column:
    """Return whether an exploded position holds at least one share of a product, so is not cash, closed or short."""
    return F.expr("coalesce(position_type = 'PRODUCT' AND quantity >= 1, false)")


def explode_positions(payloads: DataFrame) -> DataFrame:
    """Explode `positions` into one typed row each. A null or empty list yields one row with a null `position`.

    Numeric columns are null if their entry is missing or not numeric. `listed` is false if the API call failed,
    and `present` is false for a null element.
    """
    passthrough_columns = [
        name for name in payloads.columns if name not in ("positions", "totals")
    ]
    exploded = payloads.select(
        *passthrough_columns,
        F.isnotnull("positions").alias("listed"),
        F.posexplode_outer("positions").alias("index", "element"),
    )
    raw_positions = exploded.select(
        *passthrough_columns,
        "listed",
        (F.col("index") + 1).alias("position"),
        F.isnotnull("element").alias("present"),
        F.col("element.id").alias("product_id"),
        F.col("element.value.name").alias("entry_names"),
        *[
            get_last_entry("element.value", name)["value"].alias(column)
            for column, name in POSITION_ENTRIES.items()
        ],
    )
    numeric_columns = [
        column for column in POSITION_ENTRIES if column != "position_type"
    ]
    return raw_positions.withColumns(
        {column: to_number(F.col(column)) for column in numeric_columns}
    )
