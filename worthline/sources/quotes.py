"""Parsing of JSON responses from the coin price service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.functions.strict_json import parse_json_sql, with_struct_fields

QUOTE_BODY_SCHEMA = "struct<data: map<string, struct<name: string, quote: map<string, struct<price: double>>>>>"

_REQUESTED_COIN_SQL = """
    struct(
        true AS valid,
        document.data[symbol].name AS name,
        if(document.data[symbol].name IS NULL, NULL, document.data[symbol].quote[currency].price) AS price
    )
"""

_OUTCOME_SQL = """
    CASE
        WHEN valid IS NULL THEN 'unreadable'
        WHEN name IS NULL THEN 'not_found'
        WHEN price IS NULL THEN 'unpriced'
        ELSE 'priced'
    END
"""


def read_quotes(coin_quotes: DataFrame) -> DataFrame:
    """Parse `body` and replace it with `outcome`, `name` and `price`.

    A response matches, and has a `name`, if it contains a named coin under the exact requested symbol.
    `outcome` is `priced` for a match with a price, `unpriced` for a match without one, `not_found` if the
    coin is missing, and `unreadable` if the body is not valid JSON.
    """
    parsed = with_struct_fields(
        coin_quotes, parse_json_sql("body", QUOTE_BODY_SCHEMA, _REQUESTED_COIN_SQL)
    )
    return parsed.withColumn("outcome", F.expr(_OUTCOME_SQL)).drop("body", "valid")


def get_priced_quotes(coin_quotes: DataFrame) -> DataFrame:
    """Return the quotes that have a price, including duplicates."""
    return read_quotes(coin_quotes).filter("price IS NOT NULL").drop("outcome")
