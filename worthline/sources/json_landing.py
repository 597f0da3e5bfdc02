"""Idempotent ingestion of JSON Lines files from a landing folder into a feed's typed table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from worthline.functions.strict_json import parse_json_sql, with_struct_fields
from worthline.session import run_concurrently
from worthline.sources.schemas import (
    RESPONSE_KEYS,
    FETCH_SCHEMA,
    PAYLOAD_SCHEMAS,
    to_ddl,
)
from worthline.sources.scratch import Scratch
from worthline.sources.table import Table, collect_distinct_dates

CORRUPT_LINE_SCHEMA = {"file": "string", "line": "string"}


def read_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, feed: str
) -> DataFrame:
    """Read one row per line, in batch or streaming mode, using the feed's schema plus `file` and `line`.

    `line` holds the raw text of a corrupt line and is otherwise null. A line is corrupt if any part of it is
    invalid JSON or violates the feed's types, or if it lacks the required fetch metadata or response key.
    """
    lines = reader.text(folder, recursiveFileLookup=True).filter("trim(value) != ''")
    schema = PAYLOAD_SCHEMAS[feed]
    response_sql = parse_json_sql(
        "value", f"struct<{to_ddl(schema)}>", forgive_types=False
    )
    is_corrupt_sql = " OR ".join(
        f"{name} IS NULL" for name in (*FETCH_SCHEMA, *RESPONSE_KEYS[feed])
    )
    parsed = with_struct_fields(
        lines.selectExpr("value", "_metadata.file_path AS file"), response_sql
    )
    return parsed.selectExpr(
        *schema, "file", f"if({is_corrupt_sql}, value, NULL) AS line"
    )


def route_lines(
    lines: DataFrame, process_responses: Callable[[DataFrame], None], quarantine: Table
) -> None:
    """Parse the lines once, pass valid responses to `process_responses`, and quarantine new corrupt lines."""
    with Scratch(quarantine.spark, "json-landing") as scratch:
        parsed = scratch.stage(lines)
        responses = parsed.filter("line IS NULL").drop(*CORRUPT_LINE_SCHEMA)
        corrupt_lines = parsed.filter("line IS NOT NULL").select(*CORRUPT_LINE_SCHEMA)

        def quarantine_corrupt_lines() -> None:
            if not corrupt_lines.isEmpty():
                quarantine.append(corrupt_lines.subtract(quarantine.read()))

        run_concurrently(
            quarantine.spark,
            [lambda: process_responses(responses), quarantine_corrupt_lines],
        )


def ingest_json(folder: str, feed: str, table: Table, quarantine: Table) -> None:
    """Append new responses to the table and quarantine corrupt lines.

    Reloading the same files adds no rows. Deduplication scans only the date partitions present in the input.
    """
    key_columns = list(RESPONSE_KEYS[feed])

    def append_new_responses(responses: DataFrame) -> None:
        existing_keys = table.read(collect_distinct_dates(responses)).select(
            *key_columns
        )
        table.append(
            responses.dropDuplicates(key_columns).join(
                existing_keys, key_columns, "left_anti"
            )
        )

    route_lines(
        read_lines(table.spark.read, folder, feed), append_new_responses, quarantine
    )


def get_landing_tables(
    spark: SparkSession, root: str, feed: str
) -> tuple[Table, Table]:
    """Return a feed's payload table and its quarantine table for corrupt lines, both under `root`."""
    return (
        Table(spark, f"{root}/{feed}_payloads", PAYLOAD_SCHEMAS[feed]),
        Table(
            spark,
            f"{root}/quarantine/{feed}_lines",
            CORRUPT_LINE_SCHEMA,
            date_column=None,
        ),
    )
