"""Outbox of messages awaiting delivery. Each message has a stable ID and is retained until it is retracted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.sources.schemas import Schema
from worthline.sources.scratch import Scratch
from worthline.sources.table import Table, collect_distinct_dates, redone_on_conflict
from worthline.warehouse.layout import Warehouse
from worthline.warehouse.revision import Revision


@redone_on_conflict
def post(
    warehouse: Warehouse,
    kind: str,
    messages: DataFrame,
    key: Sequence[str],
    reviewed: DataFrame | None = None,
) -> None:
    """Upsert dated messages into the outbox for `kind`, with a `message_id` derived from the kind and key.

    A message replaces any with the same key, so posting is idempotent. `reviewed` holds the date and key of every
    evaluated record: existing messages that match it but are absent from `messages` are deleted.
    """
    messages_with_ids = messages.withColumn(
        "message_id", F.md5(F.concat(F.lit(kind), F.to_json(F.struct(*key))))
    )
    table = outbox(warehouse, kind, dict(messages.dtypes))
    affected_keys = (messages if reviewed is None else reviewed).select(*{"date", *key})
    with Scratch(warehouse.spark, "outbox") as scratch:
        Revision(
            table,
            collect_distinct_dates(affected_keys) if table.current().folders else None,
            affected_keys,
            scratch,
        ).replace_by(messages_with_ids)


def outbox(warehouse: Warehouse, kind: str, schema: Schema) -> Table:
    """Return the outbox table for `kind`, with the given schema plus a `message_id` column."""
    return Table(
        warehouse.spark,
        f"{warehouse.root}/reports/outbox/{kind}",
        {**schema, "message_id": "string"},
    )
