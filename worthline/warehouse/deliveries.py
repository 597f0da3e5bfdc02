"""Delivery statistics per feed and date, stored per file to detect new responses without rescanning old ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.sources.inputs import Inputs
from worthline.sources.table import Table, redone_on_conflict
from worthline.warehouse.layout import Warehouse

# A file is treated as new if any of these fields changes.
_FILE_SCHEMA = {
    "file_path": "string",
    "file_size": "bigint",
    "file_modification_time": "timestamp",
}
_FILE_METADATA_COLUMNS = [f"_metadata.{name} AS {name}" for name in _FILE_SCHEMA]

_DELIVERY_STATS_SCHEMA = {
    "date": "date",
    "answers": "bigint",
    "last_landed_at": "timestamp",
}


def deliveries(inputs: Inputs, warehouse: Warehouse, feed: str) -> DataFrame:
    """Return a feed's partial response counts (`answers`) per `date`, each with its `last_landed_at`.

    Statistics for delivered files are computed once and stored in `<warehouse>/deliveries/<feed>`. A feed imported
    into a table is recounted on every call, because later files may delete some of its rows.
    """
    table_name = f"{feed}_payloads"
    if not inputs.is_delivered(table_name):
        return _aggregate_deliveries(inputs.payloads(feed))
    stats_table = Table(
        inputs.spark,
        f"{warehouse.root}/deliveries/{feed}",
        _FILE_SCHEMA | _DELIVERY_STATS_SCHEMA,
        date_column=None,
    )
    files = inputs.spark.read.load(inputs.path(table_name), "binaryFile").selectExpr(
        *_FILE_METADATA_COLUMNS
    )
    _refresh_delivery_stats(stats_table, files, inputs.payloads(feed))
    return stats_table.read().select(*_DELIVERY_STATS_SCHEMA)


@redone_on_conflict
def _refresh_delivery_stats(
    tallies: Table, files: DataFrame, answers: DataFrame
) -> None:
    """Recompute statistics from the oldest added or removed file onward. Spark prunes older files without opening them."""
    base_version = tallies.current()
    existing_stats = tallies.read(version=base_version)
    file_occurrences = (
        files.union(existing_stats.select(*_FILE_SCHEMA).distinct())
        .groupBy(*_FILE_SCHEMA)
        .count()
    )
    (cutoff_micros,) = (
        file_occurrences.filter("count = 1")
        .agg(F.min(F.unix_micros("file_modification_time")))
        .first()
    )
    if cutoff_micros is None:
        return
    is_recent = f"file_modification_time >= timestamp_micros({cutoff_micros})"
    recent_payloads = answers.filter(f"_metadata.{is_recent}").selectExpr(
        "date", "landed_at", *_FILE_METADATA_COLUMNS
    )
    recent_stats = files.filter(is_recent).join(
        _aggregate_deliveries(recent_payloads, *_FILE_SCHEMA),
        list(_FILE_SCHEMA),
        "left",
    )
    tallies.replace(
        existing_stats.filter(f"NOT {is_recent}")
        .unionByName(recent_stats)
        .hint("rebalance"),
        None,
        base_version,
    )


def _aggregate_deliveries(answers: DataFrame, *group_columns: str) -> DataFrame:
    return answers.groupBy(*group_columns, "date").agg(
        F.count("*").alias("answers"), F.max("landed_at").alias("last_landed_at")
    )
