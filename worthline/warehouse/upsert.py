"""Upsert batches into persisted snapshot tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.functions.date_range import is_date_in
from worthline.operators.merge import INSERTED, KEPT, merge_rows
from worthline.operators.relational import skew_safe_join
from worthline.sources.schemas import PROVENANCE_SCHEMA, SNAPSHOT_KEY
from worthline.sources.table import (
    Progress,
    Table,
    Version,
    collect_distinct_dates,
    redone_on_conflict,
)

_ACTION_SCHEMA = {"action": "string"}

# Above this many dates, repartition by date so that each merge task avoids writing many small files.
_FEW_DATES_THRESHOLD = 2

# The merge key, ordered so that the columns that determine the storage layout come first.
_DATE_FIRST_KEY = ("date", "source", "name", "owner_id")


class AmbiguousBatchError(ValueError):
    """Raised when multiple batch rows match the same existing row, making the merge result undefined."""


@redone_on_conflict
def upsert(
    table: Table,
    batch: DataFrame,
    progress: Progress | None = None,
    unique_keys: bool = False,
) -> None:
    """Upsert the batch on owner, date, source and name, rewriting only the affected date partitions.

    The table is created if it does not exist, and an empty batch writes no rows. If both the table and the
    batch track provenance, an older fetch never overwrites a newer one. The batch is read more than once, so
    materialize it first if it is expensive to compute. Set `unique_keys` to skip the duplicate key check when
    the batch's keys are known to be unique.
    """
    base_version = table.current()
    batch_dates, merged_df = _plan_merge(table, base_version, batch, unique_keys)
    if batch_dates:
        table.publish(base_version, table.write(merged_df, rebalance=False), progress)
    elif progress:
        table.publish(base_version, {}, progress)


def upsert_with_actions(table: Table, batch: DataFrame) -> DataFrame:
    """Merge the batch as in `upsert` and return the full table with the `action` taken on each row."""
    base_version = table.current()
    batch_dates, merged_df = _plan_merge(table, base_version, batch, unique_keys=False)
    unchanged_df = table.read(
        set(base_version.folders) - set(batch_dates), base_version
    ).withColumn("action", F.lit(KEPT))
    if not batch_dates:
        return unchanged_df
    written_folders = table.write(merged_df, rebalance=False, extra=_ACTION_SCHEMA)
    table.publish(base_version, written_folders)
    return unchanged_df.unionByName(table.read_folders(written_folders, _ACTION_SCHEMA))


def _plan_merge(
    table: Table, base_version: Version, batch: DataFrame, unique_keys: bool
) -> tuple[list[str], DataFrame]:
    """Return the batch's distinct dates and the merged rows for those dates, partitioned for writing."""
    if missing_columns := [name for name in SNAPSHOT_KEY if name not in batch.columns]:
        raise ValueError(f"The batch lacks the key columns {missing_columns}")
    batch = table.conform(batch).drop(
        *[name for name in table.schema if name not in batch.columns]
    )
    batch_dates = collect_distinct_dates(batch)
    inserts_df = table.conform(batch).withColumn("action", F.lit(INSERTED))
    should_rebalance = len(batch_dates) > _FEW_DATES_THRESHOLD

    def rebalance_if_needed(df: DataFrame) -> DataFrame:
        return table.rebalanced(df) if should_rebalance else df

    # Most rows in a daily batch belong to a new date partition. They cannot match existing rows, so they skip the joins.
    if not (
        existing_dates := [date for date in batch_dates if date in base_version.folders]
    ):
        return batch_dates, rebalance_if_needed(inserts_df)
    existing_df = table.read(existing_dates, base_version)
    is_existing_date = is_date_in(existing_dates)
    if not unique_keys:
        _raise_if_ambiguous(existing_df, batch.filter(is_existing_date))

    recency_columns = (
        tuple(PROVENANCE_SCHEMA) if set(PROVENANCE_SCHEMA) <= set(batch.columns) else ()
    )
    merged_df = merge_rows(
        existing_df,
        batch.filter(is_existing_date),
        _DATE_FIRST_KEY,
        recency_columns,
        should_rebalance,
    )
    return batch_dates, merged_df.unionByName(
        rebalance_if_needed(inserts_df.filter(~is_existing_date))
    )


def _raise_if_ambiguous(existing_df: DataFrame, batch: DataFrame) -> None:
    # Fast path for the common case of no duplicates: grouping by hash shuffles only an eight-byte key per row.
    keys_df = batch.select(*SNAPSHOT_KEY).dropna()
    if (
        keys_df.groupBy(F.xxhash64(*SNAPSHOT_KEY)).count().filter("count > 1").count()
        == 0
    ):
        return
    duplicate_keys_df = (
        keys_df.groupBy(*SNAPSHOT_KEY).count().filter("count > 1").drop("count")
    )
    if ambiguous_key := skew_safe_join(
        existing_df.select(*SNAPSHOT_KEY), duplicate_keys_df, SNAPSHOT_KEY, "left_semi"
    ).first():
        raise AmbiguousBatchError(
            f"Several batch rows match one stored row: {ambiguous_key.asDict()}"
        )
