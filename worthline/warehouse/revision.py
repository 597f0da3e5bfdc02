"""Row-level updates by key, with write cost proportional to the change rather than the table size."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.operators.relational import skew_safe_join
from worthline.sources.scratch import Scratch
from worthline.sources.table import ROW_LOCATION_SCHEMA, Progress, Table


class Revision:
    """The existing `rows` that match `keys` in the given date partitions, with methods to replace them.

    Stage `keys` or their source batch so Spark can detect a small key set and avoid shuffling unmatched stored rows.
    """

    def __init__(
        self,
        table: Table,
        dates: Collection[str] | None,
        keys: DataFrame,
        scratch: Scratch,
    ):
        self._table = table
        self._base = table.current()
        self._scratch = scratch
        self._stored = table.read_folders(self._base.of(dates), ROW_LOCATION_SCHEMA)
        if self._base.of(dates):
            self._stored = scratch.stage(
                skew_safe_join(self._stored, keys.distinct(), keys.columns, "left_semi")
            )
        self._all_new = not self._base.of(dates) or self._stored.isEmpty()
        if self._all_new:
            self._stored = table.read_folders({}, ROW_LOCATION_SCHEMA)
        self.rows = self._stored.drop(*ROW_LOCATION_SCHEMA)

    def replace_by(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Replace the matched rows with `rows`. Fails if a concurrent writer modified the same date partitions."""
        self._table.patch(
            self._base, rows, None if self._all_new else self._stored, progress
        )

    def change_to(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Like `replace_by`, for mostly unchanged data: write only rows whose values or duplicate counts differ."""
        if self._all_new:
            return self.replace_by(rows, progress)
        new_rows = self._scratch.stage(self._table.conform(rows))
        columns = list(self._table.schema)
        signed_rows = new_rows.withColumn("_sign", F.lit(1)).union(
            self.rows.withColumn("_sign", F.lit(-1))
        )
        changed = (
            signed_rows.groupBy(*columns)
            .agg(F.sum("_sign").alias("_sign"))
            .filter("_sign != 0")
        )
        added, removed = (
            skew_safe_join(df, changed, columns, "left_semi")
            for df in (new_rows, self._stored)
        )
        self._table.patch(self._base, added, removed, progress)
