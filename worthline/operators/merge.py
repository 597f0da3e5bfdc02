"""Upsert a batch into existing rows by key: update matches, insert the rest and never delete."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from worthline.operators.skew import salted_full_join

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def merge_rows(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
    clustered: bool = False,
) -> DataFrame:
    """Upsert `batch` into `target` and return all resulting rows, each with its merge `action`.

    Keys match only if all their columns are non-null and equal. Duplicate target rows are all updated and
    are not deduplicated. Only columns present on both sides are taken from the batch, nulls included; the
    target's other columns keep their values on update and are null on insert. With `version_cols`, a target
    row that is newer than the batch row by those columns is left unchanged.

    The batch must have at most one row per matched key. Each side is shuffled and sorted once. With `clustered`,
    the same shuffle also clusters the result by the first key.
    """
    update_cols = [
        name for name in target.columns if name in batch.columns and name not in keys
    ]
    should_update = "_in_table"
    if version_cols:
        batch_version = ", ".join(f"_new_{name} AS {name}" for name in version_cols)
        should_update += (
            f" AND struct({batch_version}) >= struct({', '.join(version_cols)})"
        )

    def merged_column_sql(name: str) -> str:
        return (
            f"if({should_update}, _new_{name}, {name}) AS {name}"
            if name in update_cols
            else name
        )

    updates = batch.selectExpr(
        *keys, *[f"{name} AS _new_{name}" for name in update_cols]
    )
    return salted_full_join(target, updates, keys, clustered).selectExpr(
        *map(merged_column_sql, target.columns),
        f"CASE WHEN _in_rows IS NULL THEN '{INSERTED}' WHEN {should_update} THEN '{UPDATED}' ELSE '{KEPT}' END AS action",
    )
