"""Skew handling for the two cases where AQE cannot split hot keys: repartitioning and full outer joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worthline.operators.relational import broadcast_if_small, union_all
from worthline.sources.scratch import Scratch

# Fraction of rows sampled to detect hot keys, and the approximate number of rows per salt value.
SAMPLED_SHARE, ROWS_PER_SALT = 0.01, 10_000


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the non-null keys estimated to be too large for one task, with their salt count in `_salts`, or None."""
    spark = rows.sparkSession
    max_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    skewed_keys = (
        rows.select(*keys)
        .sample(SAMPLED_SHARE, seed=0)
        .dropna()
        .groupBy(*keys)
        .agg(
            F.expr(
                f"int(least(count(*) / {SAMPLED_SHARE * ROWS_PER_SALT}, {max_salts})) AS _salts"
            )
        )
        .filter("_salts > 1")
    )
    return (
        None
        if skewed_keys.isEmpty()
        else broadcast_if_small(Scratch(spark, "hot-keys").stage(skewed_keys))
    )


def apply_per_key(
    rows: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply per-key aggregations and window functions with a single shuffle. Rows with null keys are dropped.

    Hot keys are processed separately, without repartitioning, so each step partially aggregates before it shuffles.
    """
    non_null = rows.dropna(subset=list(keys))
    skewed_keys = hot_keys(rows, keys)
    if skewed_keys is None:
        return transform(non_null.repartition(*keys))
    non_skewed = non_null.join(skewed_keys, list(keys), "left_anti").repartition(*keys)
    return transform(non_skewed).unionByName(
        transform(non_null.join(skewed_keys, list(keys), "left_semi"))
    )


def salted_full_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], clustered: bool = False
) -> DataFrame:
    """Full outer join `rows` to `table`, salting the hot keys in `rows`. Null keys never match.

    Adds `_in_rows` and `_in_table`, each true or null. Rows with a null key bypass the join's shuffle. Duplicate rows
    of a hot key are collapsed into counted chunks of bounded size and expanded after the join. Salts are derived from
    row content, so they are deterministic across task retries. Matching `table` rows are replicated to every salt.

    With `clustered`, each output partition holds few values of the first key, so the result can be written
    partitioned by that key without another shuffle. `table` must then have at most one row per matched key.
    """
    skewed_keys, keys, has_null_key = (
        hot_keys(rows, keys),
        list(keys),
        " OR ".join(f"{key} IS NULL" for key in keys),
    )
    sides = [
        rows.withColumn("_in_rows", F.lit(True)),
        table.withColumn("_in_table", F.lit(True)),
    ]
    null_key_dfs = [side.filter(has_null_key) for side in sides]
    # The key hash is the first join key because it sorts faster than a leading key with many ties.
    left, right = (
        side.dropna(subset=keys).withColumn("_hash", F.xxhash64(*keys))
        for side in sides
    )

    def full_join(left: DataFrame, right: DataFrame) -> DataFrame:
        if clustered:
            return _range_partitioned_join(
                left.drop("_hash"), right.drop("_hash"), keys
            )
        return left.join(right, ["_hash", *keys], "full").drop("_hash")

    def union_results(non_skewed: DataFrame, *others: DataFrame) -> DataFrame:
        remaining = union_all(others)
        return non_skewed.unionByName(
            remaining.hint("rebalance", keys[0]) if clustered else remaining
        )

    if skewed_keys is None:
        return union_results(full_join(left, right), *null_key_dfs)

    non_skewed = full_join(
        left.join(skewed_keys, keys, "left_anti"),
        right.join(skewed_keys, keys, "left_anti"),
    )
    salted_left = (
        left.join(skewed_keys, keys)
        .groupBy(*left.columns, "_salts")
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_piece", F.expr(f"explode(sequence(0, (_copies - 1) DIV {ROWS_PER_SALT}))")
        )
        .withColumn(
            "_salt", F.pmod(F.hash(*left.columns) + F.col("_piece"), F.col("_salts"))
        )
    )
    salted_right = (
        right.join(skewed_keys, keys)
        .withColumn("_salt", F.expr("explode(sequence(0L, _salts - 1L))"))
        .drop("_salts")
    )
    copy_index = F.expr(
        f"explode(sequence(1, least(_copies - _piece * {ROWS_PER_SALT}, {ROWS_PER_SALT})))"
    )
    # Fix the partition count, since the collapsed rows look small enough for AQE to coalesce into one task.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_key = ["_hash", "_salt", *keys]
    skewed = (
        salted_left.repartition(num_partitions, *salted_key)
        .join(salted_right, salted_key, "left")
        .withColumn("_copy", copy_index)
    )
    return union_results(non_skewed, skewed.select(*non_skewed.columns), *null_key_dfs)


def _range_partitioned_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Emulate a full outer join with a union and a window, which unlike a join preserves range partitioning."""
    value_cols = [name for name in table.columns if name not in keys]
    key_window = Window.partitionBy(*keys)
    unioned = union_all([rows, table]).repartitionByRange(*keys)
    windowed = unioned.select(
        *rows.columns,
        F.first(F.when(F.col("_in_table"), F.struct(*value_cols)), ignorenulls=True)
        .over(key_window)
        .alias("_offer"),
        F.max("_in_rows").over(key_window).alias("_has_rows"),
        *value_cols,
    )
    return windowed.filter("_in_rows OR _has_rows IS NULL").selectExpr(
        *rows.columns,
        *[f"if(_in_rows, _offer.{name}, {name}) AS {name}" for name in value_cols],
    )
