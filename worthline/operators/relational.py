"""Skew-safe joins and aggregations that never require a hot key to fit in one task.

Data that grows with the number of accounts never gets a broadcast hint. Spark broadcasts it only after finding
it to be small, and otherwise shuffles it and lets adaptive query execution (AQE) split the skewed partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worthline.operators.sieve import BloomFilter
from worthline.sources.files import file_size
from worthline.sources.scratch import Scratch

MAX_BROADCAST_BYTES = 32 << 20

# Minimum amount of Parquet data that justifies a separate task.
_MIN_TASK_BYTES = 128 << 10

# Typical row group size. Spark splits files at row group boundaries.
_ROW_GROUP_BYTES = 128 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def is_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether `df` is read from files totaling at most `max_bytes`. Stage it first if it may outgrow them."""
    files = df.inputFiles()
    cumulative_sizes = accumulate(file_size(df.sparkSession, file) for file in files)
    return bool(files) and all(size <= max_bytes for size in cumulative_sizes)


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a lookup table if it `is_small`; otherwise return it unchanged.

    Rates, products and prices do not grow with the number of accounts and are joined on highly skewed keys,
    so they are worth broadcasting somewhat above Spark's own threshold.
    """
    return lookup.hint("broadcast") if is_small(lookup, max_bytes) else lookup


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive work if the input files are too few and too small to use all cores."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(files) >= cores:
        return df
    total_bytes = sum(file_size(spark, file) for file in files)
    num_partitions = min(cores, total_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > max(len(files), total_bytes // _ROW_GROUP_BYTES)
        else df
    )


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup` with few rows per key, using null-safe equality.

    This also replaces a window over the keys, which would sort all rows of a hot key in a single task.

    AQE splits a skewed join only if both sides come directly from a shuffle and no later step relies on
    the join's partitioning. Joining on derived keys ensures both, regardless of surrounding aggregations.
    The key hash comes first because it sorts faster than a leading key with many ties, such as the owner.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    hash_condition = (
        f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(aliases.values())})"
    )
    join_condition = F.expr(
        " AND ".join(
            [hash_condition, *[f"{key} <=> {alias}" for key, alias in aliases.items()]]
        )
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def filter_latest_date(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows with the latest `date` per key. A Bloom filter prunes older rows before the shuffle."""
    latest = df.groupBy(*keys).agg(F.max("date").alias("date"))
    join_keys = [*keys, "date"]
    bloom_filter = BloomFilter.of_hashes(
        latest.select(F.xxhash64(*join_keys)), join_keys
    )
    return skew_safe_join(bloom_filter.candidates(df), latest, join_keys, "left_semi")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based `position`.

    Spark applies the limit in every task before the shuffle, so only a few rows per key and task are shuffled.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    scratch: Scratch,
) -> DataFrame:
    """Add `position`, a 1-based row number per key, without sorting any key in a single task.

    Rows are range-partitioned into similar sizes and numbered within each partition. Only a key that continues
    from the previous partition needs an offset, so there is at most one offset per partition.
    """
    range_keys = [*keys, "_range"]
    partitioned = scratch.stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    rows_before = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy(*range_keys)
        .count()
        .select(*range_keys, rows_before.alias("_offset"))
        .filter("_offset > 0")
    )
    numbered = partitioned.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*range_keys).orderBy(*order_by)),
    )
    return skew_safe_join(numbered, offsets, range_keys).selectExpr(
        *df.columns, "position + coalesce(_offset, 0) AS position"
    )


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of `df` as a scalar subquery that any other DataFrame can use."""
    return df.agg(aggregate).scalar()
