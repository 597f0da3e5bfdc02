"""Stable sharding by jump consistent hashing (Lamping and Veach 2014).

A row's shard depends only on its key and the number of shards. Going from n to n + 1 shards reassigns about
1 / (n + 1) of the rows, all to the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthline.llm.frames import (
    range_partition_and_sort,
    temp_column_name,
    exclusive_running_sum,
)
from worthline.sources.files import quoted_name, write_and_read

# monotonically_increasing_id() stores the per-partition row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID for each unsigned 64-bit key, in about ln(num_shards) iterations."""
    state = keys.copy()
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        next_shard = (shard_ids[active_indices] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def shard_of(key: Column | str, num_shards: int) -> Column:
    """Return the 0-based shard ID for a key of any type. Keys are hashed as strings, and null is a valid key."""
    if not 0 < num_shards < 2**31:
        raise ValueError(f"shards must be a positive 32-bit integer, not {num_shards}")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(
        F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Write the rows to a new directory, partitioned by shard, and return them with `shard` and `slot` columns.

    `slot` is the 0-based row number within a shard, ordered by key with nulls first, and files are written in that
    order. The rows are shuffled once, and a large shard or hot key is split across as many tasks as needed.

    All rows are preserved: duplicate keys get the same shard and consecutive slots. Sharding depends only on the
    key, so other columns may hold anything. Existing `shard` and `slot` columns are replaced. Empty input writes no
    files.
    """
    row_id_col = temp_column_name("place")
    content_hash_col = temp_column_name("content")
    sort_key_col = temp_column_name("key")
    keyed_df = df.withColumns(
        {sort_key_col: F.col(key), content_hash_col: _content_hash(df)}
    ).drop("shard", "slot")
    sorted_df = range_partition_and_sort(
        keyed_df.withColumn("shard", shard_of(sort_key_col, num_shards)),
        ["shard", sort_key_col, content_hash_col],
    )
    indexed_df = sorted_df.withColumn(row_id_col, F.monotonically_increasing_id()).drop(
        sort_key_col, content_hash_col
    )
    return _with_slots(write_and_read(indexed_df, path, "shard"), row_id_col)


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that are reassigned when the shard count changes, with `shard` and `new_shard` columns."""
    assignments_df = df.withColumns(
        {"shard": shard_of(key, num_shards), "new_shard": shard_of(key, new_num_shards)}
    )
    return assignments_df.filter("shard != new_shard")


def _content_hash(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(quoted_name(name)).cast("string") for name in df.columns])


def _with_slots(written_df: DataFrame, row_id_col: str) -> DataFrame:
    """Convert per-task row IDs to per-shard slots. The broadcast offset table has fewer rows than tasks plus shards."""
    task_col = temp_column_name("task")
    offset_col = temp_column_name("shift")
    df = written_df.withColumn(task_col, F.shiftright(row_id_col, _ROW_BITS))
    file_stats_df = df.groupBy("shard", task_col).agg(
        F.count("*").alias("rows"), F.min(row_id_col).alias("first")
    )
    offsets_df = file_stats_df.select(
        "shard",
        task_col,
        (exclusive_running_sum("rows", ["shard"], [task_col]) - F.col("first")).alias(
            offset_col
        ),
    )
    columns = [
        *map(quoted_name, written_df.drop(row_id_col).columns),
        (F.col(row_id_col) + F.col(offset_col)).alias("slot"),
    ]
    return df.join(F.broadcast(offsets_df), ["shard", task_col]).select(*columns)
