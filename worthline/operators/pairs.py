"""Blocked self-join for the few outputs that are inherently pairwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.operators.relational import scalar_aggregate, skew_safe_join


def generate_pairs_by_block(
    df: DataFrame, id_col: str, group_cols: Sequence[str] = (), block_size: int = 256
) -> DataFrame:
    """Return all ordered pairs of rows that match on `group_cols`, as structs `a` and `b`.

    Each group is hashed into blocks of about `block_size` rows, and each pair of blocks gets its own join key.
    A task therefore processes only one block pair at a time, regardless of group size.
    """
    num_blocks = F.ceil(F.count("*") / block_size).alias("blocks")
    if group_cols:
        with_num_blocks = skew_safe_join(
            df, df.groupBy(*group_cols).agg(num_blocks), group_cols
        )
    else:
        with_num_blocks = df.withColumn("blocks", scalar_aggregate(df, num_blocks))
    replicated = with_num_blocks.select(
        *group_cols,
        F.struct(*[name for name in df.columns if name not in group_cols]).alias("row"),
        F.pmod(F.xxhash64(id_col), "blocks").alias("own_block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other_block"),
    )
    join_keys = [*group_cols, "a_block", "b_block"]
    # The join multiplies rows, so fix the partition count to stop AQE from coalescing based on the small input.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = replicated.toDF(*group_cols, "a", "a_block", "b_block").repartition(
        num_partitions, *join_keys
    )
    right = replicated.toDF(*group_cols, "b", "b_block", "a_block")
    return left.join(right, join_keys).select(*group_cols, "a", "b")
