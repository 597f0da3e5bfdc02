"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from worthline.llm.arrays import slice_by_bytes
from worthline.operators.relational import scalar_aggregate, skew_safe_join

# The default Arrow batch limit of 10,000 rows is a poor memory bound when each row is a document.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
_SLICE_BYTES = 1 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Mapping],
    ddl: str,
) -> DataFrame:
    """Add the columns that `compute_fn` returns for slices of `input_col`, replacing any with the same names.

    `ddl` is the schema of the new columns. Only `input_col` is sent to Python, and only once regardless of how the
    result is used.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in slice_by_bytes(batch, _SLICE_BYTES):
                outputs = compute_fn(values)
                yield pa.StructArray.from_arrays(
                    [pa.array(outputs[f.name], f.type) for f in fields], fields=fields
                )

    result_col = temp_column_name("result")
    result_df = df.withColumn(
        result_col, F.arrow_udf(compute_batches, schema).asNondeterministic()(input_col)
    )
    return result_df.drop(*schema.names).select("*", f"{result_col}.*").drop(result_col)


def as_text(column: str) -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def sample_distinct(df: DataFrame, limit: int, per: Sequence[str] = ()) -> DataFrame:
    """Sample up to `limit` distinct rows, overall or for each `per` group, by taking the smallest hashes.

    The sample is independent of partitioning, and duplicates count once. The threshold comes from a histogram of the
    hashes, so the input is not sorted and only sampled text is shuffled. `per` must have low cardinality.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 1)
    binned_df = df.withColumns(
        {"_draw": row_hash, "_band": F.floor(100 * F.log1p(row_hash))}
    )
    histogram_df = binned_df.groupBy(*per, "_band").agg(
        F.count_distinct("_draw").alias("size")
    )
    sample_bins_df = histogram_df.withColumn(
        "before", exclusive_running_sum("size", per, ["_band"])
    ).where(f"before + size <= {limit}")
    if per:
        sampled_df = skew_safe_join(
            binned_df, F.broadcast(sample_bins_df), [*per, "_band"], "left_semi"
        )
    else:
        sampled_df = binned_df.where(
            F.col("_band") <= scalar_aggregate(sample_bins_df, F.max("_band"))
        )
    return sampled_df.select(*df.columns).distinct()


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, limit: int, key_col: str, text_col: str
) -> DataFrame:
    """Return the `text` and `label` of up to `limit` labelled documents.

    `labels_df` has the columns `key` and `label`. Keys are deduplicated by taking the maximum label and text; rows
    with a null key or label are ignored. The limit also bounds the broadcast size, so the corpus is not shuffled.
    """
    deduped_df = labels_df.dropna().groupBy("key").agg(F.max("label").alias("label"))
    matched_df = deduped_df.join(
        docs_df.select(F.col(key_col).alias("key")), "key", "left_semi"
    )
    sampled_df = sample_distinct(matched_df, limit)
    texts_df = docs_df.select(
        F.col(key_col).alias("key"), as_text(text_col).alias("text")
    ).join(F.broadcast(sampled_df), "key")
    return (
        texts_df.groupBy("key", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )


def range_partition_and_sort(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort globally into balanced range partitions, even if a third of the rows share the same sort key.

    Ties are broken by position in the sorted input partition, which is stable across task retries.
    """
    tiebreak_col = temp_column_name("tie")
    indexed_df = df.sortWithinPartitions(*sort_cols).withColumn(
        tiebreak_col, F.monotonically_increasing_id()
    )
    return (
        indexed_df.repartitionByRange(*sort_cols, tiebreak_col)
        .sortWithinPartitions(*sort_cols)
        .drop(tiebreak_col)
    )


def exclusive_running_sum(
    value_col: str, partition_cols: Sequence[str], sort_cols: Sequence[str]
) -> Column:
    """Return the running sum of `value_col` within each window partition, excluding the current row."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)
