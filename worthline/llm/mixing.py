"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are ordered by a seeded hash and repeated as needed to form a word stream of the target length.
The stream is split into blocks, and the block count is the source's quota. The tree allocates quotas to output shards
as a global shuffle of all blocks would, but propagates only counts. Each shard then takes its slice of a permutation
of each source's blocks and shuffles their documents locally.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthline.llm.arrays import GOLDEN_GAMMA, Texts, mix64
from worthline.llm.frames import (
    with_computed_columns,
    as_text,
    range_partition_and_sort,
    temp_column_name,
    exclusive_running_sum,
)
from worthline.operators.relational import number_rows, skew_safe_join
from worthline.sources.scratch import Scratch

# Number of tree levels a task expands before the nodes are redistributed.
_LEVELS_PER_TASK = 7

# NumPy's hypergeometric sampler requires a population below one billion.
_MAX_HYPERGEOMETRIC_POPULATION = 10**9 - 1

_NODE_SCHEMA = "first_shard long, end_shard long, source_no long, quota long, first_draw long, draws long"


class MixConfig(NamedTuple):
    """Configuration for mixing sources. Sizes are in words.

    `weights` is either a mapping from source to weight (unlisted sources get zero) or a sequence that is cycled over
    the sources sorted by name, nulls last. The total target is `share` times the input word count. Each source is
    capped at `max_repeats` epochs, and any shortfall is redistributed to the other sources. With `whole_documents`, a
    source's stream ends on a document boundary, within half a document of its target; otherwise its last document is
    truncated to meet the target exactly.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_repeats: int = 3
    whole_documents: bool = False
    block_words: int = 4096
    shard_words: int = 2_000_000
    seed: int = 0


def with_word_counts(
    docs: DataFrame, text: str = "text", output_col: str = "size"
) -> DataFrame:
    """Add a word count column, splitting on ASCII whitespace. Null text has a count of 0."""
    return with_computed_columns(
        docs,
        as_text(text),
        lambda texts: {output_col: Texts.of(texts).words().per_text},
        f"{output_col} long",
    )


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    scratch: Scratch,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    shard: str | None = "shard",
) -> DataFrame:
    """Return one row per sampled occurrence of a document, partitioned by shard and shuffled within each shard.

    If set, `shard` names the column to add or replace with the shard number. Null is treated as a separate source.
    Texts with no words are never sampled; null keys and duplicate rows are treated as ordinary documents. The output
    is deterministic regardless of input partitioning. The result reads from `scratch`.
    """
    row_col = temp_column_name("row")
    size_col = temp_column_name("size")
    sample_col = temp_column_name("piece")
    staged = scratch.stage(
        with_word_counts(docs, text, size_col).withColumn(
            row_col, F.monotonically_increasing_id()
        )
    )
    doc_sizes = staged.select(
        F.col(row_col), F.col(source), F.col(size_col), F.xxhash64(key, text)
    )
    samples, _ = plan(
        doc_sizes.toDF("row", "source", "size", "identity"), config, scratch
    )
    sampled_docs = staged.join(
        samples.select(
            F.col("row").alias(row_col),
            F.struct("shard", "order", "words").alias(sample_col),
        ),
        row_col,
    )
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++"), 0)
    first_words = F.array_join(
        F.slice(words, 1, F.col(sample_col).words.cast("int")), ""
    )
    truncated = sampled_docs.withColumn(
        text,
        F.when(F.col(sample_col).words < F.col(size_col), first_words).otherwise(
            F.col(text)
        ),
    )
    shuffled = truncated.repartition(F.col(sample_col).shard).sortWithinPartitions(
        F.col(sample_col).shard, F.col(sample_col).order
    )
    return (
        shuffled.withColumn(shard, F.col(sample_col).shard) if shard else shuffled
    ).drop(row_col, size_col, sample_col)


def plan(
    doc_sizes: DataFrame, config: MixConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Build the sampling plan from document metadata, without reading any text.

    `doc_sizes` has each document's unique `row` number, `source`, `size`, and content hash (`identity`).
    Returns the samples (`row`, the number of leading `words` to keep, `shard`, and `order` within the shard) and the
    sources (`source`, `source_size` and `target`).
    """
    sources = scratch.stage(_compute_source_targets(doc_sizes, config, scratch))
    num_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    block_shards = _assign_blocks_to_shards(
        sources.filter("quota > 0"),
        max(-(-num_blocks * config.block_words // config.shard_words), 1),
        config.seed,
    )
    samples = _assign_document_offsets(doc_sizes, sources, config, scratch).join(
        block_shards, ["source_no", "block"]
    )
    order = F.xxhash64("source_no", "start", F.lit(config.seed)).alias("order")
    return samples.select("row", "words", "shard", order), sources.select(
        "source", "source_size", "target"
    )


def split_quotas(
    draws: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `sample_size` of the pooled draws without replacement and return the count per source."""
    if draws.sum() <= _MAX_HYPERGEOMETRIC_POPULATION:
        return rng.multivariate_hypergeometric(draws, sample_size)
    half = draws // 2
    half_sample_size = sample_size * int(half.sum()) // int(draws.sum())
    return split_quotas(half, half_sample_size, rng) + split_quotas(
        draws - half, sample_size - half_sample_size, rng
    )


def permute(positions: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each position through the pseudorandom permutation of `range(size)` defined by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    half_bits = (np.frexp(sizes - 1.0)[1].astype(np.uint64) + 1) // 2
    values = positions.astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        bits = half_bits[pending]
        key = keys[pending].view(np.uint64)
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(6):
            key = key + GOLDEN_GAMMA
            left, right = right, left ^ (mix64(right ^ key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending].astype(np.uint64)]
    return values.astype(np.int64)


def _compute_source_targets(
    doc_sizes: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    """Compute each source's index, size, target, target rounded to whole words (`length`), and block `quota`."""
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.lit(0).alias("all")
    )
    numbered = number_rows(source_sizes, ["all"], [F.asc_nulls_last("source")], scratch)
    sources = numbered.select(
        "source", "source_size", (F.col("position") - 1).alias("source_no")
    )
    sources = scratch.stage(
        sources.withColumn("weight", _source_weight(config.weights))
    )
    weight = F.col("weight")
    max_words = F.col("source_size") * config.max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        remaining_words = config.share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(weight * words_per_weight, max_words.cast("double"))
    length = F.round(target).cast("long")
    return sources.withColumns(
        {
            "target": target,
            "length": length,
            "quota": F.ceil(length / config.block_words),
        }
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0:
        raise ValueError("There must be weights, and none may be negative")
    if not isinstance(weights, Mapping):
        return F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("source_no") % len(weights)).cast("int"),
        )
    weights_by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(weights_by_name)).cast("array<string>"),
        F.lit(list(weights_by_name.values())),
    )
    mapped_weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source").cast("string")), F.lit(0.0)
    )
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        mapped_weight
    )


def _assign_document_offsets(
    doc_sizes: DataFrame, sources: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    """Return each sampled occurrence's `start` offset in its source's stream, its `block`, and the `words` to keep."""
    keyed = doc_sizes.filter("size > 0").withColumn(
        "turn", F.xxhash64("identity", F.lit(config.seed))
    )
    partitioned = scratch.stage(
        range_partition_and_sort(keyed, ["source", "turn", "row"]).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_sizes = partitioned.groupBy("source", "range").agg(
        F.sum("size").alias("size")
    )
    partition_offsets = partition_sizes.select(
        "source",
        "range",
        exclusive_running_sum("size", ["source"], ["range"]).alias("range_start"),
    )
    local_offsets = partitioned.withColumn(
        "within", exclusive_running_sum("size", ["source", "range"], ["turn", "row"])
    )
    joined = skew_safe_join(
        local_offsets,
        skew_safe_join(partition_offsets, sources, ["source"]),
        ["source", "range"],
    )
    repeated = joined.withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.lit(config.max_repeats - 1)))
    )
    stream_offsets = repeated.withColumn(
        "start", F.expr("repeat * source_size + range_start + within")
    )
    if config.whole_documents:
        samples = stream_offsets.filter("start + size / 2 <= length").withColumn(
            "words", F.col("size")
        )
    else:
        samples = stream_offsets.filter("start < length").withColumn(
            "words", F.expr("least(size, length - start)")
        )
    return samples.selectExpr(
        "row", "words", "source_no", "start", f"start DIV {config.block_words} AS block"
    )


def _assign_blocks_to_shards(
    sources: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Assign a `shard` to every `block` of every source. Each tree node is stored as one row of counts per source."""

    def expand_node(node: pa.Table) -> pa.Table:
        columns = {
            name: node.sort_by("source_no")[name].to_numpy()
            for name in node.column_names
        }
        return pa.concat_tables(
            map(pa.table, _split_node(columns, _LEVELS_PER_TASK, seed))
        )

    def map_draws_to_blocks(rows: pa.StructArray) -> dict:
        return {"block": permute(*(column.to_numpy() for column in rows.flatten()))}

    nodes = sources.selectExpr(
        "0L AS first_shard",
        f"{num_shards}L AS end_shard",
        "source_no",
        "quota",
        "0L AS first_draw",
        "quota AS draws",
    )
    for _ in range(0, (num_shards - 1).bit_length(), _LEVELS_PER_TASK):
        nodes = (
            nodes.groupBy("first_shard")
            .applyInArrow(expand_node, _NODE_SCHEMA)
            .filter("draws > 0")
        )
    draws = nodes.withColumn(
        "draw",
        F.explode(F.sequence("first_draw", F.col("first_draw") + F.col("draws") - 1)),
    )
    blocks = with_computed_columns(
        draws,
        F.struct("draw", "quota", F.xxhash64("source_no", F.lit(seed))),
        map_draws_to_blocks,
        "block long",
    )
    return blocks.selectExpr("source_no", "block", "int(first_shard) AS shard")


def _split_node(
    node: dict[str, np.ndarray], levels: int, seed: int
) -> Iterator[dict[str, np.ndarray]]:
    """Recursively bisect the node's shard range, splitting its draws proportionally to keep the shards balanced."""
    first = int(node["first_shard"][0])
    end = int(node["end_shard"][0])
    draws = node["draws"]
    if not levels or end - first == 1:
        yield node
        return
    middle = (first + end) // 2
    rng = np.random.default_rng([seed % 2**64, first, end])
    left_draws = split_quotas(
        draws, int(draws.sum()) * (middle - first) // (end - first), rng
    )
    boundary = np.full(len(draws), middle)
    yield from _split_node(
        node | {"end_shard": boundary, "draws": left_draws}, levels - 1, seed
    )
    right_fields = {
        "first_shard": boundary,
        "first_draw": node["first_draw"] + left_draws,
        "draws": draws - left_draws,
    }
    yield from _split_node(node | right_fields, levels - 1, seed)
