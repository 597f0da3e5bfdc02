"""Approximate nearest neighbour search by inner product, using multi-index hashing of learned binary codes.

The index is hash-partitioned by ID into segments of bounded size, so duplicate vectors do not cause skew.
Each query block probes each segment at increasing radii and reranks the candidates using the original vectors.
The current k-th best score and the segment's maximum vector norm bound the angle to any better match, and probing
stops once the Hamming radius for that angle is covered.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.llm import exchange
from worthline.llm.arrays import positions_in_group
from worthline.llm.exchange import Message, pack_arrays, unpack_arrays
from worthline.llm.frames import sample_distinct
from worthline.llm.hamming import (
    SUBSTRING_BITS,
    BinaryEncoder,
    MultiIndex,
    fit_encoder,
    lengths,
)
from worthline.operators.relational import top_n_per_key, union_all

# Target number of vector components per segment or query block. Every segment is paired with every query block, so
# both are as large as a task can comfortably hold to limit replication.
_COMPONENTS_PER_PARTITION = 1 << 22

# Batch size limits: (query, row) pairs when probing, and element-wise products when reranking.
_PAIRS_AT_ONCE = 1 << 19
_PRODUCTS_AT_ONCE = 1 << 18

_MATCH_SCHEMA = "query_id long, vec_id long, score double"


class VectorIndex(NamedTuple):
    """Stored `segments`, numbered from 0 to `count` - 1, and their encoder (`coder`), which is None for an empty index."""

    segments: DataFrame
    count: int
    coder: BinaryEncoder | None


def build_index(
    df: DataFrame,
    path: str,
    key: str = "vec_id",
    vector: str = "embedding",
    num_substrings: int = 16,
    recall: float = 0.98,
    max_sample: int = 4000,
    segment_rows: int | None = None,
) -> VectorIndex:
    """Index all valid vectors in a new directory, fitting the encoder on at most `max_sample` distinct vectors.

    Rows are skipped if the key is null, or if the vector is null, is zero, has a null or non-finite component, or does
    not have the most common dimension. Duplicate keys keep their maximum vector. No other columns are read.
    """
    valid_vectors = _filter_valid_vectors(df, key, vector)
    most_common_size = (
        valid_vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    if most_common_size is None:
        return VectorIndex(
            df.sparkSession.createDataFrame([], "part long, payload binary"), 0, None
        )
    dimensions, num_vectors = most_common_size
    vectors = valid_vectors.filter(F.size("vector") == dimensions)
    num_segments = _partition_count(num_vectors, dimensions, segment_rows)
    sample = _to_matrix(sample_distinct(vectors.select("vector"), max_sample).toArrow())
    encoder = fit_encoder(
        np.random.default_rng(0).permutation(np.unique(sample, axis=0)),
        num_substrings,
        recall,
    )
    segments = _pack_partitions(
        vectors, num_segments, lambda matrix: MultiIndex.of(encoder.encode(matrix))
    )
    return VectorIndex(exchange.stage_payloads(segments, path), num_segments, encoder)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int | None = None,
) -> DataFrame:
    """Find up to `k` approximate nearest neighbours for each valid query, excluding the query's own key.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact inner product as `score`. Ties go to the smaller key.
    Queries are filtered as in `build_index`. The result is empty if no query is valid or the index is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    encoder, spark = index.coder, queries.sparkSession
    dimensions = len(encoder.rotations) if encoder else 0
    vectors = _filter_valid_vectors(queries, key, vector).filter(
        F.size("vector") == dimensions
    )
    min_blocks_for_parallelism = -(
        -2 * spark.sparkContext.defaultParallelism // max(index.count, 1)
    )
    num_blocks = max(
        _partition_count(vectors.count(), dimensions, block_rows),
        min_blocks_for_parallelism,
    )
    blocks = _pack_partitions(
        vectors, num_blocks, lambda matrix: [encoder.encode(matrix)]
    )

    def replicate_to_tiles(
        partitions: DataFrame, num_replicas: int, tile_expr: str, topic: int
    ) -> DataFrame:
        replicated = partitions.withColumn(
            "partner",
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1).cast("long"))),
        )
        return replicated.selectExpr(
            f"{tile_expr} AS to", "part AS sender", f"{topic} AS topic", "payload"
        )

    tiles = [
        replicate_to_tiles(
            index.segments, num_blocks, f"part * {num_blocks} + partner", 0
        ),
        replicate_to_tiles(blocks, index.count, f"partner * {num_blocks} + part", 1),
    ]
    # Tiles are small but compute-heavy, so set the partition count from the number of tiles rather than their size.
    num_tasks = 4 * min(
        max(index.count * num_blocks, 1),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    repartitioned = union_all(tiles).repartition(num_tasks, "to")
    matches = exchange.deliver(
        repartitioned, lambda inbox: _search_tile(inbox, encoder, k), _MATCH_SCHEMA
    )
    ranked = top_n_per_key(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    typed = df.select(
        F.col(key).cast("long").alias("key"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    return typed.filter(
        F.isnotnull("key")
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )


def _partition_count(
    num_rows: int, dimensions: int, rows_per_partition: int | None
) -> int:
    return (
        -(-num_rows // rows_per_partition)
        if rows_per_partition
        else -(-num_rows * dimensions // _COMPONENTS_PER_PARTITION)
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _pack_partitions(
    vectors: DataFrame, num_partitions: int, derive_arrays
) -> DataFrame:
    """Deduplicate and hash-partition by key, then pack each partition's sorted keys, vectors and derived arrays."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("key")
        matrix = _to_matrix(partition)
        arrays = (
            array.ravel()
            for array in (partition["key"].to_numpy(), matrix, *derive_arrays(matrix))
        )
        return pa.table(
            {"part": partition["part"][:1], "payload": [pack_arrays(*arrays)]}
        )

    deduplicated = vectors.groupBy("key").agg(F.max("vector").alias("vector"))
    partitioned = deduplicated.withColumn(
        "part", F.pmod(F.xxhash64("key"), F.lit(num_partitions))
    )
    return partitioned.groupBy("part").applyInArrow(
        pack_partition, "part long, payload binary"
    )


def _search_tile(
    inbox: list[Message], encoder: BinaryEncoder, k: int
) -> Iterator[pa.RecordBatch]:
    if len(inbox) < 2:
        return
    (keys, vectors, codes, row_indices, starts), (query_keys, queries, query_codes) = (
        unpack_arrays(message.payload) for message in inbox
    )
    vectors = vectors.reshape(len(keys), -1)
    codes = codes.reshape(len(keys), -1)
    queries = queries.reshape(len(query_keys), -1)
    query_codes = query_codes.reshape(len(query_keys), -1)
    tables = MultiIndex(
        codes,
        row_indices.reshape(codes.shape[1], -1),
        starts.reshape(codes.shape[1], -1),
    )
    segment = _Segment(keys, vectors, tables, lengths(vectors).max())
    batch_size = max(_PAIRS_AT_ONCE // len(keys), 1)
    for start in range(0, len(query_keys), batch_size):
        batch = slice(start, start + batch_size)
        yield segment.nearest(
            query_keys[batch], queries[batch], query_codes[batch], encoder, k
        )


class _Segment(NamedTuple):
    keys: np.ndarray
    vectors: np.ndarray
    tables: MultiIndex
    longest: float

    def nearest(
        self,
        keys: np.ndarray,
        queries: np.ndarray,
        codes: np.ndarray,
        encoder: BinaryEncoder,
        k: int,
    ) -> pa.RecordBatch:
        """Return the top `k` rows within each query's Hamming radius, which shrinks as better matches are found."""
        seen = keys[:, None] == self.keys
        radius = encoder.radius(np.full(len(keys), -1.0))
        active_queries = np.arange(len(keys))
        top_k = (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        for bit_flips in range(SUBSTRING_BITS + 1):
            is_new = (
                self.tables.probe(codes[active_queries], bit_flips)
                & ~seen[active_queries]
            )
            seen[active_queries] |= is_new
            query_indices, row_indices = np.nonzero(is_new)
            query_indices = active_queries[query_indices]
            in_radius = (
                self.tables.distances(codes, query_indices, row_indices)
                <= radius[query_indices]
            )
            candidates = (
                query_indices[in_radius],
                row_indices[in_radius],
                self._products(
                    queries, query_indices[in_radius], row_indices[in_radius]
                ),
            )
            query_indices, row_indices, scores = map(
                np.concatenate, zip(top_k, candidates)
            )
            order = np.lexsort((row_indices, -scores, query_indices))
            ranks = positions_in_group(np.bincount(query_indices))
            top_k = tuple(
                column[order[ranks < k]]
                for column in (query_indices, row_indices, scores)
            )
            kth_indices = order[ranks == k - 1]
            radius[query_indices[kth_indices]] = encoder.radius(
                scores[kth_indices]
                / lengths(queries)[query_indices[kth_indices]]
                / self.longest
            )
            active_queries = active_queries[
                radius[active_queries] > self.tables.reach(bit_flips)
            ]
            if not len(active_queries):
                break
        return pa.record_batch(
            [keys[top_k[0]], self.keys[top_k[1]], top_k[2]],
            ["query_id", "vec_id", "score"],
        )

    def _products(
        self, queries: np.ndarray, query_indices: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Compute inner products with row-wise sums, so identical vectors get identical scores regardless of position."""
        products = np.empty(len(row_indices))
        batch_size = max(_PRODUCTS_AT_ONCE // queries.shape[1], 1)
        for start in range(0, len(row_indices), batch_size):
            batch = slice(start, start + batch_size)
            products[batch] = (
                queries[query_indices[batch]] * self.vectors[row_indices[batch]]
            ).sum(axis=1)
        return products
