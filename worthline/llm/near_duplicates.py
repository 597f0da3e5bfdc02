"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

A shingle with term frequency tf and document frequency df in N documents has weight (1 + ln tf) (1 + ln(N / df) / ln N).
The IDF factor is bounded between 1 and 2. Without those bounds, a large group of near duplicates would drive the
weights of its own shingles towards zero and go undetected.

1. Compute exact document frequencies over the whole corpus.
2. Collapse each document's unique shingles into one element, since they cannot match. Skip documents with too much
   unique weight to have a near duplicate. Map identical texts to a single node.
3. Compute MinHash signatures and LSH bands for the remaining nodes. Nodes that share a bucket are candidates.
4. Verify each bucket's members against its centre. Their overlaps with the centre bound their overlaps with each
   other, so other pairs are verified only if they could still meet the threshold and are not known to be connected.
   Whole families (nodes known to be connected) are pruned before pairs are generated. The resulting clusters are the
   same as if every candidate pair had been verified.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from worthline.llm import exchange
from worthline.llm.arrays import (
    Texts,
    find_in_sorted,
    concat_ranges,
    run_starts,
    group_offsets,
    window_hashes,
)
from worthline.llm.exchange import (
    Message,
    read_block_rows,
    by_shard,
    pack_arrays,
    unpack_arrays,
)
from worthline.llm.frames import with_computed_columns, as_text
from worthline.llm.weighted_minhash import WeightedSampler, band_keys
from worthline.operators.graph import label_components
from worthline.operators.relational import skew_safe_join, union_all
from worthline.sources.scratch import Scratch

_SKETCH_SCHEMA = (
    "block long, row int, node binary, "
    "total double, shared double, commonness double, buckets array<long>, shingles binary"
)

# Allow for floating-point error in weight sums, so that pairs exactly at the threshold are not rejected.
_TOLERANCE_FACTOR = 1 - 1e-6

# Buckets with more unlinked members than this justify another verification pass with a new centre.
_LARGE_BUCKET_SIZE = 16

# The session's partition count is tuned for the corpus, but the edge set is much smaller and is scanned many times.
_ROWS_PER_LINK_TASK = 1_000_000


class DeduplicationConfig(NamedTuple):
    """Similarity and LSH settings for near-duplicate detection.

    With 24 bands of 5 samples, a pair exactly at the default threshold is missed with probability 1 in 14,000. Each
    task counts shingles for about `shard_bytes` of text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_samples: int = 5
    shard_bytes: int = 12 << 20


def find_duplicate_clusters(
    docs: DataFrame,
    scratch: Scratch,
    key: str = "doc_id",
    text: str = "text",
    settings: DeduplicationConfig = DeduplicationConfig(),
) -> DataFrame:
    """Return each input row's key, its cluster's minimum key (`class_id`), and its cluster's row count (`class_size`).

    A cluster is a connected component of texts linked by a similarity at or above the threshold. Texts are split on
    ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle width becomes a single shingle,
    so null, empty and blank texts form one cluster. Rows with null or duplicate keys get no special treatment. Only
    the key and text columns are read, and the result reads from `scratch`.
    """
    with Scratch(docs.sparkSession, "blocks") as block_scratch:
        keyed = docs.select(F.col(key).alias("key"), as_text(text).alias("text"))
        sketches = _build_sketches(
            exchange.stage_blocks(keyed, block_scratch), keyed, scratch, settings
        )
    clusters = _assign_clusters(sketches, scratch, settings)
    return clusters.select(
        F.col("key").alias(key), F.col("first.key").alias("class_id"), "class_size"
    )


def deduplicate(
    docs: DataFrame,
    scratch: Scratch,
    key: str = "doc_id",
    text: str = "text",
    settings: DeduplicationConfig = DeduplicationConfig(),
) -> DataFrame:
    """Keep exactly one minimum-key row per cluster, with all its columns. See `find_duplicate_clusters`."""
    temp_names = [f"column_{i}" for i in range(len(docs.columns))]
    column_mapping = dict(zip(docs.columns, temp_names)) | {text: "text"}
    keyed = docs.toDF(*column_mapping.values()).withColumn(
        "key", F.col(column_mapping[key])
    )
    blocks = exchange.stage_blocks(keyed, scratch)
    with Scratch(docs.sparkSession, "sketches") as sketch_scratch:
        clusters = _assign_clusters(
            _build_sketches(blocks, keyed, sketch_scratch, settings),
            sketch_scratch,
            settings,
        )
        duplicates = clusters.filter("block != first.block OR row != first.row")
        delete_messages = scratch.stage(
            duplicates.selectExpr("block AS to", "row AS sender", "1 AS topic")
        )

    def drop_duplicate_rows(inbox: list[Message]) -> Iterator[pa.RecordBatch]:
        rows = read_block_rows(inbox[0])
        yield rows.take(
            np.setdiff1d(
                np.arange(len(rows)), [message.sender for message in inbox[1:]]
            )
        )

    return (
        exchange.deliver(
            union_all([blocks, delete_messages]), drop_duplicate_rows, keyed.schema
        )
        .drop("key")
        .toDF(*docs.columns)
    )


class _Shingles:
    """A block's sorted distinct shingle `hashes`, with each text's indices into them (`places`) and term `counts`."""

    def __init__(self, column: pa.Array, width: int):
        texts = Texts.of(pc.ascii_lower(column.cast(pa.large_string())))
        words = texts.words()
        padded_lengths = np.maximum(words.per_text, width)
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[concat_ranges(group_offsets(padded_lengths), words.per_text)] = (
            texts.hashes(words)
        )
        shingle_hashes = window_hashes(padded, width)[
            concat_ranges(group_offsets(padded_lengths), padded_lengths - width + 1)
        ]
        self.hashes, hash_indices = np.unique(shingle_hashes, return_inverse=True)
        postings = np.sort(
            np.repeat(np.arange(len(padded_lengths)) << 32, padded_lengths - width + 1)
            | hash_indices
        )
        starts = run_starts(postings)
        self.places = postings[starts] & 0xFFFFFFFF
        self.counts = np.diff(starts, append=len(postings))
        self.bounds = np.searchsorted(
            postings[starts], np.arange(len(padded_lengths) + 1) << 32
        )

    def by_shard(self, shards: int) -> dict[int, np.ndarray]:
        """Group hash indices by shard. Range partitioning keeps the deltas between consecutive hashes small."""
        return by_shard((self.hashes >> 32) * np.uint64(shards) >> 32)


def _build_sketches(
    blocks: DataFrame, keyed: DataFrame, scratch: Scratch, settings: DeduplicationConfig
) -> DataFrame:
    """Return each row's key and location, plus the node, weights, buckets and shared shingles of possible duplicates."""
    spark = blocks.sparkSession
    total_bytes, num_documents = (
        total or 0 for total in blocks.agg(F.sum("bytes"), F.sum("rows")).first()
    )
    num_shards = exchange.shard_count(spark, total_bytes, settings.shard_bytes)
    sampler = WeightedSampler(settings.bands * settings.band_samples)

    def count_in_block(block: Message) -> Iterator[Message]:
        shingles = _Shingles(read_block_rows(block)["text"], settings.shingle_words)
        doc_freqs = np.bincount(shingles.places).astype(np.uint32)
        for shard, indices in shingles.by_shard(num_shards).items():
            yield Message(
                shard,
                block.to,
                1,
                pack_arrays(shingles.hashes[indices], doc_freqs[indices]),
            )

    def sketch_block(inbox: list[Message]) -> Iterator[pa.RecordBatch]:
        rows = read_block_rows(inbox[0])
        shingles = _Shingles(rows["text"], settings.shingle_words)
        doc_freqs = np.concatenate(
            [unpack_arrays(response.payload)[0] for response in inbox[1:]]
        )[shingles.places]
        sketches = zip(
            *_sketch_texts(shingles, doc_freqs, num_documents, sampler, settings)
        )
        columns = [
            rows["key"],
            np.full(len(rows), inbox[0].to),
            np.arange(len(rows)),
            *map(pa.array, sketches),
        ]
        yield pa.record_batch(columns, schema.names)

    schema = StructType([keyed.schema["key"], *StructType.fromDDL(_SKETCH_SCHEMA)])
    responses = exchange.deliver(
        exchange.emit_requests(blocks, count_in_block), _count_in_shard
    )
    with exchange.shuffles_released(spark):
        sketches = exchange.deliver(
            union_all([blocks, responses]), sketch_block, schema
        )
        return exchange.stage_payloads(sketches, scratch.new_path())


def _count_in_shard(inbox: list[Message]) -> Iterator[Message]:
    hashes, block_doc_freqs = zip(
        *(unpack_arrays(message.payload) for message in inbox)
    )
    _, hash_indices = np.unique(np.concatenate(hashes), return_inverse=True)
    doc_freqs = np.bincount(hash_indices, np.concatenate(block_doc_freqs)).astype(
        np.int64
    )[hash_indices]
    for message, response in zip(
        inbox,
        np.split(doc_freqs, np.cumsum([len(block_hashes) for block_hashes in hashes])),
    ):
        yield Message(message.sender, message.to, 1, pack_arrays(response))


def _sketch_texts(
    shingles: _Shingles,
    doc_freqs: np.ndarray,
    documents: int,
    sampler: WeightedSampler,
    settings: DeduplicationConfig,
) -> Iterator[tuple]:
    weights = (
        (1 + np.log(shingles.counts))
        * (2 - np.log(doc_freqs) / np.log(max(documents, 2)))
    ).astype(np.float32)
    total_weights = np.add.reduceat(weights, shingles.bounds[:-1], dtype=np.float64)
    unique_weights = np.add.reduceat(
        weights * (doc_freqs == 1), shingles.bounds[:-1], dtype=np.float64
    )
    seen = set()
    for start, end, total_weight, unique_weight in zip(
        shingles.bounds, shingles.bounds[1:], total_weights, unique_weights
    ):
        if (
            total_weight - unique_weight
            < _TOLERANCE_FACTOR * settings.threshold * total_weight
        ):
            yield None, None, None, None, None, None
            continue
        hashes = shingles.hashes[shingles.places[start:end]]
        node = xxhash.xxh3_128_digest(
            hashes.tobytes() + shingles.counts[start:end].tobytes()
        )
        if node in seen:
            yield node, None, None, None, None, None
            continue
        seen.add(node)
        is_shared = doc_freqs[start:end] > 1
        elements = hashes[is_shared]
        element_weights = weights[start:end][is_shared]
        packed_shingles = elements.tobytes() + element_weights.tobytes()
        if unique_weight:
            elements = np.append(elements, np.frombuffer(node, np.uint64, 1))
            element_weights = np.append(element_weights, unique_weight)
        buckets = band_keys(sampler.sample(elements, element_weights), settings.bands)
        yield node, total_weight, total_weight - unique_weight, np.log(
            doc_freqs[start:end]
        ).mean(), buckets, packed_shingles


def _assign_clusters(
    sketches: DataFrame, scratch: Scratch, settings: DeduplicationConfig
) -> DataFrame:
    """Return each row's `key`, `block` and `row`, those of its cluster's representative (`first`), and `class_size`."""
    spark = sketches.sparkSession
    with exchange.shuffles_released(spark), Scratch(spark, "links") as edge_scratch:
        edges = _find_verified_edges(
            sketches.filter("buckets IS NOT NULL"),
            edge_scratch,
            _TOLERANCE_FACTOR * settings.threshold,
        )
        num_tasks = (
            spark.sparkContext.defaultParallelism
            + sketches.count() // _ROWS_PER_LINK_TASK
        )
        with Scratch(spark, "components", most_files=num_tasks) as component_scratch:
            components = scratch.stage(
                label_components(edges, component_scratch).toDF("node", "component")
            )
    rows = sketches.select("key", "block", "row", "node")
    sort_key = F.struct(F.isnull("key").alias("keyless"), "key", "block", "row")
    singletons = rows.filter("node IS NULL").withColumns(
        {"first": sort_key, "class_size": F.lit(1).cast("long")}
    )
    clustered = skew_safe_join(rows.filter("node IS NOT NULL"), components, ["node"])
    clustered = clustered.withColumn("component", F.coalesce("component", "node"))
    representatives = clustered.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("class_size")
    )
    return union_all(
        [singletons, skew_safe_join(clustered, representatives, ["component"])]
    )


def _find_verified_edges(
    sketches: DataFrame, scratch: Scratch, threshold: float
) -> DataFrame:
    """Return verified (`node`, `other`) edges that give the same components as verifying every candidate pair."""
    nodes = sketches.drop("key", "block", "row").dropDuplicates(["node"])
    unlinked = nodes = exchange.stage_payloads(nodes, scratch.new_path())
    pass_results = []
    large_bucket_pairs = float("inf")
    while True:
        pass_results.append(
            scratch.stage(_verify(_with_bucket_centres(unlinked), nodes, threshold))
        )
        unlinked = pass_results[-1].filter("NOT linked")
        large_buckets = (
            unlinked.select(F.explode("buckets"))
            .groupBy("col")
            .count()
            .filter(F.col("count") > _LARGE_BUCKET_SIZE)
        )
        previous_pairs = large_bucket_pairs
        large_bucket_pairs = large_buckets.agg(F.sum(F.pow("count", 2))).first()[0]
        if not large_bucket_pairs or large_bucket_pairs > 0.8 * previous_pairs:
            break
    linked = union_all(pass_results).filter("linked")
    unresolved = scratch.stage(
        _find_unresolved_pairs(
            _build_bucket_memberships(pass_results, linked), threshold
        )
    )
    verified = _verify(unresolved, nodes, threshold).filter("linked")
    return union_all([linked, verified]).select("node", "other")


def _with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each `node` with the centres (`other`) of its `buckets`. A centre is the member whose shingles are most common.

    Edited shingles are rarer than those they replace, so this selects the original document or its closest copy.
    """
    memberships = members.select(
        "node", "commonness", F.explode("buckets").alias("bucket")
    )
    centre = F.max(F.struct("commonness", "node")).alias("centre")
    centres = (
        memberships.groupBy("bucket")
        .agg(centre, F.count("*").alias("members"))
        .filter("members > 1")
    )
    joined = skew_safe_join(memberships, centres, ["bucket"], "inner")
    # Each node has at most one row per band, and the later join to its shingles reuses this partitioning.
    pairs = (
        joined.repartition("node")
        .groupBy("node", "centre")
        .agg(F.collect_list("bucket").alias("buckets"))
    )
    return pairs.withColumn("other", F.col("centre.node"))


def _verify(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Add each pair's exact `overlap`, whether it meets the threshold (`linked`), and the weights of `node`."""

    def compute_overlap(left: bytes, right: bytes) -> float:
        left_hashes, right_hashes = (
            np.frombuffer(packed, np.uint64, len(packed) // 12)
            for packed in (left, right)
        )
        left_weights, right_weights = (
            np.frombuffer(packed, np.float32)[len(packed) // 6 :]
            for packed in (left, right)
        )
        match_indices = find_in_sorted(right_hashes, left_hashes)
        return np.minimum(left_weights, right_weights[match_indices])[
            match_indices >= 0
        ].sum(dtype=np.float64)

    def compute_batch_overlaps(batch: pa.StructArray) -> dict:
        return {
            "overlap": list(
                map(
                    compute_overlap, *(column.to_pylist() for column in batch.flatten())
                )
            )
        }

    other_nodes = nodes.selectExpr(
        "node AS other", "total AS other_total", "shingles AS other_shingles"
    )
    joined = pairs.join(nodes.drop("buckets"), "node").join(other_nodes, "other")
    scored = with_computed_columns(
        joined,
        F.struct("shingles", "other_shingles"),
        compute_batch_overlaps,
        "overlap double",
    )
    is_linked = _meets_jaccard_threshold(
        F.col("overlap"), F.col("total") + F.col("other_total"), threshold
    )
    return scored.withColumn("linked", is_linked).drop(
        "shingles", "other_shingles", "other_total"
    )


def _build_bucket_memberships(
    pass_results: list[DataFrame], linked: DataFrame
) -> DataFrame:
    """Return one row per `pass`, `bucket` and non-centre member. Nodes in the same `family` are known to be connected."""
    families = linked.groupBy("node").agg(F.max("centre").node.alias("family"))
    results = union_all(
        df.withColumn("pass", F.lit(pass_number))
        for pass_number, df in enumerate(pass_results, start=1)
    )
    members = results.filter("node != other").join(families, "node", "left")
    return members.select(
        *("node", "total", "overlap", "linked", "pass"),
        (F.col("pass") == len(pass_results)).alias("is_last"),
        (F.col("shared") - F.col("overlap")).alias("rest"),
        F.coalesce("family", "node").alias("family"),
        F.explode("buckets").alias("bucket"),
    )


def _find_unresolved_pairs(memberships: DataFrame, threshold: float) -> DataFrame:
    """Return the same-bucket pairs that comparisons with the bucket's centres neither connect nor rule out.

    The overlap of two members is at most the smaller of their overlaps with the centre plus the smaller of their
    remaining shared weights. If a pass leaves both members unlinked, the pair is deferred to the next pass.
    """
    partners = memberships.filter("linked OR is_last")
    max_overlap = F.least("a.overlap", "b.overlap") + F.least("a.rest", "b.rest")
    pairs = (
        _families_in_reach(memberships.filter("NOT linked"), partners, threshold)
        .alias("a")
        .join(partners.alias("b"), ["pass", "bucket", "family"])
        .filter("b.linked OR a.node < b.node")
        .filter(
            _meets_jaccard_threshold(
                max_overlap, F.col("a.total") + F.col("b.total"), threshold
            )
        )
    )
    return pairs.selectExpr(
        "least(a.node, b.node) AS node", "greatest(a.node, b.node) AS other"
    ).distinct()


def _families_in_reach(
    unlinked: DataFrame, partners: DataFrame, threshold: float
) -> DataFrame:
    """Pair each unlinked member with every other `family` in its bucket that could contain a near duplicate of it.

    A pair's overlap must reach a fixed fraction of its combined weight, and is at most one member's `overlap` plus the
    other's `rest`. This bound is a sum of one term per member, so per-family maxima can prune a whole family at once.
    """
    required_overlap = F.col("total") * threshold / (1 + threshold)
    overlap_margin = F.col("overlap") - required_overlap
    residual_margin = F.col("rest") - required_overlap
    families = partners.groupBy("pass", "bucket", "family")
    family_bounds = families.agg(
        F.max(overlap_margin).alias("best_inside"),
        F.max(residual_margin).alias("best_outside"),
    )
    joined = skew_safe_join(
        unlinked.withColumnRenamed("family", "own"),
        family_bounds,
        ["pass", "bucket"],
        "inner",
    )
    is_candidate = (
        F.least(
            overlap_margin + F.col("best_outside"),
            residual_margin + F.col("best_inside"),
        )
        >= 0
    )
    return joined.filter("family != own").filter(is_candidate).select(*unlinked.columns)


def _meets_jaccard_threshold(
    overlap: Column, combined_weight: Column, threshold: float
) -> Column:
    return overlap >= threshold * (combined_weight - overlap)
