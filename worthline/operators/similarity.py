"""Set similarity search that uses MinHash LSH to avoid an all-pairs comparison."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.operators.pairs import generate_pairs_by_block
from worthline.operators.relational import skew_safe_join
from worthline.sources.scratch import Scratch

# Two sets become a candidate pair when all MinHash values in a band match. A higher value filters out pairs
# that only share a few popular items, at the cost of more bands.
_HASHES_PER_BAND = 6


def find_similar_sets(
    members: DataFrame, threshold: float, scratch: Scratch, miss_rate: float = 0.005
) -> DataFrame:
    """Return set pairs with Jaccard similarity of at least `threshold`: `id_a`, `id_b`, `shared`, `similarity`.

    `members` has one row per set `id` and `item`. Identical sets are always found, and are deduplicated to one
    representative for the search. Other candidates come from banded MinHash (Broder 1997; Indyk and Motwani
    1998), which misses a pair exactly at the threshold with probability `miss_rate` and more similar pairs far
    less often. Every candidate is then verified exactly. No set is ever collected into a single row.
    """
    fingerprint = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2)]
    )
    sets = members.groupBy("id").agg(
        F.count("*").alias("size"), fingerprint.alias("content")
    )
    representatives = sets.groupBy("content").agg(
        F.min("id").alias("leader"), F.count("*").alias("copies")
    )
    sets = scratch.stage(
        skew_safe_join(sets, representatives, ["content"]).drop("content")
    )

    identical_pairs = (
        generate_pairs_by_block(sets.filter("copies > 1"), "id", ["leader"])
        .filter("a.id < b.id")
        .selectExpr(
            "a.id AS id_a", "b.id AS id_b", "a.size AS shared", "1D AS similarity"
        )
    )
    deduped_members = members.join(
        sets.filter("id = leader").select("id", "size"), "id"
    )
    matches = _verify_candidates(
        _find_candidate_pairs(deduped_members, threshold, miss_rate, scratch),
        members,
        threshold,
    )
    similar_pairs = (
        matches.join(sets.selectExpr("leader AS id_a", "id AS one"), "id_a")
        .join(sets.selectExpr("leader AS id_b", "id AS other"), "id_b")
        .selectExpr(
            "least(one, other) AS id_a",
            "greatest(one, other) AS id_b",
            "shared",
            "similarity",
        )
    )
    return identical_pairs.unionByName(similar_pairs)


def _find_candidate_pairs(
    members: DataFrame, threshold: float, miss_rate: float, scratch: Scratch
) -> DataFrame:
    """Return pairs that share an LSH bucket and are close enough in size to reach the threshold."""
    collision_prob = threshold**_HASHES_PER_BAND
    num_bands = (
        math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )
    minhashes = [
        F.min(F.xxhash64("item", "band", F.lit(seed)))
        for seed in range(_HASHES_PER_BAND)
    ]
    buckets = scratch.stage(
        members.selectExpr(
            "id",
            "size",
            "xxhash64(item) AS item",
            f"explode(sequence(1, {num_bands})) AS band",
        )
        .groupBy("id", "size", "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )
    shared_buckets = (
        buckets.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return (
        generate_pairs_by_block(
            skew_safe_join(buckets, shared_buckets, ["bucket"], "left_semi"),
            "id",
            ["bucket"],
        )
        .filter(
            f"a.id < b.id AND least(a.size, b.size) / greatest(a.size, b.size) >= {threshold}"
        )
        .selectExpr("a.id AS id_a", "b.id AS id_b", "a.size + b.size AS both_sizes")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Compute each candidate pair's exact overlap and similarity, and keep those that reach the threshold."""
    return (
        candidates.join(members.selectExpr("id AS id_a", "item"), "id_a")
        .join(members.selectExpr("id AS id_b", "item"), ["id_b", "item"])
        .groupBy("id_a", "id_b", "both_sizes")
        .agg(F.count("*").alias("shared"))
        .withColumn("similarity", F.expr("shared / (both_sizes - shared)"))
        .filter(F.col("similarity") >= threshold)
    )
