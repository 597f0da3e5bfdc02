"""Graph algorithms as iterative joins. Each pass is staged, so executor loss recomputes at most one pass.

Both algorithms take a membership table with one row per `node` and `group`, where all members of a group are
neighbours. They join through the group instead of materialising pairwise edges, so the work is linear in the
number of memberships even if one group contains most of the nodes.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.operators.relational import skew_safe_join, union_all
from worthline.sources.scratch import Scratch

# Number of passes that share a hash ranking. Re-ranking on every pass would merge only half a star graph's leaves.
_PASSES_PER_RANKING = 3


def connected_components(memberships: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each non-isolated `node` with its component's minimum node (`component`) and `size`."""
    hubs = memberships.groupBy("group").agg(F.min("node").alias("hub"))
    labels = label_components(
        skew_safe_join(memberships, hubs, ["group"]).select("node", "hub"), scratch
    )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_safe_join(labels, components, ["label"]).drop("label")


def label_components(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each non-isolated `node` in a two-column edge list, with its component's representative as `label`.

    Uses randomised contraction: each pass merges every node into the lowest-hash node among itself and its
    neighbours. Each new hash shrinks the graph by a constant factor on average (Bögeholz, Brand and Todor 2020),
    so even a long chain takes only a logarithmic number of passes. A star graph of any size takes two.
    """
    edges = scratch.stage(_distinct_edges(pairs, *pairs.columns))
    mappings = []
    while not edges.isEmpty():
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
        )
        priority = F.xxhash64("choice", F.lit(len(mappings) // _PASSES_PER_RANKING))
        mapping = scratch.stage(
            candidates.groupBy("node").agg(F.min_by("choice", priority).alias("label"))
        )
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = scratch.stage(_distinct_edges(relabelled, "new_a", "new_b"))
        mappings.append(mapping)

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for previous_mapping in reversed(mappings):
        joined = previous_mapping.join(labels.toDF("label", "later"), "label", "left")
        labels = joined.selectExpr("node", "coalesce(later, label) AS label")
    return scratch.stage(labels)


def find_nearest_sources(
    memberships: DataFrame, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """Run a multi-source breadth-first search from `sources` (column `node`), with no depth limit.

    Returns each reachable `node` with its distance (`hops`), nearest `source`, and predecessor on the path from
    that source (`via`). Ties are broken by the smallest source, then the smallest predecessor.
    """
    initial_frontier = sources.select(
        "node",
        F.lit(0).alias("hops"),
        F.col("node").alias("source"),
        F.expr("nullif(node, node) AS via"),
    )
    levels = [scratch.stage(initial_frontier)]
    for hops in count(1):
        candidate_routes = (
            levels[-1]
            .join(memberships, "node")
            .selectExpr("group", "struct(source, node AS via) AS route")
        )
        best_routes = candidate_routes.groupBy("group").agg(
            F.min("route").alias("route")
        )
        # Visited neighbours of the frontier can only be in the last two levels, so anti-join against just those.
        frontier = scratch.stage(
            skew_safe_join(memberships, best_routes, ["group"], "inner")
            .groupBy("node")
            .agg(F.min("route").alias("route"))
            .join(union_all(levels[-2:]), "node", "left_anti")
            .selectExpr("node", f"{hops} AS hops", "route.*")
        )
        if frontier.isEmpty():
            break
        levels.append(frontier)
    return union_all(levels)


def _distinct_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = pairs.filter(f"{src_col} != {dst_col}")
    return edges.selectExpr(
        f"least({src_col}, {dst_col}) AS a", f"greatest({src_col}, {dst_col}) AS b"
    ).distinct()
