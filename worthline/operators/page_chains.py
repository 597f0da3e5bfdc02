"""Order the pages of a paginated fetch by following their cursors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthline.operators.relational import skew_safe_join
from worthline.sources.scratch import Scratch
from worthline.sources.wallet_bodies import FIRST_PAGE_KEY

# Iterates once per page. Iterations are no-ops once the cursor is null or points to a missing or visited page.
_TRAVERSAL_SQL = f"""
    aggregate(
        map_keys(pages),
        CAST(('{FIRST_PAGE_KEY}', 0, map()) AS struct<wanted: string, seen: bigint, visited: map<string, bigint>>),
        (walk, step) -> if(
            map_contains_key(pages, walk.wanted) AND NOT map_contains_key(walk.visited, walk.wanted),
            struct(
                pages[walk.wanted].next_key AS wanted,
                walk.seen + pages[walk.wanted].items AS seen,
                map_concat(walk.visited, map(walk.wanted, walk.seen)) AS visited
            ),
            walk
        )
    )
"""


def order_pages(
    links: DataFrame, scratch: Scratch, max_in_row_pages: int = 100
) -> DataFrame:
    """Return the pages reachable from each fetch's first page, numbered in cursor order.

    `links` has one row per `fetch_id` and `page_key`, with the page's `next_key` and its number of `items`.
    The result has `page_number`, `items_before` and `complete`, which is true if traversal ended at a null cursor.

    Fetches of up to `max_in_row_pages` pages are traversed within a single row. Longer ones are never collected
    into one row: they are ranked by pointer doubling, which takes O(log n) joins for n pages.
    """
    long_fetches = scratch.stage(
        links.groupBy("fetch_id")
        .count()
        .filter(F.col("count") > max_in_row_pages)
        .select("fetch_id")
    )
    if long_fetches.isEmpty():
        return _traverse_in_row(links)
    short_links, long_links = (
        links.join(long_fetches, "fetch_id", how) for how in ("left_anti", "left_semi")
    )
    return _traverse_in_row(short_links).unionByName(
        _traverse_by_pointer_doubling(scratch.stage(long_links), scratch)
    )


def _traverse_in_row(links: DataFrame) -> DataFrame:
    pages = F.expr(
        "map_from_entries(collect_list(struct(page_key, struct(next_key, items))))"
    )
    traversals = (
        links.groupBy("fetch_id")
        .agg(pages.alias("pages"))
        .selectExpr("fetch_id", f"{_TRAVERSAL_SQL} AS walk")
    )
    visited = traversals.selectExpr(
        "fetch_id",
        "walk.wanted IS NULL AS complete",
        "posexplode(walk.visited) AS (steps, page_key, items_before)",
    )
    return visited.selectExpr(
        "fetch_id", "page_key", "steps + 1 AS page_number", "items_before", "complete"
    )


def _traverse_by_pointer_doubling(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Rank pages by doubling each chain's visited prefix and the pointer stride on every iteration."""
    join_keys = ["fetch_id", "page_key"]
    visited = links.filter(F.col("page_key") == FIRST_PAGE_KEY).selectExpr(
        *join_keys, "1 AS page_number", "0L AS items_before"
    )
    pointers = links.selectExpr(
        *join_keys, "next_key AS target", "CAST(items AS bigint) AS skipped"
    )
    stride = 1
    while True:
        # If a chain has a cycle, several pointers can target the same page. Keep the earliest visit.
        frontier = scratch.stage(
            visited.join(pointers, join_keys)
            .groupBy("fetch_id", F.col("target").alias("page_key"))
            .agg(
                (F.min("page_number") + stride).alias("page_number"),
                F.expr("min(items_before + skipped)").alias("items_before"),
            )
            .join(links, join_keys, "left_semi")
            .join(visited, join_keys, "left_anti")
        )
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)
        doubled = pointers.join(
            pointers.toDF("fetch_id", "target", "beyond", "also_skipped"),
            ["fetch_id", "target"],
        )
        pointers = scratch.stage(
            doubled.selectExpr(
                *join_keys, "beyond AS target", "skipped + also_skipped AS skipped"
            )
        )
        stride *= 2
    fetch_status = (
        visited.join(links, join_keys)
        .groupBy("fetch_id")
        .agg(F.bool_or(F.isnull("next_key")).alias("complete"))
    )
    return skew_safe_join(visited, fetch_status, ["fetch_id"])
