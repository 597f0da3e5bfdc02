"""Validate and deduplicate candidate rows to identify failed fetches and the rows to store.

A collector processes each element of each fetch independently and returns one candidate per element with:

* `feed`, `job` and the fetch's `fetch_id`, `fetched_at`, `owner_id`, `date` and `fetch_source`;
* `fault`, a reason to reject the whole fetch, or null;
* `kept`, whether the element produces a row, and if so that row's snapshot columns;
* `precedence`, the tiebreaker between elements of one fetch that have the same key.

Every fetch produces at least one candidate. Duplicate candidates do not affect any result in this module, so
redelivered responses do not need a shuffle to deduplicate them first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthline.operators.relational import skew_safe_join
from worthline.sources.schemas import (
    PROVENANCE_SCHEMA,
    SNAPSHOT_KEY,
    SNAPSHOT_SCHEMAS,
    TABLE_FEEDS,
    VALUE_COLUMN,
)
from worthline.sources.wallet_bodies import FIRST_PAGE_KEY

UNREADABLE = "unreadable"
MISSING_PAGE = "missing_page"
MISSING_ENTRY = "missing_entry"
MISSING_LOOKUP = "missing_lookup"
BAD_NUMBER = "bad_number"

# In priority order: a fetch with multiple failures is reported under the first reason that applies.
FAILURE_REASONS = (UNREADABLE, MISSING_PAGE, MISSING_ENTRY, MISSING_LOOKUP, BAD_NUMBER)

_FETCH_COLUMNS = ("job", "fetch_id", "owner_id", "date", "fetch_source")


def select_candidates(
    elements: DataFrame, feed: str, category: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Select the rows and columns of a collector's output that are needed downstream."""
    data_columns = [
        name
        for name in SNAPSHOT_SCHEMAS[category]
        if name in elements.columns and name not in _FETCH_COLUMNS
    ]
    return elements.filter(
        "kept OR fault IS NOT NULL OR coalesce(position, 1) = 1"
    ).selectExpr(
        f"'{feed}' AS feed",
        *_FETCH_COLUMNS,
        "fetched_at",
        "fault",
        "kept",
        "precedence",
        *data_columns,
        *extra,
    )


def summarize_fetch_outcomes(candidates: DataFrame) -> DataFrame:
    """Return one row per job and fetch, with its failure `reason`, if any, and whether any element is `kept`."""
    any_kept = F.expr("bool_or(kept) IS TRUE AS kept")
    if "page_key" in candidates.columns:
        failure_reason = F.when(
            F.bool_or("landed"), highest_priority_reason("fault")
        ).otherwise(MISSING_PAGE)
        page_refs = _explode_page_references(
            candidates, [*_FETCH_COLUMNS, "fault", "kept"]
        )
        candidates = page_refs.groupBy(*_FETCH_COLUMNS, "page_key").agg(
            failure_reason.alias("fault"), any_kept
        )
    outcomes = candidates.groupBy(*_FETCH_COLUMNS).agg(
        highest_priority_reason("fault").alias("reason"), any_kept
    )
    return outcomes.withColumnRenamed("fetch_source", "source")


def failed_fetches(candidates: DataFrame) -> DataFrame:
    """Return one row per job and failed fetch, with its `reason`.

    Only candidates with a `fault` or a `page_key` are shuffled.
    """
    predicate = " OR ".join(
        f"{name} IS NOT NULL"
        for name in ("fault", "page_key")
        if name in candidates.columns
    )
    return (
        summarize_fetch_outcomes(candidates.filter(predicate))
        .filter("reason IS NOT NULL")
        .drop("kept")
    )


def highest_priority_reason(column: str) -> Column:
    """Aggregate a group's reasons to the one listed first in `FAILURE_REASONS`, or null if there is none."""
    reasons_sql = f"array{FAILURE_REASONS!r}"
    # Use `get` because `element_at` returns the last element of a literal array when the index is null.
    return F.expr(
        f"get({reasons_sql}, int(min(array_position({reasons_sql}, {column}))) - 1)"
    )


def missing_pages(pages: DataFrame, fetch_key: Sequence[str]) -> DataFrame:
    """Return one row per fetch and `page_key` that is expected, as the first page or via a `next_key`, but missing."""
    page_refs = (
        _explode_page_references(pages, fetch_key)
        .groupBy(*fetch_key, "page_key")
        .agg(F.bool_or("landed").alias("landed"))
    )
    return page_refs.filter("NOT landed").drop("landed")


def get_latest_valid_rows(
    candidates: DataFrame, category: str, failures: DataFrame | None = None
) -> DataFrame:
    """Return one row per key from the latest successful fetch containing it, with `fetched_at` and `fetch_id`.

    Ties between fetches from different feeds are broken by the larger value. Pass `failures` to reuse an already
    computed `failed_fetches(candidates)`.
    """
    valid_rows = candidates.filter("kept AND fault IS NULL")
    # The bank table needs no anti join: its fetches fail before listing anything, leaving no other candidates to drop.
    if category != "bank":
        failures = failed_fetches(candidates) if failures is None else failures
        valid_rows = skew_safe_join(
            valid_rows, failures.select("fetch_id"), ["fetch_id"], "left_anti"
        )

    allowed_columns = (*SNAPSHOT_SCHEMAS[category], "gate_open")
    data_columns = [
        name
        for name in allowed_columns
        if name in candidates.columns and name not in SNAPSHOT_KEY
    ]
    struct_fields = ", ".join(
        dict.fromkeys([*PROVENANCE_SCHEMA, VALUE_COLUMN[category], *data_columns])
    )
    latest_per_feed = ", ".join(
        f"max_by(struct({struct_fields}), struct(fetched_at, fetch_id, precedence)) FILTER (WHERE feed = '{feed}')"
        for feed in TABLE_FEEDS[category]
    )
    latest_rows = valid_rows.groupBy(*SNAPSHOT_KEY).agg(
        F.expr(f"array_max(array({latest_per_feed})) AS winner")
    )
    return latest_rows.selectExpr(
        *SNAPSHOT_KEY,
        *[f"winner.{name}" for name in (*data_columns, *PROVENANCE_SCHEMA)],
    )


def _explode_page_references(
    pages: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Emit each row for its own `page_key` (`landed` true) and for the next and first page keys (`landed` false)."""
    first_page_sql = f"if(page_key != '{FIRST_PAGE_KEY}', '{FIRST_PAGE_KEY}', NULL)"
    stack_sql = f"stack(3, page_key, true, next_key, false, {first_page_sql}, false) AS (page_key, landed)"
    return pages.selectExpr(*passthrough_columns, stack_sql).filter(
        "landed OR page_key IS NOT NULL"
    )
