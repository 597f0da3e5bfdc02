"""Tests that compare the distributed operators with brute-force Python implementations."""

from itertools import combinations, groupby, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import minutes_after_noon
from tests.support import assert_rows
from worthline.operators.graph import (
    label_components,
    connected_components,
    find_nearest_sources,
)
from worthline.operators.merge import merge_rows
from worthline.operators.page_chains import order_pages
from worthline.operators.pairs import generate_pairs_by_block
from worthline.operators.relational import number_rows
from worthline.operators.similarity import find_similar_sets
from worthline.operators.timeline import with_next_event

KEYS = st.tuples(
    st.sampled_from([None, "", "a", "A"]), st.sampled_from([None, "", "a"])
)
VALUES = st.none() | st.integers(0, 9)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    target=st.lists(st.tuples(KEYS, VALUES), max_size=20),
    batch=st.dictionaries(KEYS, VALUES),
)
def test_merge_matches_reference_for_null_empty_and_duplicate_keys(
    spark, target, batch
):
    def make_df(rows):
        return spark.createDataFrame(
            [(*key, value) for key, value in rows], "a string, b string, value int"
        )

    matched_keys = {key for key, _ in target if key in batch and None not in key}
    expected = [
        (*key, batch[key], "updated") if key in matched_keys else (*key, value, "kept")
        for key, value in target
    ]
    expected += [
        (*key, value, "inserted")
        for key, value in batch.items()
        if key not in matched_keys
    ]
    assert_rows(
        merge_rows(make_df(target), make_df(batch.items()), ["a", "b"]),
        "a b value action",
        expected,
    )


def test_row_numbers_are_consecutive_when_hot_key_spans_range_partitions(
    cluster_like, scratch
):
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, str(number % 50)]), number)
        for number in rng.sample(range(9999), 3000)
    ]
    by_key = groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    )
    expected = [
        (*row, row_number)
        for _, key_rows in by_key
        for row_number, row in enumerate(key_rows, 1)
    ]

    numbered_df = number_rows(
        cluster_like.createDataFrame(rows, "key string, n int"), ["key"], ["n"], scratch
    )

    assert len(numbered_df.inputFiles()) > 3
    assert_rows(numbered_df, "key n position", expected)


def test_next_event_is_found_within_and_across_minutes(spark):
    rng = Random(1)
    minutes = [0, 0.5, 59, 59.99, 60, 61, 9000]
    events = sorted(
        (rng.choice("aab"), minutes_after_noon(rng.choice(minutes)), event_id)
        for event_id in range(60)
    )
    result_df = with_next_event(
        spark.createDataFrame(events, "key string, t timestamp, id int"),
        ["key"],
        ["t", "id"],
    )
    next_events = [*events[1:], (None, None, None)]
    expected = [
        (event[2], next_event[2] if next_event[0] == event[0] else None)
        for event, next_event in zip(events, next_events)
    ]
    assert_rows(result_df, "id next.id", expected)


@pytest.mark.parametrize("group", [[], ["parity"]])
def test_block_pairing_generates_each_ordered_pair_once(spark, group):
    pairs_df = generate_pairs_by_block(
        spark.range(23).selectExpr("id", "id % 2 AS parity"), "id", group, block_size=4
    )
    assert_rows(
        pairs_df,
        "a.id b.id",
        [
            (a, b)
            for a, b in product(range(23), repeat=2)
            if not group or a % 2 == b % 2
        ],
    )


def test_connected_components_handles_long_chain_large_group_and_isolated_node(
    spark, scratch
):
    chain = list(range(200))
    Random(1).shuffle(chain)
    memberships = [
        (node, f"link {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    memberships += [(node, "shared") for node in range(1000, 1500)] * 2 + [
        (5000, "own")
    ]
    components_df = connected_components(
        spark.createDataFrame(memberships, "node bigint, group string"), scratch
    )
    expected = [(node, 0, 200) for node in chain] + [
        (node, 1000, 500) for node in range(1000, 1500)
    ]
    assert_rows(components_df, "node component size", expected)


def test_nearest_source_breaks_ties_by_smallest_source_then_smallest_neighbour(
    spark, scratch
):
    groups = ["Ay", "Az", "Bc", "cm", "zm", "ym", "mno", "uv"]
    memberships_df = spark.createDataFrame(
        [(node, group) for group in groups for node in group], ["node", "group"]
    )
    routes_df = find_nearest_sources(
        memberships_df, spark.createDataFrame([("A",), ("B",)], ["node"]), scratch
    )
    expected = [
        ("A", 0, "A", None),
        ("B", 0, "B", None),
        ("y", 1, "A", "A"),
        ("z", 1, "A", "A"),
        ("c", 1, "B", "B"),
    ]
    expected += [("m", 2, "A", "y"), ("n", 3, "A", "m"), ("o", 3, "A", "m")]
    assert_rows(routes_df, "node hops source via", expected)


@pytest.mark.parametrize("short_chain", [0, 5, 100])
def test_both_page_ordering_strategies_match_sequential_traversal(
    spark, scratch, short_chain
):
    rng, links, expected = Random(1), [], []
    for fetch_id in range(80):
        keys = ["", *map(str, rng.sample(range(99), rng.choice([0, 1, 3, 8, 20])))]
        key_pairs = zip(keys, [*keys[1:], None])
        pages = {
            key: (
                rng.choice([None, "lost", *keys]) if rng.random() < 0.08 else next_key,
                rng.randint(0, 3),
            )
            for key, next_key in key_pairs
            if rng.random() > 0.03
        }
        links += [(fetch_id, key, *page) for key, page in pages.items()]
        cursor, item_count, visited = "", 0, {}
        while cursor in pages and cursor not in visited:
            visited[cursor] = item_count
            cursor, item_count = pages[cursor][0], item_count + pages[cursor][1]
        expected += [
            (fetch_id, key, page_number, visited[key], cursor is None)
            for page_number, key in enumerate(visited, 1)
        ]

    links_df = spark.createDataFrame(
        links, "fetch_id bigint, page_key string, next_key string, items int"
    )
    ordered_df = order_pages(links_df, scratch, short_chain)
    assert_rows(
        ordered_df, "fetch_id page_key page_number items_before complete", expected
    )


def test_similar_sets_have_exact_scores_high_recall_and_all_identical_pairs(
    spark, scratch
):
    rng = Random(1)
    base_sets = [
        set(rng.sample(range(300), rng.choice([5, 8, 12, 200]))) for _ in range(12)
    ]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(300), rng.choice([0, 1, 2, 3])))
        for _ in range(120)
    ]
    overlaps = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(range(len(sets)), 2)
    }
    scored_pairs = {
        (a, b, overlap, overlap / len(sets[a] | sets[b]))
        for (a, b), overlap in overlaps.items()
    }
    expected_pairs = {pair for pair in scored_pairs if pair[3] >= 0.6}

    members_df = spark.createDataFrame(
        [(n, item) for n, items in enumerate(sets) for item in items], ["id", "item"]
    )
    actual_pairs = [
        tuple(row) for row in find_similar_sets(members_df, 0.6, scratch).collect()
    ]

    assert len(actual_pairs) == len(set(actual_pairs)) >= 0.97 * len(expected_pairs)
    assert (
        {pair for pair in expected_pairs if pair[3] == 1}
        <= set(actual_pairs)
        <= expected_pairs
    )


def test_label_components_converges_in_two_passes_on_star_graphs(spark, scratch):
    labels_df = label_components(
        spark.range(20_000).selectExpr("id", "id % 10 AS hub"), scratch
    )
    sizes = (
        labels_df.selectExpr("label", "node % 10 AS star")
        .groupBy("label", "star")
        .count()
        .collect()
    )
    assert sorted((row.label % 10, row.star, row["count"]) for row in sizes) == [
        (n, n, 2000) for n in range(10)
    ]
    edge_and_label_tables, tables_per_pass = 2, 2
    assert len(scratch.names()) == edge_and_label_tables + 2 * tables_per_pass
