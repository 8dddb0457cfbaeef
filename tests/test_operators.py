"""Tests for the generic operators, checked against brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import table
from tests.comparing import assert_same_rows
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.operators.keys import check_keys, find_repeated_keys, deduplicate_by_key
from tillhouse.operators.merging import upsert
from tillhouse.operators.profiling import (
    compute_approx_profile,
    count_tables,
    compute_text_widths,
)
from tillhouse.operators.sequences import BlockedWindow
from tillhouse.operators.similarity import find_similar_pairs


def test_deduplication_drops_conflicting_and_null_keys(spark):
    rows = [
        (1, None, "x"),
        (1, None, "x"),
        (2, None, "x"),
        (2, "x", None),
        (3, "y", "y"),
        (None, "z", "z"),
    ]
    df = table(spark, "id int, a string, b string", rows)
    assert_same_rows(deduplicate_by_key(df, "id"), [(1, None, "x"), (3, "y", "y")])
    assert_same_rows(find_repeated_keys(df, "id"), [(1, 2, 1), (2, 2, 2)])


def test_check_keys_reports_primary_and_foreign_key_violations(spark):
    tables = {
        "colours": table(
            spark, "colour string", [("red",), ("red",), ("blue",), (None,), (None,)]
        ),
        "sizes": table(spark, "size int", [(1,)]),
        "shirts": table(
            spark,
            "colour string, size int",
            [("red", 1), *[("red", 2)] * 2, (None, 3), ("tan", None)],
        ),
    }
    expected = [
        ("colours", "colour", "primary", 5, 2, 1, False),
        ("sizes", "size", "primary", 1, 0, 0, True),
        ("shirts", "colour", "foreign", 5, 1, 0, False),
        ("shirts", "size", "foreign", 5, 1, 2, False),
    ]
    assert_same_rows(
        check_keys(tables, {"colours": "colour", "sizes": "size"}, "shirts"), expected
    )


def test_union_by_name_fills_missing_columns_with_null(spark):
    dfs = [
        table(spark, "a int, b int", [(1, 2)]),
        table(spark, "c int, a int", [(3, 1), (3, 1)]),
    ]
    assert_same_rows(union_by_name(dfs), [(1, 2, None), (1, None, 3), (1, None, 3)])


def test_lookup_join_rejects_join_type_that_exposes_salted_rows(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_upsert_updates_only_when_version_is_higher(spark):
    schema = "id int, value string, version int"
    target_df = table(
        spark, schema, [(1, "old", 5), (2, "old", 5), (3, "old", None), (4, "old", 5)]
    )
    updates_df = table(
        spark,
        schema,
        [(1, "new", 5), (2, "late", 6), (2, None, 7), (3, "new", 1), (5, "new", 1)],
    )
    expected = [
        (1, "old", 5, "kept"),
        (2, None, 7, "updated"),
        (3, "new", 1, "updated"),
        (4, "old", 5, "kept"),
    ]
    assert_same_rows(
        upsert(target_df, updates_df, "id", ["version"]),
        [*expected, (5, "new", 1, "inserted")],
    )


@pytest.mark.parametrize(
    "block", ["place DIV 7", "place", "if(key = 'a', place DIV 50, NULL)"]
)
def test_blocked_window_matches_native_window(spark, block):
    rng = random.Random(1)
    key_positions = [
        (key, position)
        for key in "abc"
        for position in rng.sample(range(-200, 200), 60)
    ]
    rows = [
        (key, position, rng.choice([None, None, position]))
        for key, position in key_positions
    ]
    df = table(spark, "key string, place int, value int", rows)
    blocked_window = BlockedWindow(["key"], "place", F.expr(block))
    window = Window.partitionBy("key").orderBy("place")

    neighbours_df = blocked_window.following(
        blocked_window.previous(df, "value", "before"), "value", "after"
    )
    actual_df = blocked_window.numbered(neighbours_df, "number")
    expected_df = df.select(
        "*",
        F.last("value", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.first("value", ignorenulls=True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
        F.row_number().over(window),
    )
    assert_same_rows(actual_df, expected_df)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(200, 299)),
        (500, 500),
        (7, None),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in (edge for edge in edges if None not in edge):
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        find_connected_components(table(spark, "a int, b int", edges * 2)), expected
    )


def test_frequent_itemsets_with_one_huge_basket(spark):
    rng = random.Random(3)
    baskets = [set(rng.choices(range(9), k=rng.randint(1, 14))) for _ in range(99)] + [
        set(range(3000))
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    itemsets = [
        items for size in range(1, 10) for items in combinations(range(9), size)
    ]
    counts = {
        items: sum(basket.issuperset(items) for basket in baskets) for items in itemsets
    }
    expected = [
        (list(items), count, count / 100)
        for items, count in counts.items()
        if count >= 7
    ]
    assert max(len(items) for items, _, _ in expected) >= 4
    assert_same_rows(
        find_frequent_itemsets(table(spark, "basket int, item int", rows * 2), 2, 0.07),
        expected,
    )


def _edit_distance(a: str, b: str) -> int:
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        current_row = [i]
        for j, char_b in enumerate(b, start=1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_similar_pairs_match_brute_force(spark, limit):
    rng = random.Random(4)

    def add_typos(name: str) -> str:
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "b", "é", "\n"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    # Use many small blocks so that each pair is matched on its own signatures, not those of a third row.
    base_names = [
        ("", "a"),
        ("ab", "ba"),
        ("annabel", "lee"),
        ("x" * 12, "abcdefghijkl"),
    ] * 60
    blocks = defaultdict(list)
    for block, (first, last) in enumerate(base_names):
        for variant in range(rng.choice([2, 2, 6])):
            blocks[block].append(
                (block * 10 + variant, block, add_typos(first), add_typos(last))
            )
    distances = [
        (a[0], b[0], _edit_distance(a[2], b[2]) + _edit_distance(a[3], b[3]))
        for members in blocks.values()
        for a, b in combinations(members, 2)
    ]
    people = [person for members in blocks.values() for person in members] + [
        (-1, 0, None, "a"),
        (-2, None, "", "a"),
    ]

    df = table(spark, "id int, town int, first string, last string", people)
    actual_df = find_similar_pairs(df, "id", ["town"], ["first", "last"], limit)
    assert_same_rows(actual_df, [pair for pair in distances if pair[2] <= limit])


def test_similar_pairs_with_long_repetitive_names(spark):
    last_names = ["smith", "smyth", "smythe", "jones", ""]
    first_names = [
        "x" * 255,
        "x" * 254,
        "x" * 252,
        "abc" * 85,
        "bca" * 85,
        *("y" * length for length in range(32, 37)),
    ]
    people = [
        (person_id, 0, *names)
        for person_id, names in enumerate(product(first_names, last_names))
    ]
    distance = cache(_edit_distance)
    distances = [
        (a[0], b[0], distance(a[2], b[2]) + distance(a[3], b[3]))
        for a, b in combinations(people, 2)
    ]
    df = table(spark, "id int, town int, first string, last string", people)
    actual_df = find_similar_pairs(df, "id", ["town"], ["first", "last"], 2)
    assert_same_rows(actual_df, [pair for pair in distances if pair[2] <= 2])


def test_profiling_distinguishes_empty_strings_from_missing_values(spark):
    df = table(
        spark,
        "a string, `b.c` string, n bigint",
        [("", None, 1), ("NULL", None, 1), ("Zoë", None, None)],
    )
    assert_same_rows(
        compute_approx_profile(df, "NULL"),
        [("a", 3, 0, 1, 3), ("b.c", 3, 3, 0, 0), ("n", 3, 1, 0, 1)],
    )
    assert_same_rows(compute_text_widths(df, ["a", "b.c"]), [("a", 4), ("b.c", 255)])


def test_count_tables_includes_empty_tables(spark):
    tables = {
        "x": {"a": spark.range(3), "b": spark.range(0)},
        "y": {"a": spark.range(0), "b": spark.range(0)},
    }
    assert Counter(map(tuple, count_tables("name", tables).collect())) == {
        ("x", 3, 0): 1,
        ("y", 0, 0): 1,
    }
