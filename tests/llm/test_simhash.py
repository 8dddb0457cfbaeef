"""Test SimHash fingerprints, search plans and groups against a Python reference. All texts are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.builders import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    replace_random_words,
    read_sample_rows,
    shingles,
    brute_force_components,
    with_conflicting_columns,
)
from tillhouse.llm import linking
from tillhouse.llm.pigeonhole import allocate_thresholds, bit_products, plan_partitions
from tillhouse.llm.queries import near_duplicate_documents
from tillhouse.llm.simhash import (
    find_hamming_components,
    drop_near_duplicates,
    near_duplicate_groups,
)

LONG_TEXT = random_text(70_000, "long")
EDGE_CASE_ROWS = {
    1: [(1, None), (2, ""), (3, "\t\x0b\r")],
    4: [
        (4, LONG_TEXT),
        (4, LONG_TEXT),
        (None, LONG_TEXT),
        (5, replace_random_words(LONG_TEXT, 3, 0)),
    ],
    6: [(6, "Two  Words"), (6, "two\nwords")],
    7: [(7, "É a\xa0b c d e")],
    8: [(8, "é a b c d e")],
    None: [(None, "nameless")],
}


def reference_simhash(text: str | None) -> int:
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 4)],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def make_codes_df(spark, codes):
    return table(spark, "code bigint", [(to_signed_int64(code),) for code in codes])


def to_signed_int64(code: int) -> int:
    return (code ^ 2**63) - 2**63


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    codes = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_sample_rows(sample_dir)
    }
    groups = brute_force_components(codes, lambda a, b: (a ^ b).bit_count() <= 4)
    expected = [
        (doc_id, f"{code:016x}", groups[doc_id]) for doc_id, code in codes.items()
    ]
    assert_same_rows(near_duplicate_documents(spark, sample_dir), expected)


@pytest.mark.parametrize(("max_distance", "block_weight"), [(1, 512), (4, 8), (7, 512)])
def test_hamming_components_match_brute_force_on_clusters_and_chains(
    spark, monkeypatch, max_distance, block_weight
):
    monkeypatch.setattr(linking, "BLOCK_WEIGHT", block_weight)
    rng = random.Random(max_distance)
    codes = [0, 2**64 - 1]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), max_distance + rng.choice([-1, 0, 0, 1]))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    components = brute_force_components(
        {to_signed_int64(code): code for code in codes},
        lambda a, b: (a ^ b).bit_count() <= max_distance,
    )
    expected = [(node, root) for node, root in components.items() if node != root]
    assert_same_rows(
        find_hamming_components(make_codes_df(spark, codes), max_distance), expected
    )


def test_thresholds_cover_max_distance_at_minimum_cost():
    rng = random.Random(3)
    for _ in range(50):
        costs = [sorted(rng.expovariate(1) for _ in range(5)) for _ in range(3)]
        candidates = (
            thresholds
            for thresholds in product(range(-1, 5), repeat=3)
            if sum(thresholds) + 3 == 5
        )
        expected = min(
            candidates,
            key=lambda thresholds: sum(
                cost[t] for cost, t in zip(costs, thresholds) if t >= 0
            ),
        )
        assert allocate_thresholds(costs, 4)[1] == expected


def test_correlated_bits_share_one_unprobed_partition(spark):
    rng = random.Random(4)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    codes = [
        rng.getrandbits(64) & ~correlated_mask | rng.choice([0, correlated_mask])
        for _ in range(20_000)
    ]
    plan = plan_partitions(bit_products(make_codes_df(spark, codes)), 4)
    assert sorted(bit for partition in plan for bit in partition.bits) == list(
        range(64)
    )
    assert sum(partition.threshold + 1 for partition in plan) == 5
    assert [
        partition.threshold for partition in plan if partition.mask & correlated_mask
    ] == [-1]


def test_bit_partition_count_decreases_as_code_count_grows():
    assert [
        len(plan_partitions(np.eye(65) * count, 4)) for count in (1e4, 1e8, 1e11)
    ] == [4, 3, 2]


def test_groups_handle_edge_cases(spark):
    input_df = with_conflicting_columns(
        documents(spark, sum(EDGE_CASE_ROWS.values(), []))
    )
    expected = [
        (doc_id, f"{reference_simhash(text):016x}", group_id)
        for group_id, rows in EDGE_CASE_ROWS.items()
        for doc_id, text in rows
    ]
    assert_same_rows(near_duplicate_groups(input_df), expected)
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    actual = drop_near_duplicates(
        with_conflicting_columns(documents(spark, sum(EDGE_CASE_ROWS.values(), [])))
    ).collect()
    assert_same_rows(
        [row[:1] for row in actual], [(group_id,) for group_id in EDGE_CASE_ROWS]
    )
    assert all(row[:2] in EDGE_CASE_ROWS[row.doc_id] for row in actual)
    assert_conflicting_columns_preserved(actual)
