"""Tests for Hamming nearest-neighbour search against a brute-force reference."""

import random

import pytest

from tests.builders import table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm import hamming_search
from tillhouse.llm.hamming_search import nearest_codes, sign_code
from tillhouse.llm.queries import nearest_embeddings
from tillhouse.llm.sql import NEAREST_EMBEDDINGS

CODES_SCHEMA = "vec_id bigint, code array<bigint>"


def make_codes_df(spark, codes: dict[int, int], bits: int):
    vectors = [
        (vec_id, [float(code >> bit & 1) for bit in range(bits)])
        for vec_id, code in codes.items()
    ]
    return table(spark, "vec_id bigint, vector array<float>", vectors).withColumn(
        "code", sign_code("vector", bits)
    )


def test_sample_neighbours_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        nearest_embeddings(spark, sample_dir), NEAREST_EMBEDDINGS, sample_dir
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("bits", [9, 100])
def test_matches_brute_force_with_dense_cluster_duplicates_and_outliers(spark, bits):
    rng = random.Random(bits)
    centre = rng.getrandbits(bits)

    def perturb_centre() -> int:
        return centre ^ sum(
            1 << bit for bit in rng.sample(range(bits), rng.randint(0, 3))
        )

    items = {
        vec_id: perturb_centre() if vec_id % 3 == 0 else rng.getrandbits(bits)
        for vec_id in range(600)
    }
    queries = {-vec_id: code for vec_id, code in items.items() if vec_id % 20 == 0} | {
        1: centre ^ (2**bits - 1)
    }
    expected = [
        (query_id, rank, vec_id, distance)
        for query_id, query in queries.items()
        for rank, (distance, vec_id) in enumerate(
            sorted(((query ^ c).bit_count(), i) for i, c in items.items())[:5], 1
        )
    ]
    assert_same_rows(
        nearest_codes(
            make_codes_df(spark, items, bits),
            make_codes_df(spark, queries, bits),
            5,
            bits,
        ),
        expected,
    )


def test_search_stops_once_radius_covers_kth_distance(spark, monkeypatch):
    radii = []
    original_probes = hamming_search._probes

    def spy_probes(active_queries, spans, radius):
        radii.append(radius)
        return original_probes(active_queries, spans, radius)

    monkeypatch.setattr(hamming_search, "_probes", spy_probes)
    items_df = table(
        spark, CODES_SCHEMA, [(1, [0x1F]), (2, [0x0001_0001_0001_0001]), (3, [-1])]
    )
    assert_same_rows(
        nearest_codes(
            items_df, table(spark, CODES_SCHEMA, [(0, [0])]), k=1, segments=4
        ),
        [(0, 1, 2, 4)],
    )
    assert radii == [0, 1]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [0]),
        (1, [0]),
        (2, []),
        (3, None),
        (None, [0]),
        (4, [0xF0F, 7]),
        (5, [None]),
    ]
    items_df = with_conflicting_columns(table(spark, CODES_SCHEMA, rows))
    empty_df = table(spark, CODES_SCHEMA, [])
    result_df = nearest_codes(
        items_df,
        items_df.filter("vec_id IS NULL OR vec_id IN (1, 3)"),
        bits=8,
        segments=4,
    )
    assert_same_rows(
        result_df, [(1, 1, 1, 0), (1, 2, 2, 0), (1, 3, 5, 0), (1, 4, 4, 4)]
    )
    assert (
        nearest_codes(empty_df, items_df).collect()
        == nearest_codes(items_df, empty_df).collect()
        == []
    )


def test_only_positive_components_set_a_bit(spark):
    vectors_df = table(
        spark,
        "vector array<double>",
        [([0.1, 0.0, -1.0, None, float("nan"), 2.0],), ([],), (None,)],
    )
    assert_same_rows(
        vectors_df.select(sign_code("vector", 70)),
        [([0b100001, 0],), ([0, 0],), (None,)],
    )
