"""Test MinHash signatures and near-duplicate classes against exact Jaccard similarity. All texts are synthetic."""

import numpy as np
import pytest

from tests.builders import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    replace_random_words,
    shingles,
    brute_force_components,
    with_conflicting_columns,
)
from tillhouse.llm import linking
from tillhouse.llm.minhash import (
    MinHasher,
    estimate_jaccard,
    near_duplicate_classes,
    with_signatures,
)


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def test_estimate_approximates_exact_jaccard_similarity(spark):
    pairs = [
        (random_text(300, i), replace_random_words(random_text(300, i), i, -i))
        for i in range(120)
    ]
    signatures_df = with_signatures(
        table(spark, "a string, b string", pairs), {"of_a": "a", "of_b": "b"}
    )
    actual = signatures_df.select("a", "b", estimate_jaccard("of_a", "of_b")).collect()
    errors = np.array(
        [
            estimate - jaccard(set(shingles(a, 5)), set(shingles(b, 5)))
            for a, b, estimate in actual
        ]
    )
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.05


def test_signatures_handle_edge_cases(spark):
    long_text = random_text(200_000, "long")
    texts = [
        None,
        "",
        " \n",
        "One  two",
        "one\ttwo",
        "one\ttwo",
        "one twö",
        long_text,
        f"{long_text} {random_text(200_000, 'more')}",
    ]
    actual = (
        with_signatures(with_conflicting_columns(documents(spark, enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    signatures = [row.signature for row in actual]
    assert [signatures.index(signature) for signature in signatures] == [
        0,
        0,
        0,
        3,
        3,
        3,
        6,
        7,
        8,
    ]
    assert_conflicting_columns_preserved(actual)
    assert with_signatures(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("hasher", "block_weight"),
    [(MinHasher(), linking.BLOCK_WEIGHT), (MinHasher(bands=8, band_slots=1), 4)],
    ids=["usual", "crowded buckets of unlike texts"],
)
def test_classes_match_brute_force(spark, monkeypatch, hasher, block_weight):
    monkeypatch.setattr(linking, "BLOCK_WEIGHT", block_weight)
    texts = []
    for seed in range(6):
        texts.append(random_text(120, seed))
        for step in range(14):
            texts.append(replace_random_words(texts[-1], step % 4, (seed, step)))
    shingle_sets = {
        doc_id * 7 % 97: set(shingles(text, 5)) for doc_id, text in enumerate(texts)
    }
    expected = brute_force_components(shingle_sets, lambda a, b: jaccard(a, b) >= 0.8)
    assert 6 < len(set(expected.values())) < 40
    assert_same_rows(
        near_duplicate_classes(
            documents(spark, zip(shingle_sets, texts)), hasher=hasher
        ),
        expected.items(),
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_classes_handle_skew_from_exact_and_near_duplicates(spark):
    duplicate_text = random_text(30, "copied")
    base_text = random_text(100, "varied")
    rows = [
        (
            doc_id,
            [duplicate_text, f"{base_text} {doc_id}", random_text(6, doc_id)][
                doc_id % 3
            ],
        )
        for doc_id in range(7500)
    ]
    classes_df = near_duplicate_classes(
        documents(spark, rows), hasher=MinHasher(bands=3, band_slots=1)
    )
    assert_same_rows(
        classes_df,
        [(doc_id, doc_id if doc_id % 3 == 2 else doc_id % 3) for doc_id, _ in rows],
    )


def test_classes_handle_edge_cases_and_threshold_boundary(spark):
    long_text = random_text(100_000, "long")
    nine_words = random_text(9, "nine")
    eight_words = random_text(8, "eight")
    rows_by_class = {
        1: [(1, None), (2, ""), (3, " ")],
        4: [
            (4, long_text),
            (4, long_text),
            (None, long_text),
            (5, replace_random_words(long_text, 50, 0)),
        ],
        6: [(6, nine_words), (7, nine_words.rsplit(" ", 1)[0])],
        8: [(8, eight_words)],
        9: [(9, eight_words.rsplit(" ", 1)[0])],
        None: [(None, "nameless")],
    }
    input_df = with_conflicting_columns(
        documents(spark, sum(rows_by_class.values(), []))
    )
    expected = [
        (doc_id, class_id)
        for class_id, members in rows_by_class.items()
        for doc_id, _ in members
    ]
    assert_same_rows(near_duplicate_classes(input_df), expected)
    assert near_duplicate_classes(documents(spark, [])).collect() == []
