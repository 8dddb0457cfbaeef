"""Tests for line-chunk deduplication against a pure-Python reference. All texts are synthetic."""

import random
import re
from itertools import pairwise, product

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.builders import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    get_physical_plan,
    read_sample_rows,
    with_conflicting_columns,
    random_words,
)
from tillhouse.llm import line_dedup
from tillhouse.llm.line_dedup import remove_repeated_chunks
from tillhouse.llm.queries import without_repeated_lines


def chunk_spans(lines: list[str]) -> list[tuple[int, int]]:
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rotated = [(value << 1 | value >> 63) % 2**64 for value in [0, *hashes]]
    rolling = [
        (current ^ previous ^ 2**63) for current, previous in zip(hashes, rotated)
    ]
    boundaries = [
        i + 1
        for i in range(1, len(lines) - 2)
        if rolling[i - 1] > rolling[i] < rolling[i + 1]
    ]
    return list(pairwise([0, *boundaries, len(lines)]))


def line_pair_spans(lines: list[str]) -> list[tuple[int, int]]:
    non_blank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
    return [(first, last + 1) for first, last in pairwise(non_blank_indices)]


def reference_line_dedup(rows: list[tuple[int, str]]) -> list[tuple]:
    first_occurrence_ends, results = {}, []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for start, end in sorted({*chunk_spans(lines), *line_pair_spans(lines)}):
            block = tuple(lines[start:end])
            is_duplicate = first_occurrence_ends.setdefault(block, (doc_id, end)) <= (
                doc_id,
                start,
            )
            if is_duplicate and sum(bool(line.strip(" \t\r")) for line in block) >= 2:
                removed.update(range(start, end))
        results.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                len(removed),
            )
        )
    return results


@pytest.mark.parametrize(
    "colliding", [False, True], ids=["real hashes", "all hashes equal"]
)
def test_removes_only_later_byte_identical_chunks(spark, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(line_dedup, "_chunk_hash", lambda content: F.lit(0))
    rng = random.Random(1)
    line_pool = [*random_words(6, "lines"), "", " ", "Line\r", "line"]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 25))))
        for doc_id in range(-50, 150)
    ]
    expected = reference_line_dedup(rows)
    assert sum(removed for *_, removed in expected) > 200
    assert_same_rows(
        remove_repeated_chunks(documents(spark, rng.sample(rows, len(rows)))), expected
    )


def test_detects_duplicate_block_at_any_offset(spark):
    block = random_words(60, "block")
    rows = [
        (
            offset,
            "\n".join(
                [*random_words(offset, offset), *block, *random_words(3, -offset)]
            ),
        )
        for offset in range(1, 9)
    ]
    first, *rest = (
        remove_repeated_chunks(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert tuple(first) == (*rows[0], 0)
    for row in rest:
        assert row.removed_lines == 60
        assert {
            *random_words(row.doc_id, row.doc_id),
            *random_words(3, -row.doc_id),
        } <= {*row.text.split()}


def test_long_run_of_identical_lines_keeps_first_two(spark):
    rows = [
        (1, "top\n" + "again\n" * 100 + "bottom"),
        (2, "head\n" + "again\n" * 101 + "foot"),
        (3, "\n".join(["bare"] * 101)),
        (4, "\n\n".join(["spaced"] * 100)),
        (5, "thrice\nthrice\nthrice"),
    ]
    expected = [
        (1, "top\nagain\nagain\nbottom", 98),
        (2, "head\nfoot", 101),
        (3, "bare\nbare", 99),
        (4, "spaced\n\nspaced\n", 195),
        (5, "thrice\nthrice\nthrice", 0),
    ]
    assert_same_rows(remove_repeated_chunks(documents(spark, rows)), expected)


def test_removes_entire_short_block_at_start_middle_and_end(spark):
    rows, expected = [], []
    for length, prefix_len, suffix_len in product(
        [2, 3, 4, 6, 8], [0, 1, 4], [0, 1, 4]
    ):
        block = [f"shared {len(rows)} {i}" for i in range(length)]
        for is_duplicate in (False, True):
            doc_id = len(rows)
            unique_lines = [f"own {doc_id} {i}" for i in range(prefix_len + suffix_len)]
            rows.append(
                (
                    doc_id,
                    "\n".join(
                        [*unique_lines[:prefix_len], *block, *unique_lines[prefix_len:]]
                    ),
                )
            )
            expected.append(
                (doc_id, "\n".join(unique_lines), length)
                if is_duplicate
                else (*rows[-1], 0)
            )
    assert_same_rows(remove_repeated_chunks(documents(spark, rows)), expected)


def test_removes_duplicate_pairs_with_inner_blanks_but_keeps_single_lines(spark):
    rows = [
        (1, "a\nb\n\nc\nd\nb\n\nc\ne"),
        (2, "f\nb\n\nc\ng"),
        (3, "h\nb\n\ni\n\nc\nj"),
    ]
    expected = [(1, "a\nb\n\nc\nd\ne", 3), (2, "f\ng", 3), (*rows[2], 0)]
    assert_same_rows(remove_repeated_chunks(documents(spark, rows)), expected)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(100_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, "a\nb"),
        (3, "a\nb"),
        (None, "a\nb"),
        (4, "alone"),
        (5, "alone"),
    ]
    rows += [(6, long_text), (7, long_text)]
    tied_rows = [(8, "c\nd", "one"), (8, "c\nd", "other")]
    df = table(
        spark,
        "doc_id bigint, text string, removed_lines string",
        [(*row, None) for row in rows] + tied_rows,
    )
    actual = remove_repeated_chunks(with_conflicting_columns(df)).collect()
    changed = [(None, "", 2), (7, "", 100_000), (8, "", 2), (8, "c\nd", 0)]
    unchanged = [(*row, 0) for row in rows if row[0] not in (None, 7)]
    assert_same_rows(
        [(row.doc_id, row.text, row.removed_lines) for row in actual],
        changed + unchanged,
    )
    assert_conflicting_columns_preserved(actual)
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_drops_only_documents_emptied_by_deduplication(spark):
    df = documents(spark, [(1, "a\nb"), (2, "a\nb"), (3, ""), (4, None)])
    assert_same_rows(
        remove_repeated_chunks(df, drop_emptied=True),
        [(1, "a\nb", 0), (3, "", 0), (4, None, 0)],
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_sample_plan_reuses_exchange_and_avoids_python_udfs(spark, sample_dir):
    result_df = without_repeated_lines(spark, sample_dir)
    assert_same_rows(
        result_df,
        reference_line_dedup(
            [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
        ),
    )
    assert "ReusedExchange" in get_physical_plan(result_df) and not re.search(
        "Python|Pandas|Arrow|Cartesian", get_physical_plan(result_df)
    )
