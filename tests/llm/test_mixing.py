"""Test word targets, sampling rates and copy counts for source mixing. The small corpora are synthetic."""

import math
import re
from collections import Counter, defaultdict

import pytest

from tests.builders import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm.mixing import MixConfig, assign_round_robin_weights, mix, plan_mix
from tillhouse.llm.queries import source_mix

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def assert_valid_sampling_rates(rows: list, max_copies: int = 2) -> None:
    """Assert that a source's rates share one exponential tilt, meet its word target and stay near it after rounding."""
    target = rows[0].target
    tilts = [
        math.log(row.rate) / row.size for row in rows if 1e-200 < row.rate < max_copies
    ]
    assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert sum(row.rate * row.size for row in rows) == pytest.approx(
        target, rel=1e-5, abs=0.01
    )
    assert (
        abs(sum(row.taken for row in rows) - target)
        <= max(row.size for row in rows) / 2
    )
    assert all(
        abs(row.copies - row.rate) < 1 and row.taken == row.copies * row.size
        for row in rows
    )
    assert max(row.copies for row in rows) <= max_copies


def test_source_mix_matches_reference_on_sample_data(spark, sample_dir):
    rows_by_id = {row["doc_id"]: row for row in read_sample_rows(sample_dir)}
    word_counts = {
        doc_id: len(re.findall(r"[^ \t-\r]+", row["text"]))
        for doc_id, row in rows_by_id.items()
    }
    totals = Counter()
    for doc_id, row in rows_by_id.items():
        totals[row["source"]] += word_counts[doc_id]
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(totals))}
    targets = {}
    for source in sorted(totals, key=lambda source: totals[source] / weights[source]):
        share = weights[source] / sum(
            weight for other, weight in weights.items() if other not in targets
        )
        targets[source] = min(
            2.0 * totals[source], share * (1.5 * totals.total() - sum(targets.values()))
        )

    actual = source_mix(spark, sample_dir).collect()
    rows_by_source = defaultdict(list)
    expected = [
        (doc_id, word_counts[doc_id], totals[row["source"]], targets[row["source"]])
        for doc_id, row in rows_by_id.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        rows_by_source[rows_by_id[row.doc_id]["source"]].append(row)
    for source_rows in rows_by_source.values():
        assert_valid_sampling_rates(source_rows)


@pytest.mark.usefixtures("nothing_is_small")
def test_downsampling_skewed_source_is_independent_of_partitioning(spark):
    def collect_mix_plan(num_partitions: int) -> list:
        ids_df = spark.range(9000, numPartitions=num_partitions)
        documents_df = ids_df.selectExpr(
            "id AS doc_id",
            "repeat('w ', id % 50) AS text",
            "if(id % 9 = 0, 'b', 'a') AS source",
        )
        weights_df = table(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", 1.0)])
        return sorted(
            plan_mix(documents_df, weights_df, MixConfig(budget=0.6, max_copies=4))
            .drop("text")
            .collect()
        )

    rows = collect_mix_plan(7)
    assert rows == collect_mix_plan(2)
    for source in "ab":
        assert_valid_sampling_rates(
            [row for row in rows if row.source == source], max_copies=4
        )
    short_docs = [row for row in rows if row.size < 15]
    assert sum(row.copies for row in short_docs) == pytest.approx(
        sum(row.rate for row in short_docs), rel=0.05
    )


def test_mix_handles_edge_case_rows_and_weights(spark):
    expected = [
        (1, None, None, 0, 8.0, 0),
        (None, "a\xa0b\tc", None, 2, 8.0, 4),
        (None, "a\xa0b\tc", None, 2, 8.0, 4),
        (2, "w " * 300_000, "", 300_000, 600_000.0, 600_000),
        (3, " ", "wordless", 0, 0.0, 0),
        (4, "a", "unweighted", 1, 0.0, 0),
        (5, "a", "unwanted", 1, 0.0, 0),
    ]
    input_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [row[:3] for row in expected])
    )
    weights_df = table(
        spark,
        WEIGHTS_SCHEMA,
        [
            (None, 1.0),
            ("", 1.0),
            ("wordless", 1.0),
            ("unwanted", -1.0),
            ("absent", 9.0),
        ],
    )
    actual = plan_mix(input_df, weights_df, MixConfig(budget=5)).collect()
    assert_same_rows(
        [(*row[:3], row.size, row.target, row.taken) for row in actual], expected
    )
    assert_conflicting_columns_preserved(actual)

    mixed_df = mix(input_df, weights_df, MixConfig(budget=5))
    assert mixed_df.columns == input_df.columns and Counter(
        row.doc_id for row in mixed_df.collect()
    ) == {None: 4, 2: 2}
    assert plan_mix(input_df.limit(0), weights_df).collect() == []


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources_df = table(
        spark, "source string", [(None,), ("a",), ("a",), ("Z",), ("\uffff",), ("😀",)]
    )
    expected = [("Z", 3.0), ("a", 1.0), ("\uffff", 2.0), ("😀", 3.0), (None, 1.0)]
    assert_same_rows(assign_round_robin_weights(sources_df, (3, 1, 2)), expected)


@pytest.mark.usefixtures("nothing_is_small")
def test_weight_assignment_is_distributed_across_partitions(spark):
    weights_df = assign_round_robin_weights(
        spark.range(20_000).selectExpr("concat('site', id) AS source"), (3, 1, 2)
    )
    actual = weights_df.selectExpr(
        "source", "weight", "spark_partition_id() AS task"
    ).collect()
    assert [row.weight for row in sorted(actual)] == [
        (3, 1, 2)[i % 3] for i in range(20_000)
    ]
    assert max(Counter(row.task for row in actual).values()) < 10_000
