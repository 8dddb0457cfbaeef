"""Test that results stay correct and partitions stay balanced when one hot key holds a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    append_extract_file,
    minimal_extracts,
    order,
    product,
    date_event,
    update,
    write_extracts,
)
from tests.comparing import assert_matches_sql
from tillhouse.changes import history
from tillhouse.changes import sql as changes_sql
from tillhouse.operators.joins import two_sided_skew_join, star_join
from tillhouse.operators.keys import enforce_primary_key
from tillhouse.operators.screening import (
    REASON,
    reject_duplicates,
    with_tracking_columns,
)
from tillhouse.operators.skew import find_hot_keys
from tillhouse.sources.extracts import PRODUCT_UPDATES

ROW_COUNT = 48_000

pytestmark = pytest.mark.usefixtures("nothing_is_small")


@pytest.fixture
def numbers(spark):
    return spark.range(ROW_COUNT, numPartitions=32)


def assert_partitions_balanced(df) -> None:
    """Assert that every partition holds less than a quarter of the rows. An even split is one eighth each."""
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    assert max(sizes.values()) < sizes.total() / 4, sizes


def assert_equal_tables(actual_df, expected_df) -> None:
    assert Counter(actual_df.select(*expected_df.columns).collect()) == Counter(
        expected_df.collect()
    )


def test_find_hot_keys_detects_skewed_values_and_nulls(numbers):
    df = numbers.selectExpr(
        "if(id % 3 = 0, -1, id) AS a", "if(id % 3 = 1, NULL, id) AS b", "id % 50 AS c"
    )
    one_third = pytest.approx(1 / 3, abs=0.1)
    assert find_hot_keys(df, ["a", "b", "c"]) == {
        "a": {-1: one_third},
        "b": {None: one_third},
        "c": {},
    }


def test_find_hot_keys_is_deterministic(numbers):
    df = numbers.selectExpr("id % 3 AS key")
    assert find_hot_keys(df, ["key"]) == find_hot_keys(df, ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", ["7", "-7", "NULL"], ids=["known", "orphan", "null"])
def test_star_join_distributes_hot_key_across_partitions(spark, numbers, how, hot):
    fact_df = numbers.selectExpr(
        f"if(id % 3 = 0, {hot}, id % 2000) AS key", "if(id % 3 = 0, 0, id) AS amount"
    )
    dimension_df = spark.range(1000).selectExpr("id AS key", "-id AS attribute")
    joined_df = star_join(fact_df, {"key": dimension_df}, how)
    assert_equal_tables(joined_df, fact_df.join(dimension_df, "key", how))
    assert_partitions_balanced(joined_df)


def test_skew_join_distributes_hot_keys_from_either_side(numbers):
    left_df = numbers.selectExpr("if(id % 3 = 0, 1, id) AS key", "id AS a")
    right_df = numbers.selectExpr("if(id % 3 = 0, 2, id) AS key", "id AS b")
    assert_equal_tables(
        two_sided_skew_join(left_df, right_df, "key"), left_df.join(right_df, "key")
    )
    assert_partitions_balanced(two_sided_skew_join(left_df, right_df, "key"))


@pytest.mark.parametrize(
    ("key", "value", "reasons"),
    [
        ("-1", "0", {"duplicate": ROW_COUNT // 3 - 1}),
        ("-1", "id", {"conflicting_key": ROW_COUNT // 3}),
        ("-1", "if(id = 300, 1, 0)", {"conflicting_key": ROW_COUNT // 3}),
        ("NULL", "id", {"null_key": ROW_COUNT // 3}),
    ],
    ids=["copies", "all different", "one different", "null"],
)
def test_enforce_primary_key_handles_hot_key_without_skew(numbers, key, value, reasons):
    df = numbers.selectExpr(f"if(id % 3 = 0, {key}, id) AS key", f"{value} AS value")
    flagged_df = enforce_primary_key(with_tracking_columns(df), "key")
    assert dict(flagged_df.groupBy(REASON).count().collect()) == {
        None: ROW_COUNT - sum(reasons.values()),
        **reasons,
    }
    assert_partitions_balanced(flagged_df)


def test_large_duplicate_group_is_rejected_without_skew(numbers):
    flagged_df = reject_duplicates(
        with_tracking_columns(numbers.selectExpr("if(id % 3 = 0, -1, id) AS value")),
        among=F.lit(True),
    )
    assert flagged_df.filter(F.isnotnull(REASON)).count() == ROW_COUNT // 3 - 1
    assert_partitions_balanced(flagged_df)


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_large_duplicate_group_is_detected_from_key_column_only(numbers, hot):
    keys_df = numbers.selectExpr(f"if(id % 3 = 0, {hot}, id) AS key")
    flagged_df = reject_duplicates(with_tracking_columns(keys_df), F.lit(True), "key")
    assert flagged_df.filter(F.isnotnull(REASON)).count() == ROW_COUNT // 3 - 1
    assert_partitions_balanced(flagged_df)
    reject_duplicates(
        with_tracking_columns(
            keys_df.withColumn("cell", F.raise_error("read too soon").cast("string"))
        ),
        F.lit(True),
        "key",
    )


def test_price_history_matches_reference_sql_with_hot_product_key(spark, tmp_path):
    def make_timestamp(index: int) -> str:
        return f"2021-{index % 12 + 1:02d}-{index % 23 + 1:02d} {index % 5:02d}:00:00"

    def make_skewed_key(index: int) -> int:
        return 1 if index % 2 else index % 40

    extracts = minimal_extracts(
        products=[product(i) for i in range(30)],
        date_events=[date_event(i, make_timestamp(i * 7)) for i in range(500)],
        orders_table=[
            order(i % 499, product=make_skewed_key(i), units=i % 4) for i in range(6000)
        ],
    )
    source_dir = write_extracts(tmp_path, **extracts)
    prices = ["£1", "£1", "£1", "£2", "£3", "unknown", "£10"]
    updates = [
        update(
            i, make_timestamp(i // 3), make_skewed_key(i), product_price=prices[i % 7]
        )
        for i in range(6000)
    ]
    append_extract_file(source_dir, "product_updates", updates)

    assert (
        "P0-1"
        in find_hot_keys(PRODUCT_UPDATES.read(spark, source_dir), ["product_code"])[
            "product_code"
        ]
    )
    assert_matches_sql(
        history.product_price_history(spark, source_dir),
        changes_sql.PRODUCT_PRICE_HISTORY,
        source_dir,
    )
    restated_df = history.sales_at_historic_prices(spark, source_dir)
    assert_matches_sql(restated_df, changes_sql.SALES_AT_HISTORIC_PRICES, source_dir)
