"""Tests for lossless reduction of shuffle and file sizes. All identifiers are synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import table
from tests.comparing import assert_same_rows
from tillhouse.functions.packing import packed, unpacked
from tillhouse.operators.keys import with_missing_keys
from tillhouse.operators.screening import repartition_tracked, with_tracking_columns
from tillhouse.operators.skew import find_hot_keys
from tillhouse.quality.differences import _diff_groups
from tillhouse.session import temporary_settings

UUID = "00c0ffee-74a3-a303-4528-91335f9934a8"
TEXTS = [
    UUID,
    UUID.upper(),
    f"{UUID} ",
    f"{UUID}\n",
    UUID.replace("-", ""),
    "0",
    "00",
    "7",
    "07",
    "007",
    "f7",
    "٧",
]
TEXTS += ["", " ", "\x00", "\x01", "Jürgen", None]


def test_packing_is_lossless_and_halves_identifier_size(spark):
    df = table(spark, "text string", [(text,) for text in [*TEXTS, "1" * 15]])
    rows = (
        df.select("text", packed("text").alias("short"))
        .withColumn("back", unpacked("short"))
        .collect()
    )
    assert [row.back for row in rows] == [row.text for row in rows]
    packed_by_text = {row.text: row.short for row in rows}
    assert len(set(packed_by_text.values())) == len(rows)
    assert (
        len(packed_by_text[UUID]),
        len(packed_by_text["1" * 15]),
        packed_by_text[None],
    ) == (17, 9, None)


@pytest.mark.usefixtures("nothing_is_small")
def test_repartition_tracked_matches_native_repartition(spark):
    rows = [
        (key, cell, day, 1, "x")
        for key in TEXTS
        for cell in (None, "a", "B")
        for day in ("2020-01-02", "2 Jan")
    ]
    df = with_tracking_columns(
        table(
            spark, "key string, cell string, day string, number long, gone string", rows
        ),
        ["gone"],
    )
    transforms = {
        "key": F.lower("key"),
        "cell": F.expr("nullif(nvl(cell, 'c'), 'B')"),
        "day": F.lit(date(2020, 1, 2)),
    }
    df = df.withColumns(transforms)
    repartitioned_dfs = repartition_tracked(df, "key"), df.repartition("key")
    assert_same_rows(
        *(
            result_df.select(F.spark_partition_id(), "*")
            for result_df in repartitioned_dfs
        )
    )


def test_diff_compares_rows_exactly_in_one_shuffle(spark, capsys):
    shared_rows = [(text, text) for text in TEXTS]
    old_df = table(
        spark,
        "key string, cell string",
        [*shared_rows, (UUID, UUID), ("007", "7"), ("", None), ("twice", "x")],
    )
    changed_rows = [
        (UUID, UUID.upper()),
        ("007", "07"),
        ("", ""),
        ("twice", "x"),
        ("twice", "x"),
    ]
    diff_df = _diff_groups(
        old_df,
        table(spark, "key string, cell string", [*shared_rows, *changed_rows]),
        "key",
    )
    diff_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(
        diff_df, [(UUID, 2, 2), ("007", 2, 2), ("", 2, 2), ("twice", 1, 2)]
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_diff_preaggregates_hot_keys(spark, capsys):
    old_df = spark.range(9000).selectExpr(
        f"if(id < 100, string(id), '{UUID}') AS key", "id % 3 AS cell"
    )
    diff_df = _diff_groups(
        old_df,
        old_df.union(table(spark, "key string, cell long", [(UUID, 0), ("5", 9)])),
        "key",
    )
    assert UUID in find_hot_keys(old_df, ["key"])["key"]
    assert_same_rows(diff_df, [(UUID, 8900, 8901), ("5", 1, 2)])
    diff_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 2000


@pytest.mark.usefixtures("nothing_is_small")
def test_missing_keys_in_single_dimension_skip_key_combinations(spark, written_plans):
    fact_df = table(spark, "key string", [("a",), ("b",), ("b",), (None,)])
    actual_df = with_missing_keys(
        fact_df, {"key": table(spark, "key string", [("a",)])}
    )
    assert_same_rows(actual_df, [("a", ""), ("b", "key"), ("b", "key"), (None, "key")])
    assert len(written_plans) == 1


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, warehouse):
    def write_and_get_codecs() -> set[str]:
        return {
            path.split(".")[-2]
            for path in warehouse.replace("numbers", spark.range(9)).inputFiles()
        }

    assert write_and_get_codecs() == {"zstd"}
    with temporary_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert write_and_get_codecs() == {"snappy"}
