"""Diff two published snapshots of the star schema to show what a load changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted, to_struct
from tillhouse.functions.packing import packed, unpacked
from tillhouse.operators.joins import union_by_name, union_with_label
from tillhouse.operators.skew import find_hot_keys, null_safe_isin
from tillhouse.plans.star import StoredStar
from tillhouse.plans.tables import TABLES
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.warehouse import Warehouse


def compare_warehouse_states(
    spark: SparkSession,
    old_dir: str,
    new_dir: str,
    old_version: int | None = None,
    new_version: int | None = None,
) -> DataFrame:
    """List every key that was added, removed or changed between two snapshots. Neither is modified.

    Each side uses the given version or defaults to the current snapshot, so both may be in one directory.
    Orders are compared per sale, and duplicates count. A changed dimension row lists the columns that
    differ; a column missing from one snapshot is treated as null there.
    """
    snapshot_tables = [
        StoredStar(
            warehouse.current() if version is None else warehouse.edition(version)
        ).tables(*TABLES)
        for warehouse, version in (
            (Warehouse(spark, old_dir), old_version),
            (Warehouse(spark, new_dir), new_version),
        )
    ]
    diff_dfs = {
        table.name: (_diff_groups if table.foreign_keys else _diff_rows)(
            old, new, table.key
        )
        for table, old, new in zip(TABLES, *snapshot_tables)
    }
    change_type = F.expr(
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END"
    )
    return union_with_label("table_name", diff_dfs).select(
        "table_name",
        "key_value",
        change_type.alias("change_type"),
        "old_rows",
        "new_rows",
        "changed_columns",
    )


def _diff_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Diff tables with one row per key. No shuffle is needed if both sides have the same bucketing."""
    tables = {"old": old, "new": new}

    def name_if_changed(name: str) -> Column:
        old_value, new_value = (
            F.col(side)[name] if name in df.columns else F.lit(None)
            for side, df in tables.items()
        )
        return F.when(~old_value.eqNullSafe(new_value), name)

    old_df, new_df = (
        df.select(F.col(key).alias("key_value"), to_struct(df.columns).alias(side))
        for side, df in tables.items()
    )
    changed_columns = F.concat_ws(
        ",", *map(name_if_changed, sorted({*old.columns, *new.columns}))
    )
    compared_df = old_df.join(new_df, "key_value", "full").select(
        "key_value",
        *(F.isnotnull(side).cast("bigint").alias(f"{side}_rows") for side in tables),
        F.when(F.isnotnull("old") & F.isnotnull("new"), changed_columns).alias(
            "changed_columns"
        ),
    )
    return compared_df.filter("NOT changed_columns <=> ''")


def _diff_groups(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Diff tables with any number of rows per string key. Strings are packed and rows are shuffled once, by key.

    Hot keys skip the repartition to avoid skew: their rows are partially aggregated, then shuffled on all columns.
    """
    df = union_by_name(
        [
            old.withColumn("_is_new", F.lit(False)),
            new.withColumn("_is_new", F.lit(True)),
        ]
    )
    packed_columns = {
        name: packed(quoted(name)) for name, dtype in df.dtypes if dtype == "string"
    }
    hot_keys = find_hot_keys(df, [key])[key]
    parts = [
        df.filter(~null_safe_isin(key, hot_keys))
        .withColumns(packed_columns)
        .repartition(get_shuffle_partitions(df), key)
    ]
    if hot_keys:
        parts.append(
            df.filter(null_safe_isin(key, hot_keys)).withColumns(packed_columns)
        )
    return union_by_name(_find_differing_keys(part, key) for part in parts).withColumn(
        "key_value", unpacked("key_value")
    )


def _find_differing_keys(df: DataFrame, key: str) -> DataFrame:
    row_counts_df = df.groupBy(*map(quoted, df.drop("_is_new").columns)).agg(
        F.expr("count_if(NOT _is_new) AS _before"),
        F.expr("count_if(_is_new) AS _after"),
    )
    key_counts_df = row_counts_df.groupBy(F.col(key).alias("key_value")).agg(
        F.expr("sum(_before) AS old_rows"),
        F.expr("sum(_after) AS new_rows"),
        F.expr("any(_before != _after) AS differs"),
    )
    return key_counts_df.filter("differs").drop("differs")
