"""Merges of changes into stored tables. Each uses one aggregation, so hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import to_struct
from tillhouse.operators.joins import union_by_name

ACTION = "action"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key, comparing `version_columns` in order."""
    return (
        df.groupBy(*keys)
        .agg(
            F.max_by(to_struct(df.columns), to_struct(version_columns)).alias("_latest")
        )
        .select("_latest.*")
    )


def merge_latest(
    target: DataFrame, changes: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key across both tables. Target rows with no matching change skip the aggregation."""
    changed_keys = changes.select(key).distinct()
    candidates = target.join(changed_keys, key, "left_semi").unionByName(changes)
    return target.join(changed_keys, key, "left_anti").unionByName(
        get_latest_per_key(candidates, [key], version_columns)
    )


def upsert(
    target: DataFrame, changes: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return `target` with `changes` applied and an `action` column of inserted, updated or kept.

    A change replaces the whole row, and only if its version is strictly higher; a null version
    sorts lowest. The upsert is therefore idempotent and independent of the order in which changes arrive.
    """
    combined = union_by_name(
        [
            target.withColumn("_stored", F.lit(True)),
            changes.withColumn("_stored", F.lit(False)),
        ]
    )
    latest_row = F.max_by(
        to_struct(combined.columns), to_struct([*version_columns, "_stored"])
    )
    action = (
        F.when(F.col("_winner._stored"), "kept")
        .when(F.col("_known"), "updated")
        .otherwise("inserted")
    )
    return (
        combined.groupBy(key)
        .agg(latest_row.alias("_winner"), F.max("_stored").alias("_known"))
        .select("_winner.*", action.alias(ACTION))
        .drop("_stored")
    )
