"""Data skew detection: find the hot keys that would overload a single task."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
# A key with fewer occurrences than this in the sample has no reliable frequency estimate.
MIN_SAMPLE_COUNT = 10
# Size estimates come from compressed files, in which a repeated key compresses by roughly this factor.
COPY_COMPRESSION = 10

# Maps each hot value of a column to its fraction of the rows.
KeyFrequencies = dict[object, float]


def is_broadcastable(df: DataFrame, safety_factor: int = 1) -> bool:
    """Return whether Spark's size estimate for `df`, times `safety_factor`, is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() * safety_factor
        <= threshold
    )


def source_partition_salt() -> Column:
    """Return the source partition ID, a salt that can split even identical rows.

    Unlike a random salt it does not depend on row order, so a task that is retried after an
    executor is lost sends every row to the same partition as before.
    """
    return F.spark_partition_id()


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> dict[str, KeyFrequencies]:
    """Find the values of each column (including null) with more rows than an average shuffle partition.

    A column therefore has fewer hot values than there are partitions, regardless of table size. One
    pass over a sample covers all columns, and small tables are not read at all. The output affects
    only how work is partitioned, never query results.
    """
    hot_keys: dict[str, KeyFrequencies] = {name: {} for name in columns}
    if not columns or is_broadcastable(df.select(*columns), COPY_COMPRESSION):
        return hot_keys

    # One grouping set per column counts its values. The empty set gives the sample size, which is the maximum count.
    counts = (
        df.select(*columns)
        .sample(fraction=SAMPLE_FRACTION, seed=0)
        .groupingSets([*([name] for name in columns), []], *columns)
        .agg(
            F.count("*").alias("_sightings"),
            F.array(*map(F.grouping, columns)).alias("_pooled"),
        )
    )
    frequencies = counts.withColumn(
        "_share", F.col("_sightings") / counts.select(F.max("_sightings")).scalar()
    )
    is_hot = (F.col("_share") > 1 / get_shuffle_partitions(df)) & (
        F.col("_sightings") >= MIN_SAMPLE_COUNT
    )
    for row in frequencies.filter(is_hot).collect():
        for name, is_aggregated in zip(columns, row["_pooled"]):
            if not is_aggregated:
                hot_keys[name][row[name]] = row["_share"]
    return hot_keys


def null_safe_isin(key: str, values: Collection) -> Column:
    """Return whether `key` is in `values`, where None matches a null key. The result is never null."""
    non_null_values = [value for value in values if value is not None]
    is_match = (
        F.isnotnull(key) & F.col(key).isin(non_null_values)
        if non_null_values
        else F.lit(False)
    )
    return is_match | F.isnull(key) if len(non_null_values) < len(values) else is_match
