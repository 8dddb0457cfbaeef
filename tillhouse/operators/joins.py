"""Skew-safe joins between a large table and lookup tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import hash_columns
from tillhouse.operators.skew import (
    KeyFrequencies,
    find_hot_keys,
    null_safe_isin,
    is_broadcastable,
    source_partition_salt,
)
from tillhouse.session import get_shuffle_partitions

# Salts are hash-partitioned like any key, so an even distribution needs many salts per partition.
SALTS_PER_PARTITION = 32

_SALT = "_salt"


def star_join(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    how: str = "inner",
    stand_in: DataFrame | None = None,
) -> DataFrame:
    """Join `fact` to each table in `dimensions`, a mapping of join key to dimension.

    `how` is inner, left, left_semi or left_anti. Dimensions that Spark estimates to be small are
    joined first and broadcast automatically. The others are shuffled, with the hot keys of `fact`
    salted in proportion to their frequency. Hot keys are detected in a sample of `fact`, or of
    `stand_in`, a proxy that has roughly the same keys and is cheaper to compute.
    """
    large_dim_keys = [
        key for key, dimension in dimensions.items() if not is_broadcastable(dimension)
    ]
    hot_keys = find_hot_keys(stand_in or fact, large_dim_keys)
    for key in sorted(dimensions, key=lambda name: name in large_dim_keys):
        fact = salted_join(
            fact, dimensions[key], key, how, hot_keys.get(key), scatter_by=[key]
        )
    return fact


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    scatter_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join to one lookup table like `star_join`. Hot keys are salted by the `scatter_by` columns (default: all)."""
    hot_keys = {} if is_broadcastable(lookup_df) else find_hot_keys(df, [key])[key]
    return salted_join(df, lookup_df, key, how, hot_keys, scatter_by or df.columns)


def two_sided_skew_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two tables that may both be skewed, salting each hot key on its skewed side."""
    hot_keys = find_hot_keys(right, [key])[key]
    if not hot_keys:
        return lookup_join(left, right, key)
    is_hot_on_right = null_safe_isin(key, hot_keys)
    return lookup_join(
        left.filter(~is_hot_on_right), right.filter(~is_hot_on_right), key
    ).unionByName(
        lookup_join(right.filter(is_hot_on_right), left.filter(is_hot_on_right), key)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    hot_keys: KeyFrequencies | None,
    scatter_by: Sequence[str],
) -> DataFrame:
    """Join with hot keys salted: each `df` row gets one salt, and `lookup_df` rows are replicated for every salt."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return the copies that are made of hot rows"
        )
    if not hot_keys:
        return df.join(lookup_df, key, how)
    row_salt = F.pmod(
        source_partition_salt() + F.pmod(hash_columns(scatter_by), _SALT), _SALT
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col(_SALT) - 1))
    total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df)
    salt_counts = {
        value: math.ceil(frequency * total_salts)
        for value, frequency in hot_keys.items()
    }
    df = _with_salt_count(df, key, salt_counts).withColumn(_SALT, row_salt)
    lookup_df = _with_salt_count(lookup_df, key, salt_counts).withColumn(
        _SALT, exploded_salts
    )
    return df.join(lookup_df, [key, _SALT], how).drop(_SALT)


def _with_salt_count(
    df: DataFrame, key: str, salt_counts: Mapping[object, int]
) -> DataFrame:
    """Add the number of salts for each row's key, which is 1 unless the key is hot."""
    key_type = df.schema[key].dataType
    entries = (
        F.struct(F.lit(value).cast(key_type), F.lit(count).cast("bigint"))
        for value, count in salt_counts.items()
    )
    counts = (
        df.sparkSession.range(0, 1, 1, 1)
        .select(F.inline(F.array(*entries)))
        .toDF("_hot", _SALT)
    )
    # Safe to broadcast: there are fewer hot keys than partitions.
    with_counts = df.join(F.broadcast(counts), F.equal_null(key, "_hot"), "left")
    return with_counts.drop("_hot").fillna({_SALT: 1})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union like `union_by_name`, with a leading `label_column` that names each row's source DataFrame."""
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
