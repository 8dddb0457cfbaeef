"""Enforcement and validation of primary and foreign key constraints.

Primary keys are always enforced the same way: rows with a null key are removed, identical rows are
deduplicated, and a key with conflicting rows is removed entirely, since the correct row is unknown.
Rows that share a key are compared by 64-bit hash, which misses one conflict in 10^19.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import hash_columns, quoted, to_struct
from tillhouse.functions.packing import packed
from tillhouse.operators.joins import lookup_join, union_by_name, star_join
from tillhouse.operators.screening import (
    DUPLICATE,
    RAW,
    REASON,
    all_present,
    data_columns,
    repartition_tracked,
    validate_rows,
    reject_duplicates_within_partitions,
    apply_without_raw_copy,
)
from tillhouse.operators.skew import (
    find_hot_keys,
    null_safe_isin,
    is_broadcastable,
    source_partition_salt,
)
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize

MISSING_KEYS = "missing_keys"
# An orphan row's rejection reason is this prefix followed by its missing keys.
ORPHAN_PREFIX = "orphan:"

_COMBINATION = "_combination"


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key`, dropping null and conflicting keys, for callers that need no quarantine.

    This is a single aggregation, so duplicates are combined before the shuffle, and Spark prunes
    every column that the caller does not use from the shuffle.
    """
    first_values = [
        F.expr(f"first({quoted(name)}) AS {quoted(name)}")
        for name in df.columns
        if name != key
    ]
    return (
        df.filter(F.isnotnull(key))
        .withColumn("_content", hash_columns(df.columns))
        .groupBy(key)
        .agg(F.expr("min(_content) = max(_content) AS _agree"), *first_values)
        .filter("_agree")
        .selectExpr(*map(quoted, df.columns))
    )


def reject_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reject tracked rows with a null in any of `keys`, with the reason null_key."""
    return validate_rows(df, null_key=all_present(keys))


def enforce_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Enforce `key` as a primary key, rejecting tracked rows as null_key, conflicting_key or duplicate.

    Rows that share a key are compared in one window partition. Rejected rows are salted and hot keys
    are pre-deduplicated, so no window partition is large.
    """
    hot_keys = [value for value in find_hot_keys(df, [key])[key] if value is not None]
    df = reject_null_keys(df, [key])
    if hot_keys:
        df = _prededuplicate_hot_keys(df, key, hot_keys)

    row_hash = hash_columns(data_columns(df))
    ordered_window = Window.partitionBy(key, "_slice").orderBy(RAW)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rules = {
        "conflicting_key": F.min(row_hash).over(full_window)
        == F.max(row_hash).over(full_window),
        DUPLICATE: F.row_number().over(ordered_window) == 1,
    }
    df = repartition_tracked(
        df.withColumn("_slice", F.when(F.isnotnull(REASON), source_partition_salt())),
        key,
        "_slice",
    )
    return apply_without_raw_copy(
        df, lambda compact_df: validate_rows(compact_df, **rules)
    ).drop("_slice")


def _prededuplicate_hot_keys(df: DataFrame, key: str, hot_keys: Sequence) -> DataFrame:
    """Reject hot keys with conflicting rows, and deduplicate the other hot keys within each source partition."""
    row_hash = hash_columns(data_columns(df))
    key_checks = (
        df.filter(F.isnull(REASON) & null_safe_isin(key, hot_keys))
        .groupBy(key)
        .agg((F.min(row_hash) == F.max(row_hash)).alias("agree"))
        .collect()
    )
    df = validate_rows(
        df,
        conflicting_key=~null_safe_isin(
            key, [value for value, identical in key_checks if not identical]
        ),
    )
    duplicate_keys = [value for value, identical in key_checks if identical]
    return (
        reject_duplicates_within_partitions(
            df, [key, REASON], F.isnull(REASON) & null_safe_isin(key, duplicate_keys)
        )
        if duplicate_keys
        else df
    )


def find_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return (key_value, row_count, distinct_rows) for each non-null key that occurs more than once."""
    return (
        df.filter(F.isnotnull(key))
        .groupBy(F.col(key).alias("key_value"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(to_struct(df.columns)).alias("distinct_rows"),
        )
        .filter("row_count > 1")
    )


def with_missing_keys(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    stand_in: DataFrame | None = None,
) -> DataFrame:
    """Add `missing_keys`, a comma-separated list of the key columns with no match in their dimension.

    It is an empty string when all keys match. Each dimension must be unique on its key. `stand_in` is
    a cheaper proxy for `fact` that must contain all of its key combinations.

    Large dimensions are anti-joined with the fact's distinct keys, and only the unmatched keys are
    joined back to the fact. However many there are, the fact rows are shuffled at most once.
    """
    fact_keys = stand_in or fact
    large_dim_keys = [
        key for key, df in dimensions.items() if not is_broadcastable(df.select(key))
    ]

    def find_unmatched_keys(key: str) -> DataFrame:
        return materialize(
            fact_keys.select(key).distinct().join(dimensions[key], key, "left_anti"),
            "lacking",
        )

    unmatched = dict(
        zip(
            large_dim_keys,
            run_concurrently(fact.sparkSession, find_unmatched_keys, large_dim_keys),
        )
    )
    markers = {
        key: unmatched.get(key, df).selectExpr(key, f"true AS _in_{key}")
        for key, df in dimensions.items()
    }
    large_unmatched = {
        key: df for key, df in unmatched.items() if not is_broadcastable(markers[key])
    }
    if len(large_unmatched) == 1:
        # Joining on that key directly takes only one shuffle, so no composite key is needed.
        large_unmatched = {}
    marked = star_join(
        fact,
        {key: df for key, df in markers.items() if key not in large_unmatched},
        "left",
        fact_keys,
    )
    if large_unmatched:
        composite_key = F.unhex(F.md5(F.to_json(to_struct(large_unmatched))))
        orphan_keys = _find_key_combinations(
            fact_keys.withColumn(_COMBINATION, composite_key), large_unmatched
        )
        marked = lookup_join(
            marked.withColumn(_COMBINATION, composite_key),
            orphan_keys,
            _COMBINATION,
            "left",
            [_COMBINATION],
        )

    def build_missing_predicate(key: str) -> str:
        return (
            f"{key} IS NULL OR _in_{key}" if key in unmatched else f"_in_{key} IS NULL"
        )

    missing_sql = ", ".join(
        f"if({build_missing_predicate(key)}, '{key}', NULL)" for key in dimensions
    )
    return marked.selectExpr(
        *map(quoted, fact.columns), f"concat_ws(',', {missing_sql}) AS {MISSING_KEYS}"
    )


def _find_key_combinations(
    fact_keys: DataFrame, values: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the key combinations that contain any of `values`, with a marker for each matching key column."""
    matches = union_by_name(
        lookup_join(
            fact_keys.select(key, _COMBINATION), df, key, "left_semi"
        ).selectExpr(_COMBINATION, f"true AS _in_{key}")
        for key, df in values.items()
    )
    markers = [F.max(f"_in_{key}").alias(f"_in_{key}") for key in values]
    return materialize(matches.groupBy(_COMBINATION).agg(*markers), "lacking")


def reject_orphans(df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Reject tracked rows with a key that its dimension lacks, for a reason like 'orphan:user_uuid'."""
    orphan_reason = F.when(
        F.col(MISSING_KEYS) != "", F.concat(F.lit(ORPHAN_PREFIX), MISSING_KEYS)
    )
    checked = apply_without_raw_copy(
        df, lambda compact_df: with_missing_keys(compact_df, dimensions)
    )
    return checked.withColumn(REASON, F.coalesce(REASON, orphan_reason)).drop(
        MISSING_KEYS
    )


def check_keys(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, str],
    fact: str | None = None,
) -> DataFrame:
    """Check the primary key of each table in `primary_keys`, and the same column of `fact` as its foreign key.

    Returns (table_name, column_name, key_type, row_count, null_keys, violations, ok). A primary key
    has one violation per duplicated value. A foreign key has one per fact row that has no null keys
    but no parent, and also fails if the referenced primary key does. Null keys are counted, but are
    not violations.

    All keys are checked by counting values on both sides: one scan per table, and no join.
    """
    keys = list(primary_keys.values())
    occurrences = [
        tables[name].selectExpr(
            f"{index} AS key_no", f"CAST({key} AS string) AS value", "1 AS parent"
        )
        for index, (name, key) in enumerate(primary_keys.items())
    ]
    if fact is not None:
        values = F.array(*(F.col(key).cast("string") for key in keys))
        occurrences.append(
            tables[fact]
            .select(
                values.alias("key_values"),
                all_present(keys).cast("int").alias("complete"),
            )
            .selectExpr(
                "posexplode_outer(key_values) AS (key_no, value)",
                "1 AS child",
                "complete",
            )
        )
    # Add a row of zeros per key so that empty tables are reported too.
    placeholders = occurrences[0].sparkSession.range(len(keys), numPartitions=1)
    occurrences.append(
        placeholders.selectExpr(
            "CAST(id AS int) AS key_no", "0 AS parent", "0 AS child", "0 AS complete"
        )
    )

    sums = [
        F.expr(f"sum(coalesce({counter}, 0)) AS {counter}")
        for counter in ("parent", "child", "complete")
    ]
    totals = (
        union_by_name(occurrences)
        .withColumn("value", packed("value"))
        .groupBy("key_no", "value")
        .agg(*sums)
        .groupBy("key_no")
        .agg(
            F.expr("sum(parent) AS parent_rows"),
            F.expr("sum(if(value IS NULL, parent, 0)) AS parent_nulls"),
            F.expr("count_if(value IS NOT NULL AND parent > 1) AS repeated"),
            F.expr("sum(child) AS child_rows"),
            F.expr("sum(if(value IS NULL, child, 0)) AS child_nulls"),
            F.expr("sum(if(parent = 0, complete, 0)) AS orphans"),
        )
        .withColumns(
            {
                "dimension": F.get(F.lit(list(primary_keys)), "key_no"),
                "fact": F.lit(fact).cast("string"),
                "key": F.get(F.lit(keys), "key_no"),
            }
        )
    )
    return totals.selectExpr(
        """stack(2, dimension, key, 'primary', parent_rows, parent_nulls, repeated, repeated = 0,
                    fact, key, 'foreign', child_rows, child_nulls, orphans, repeated = 0 AND orphans = 0)
           AS (table_name, column_name, key_type, row_count, null_keys, violations, ok)"""
    ).filter("table_name IS NOT NULL")
