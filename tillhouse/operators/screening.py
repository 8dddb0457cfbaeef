"""Row-level validation that flags invalid rows instead of dropping them.

`with_tracking_columns` adds two columns to a source: the raw row and its rejection reason, which
is null while the row is valid. Later steps preserve the first reason. No rows are dropped, so a
single pass yields both a table and its quarantine, and their row counts always add up to the
source's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted, to_struct
from tillhouse.functions.packing import packed, unpacked
from tillhouse.operators.skew import find_hot_keys, source_partition_salt

RAW = "_raw"
REASON = "_reason"
NULLED = "_nulled"
TRACKING_COLUMNS = (RAW, REASON, NULLED)

DUPLICATE = "duplicate"

_SALT = "_slice"


def with_tracking_columns(source: DataFrame, origin: Sequence[str] = ()) -> DataFrame:
    """Add the tracking columns, preserving any rejection reason already set by a reader.

    `origin` lists lineage columns, which appear only in the quarantine.
    """
    reason = (
        F.col(REASON) if REASON in source.columns else F.expr("CAST(NULL AS string)")
    )
    return source.withColumns(
        {RAW: to_struct(data_columns(source)), REASON: reason}
    ).drop(*origin)


def data_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in TRACKING_COLUMNS]


def validate_rows(df: DataFrame, **rules: Column) -> DataFrame:
    """Reject invalid rows, using the first failed rule's name as the reason. A null result counts as a failure."""
    failure_reasons = [
        F.when(condition, None).otherwise(reason) for reason, condition in rules.items()
    ]
    return df.withColumn(REASON, F.coalesce(REASON, *failure_reasons))


def all_present(columns: Iterable[str], null_sentinel: str | None = None) -> Column:
    """Return a predicate that none of `columns` is null or, cast to string, equal to `null_sentinel`."""
    columns = [quoted(name) for name in columns]
    all_not_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    if null_sentinel is None:
        return all_not_null
    string_values = F.expr(
        f"array({', '.join(f'CAST({name} AS string)' for name in columns)})"
    )
    return all_not_null & ~F.array_contains(string_values, null_sentinel)


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Set the given column values in the rows that match `condition`."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def reject_duplicates(
    df: DataFrame, among: Column, key: str | None = None
) -> DataFrame:
    """Reject as duplicates all but one of each group of identical raw rows that match `among`.

    This reason overrides any other, because only one copy represents the row. Duplicates share
    their `key`, so if one is given, skew detection reads only that column.
    """
    df = df.withColumn("_content", F.xxhash64(RAW))
    if any(find_hot_keys(df, [key or "_content"]).values()):
        df = reject_duplicates_within_partitions(df, ["_content", RAW], among)
        among = among & ~F.col(REASON).eqNullSafe(DUPLICATE)
    return _reject_all_but_first(
        df, ["_content", RAW], among, F.when(~among, source_partition_salt())
    ).drop("_content")


def reject_duplicates_within_partitions(
    df: DataFrame, group_columns: Sequence[str], among: Column
) -> DataFrame:
    """Reject all but one row per group and source partition, so that large groups are deduplicated in parallel."""
    return _reject_all_but_first(df, group_columns, among, source_partition_salt())


def _reject_all_but_first(
    df: DataFrame, group_columns: Sequence[str], among: Column, salt: Column
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*group_columns, _SALT).orderBy(RAW)
    )
    reason = F.when(among & (row_number > 1), DUPLICATE).otherwise(F.col(REASON))
    return df.withColumn(_SALT, salt).withColumn(REASON, reason).drop(_SALT)


def apply_without_raw_copy(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` with the raw copy of unmodified rows set to null, to reduce shuffle size.

    The copy is rebuilt afterwards, so `transform` must not change any data values.
    """
    raw_type = df.schema[RAW].dataType
    if not set(raw_type.names) <= set(df.columns):
        return transform(df)
    rebuilt_raw = to_struct(raw_type.names).try_cast(raw_type.toNullable())
    return transform(df.withColumn(RAW, F.nullif(RAW, rebuilt_raw))).withColumn(
        RAW, F.coalesce(RAW, rebuilt_raw)
    )


def repartition_tracked(df: DataFrame, key: str, *other_keys: str) -> DataFrame:
    """Repartition tracked rows like `df.repartition(key, *other_keys)`, but shuffle fewer bytes.

    A string key is packed for the shuffle, and a raw string value is omitted if it equals the row's
    current value cast to string.
    """
    compact_exprs, restore_exprs = [], []
    for field in df.schema[RAW].dataType:
        name = quoted(field.name)
        raw = f"{RAW}.{name}"
        current = f"CAST({name} AS string)"
        can_omit = (
            field.name in df.columns and field.dataType.simpleString() == "string"
        )
        compact_exprs.append(
            f"if({raw} <=> {current}, NULL, array({raw})) AS {name}"
            if can_omit
            else f"{raw} AS {name}"
        )
        restore_exprs.append(
            f"if({raw} IS NULL, {current}, {raw}[0]) AS {name}"
            if can_omit
            else f"{raw} AS {name}"
        )

    packed_key, unpacked_key = (
        (packed(key), unpacked(key))
        if (key, "string") in df.dtypes
        else (F.col(key), F.col(key))
    )
    return (
        df.withColumns(
            {RAW: F.expr(f"struct({', '.join(compact_exprs)})"), key: packed_key}
        )
        .repartition(unpacked_key, *other_keys)
        .withColumn(key, unpacked_key)
        .withColumn(RAW, F.expr(f"struct({', '.join(restore_exprs)})"))
    )


def get_valid_rows(df: DataFrame) -> DataFrame:
    """Return the valid rows without the tracking columns.

    Predicate pushdown copies the expressions that a filter depends on, which would parse and validate
    every value twice. Including the nondeterministic `spark_partition_id()` blocks the pushdown.
    """
    is_valid = F.expr(f"{REASON} IS NULL AND spark_partition_id() >= 0")
    return df.withColumn(REASON, is_valid).filter(REASON).drop(*TRACKING_COLUMNS)


def quarantine_columns(
    source_name: str, key: str, origin: Sequence[str] = ()
) -> dict[str, Column]:
    """Return the column expressions of the quarantine table. `raw_row` holds all original values as JSON."""
    json_options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return {
        "source_table": F.lit(source_name),
        "reason": F.col(REASON),
        "row_key": F.col(f"{RAW}.{key}").cast("string"),
        "raw_row": F.to_json(RAW, json_options),
        **{name: F.col(f"{RAW}.{name}") for name in origin},
    }


def rejected(
    df: DataFrame, source_name: str, key: str, origin: Sequence[str] = ()
) -> DataFrame:
    """Return one quarantine record for each rejected row."""
    columns = quarantine_columns(source_name, key, origin)
    return df.filter(f"{REASON} IS NOT NULL").select(
        *(value.alias(name) for name, value in columns.items())
    )
