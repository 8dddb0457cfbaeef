"""Table profiling statistics. Each function scans a table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.casts import DEFAULT_TEXT_WIDTH
from tillhouse.functions.columns import quoted
from tillhouse.operators.joins import union_by_name

# A HyperLogLog sketch with 2^14 registers estimates a distinct count with a standard error below 1%.
SKETCH_BITS = 14


def count_tables(
    label_column: str, tables: Mapping[str, Mapping[str, DataFrame]]
) -> DataFrame:
    """Count the rows of many tables in one query. Outer keys become `label_column` values, inner keys become columns."""
    names = list(tables)
    measures = list(
        dict.fromkeys(
            measure for table_group in tables.values() for measure in table_group
        )
    )
    tagged_dfs = [
        df.selectExpr(f"{index} AS row_no", f"{measures.index(measure)} AS measure_no")
        for index, table_group in enumerate(tables.values())
        for measure, df in table_group.items()
    ]
    # Add an uncounted placeholder row per name so that a name whose tables are all empty still reports zeros.
    placeholders = tagged_dfs[0].sparkSession.range(len(names), numPartitions=1)
    tagged_dfs.append(
        placeholders.selectExpr("CAST(id AS int) AS row_no", "-1 AS measure_no")
    )
    counts = [
        F.expr(f"count_if(measure_no = {index}) AS {measure}")
        for index, measure in enumerate(measures)
    ]
    return (
        union_by_name(tagged_dfs)
        .groupBy("row_no")
        .agg(*counts)
        .select(F.get(F.lit(names), "row_no").alias(label_column), *measures)
    )


def compute_column_statistics(
    df: DataFrame, statistics: Mapping[str, str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per column with its name, type and `statistics`, each given as a SQL aggregate of `{column}`."""
    columns = list(df.columns if columns is None else columns)
    dtypes = dict(df.dtypes)
    statistic_arrays = [
        F.expr(
            f"array({', '.join(aggregate.format(column=quoted(name)) for name in columns)}) AS {statistic}"
        )
        for statistic, aggregate in statistics.items()
    ]
    schema_arrays = F.lit(columns).alias("column_name"), F.lit(
        [dtypes[name] for name in columns]
    ).alias("data_type")
    return df.agg(*statistic_arrays).select(
        F.inline(F.arrays_zip(*schema_arrays, *statistics))
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return (column_name, data_type, row_count, null_count) for each column."""
    return compute_column_statistics(
        df, {"row_count": "count(*)", "null_count": "count_if({column} IS NULL)"}
    )


def compute_text_widths(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_name, max_length), using the default width for columns with no non-null values."""
    width = f"coalesce(max(length(CAST({{column}} AS string))), {DEFAULT_TEXT_WIDTH})"
    return compute_column_statistics(df, {"max_length": width}, columns).drop(
        "data_type"
    )


def compute_approx_profile(df: DataFrame, null_sentinel: str) -> DataFrame:
    """Return (column_name, row_count, null_count, sentinel_count, approx_distinct) without shuffling any values.

    Values are hashed first because the sketch supports only a few types and ignores empty strings.
    """
    statistics = {
        "row_count": "count(*)",
        "null_count": "count_if({column} IS NULL)",
        "sentinel_count": f"count_if(CAST({{column}} AS string) = {null_sentinel!r})",
        "approx_distinct": "hll_sketch_estimate(hll_sketch_agg("
        f"if({{column}} IS NULL, NULL, xxhash64({{column}})), {SKETCH_BITS}))",
    }
    return compute_column_statistics(df, statistics).drop("data_type")
