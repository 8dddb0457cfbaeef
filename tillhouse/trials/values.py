"""Helpers for evaluating a rule on the distinct values of its input columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import union_by_name
from tillhouse.sources.extracts import Extract


def unpivot_columns(
    source_name: str, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` into (source_column, raw_value) rows, including nulls."""
    stack_args = ", ".join(
        f"'{source_name}.{col_name}', {col_name}" for col_name in columns
    )
    return df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (source_column, raw_value)"
    )


def read_raw_cells(
    spark: SparkSession,
    source_dir: str,
    columns_by_extract: Mapping[Extract, Sequence[str]],
) -> DataFrame:
    """Read each extract, apply `unpivot_columns` to the given columns and union the results."""
    return union_by_name(
        unpivot_columns(extract.name, extract.read(spark, source_dir), columns)
        for extract, columns in columns_by_extract.items()
    )


def evaluate_rule(
    df: DataFrame, rule: Callable[[str], Column], output_col: str
) -> DataFrame:
    """Return each distinct row with its `row_count`, and `rule` applied to its last column as `output_col`.

    Rows are aggregated first, so the rule is evaluated once per distinct row.
    """
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("row_count"))
    return counts_df.select(
        *df.columns, rule(df.columns[-1]).alias(output_col), "row_count"
    )
