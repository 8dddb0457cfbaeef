"""Table profiling: row previews, column types, null counts and string widths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import union_with_label
from tillhouse.operators.profiling import (
    count_nulls,
    compute_approx_profile,
    compute_text_widths,
)
from tillhouse.operators.screening import get_valid_rows
from tillhouse.plans.cleaning import NULL_TOKEN
from tillhouse.plans.star import StarSource, open_star
from tillhouse.plans.tables import ORDERS, TABLES, TableSpec, read_extracts


def preview_rows(
    spark: SparkSession, source: StarSource, table: TableSpec = ORDERS, limit: int = 5
) -> DataFrame:
    """Return up to `limit` arbitrary rows of a typed table."""
    return open_star(spark, source)[table].limit(limit)


def column_profile(spark: SparkSession, source: StarSource) -> DataFrame:
    """Report the type and the null count of every column of the six typed tables."""
    typed_dfs = open_star(spark, source).tables(*TABLES)
    return union_with_label(
        "table_name",
        {table.name: count_nulls(df) for table, df in zip(TABLES, typed_dfs)},
    )


def max_text_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the width required by each table's `fitted_columns`, over all typed rows."""
    width_dfs = {
        table.name: compute_text_widths(
            get_valid_rows(table.typed(df)), table.fitted_columns
        )
        for table, df in read_extracts(spark, source_dir).items()
    }
    return union_with_label("table_name", width_dfs)


def approx_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every raw column before a load, with exact missing-value counts and approximate distinct counts."""
    raw_dfs = read_extracts(spark, source_dir)
    return union_with_label(
        "source_table",
        {
            table.source.name: compute_approx_profile(raw_dfs[table], NULL_TOKEN)
            for table in raw_dfs
        },
    )
