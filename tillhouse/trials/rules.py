"""Column rules, each evaluated on the cleaned values of every column that uses it in the table definitions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.casts import to_flag
from tillhouse.operators import conforming
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.screening import get_valid_rows
from tillhouse.plans.cleaning import AVAILABLE, REMOVED
from tillhouse.plans.tables import TABLES, read_extracts
from tillhouse.trials.values import unpivot_columns, evaluate_rule


def _evaluate_type_rule(
    spark: SparkSession, source_dir: str, rule: conforming.ColumnRule
) -> DataFrame:
    """Return (source_column, clean_value, typed_value, row_count) per distinct value in each column using `rule`."""
    result_dfs = []
    tables_with_rule = [table for table in TABLES if rule in table.cell_rules.values()]
    for table, raw_df in read_extracts(spark, source_dir, tables_with_rule).items():
        columns = [
            col_name
            for col_name, column_rule in table.cell_rules.items()
            if column_rule == rule
        ]
        values_df = unpivot_columns(
            table.name, get_valid_rows(table.clean_without_repeats(raw_df)), columns
        )
        is_text = dict(values_df.dtypes)["raw_value"] == "string"
        result_df = evaluate_rule(
            values_df, partial(rule.apply, is_text=is_text), "typed_value"
        )
        result_dfs.append(
            result_df.withColumn("raw_value", F.col("raw_value").cast("string"))
        )
    return union_by_name(result_dfs).withColumnRenamed("raw_value", "clean_value")


def conform_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform years, months and days, which must be numeric but remain strings."""
    return _evaluate_type_rule(spark, source_dir, conforming.NUMBER_AS_TEXT)


def conform_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform country codes and time-of-day labels without truncating them."""
    return _evaluate_type_rule(spark, source_dir, conforming.LABEL)


def conform_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform names of people, places and store types, truncating them to a fixed maximum length."""
    return _evaluate_type_rule(spark, source_dir, conforming.NAME)


def conform_store_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform store codes in the store dimension and the orders table."""
    return _evaluate_type_rule(spark, source_dir, conforming.STORE_CODE)


def conform_product_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform product codes in the product dimension."""
    return _evaluate_type_rule(spark, source_dir, conforming.PRODUCT_CODE)


def conform_card_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform card numbers in the card dimension and the orders table. Noise characters are not stripped in orders."""
    return _evaluate_type_rule(spark, source_dir, conforming.CARD_NUMBER)


def conform_expiries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform card expiry dates, which remain strings."""
    return _evaluate_type_rule(spark, source_dir, conforming.EXPIRY)


def conform_article_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform EANs, which remain strings to preserve leading zeros."""
    return _evaluate_type_rule(spark, source_dir, conforming.EAN)


def conform_uuids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform UUIDs to a canonical form so that join keys match across tables."""
    return _evaluate_type_rule(spark, source_dir, conforming.UUID)


def conform_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform the five date columns."""
    return _evaluate_type_rule(spark, source_dir, conforming.DATE)


def conform_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform quantities and headcounts, which must fit in a 16-bit SMALLINT."""
    return _evaluate_type_rule(spark, source_dir, conforming.SMALLINT)


def conform_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform coordinates, weights and prices. Prices are returned as doubles here but stored as exact decimals."""
    return union_by_name(
        _evaluate_type_rule(spark, source_dir, rule)
        for rule in (conforming.DOUBLE, conforming.PRICE)
    )


def conform_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform product statuses and derive the `is_removed` flag."""
    statuses_df = _evaluate_type_rule(spark, source_dir, conforming.STATE)
    return statuses_df.withColumn(
        "is_removed", to_flag("typed_value", REMOVED, AVAILABLE)
    )
