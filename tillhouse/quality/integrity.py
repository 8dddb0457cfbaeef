"""Primary key, foreign key and cross-table date consistency checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.operators.joins import union_with_label
from tillhouse.operators.keys import (
    MISSING_KEYS,
    check_keys,
    find_repeated_keys,
    with_missing_keys,
)
from tillhouse.operators.screening import get_valid_rows
from tillhouse.plans.star import StarSource, open_star, sale_date
from tillhouse.plans.tables import (
    CARDS,
    DATES,
    DIMENSIONS,
    ORDERS,
    PRIMARY_KEYS,
    PRODUCTS,
    STORES,
    TABLES,
    USERS,
    TableSpec,
    read_extracts,
)


def integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the five primary and five foreign keys on the typed rows, before key enforcement."""
    return check_keys(
        _read_typed_tables(spark, source_dir, TABLES), PRIMARY_KEYS, ORDERS.name
    )


def check_primary_key(
    spark: SparkSession, source_dir: str, tables: Sequence[TableSpec] = DIMENSIONS
) -> DataFrame:
    """Check only the dimensions' primary keys, without reading the orders."""
    return check_keys(
        _read_typed_tables(spark, source_dir, tables),
        {table.name: table.key for table in tables},
    )


def check_foreign_key(
    spark: SparkSession, source_dir: str, parent: TableSpec = PRODUCTS
) -> DataFrame:
    """Check the foreign key from the orders to one dimension, without reading the other four."""
    return check_keys(
        _read_typed_tables(spark, source_dir, [parent, ORDERS]),
        {parent.name: parent.key},
        ORDERS.name,
    )


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate keys in the typed dimensions. A key with one distinct row has only harmless exact duplicates."""
    typed_dfs = _read_typed_tables(spark, source_dir, DIMENSIONS)
    return union_with_label(
        "table_name",
        {
            name: find_repeated_keys(df, PRIMARY_KEYS[name])
            for name, df in typed_dfs.items()
        },
    )


def orphan_orders(spark: SparkSession, source: StarSource) -> DataFrame:
    """List the orders that would violate a foreign key, along with every key that has no dimension match."""
    star = open_star(spark, source)
    checked_df = with_missing_keys(
        star[ORDERS], star.dimensions_by_key(), star.order_keys()
    )
    return checked_df.filter(F.col(MISSING_KEYS) != "")


def unknown_keys(
    spark: SparkSession, source: StarSource, parent: TableSpec = PRODUCTS
) -> DataFrame:
    """List the foreign key values missing from one dimension, with the number of orders that reference each."""
    orders_df, dim_df = open_star(spark, source).tables(ORDERS, parent)
    return (
        orders_df.groupBy(parent.key)
        .agg(F.count("*").alias("order_count"))
        .join(dim_df, parent.key, "left_anti")
    )


def sale_date_conflicts(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count, per year, the orders dated before their store, product or user existed, or after their card expired."""
    star = open_star(spark, source)
    sale_date_col = F.col("sale_date")
    attributes = {
        DATES: [sale_date()],
        STORES: ["opening_date"],
        PRODUCTS: ["date_added"],
        USERS: ["join_date"],
        CARDS: ["datetime_expiry_date"],
    }
    # If the dimension row or its date is missing, the rule is null and the order is not counted as checked.
    rules = {
        "before_store_opened": sale_date_col < F.col("opening_date"),
        "before_product_added": sale_date_col < F.col("date_added"),
        "before_user_joined": sale_date_col < F.col("join_date"),
        "after_card_expired": truncate_to_month(sale_date_col)
        > truncate_to_month("datetime_expiry_date"),
    }
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count(is_conflict).alias("checked_orders"),
            F.count_if(is_conflict).alias("conflicts"),
        )
        for name, is_conflict in rules.items()
    ]
    return (
        star.orders_with(attributes, "left")
        .filter(sale_date_col.isNotNull())
        .groupBy(F.year(sale_date_col).alias("sale_year"))
        .agg(F.array(*rule_counts).alias("findings"))
        .select("sale_year", F.inline("findings"))
        .filter("checked_orders > 0")
        .select("rule_name", "sale_year", "checked_orders", "conflicts")
    )


def _read_typed_tables(
    spark: SparkSession, source_dir: str, tables: Sequence[TableSpec]
) -> dict[str, DataFrame]:
    return {
        table.name: get_valid_rows(table.typed(df))
        for table, df in read_extracts(spark, source_dir, tables).items()
    }
