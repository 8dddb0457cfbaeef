"""Build individual star schema tables: clean, cast and enforce keys on one source, then overwrite its table.

Every raw row excluded from the table is quarantined, and nulled values are recorded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.loading.outputs import record_input_files, write_star_table
from tillhouse.plans.star import star_table_name
from tillhouse.plans.tables import (
    CARDS,
    DATES,
    ORDERS,
    PRODUCTS,
    STORES,
    USERS,
    TableSpec,
)
from tillhouse.session import run_concurrently
from tillhouse.storage.warehouse import Snapshot, Warehouse, WrittenTables, merge_writes


def build_dim_users(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the user dimension, one row per user_uuid."""
    return _build_from_extract(spark, USERS, source_dir, target_dir)


def build_dim_cards(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the card dimension, one row per card_number. Card numbers remain strings to preserve leading zeros."""
    return _build_from_extract(spark, CARDS, source_dir, target_dir)


def build_dim_stores(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the store dimension, one row per store_code."""
    return _build_from_extract(spark, STORES, source_dir, target_dir)


def build_dim_products(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the product dimension, with exact prices, weight classes and a removal flag."""
    return _build_from_extract(spark, PRODUCTS, source_dir, target_dir)


def build_dim_dates(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the date dimension. Its grain is one row per sale, not per calendar day."""
    return _build_from_extract(spark, DATES, source_dir, target_dir)


def build_fact_orders(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the fact table from orders that have all five foreign keys. Referential integrity is not checked."""
    return _build_from_extract(spark, ORDERS, source_dir, target_dir)


def build_missing_tables(
    warehouse: Warehouse, source_dir: str, tables: Sequence[TableSpec]
) -> Snapshot:
    """Build any of `tables` missing from the warehouse and return the resulting snapshot."""
    snapshot = warehouse.current()
    missing_tables = [
        table for table in tables if star_table_name(table) not in snapshot
    ]
    if not missing_tables:
        return snapshot
    writes = run_concurrently(
        warehouse.spark,
        lambda table: _write_from_extract(warehouse, table, source_dir),
        missing_tables,
    )
    return warehouse.publish(merge_writes(writes), based_on=snapshot)


def _build_from_extract(
    spark: SparkSession, table: TableSpec, source_dir: str, target_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, target_dir)
    return warehouse.publish(_write_from_extract(warehouse, table, source_dir)).read(
        star_table_name(table)
    )


def _write_from_extract(
    warehouse: Warehouse, table: TableSpec, source_dir: str
) -> WrittenTables:
    raw_df = table.source.read(warehouse.spark, source_dir)
    written = write_star_table(warehouse, table, table.assess(raw_df))
    return (
        record_input_files(warehouse, written, star_table_name(table), raw_df)
        if table is ORDERS
        else written
    )
