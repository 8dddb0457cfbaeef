"""Reports on data lost between the raw extracts and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import percent_of
from tillhouse.operators.conforming import get_nulled_values
from tillhouse.operators.joins import union_by_name, union_with_label
from tillhouse.operators.keys import MISSING_KEYS, with_missing_keys
from tillhouse.operators.screening import REASON, all_present, rejected
from tillhouse.plans.star import ExtractStar, cast_to_double, total_sales, total_units
from tillhouse.plans.tables import (
    CARDS,
    DATES,
    DIMENSIONS,
    ORDERS,
    PRODUCTS,
    STORES,
    USERS,
    read_extracts,
)
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

CLEANING_QUARANTINE = "quarantine/cleaning"

# Reasons an order with non-null keys and a known product can still be orphaned, in order of precedence.
_ORPHAN_OUTCOMES = {
    DATES: "no_date",
    STORES: "no_store",
    USERS: "no_user",
    CARDS: "no_card",
}


def quarantine_rejects(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write every raw row that cleaning rejects to one quarantine table, with the first rule it fails."""
    raw_dfs = read_extracts(spark, source_dir, DIMENSIONS)
    rejected_df = union_by_name(
        rejected(table.clean(df), table.source.name, table.key)
        for table, df in raw_dfs.items()
    )
    return Warehouse(spark, target_dir).replace(CLEANING_QUARANTINE, rejected_df)


def reject_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the percentage of each extract's rows accepted or rejected, by reason. Orphans are not checked."""
    raw_dfs = read_extracts(spark, source_dir)
    reason_dfs = {
        table.source.name: table.assess(df).select(REASON)
        for table, df in raw_dfs.items()
    }
    return (
        union_with_label("source_table", reason_dfs)
        .groupBy("source_table", F.coalesce(REASON, F.lit("accepted")).alias("outcome"))
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "percentage",
            percent_of(
                "row_count", F.sum("row_count").over(Window.partitionBy("source_table"))
            ),
        )
    )


def audit_invalid_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List, per table and column, each value that type casting sets to null and how often it occurs."""
    nulled_dfs = {
        table.name: get_nulled_values(table.typed(df))
        for table, df in read_extracts(spark, source_dir).items()
    }
    invalid_values_df = union_with_label("table_name", nulled_dfs)
    return invalid_values_df.groupBy(*invalid_values_df.columns).agg(
        F.count("*").alias("row_count")
    )


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile all raw orders: total the order count, units and revenue by outcome (published or reject reason).

    Orders are pre-aggregated by product and key violation before pricing, so only keys and sums enter the joins.
    """
    star = ExtractStar(spark, source_dir)
    orders_df = ORDERS.conform(
        ORDERS.source.read(spark, source_dir).select(*ORDERS.source.columns)
    )
    aggregated_df = (
        with_missing_keys(
            orders_df, {table.key: star[table] for table in _ORPHAN_OUTCOMES}
        )
        .groupBy(
            PRODUCTS.key,
            MISSING_KEYS,
            all_present(ORDERS.foreign_keys).alias("has_keys"),
        )
        .agg(F.count("*").alias("orders"), total_units())
    )

    outcome = F.when(~F.col("has_keys"), "null_key").when(
        F.isnull("in_catalogue"), "no_product"
    )
    for table, label in _ORPHAN_OUTCOMES.items():
        outcome = outcome.when(F.find_in_set(F.lit(table.key), MISSING_KEYS) > 0, label)
    product_attributes = {
        PRODUCTS: [F.lit(True).alias("in_catalogue"), "product_price"]
    }
    totals_df = (
        star.enrich(materialize(aggregated_df, "summary"), product_attributes, "left")
        .groupBy(outcome.otherwise("published").alias("outcome"))
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("product_quantity").alias("total_quantity"),
            total_sales(),
        )
    )
    return cast_to_double(totals_df, "total_sales")
