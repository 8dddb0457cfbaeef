"""A summary table of monthly sales per store, updated incrementally from order deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.loading.building import build_missing_tables
from tillhouse.plans.star import StoredStar, cast_to_double, revenue, sale_month
from tillhouse.plans.tables import DATES, ORDERS, PRODUCTS
from tillhouse.storage.warehouse import Snapshot, Warehouse, WrittenTables

MONTHLY_SALES = "summaries/monthly_sales"


def add_to_monthly_sales(
    spark: SparkSession, source_dir: str, target_dir: str, delivery_id: str
) -> DataFrame:
    """Apply the orders in `source_dir` as one delivery and return the updated summary."""
    warehouse = Warehouse(spark, target_dir)
    build_missing_tables(warehouse, source_dir, [DATES, PRODUCTS])
    apply_order_delivery(warehouse, delivery_id, ORDERS.source.read(spark, source_dir))
    return read_monthly_sales(warehouse)


def apply_order_delivery(
    warehouse: Warehouse, delivery_id: str, raw_orders: DataFrame
) -> bool:
    """Add one delivery of raw orders to the summary, using the warehouse's date and product dimensions.

    Late-arriving orders update their months without rereading earlier deliveries. The delivery ID
    is committed atomically with the new summary, which makes this idempotent: if the delivery was
    already applied, nothing changes and False is returned.
    """
    snapshot = warehouse.current()
    delivery_marker = f"{MONTHLY_SALES}/{delivery_id}"
    if delivery_marker in snapshot.marks:
        return False
    orders = ORDERS.build(ORDERS.source.checked(raw_orders))
    enriched_orders = StoredStar(snapshot).enrich(
        orders, {PRODUCTS: ["product_price"], DATES: [sale_month()]}
    )
    written_tables = write_running_totals(
        snapshot,
        MONTHLY_SALES,
        enriched_orders,
        ["sale_month", "store_code"],
        "order_count",
    )
    warehouse.publish(written_tables, marks={delivery_marker: True}, based_on=snapshot)
    return True


def read_monthly_sales(warehouse: Warehouse) -> DataFrame:
    """Read the current order count and revenue per month and store code."""
    return cast_to_double(warehouse.read(MONTHLY_SALES), "total_sales")


def write_running_totals(
    snapshot: Snapshot,
    table_name: str,
    orders: DataFrame,
    group_keys: Sequence[str],
    count_column: str,
) -> WrittenTables:
    """Add the count and exact revenue of priced orders to the totals in `table_name` and write the result."""
    partial_totals = orders.select(
        *group_keys, F.lit(1).alias(count_column), revenue().alias("total_sales")
    )
    if table_name in snapshot:
        partial_totals = partial_totals.unionByName(snapshot.read(table_name))
    aggregations = F.sum(count_column).alias(count_column), F.sum("total_sales").cast(
        "decimal(38,2)"
    ).alias("total_sales")
    return snapshot.warehouse.write(
        table_name, partial_totals.groupBy(*group_keys).agg(*aggregations)
    )
