"""The third stage: produce and store all ten reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.loading.building import build_missing_tables
from tillhouse.operators.profiling import count_tables
from tillhouse.plans.star import Star, StoredStar
from tillhouse.plans.tables import DATES, ORDERS, PRODUCTS, STORES
from tillhouse.reports import sales, stores
from tillhouse.session import run_concurrently
from tillhouse.storage.warehouse import Warehouse, WrittenTables, merge_writes

REPORTS = (
    stores.stores_per_country,
    stores.stores_per_locality,
    sales.best_sales_months,
    sales.sales_per_month,
    sales.online_vs_offline,
    sales.sales_share_by_store_type,
    sales.sales_by_year_month,
    stores.staff_per_country,
    sales.country_sales_by_store_type,
    sales.sales_speed,
)


def report_table_name(report_name: str) -> str:
    return f"reports/{report_name}"


def run_all_reports(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run every report on one state of the stored star, and replace the stored reports together.

    `source_dir` is a warehouse, or a folder of extracts from which the typed tables are first built
    in scratch space. Returns each report's name, number and row count.
    """
    warehouse = Warehouse(spark, target_dir)
    edition = Warehouse(spark, source_dir).current()
    if not edition.tables:
        edition = build_missing_tables(
            Warehouse(spark), source_dir, [ORDERS, STORES, PRODUCTS, DATES]
        )
    star = StoredStar(edition)
    star.keep(sales.monthly_totals, sales.store_type_totals)

    def write(report: Callable[[SparkSession, Star], DataFrame]) -> WrittenTables:
        # A report has at most a row per store or month. A single file keeps those rows in order.
        return warehouse.write(
            report_table_name(report.__name__), report(spark, star).coalesce(1)
        )

    published = warehouse.publish(merge_writes(run_concurrently(spark, write, REPORTS)))
    names = [report.__name__ for report in REPORTS]
    counts = count_tables(
        "report_name",
        {
            name: {"row_count": published.read(report_table_name(name))}
            for name in names
        },
    )
    number = F.array_position(F.lit(names), F.col("report_name")).cast("int")
    return counts.select("report_name", number.alias("report_number"), "row_count")
