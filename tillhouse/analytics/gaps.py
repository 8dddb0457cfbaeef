"""Time gaps between consecutive sales.

Timestamps have one-second precision, and sales are aggregated per second before sorting.
Each window partition covers one day, so it has at most 86,400 rows regardless of sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import seconds_between
from tillhouse.operators.sequences import BlockedWindow
from tillhouse.plans.star import StarSource, open_star, sale_date, sale_year
from tillhouse.plans.tables import DATES, STORES
from tillhouse.storage.scratch import materialize


def next_event_gap(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the seconds from each sale to the next one in the same year, breaking ties by date_uuid."""
    sales = open_star(spark, source)[DATES].select("date_uuid", "complete_timestamp")
    per_second = sales.groupBy("complete_timestamp").agg(
        F.max("date_uuid").alias("date_uuid")
    )
    # Only the last sale in each second has a non-zero gap.
    last_sales = _with_gaps(per_second).selectExpr(
        "date_uuid", "gap", "true AS is_last"
    )
    return sales.join(last_sales, "date_uuid", "left").selectExpr(
        "date_uuid",
        "year(complete_timestamp) AS year",
        "complete_timestamp",
        "if(is_last, gap, 0) AS gap_seconds",
    )


def store_sales_speed(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the mean, exact median and maximum time between sales per store and year."""
    per_second = (
        open_star(spark, source)
        .orders_with({STORES: [], DATES: ["complete_timestamp"]})
        .groupBy("store_code", "complete_timestamp")
        .agg(F.count_distinct("date_uuid").alias("sales"))
    )
    # The exact median buffers one count per distinct gap. Gaps sum to under a year, so fewer than 8,000 are distinct.
    return (
        _with_gaps(per_second, "store_code")
        .selectExpr(
            "store_code",
            "sale_year",
            "stack(2, gap, 1L, 0L, sales - 1) AS (gap, times)",
        )
        .filter("times > 0")
        .groupBy("store_code", "sale_year")
        .agg(
            F.expr("sum(times) AS sale_count"),
            F.expr("try_divide(sum(gap), sum(times) - 1) AS mean_gap_seconds"),
            F.expr("percentile(gap, 0.5, times) AS median_gap_seconds"),
            F.expr("max(gap) AS max_gap_seconds"),
        )
    )


def _with_gaps(per_second: DataFrame, *partition_cols: str) -> DataFrame:
    """Add `sale_year` and `gap`, the seconds until the next sale timestamp with the same `partition_cols` and year."""
    window = BlockedWindow(
        [*partition_cols, "sale_year"], "complete_timestamp", sale_date()
    )
    # Materialize the input because it is read twice: within each day and across day boundaries.
    per_second = materialize(per_second, "seconds").select("*", sale_year())
    per_second = window.following(per_second, "complete_timestamp", "next_sale")
    return per_second.withColumn(
        "gap", seconds_between("complete_timestamp", "next_sale")
    )
