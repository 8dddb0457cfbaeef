"""Sales reports. Each report includes every order that joins to the dimensions it uses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_duration, seconds_between
from tillhouse.functions.measures import percent_of
from tillhouse.plans.star import (
    Star,
    StarSource,
    cast_to_double,
    open_star,
    sales_channel,
    total_sales,
    total_units,
)
from tillhouse.plans.tables import DATES, ORDERS, PRODUCTS, STORES


def best_sales_months(spark: SparkSession, source: StarSource) -> DataFrame:
    """Rank calendar months by total revenue across all years."""
    return _sort_by_sales_desc(
        _sum_sales_by(open_star(spark, source).summary(monthly_totals), "month"),
        "month",
    )


def sales_per_month(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return revenue per calendar month. Months are strings, so '10' sorts before '2'."""
    totals = _sum_sales_by(open_star(spark, source).summary(monthly_totals), "month")
    return cast_to_double(totals, "total_sales").orderBy("month")


def sales_by_year_month(spark: SparkSession, source: StarSource) -> DataFrame:
    """Rank (year, month) pairs by revenue."""
    return _sort_by_sales_desc(
        open_star(spark, source).summary(monthly_totals), "year", "month"
    )


def online_vs_offline(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compare the web store with the physical stores by units sold and number of orders."""
    orders, stores = open_star(spark, source).tables(ORDERS, STORES)
    return (
        orders.groupBy("store_code")
        .agg(total_units(), F.count("*").alias("orders"))
        .join(stores.select("store_code", "locality"), "store_code")
        .groupBy(sales_channel())
        .agg(
            F.sum("product_quantity").alias("product_quantity_count"),
            F.sum("orders").alias("number_of_sales"),
        )
    )


def sales_share_by_store_type(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each store type's revenue and its percentage of total revenue."""
    sales_by_type = _sum_sales_by(
        open_star(spark, source).summary(store_type_totals), "store_type"
    )
    grand_total = sales_by_type.select(F.sum("total_sales")).scalar()
    return cast_to_double(
        sales_by_type.withColumn(
            "percentage_total", percent_of("total_sales", grand_total)
        ),
        "total_sales",
    )


def country_sales_by_store_type(
    spark: SparkSession, source: StarSource, country: str = "DE"
) -> DataFrame:
    """Return revenue per store type for the given country."""
    totals = open_star(spark, source).summary(store_type_totals)
    return cast_to_double(
        totals.filter(F.col("country_code") == country), "total_sales"
    )


def sales_speed(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the mean time between consecutive sales for each year, longest first."""
    return (
        compute_yearly_spans(open_star(spark, source)[DATES])
        .orderBy(mean_gap_seconds().desc_nulls_first(), "year")
        .select("year", format_duration(mean_gap_seconds()).alias("actual_time_taken"))
    )


def compute_yearly_spans(sales: DataFrame) -> DataFrame:
    return compute_sale_spans(sales, F.year("complete_timestamp").alias("year"))


def compute_sale_spans(sales: DataFrame, period: Column) -> DataFrame:
    """Return the sale count and the first and last sale timestamps for each period."""
    return sales.groupBy(period).agg(
        F.count("*").alias("sale_count"),
        F.min("complete_timestamp").alias("first_sale"),
        F.max("complete_timestamp").alias("last_sale"),
    )


def mean_gap_seconds() -> Column:
    """Return the mean seconds between sales. The gaps sum to `last_sale - first_sale`, so no sort is needed."""
    return F.try_divide(
        seconds_between("first_sale", "last_sale"), F.col("sale_count") - 1
    )


def monthly_totals(star: Star) -> DataFrame:
    """Compute exact revenue per year and month."""
    period_cols = ["year", "month"]
    return (
        star.orders_with({PRODUCTS: ["product_price"], DATES: period_cols})
        .groupBy(*period_cols)
        .agg(total_sales())
    )


def store_type_totals(star: Star) -> DataFrame:
    """Compute exact revenue per country and store type.

    Quantities are pre-aggregated by product before joining prices, which avoids shuffling individual orders.
    """
    group_cols = ["country_code", "store_type"]
    products, *_ = star.tables(PRODUCTS, ORDERS, STORES)
    return (
        star.orders_with({STORES: group_cols})
        .groupBy(*group_cols, "product_code")
        .agg(total_units())
        .join(products.select("product_code", "product_price"), "product_code")
        .groupBy(*group_cols)
        .agg(total_sales())
    )


def _sum_sales_by(totals: DataFrame, key: str) -> DataFrame:
    return totals.groupBy(key).agg(F.sum("total_sales").alias("total_sales"))


def _sort_by_sales_desc(totals: DataFrame, *tie_breakers: str) -> DataFrame:
    return cast_to_double(
        totals.orderBy(F.desc_nulls_first("total_sales"), *tie_breakers), "total_sales"
    )
