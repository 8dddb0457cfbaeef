"""Common listings and aggregations over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_duration, seconds_between
from tillhouse.plans.star import (
    StarSource,
    cast_to_double,
    open_star,
    revenue,
    sale_month,
    total_sales,
)
from tillhouse.plans.tables import CARDS, DATES, ORDERS, PRODUCTS, STORES
from tillhouse.reports.sales import (
    mean_gap_seconds,
    monthly_totals,
    compute_sale_spans,
    compute_yearly_spans,
)


def orders_with_stores(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each order with its store type and location."""
    store_cols = ["store_type", "locality", "country_code"]
    return (
        open_star(spark, source)
        .orders_with({STORES: store_cols})
        .select(*ORDERS.source.columns, *store_cols)
    )


def priced_orders(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the orders included in the monthly reports, with timestamp, price and revenue."""
    orders = open_star(spark, source).orders_with(
        {PRODUCTS: ["product_price"], DATES: ["complete_timestamp"]}
    )
    return orders.select(
        *ORDERS.source.columns,
        "complete_timestamp",
        "product_price",
        revenue().alias("revenue"),
    )


def total_revenue(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return total revenue, the control total for reconciling the monthly reports."""
    return (
        open_star(spark, source)
        .summary(monthly_totals)
        .selectExpr("double(sum(total_sales)) AS total_sales")
    )


def sales_by_category(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return revenue per product category, along with the grand total."""
    orders = open_star(spark, source).orders_with(
        {PRODUCTS: ["category", "product_price"]}
    )
    totals = orders.groupBy("category").agg(total_sales())
    grand_total = totals.select(F.sum("total_sales")).scalar()
    return cast_to_double(
        totals.withColumn("overall_sales", grand_total), "total_sales", "overall_sales"
    )


def sales_by_time_of_day(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return units and revenue by year and time of day."""
    orders = open_star(spark, source).orders_with(
        {PRODUCTS: ["product_price"], DATES: ["year", "time_period"]}
    )
    totals = orders.groupBy("year", "time_period").agg(
        F.sum("product_quantity").alias("units"), total_sales()
    )
    return cast_to_double(totals, "total_sales")


def products_by_revenue(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return every product with at least one order, sorted by revenue descending."""
    orders = open_star(spark, source).orders_with({PRODUCTS: ["product_price"]})
    totals = orders.groupBy("product_code").agg(total_sales())
    return cast_to_double(
        totals.orderBy(F.desc_nulls_first("total_sales"), "product_code"), "total_sales"
    )


def orders_by_size(
    spark: SparkSession, source: StarSource, bulk_from: int = 100
) -> DataFrame:
    """Count orders and units by order size: return, empty, regular, bulk or unknown."""
    units = F.col("product_quantity")
    size = (
        F.when(units < 0, "return")
        .when(units == 0, "empty")
        .when(units < bulk_from, "regular")
    )
    size = (
        size.when(units >= bulk_from, "bulk").otherwise("unknown").alias("order_size")
    )
    orders = open_star(spark, source)[ORDERS]
    return orders.groupBy(size).agg(
        F.count("*").alias("order_count"), F.sum(units).alias("units")
    )


def catalogue_averages(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the mean product price and weight per category, ignoring nulls."""
    mean_price = F.try_divide(
        F.sum("product_price").cast("double"), F.count("product_price")
    )
    products = open_star(spark, source)[PRODUCTS]
    return products.groupBy("category").agg(
        mean_price.alias("mean_price"), F.avg("weight_in_kg").alias("mean_kg")
    )


def cards_per_provider(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count cards per provider, in total and with a valid expiry date."""
    counts = F.count("card_number").alias("cards"), F.count(
        "datetime_expiry_date"
    ).alias("cards_with_expiry")
    return open_star(spark, source)[CARDS].groupBy("card_provider").agg(*counts)


def sales_per_day_of_month(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count sales by day of month. `day` is a string column, so '10' sorts before '2'."""
    return (
        open_star(spark, source)[DATES]
        .groupBy("day")
        .agg(F.count("*").alias("sale_count"))
        .orderBy("day")
    )


def trading_spans(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each year's first and last sale and the seconds between them, to help detect partially loaded years."""
    spans = compute_yearly_spans(open_star(spark, source)[DATES])
    return spans.withColumn("span_seconds", seconds_between("first_sale", "last_sale"))


def monthly_sales_speed(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the mean time between consecutive sales per calendar month as a formatted duration."""
    spans = compute_sale_spans(open_star(spark, source)[DATES], sale_month())
    return spans.select(
        "sale_month",
        "sale_count",
        format_duration(mean_gap_seconds()).alias("actual_time_taken"),
    )
