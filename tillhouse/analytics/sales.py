"""Revenue by location, product, period and payment method."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import percent_of
from tillhouse.plans.star import (
    StarSource,
    cast_to_double,
    open_star,
    revenue,
    sale_month,
    sale_year,
    sales_channel,
    total_sales,
    total_units,
)
from tillhouse.plans.tables import CARDS, DATES, PRODUCTS, STORES, USERS
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

WIDE_SALES = "marts/sales"
WIDE_SALES_COLUMNS = (
    "date_uuid",
    "complete_timestamp",
    "sale_year",
    "user_uuid",
    "user_country",
    "card_provider",
    "store_code",
    "store_type",
    "store_country",
    "locality_group",
    "product_code",
    "category",
    "weight_category",
    "product_quantity",
    "product_price",
    "revenue",
)

# Spark's quantile sketch stores doubles, which are accurate to the penny for amounts below this limit.
_FLOAT_EXACT_LIMIT = 10**13


def sales_wide_table(
    spark: SparkSession, source: StarSource, target_dir: str | None = None
) -> DataFrame:
    """Denormalize the star schema into a wide table for analysts and write it partitioned by year."""
    attributes = {
        STORES: [
            "store_type",
            F.col("country_code").alias("store_country"),
            sales_channel(),
        ],
        DATES: ["complete_timestamp"],
        USERS: [F.col("country_code").alias("user_country")],
        CARDS: ["card_provider"],
        PRODUCTS: ["category", "weight_category", "product_price"],
    }
    wide = (
        open_star(spark, source)
        .orders_with(attributes)
        .select("*", sale_year(), revenue().alias("revenue"))
    )
    stored = Warehouse(spark, target_dir).replace(
        WIDE_SALES, wide.selectExpr(*WIDE_SALES_COLUMNS), ["sale_year"]
    )
    return stored.selectExpr(*WIDE_SALES_COLUMNS)


def sales_rollup(spark: SparkSession, source: StarSource) -> DataFrame:
    """Roll up order count, distinct customers and revenue by country, store type and year.

    `detail_level` is the number of columns a row is grouped by, which distinguishes subtotals from null keys.
    """
    rollup_cols = ["country_code", "store_type", "sale_year"]
    attributes = {
        STORES: rollup_cols[:2],
        PRODUCTS: ["product_price"],
        DATES: [sale_year()],
    }
    # Pre-aggregate per customer so the rollup expands customer rows instead of order rows.
    totals = (
        open_star(spark, source)
        .orders_with(attributes)
        .groupBy(*rollup_cols, "user_uuid")
        .agg(F.count("*").alias("orders"), total_sales())
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("detail_level"),
            F.sum("orders").alias("order_count"),
            F.count_distinct("user_uuid").alias("customers"),
            F.sum("total_sales").cast("double").alias("total_sales"),
        )
    )
    return totals.select(
        "detail_level", *rollup_cols, "order_count", "customers", "total_sales"
    )


def top_products_per_country(
    spark: SparkSession, source: StarSource, k: int = 10
) -> DataFrame:
    """Return the top `k` products by revenue for each category and store country."""
    star = open_star(spark, source)
    # Spark also applies the rank limit before the shuffle, so no task receives an entire category.
    rank_window = Window.partitionBy("country_code", "category").orderBy(
        F.desc("sales"), "product_code"
    )
    return (
        star.orders_with({STORES: ["country_code"]})
        .groupBy("country_code", "product_code")
        .agg(total_units())
        .join(
            star[PRODUCTS].select(
                "product_code", "product_name", "category", "product_price"
            ),
            "product_code",
        )
        .withColumn("sales", revenue())
        .filter("sales IS NOT NULL")
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= k)
        .selectExpr(
            "country_code",
            "category",
            "sales_rank",
            "product_code",
            "product_name",
            "double(sales) AS total_sales",
        )
    )


def monthly_sales_growth(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return monthly revenue per country, with year-to-date totals and year-over-year growth."""
    month_index = F.year("sale_month") * 12 + F.month("sale_month")
    ytd_window = Window.partitionBy("country_code", F.year("sale_month")).orderBy(
        "sale_month"
    )
    prior_year_window = (
        Window.partitionBy("country_code").orderBy(month_index).rangeBetween(-12, -12)
    )
    prior = F.col("prior_year_sales")
    monthly_sales = (
        open_star(spark, source)
        .orders_with(
            {
                STORES: ["country_code"],
                PRODUCTS: ["product_price"],
                DATES: [sale_month()],
            }
        )
        .groupBy("country_code", "sale_month")
        .agg(total_sales())
        .filter("total_sales IS NOT NULL")
        .withColumn("prior_year_sales", F.max("total_sales").over(prior_year_window))
        .select(
            "country_code",
            "sale_month",
            "total_sales",
            F.sum("total_sales").over(ytd_window).alias("year_to_date"),
            prior,
            F.when(prior > 0, percent_of(F.col("total_sales") - prior, prior)).alias(
                "growth_percent"
            ),
        )
    )
    return cast_to_double(
        monthly_sales, "total_sales", "year_to_date", "prior_year_sales"
    )


def store_productivity(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each store's revenue per employee and revenue rank within its type, including stores with no orders."""
    star = open_star(spark, source)
    orders = star.orders_with({PRODUCTS: ["product_price"]})
    store_totals = orders.groupBy("store_code").agg(
        F.count("*").alias("orders"), total_sales()
    )
    sales = F.coalesce("total_sales", F.lit(0))
    return (
        star[STORES]
        .join(store_totals, "store_code", "left")
        .select(
            "store_code",
            "store_type",
            "staff_numbers",
            F.coalesce("orders", F.lit(0)).alias("order_count"),
            sales.cast("double").alias("total_sales"),
            F.try_divide(sales.cast("double"), "staff_numbers").alias(
                "sales_per_staff"
            ),
            F.rank()
            .over(Window.partitionBy("store_type").orderBy(sales.desc()))
            .alias("sales_rank"),
        )
    )


def shipping_by_weight_class(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return shipping volume (orders, units and kilograms) by year, sales channel and weight class."""
    attributes = {
        STORES: [sales_channel()],
        PRODUCTS: ["weight_category", "weight_in_kg"],
        DATES: [sale_year()],
    }
    return (
        open_star(spark, source)
        .orders_with(attributes)
        .filter("product_quantity > 0")
        .groupBy("sale_year", "locality_group", "weight_category")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("product_quantity").alias("units"),
            F.expr("sum(product_quantity * weight_in_kg) AS total_kg"),
        )
    )


def sales_by_card_provider(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return revenue by customer country and card provider."""
    country_total = F.sum("total_sales").over(Window.partitionBy("country_code"))
    totals = (
        open_star(spark, source)
        .orders_with(
            {
                PRODUCTS: ["product_price"],
                USERS: ["country_code"],
                CARDS: ["card_provider"],
            }
        )
        .groupBy("country_code", "card_provider")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("card_number").alias("cards_used"),
            total_sales(),
        )
        .withColumn("percentage_of_country", percent_of("total_sales", country_total))
    )
    return cast_to_double(totals, "total_sales")


def approx_order_value_quantiles(
    spark: SparkSession,
    source: StarSource,
    levels: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate order value quantiles per store type, with a relative rank error of about 1 / `accuracy`."""
    orders = open_star(spark, source).orders_with(
        {STORES: ["store_type"], PRODUCTS: ["product_price"]}
    )
    values = orders.select(
        F.col("store_type").alias("sold_in"), revenue().alias("value")
    )
    estimates = materialize(
        values.groupBy(F.col("sold_in").alias("store_type"))
        .agg(
            F.count("value").alias("value_count"),
            F.percentile_approx("value", list(levels), accuracy).alias("found"),
        )
        .selectExpr(
            "store_type", "value_count", "posexplode(found) AS (place, order_value)"
        )
        .withColumn(
            "quantile_level", F.get(F.lit(list(levels)), "place").cast("decimal(3,2)")
        )
        .select("store_type", "quantile_level", "value_count", "order_value"),
        "quantiles",
    )
    is_inexact = F.abs("order_value") >= _FLOAT_EXACT_LIMIT
    inexact = estimates.filter(is_inexact)
    return (
        estimates
        if inexact.isEmpty()
        else estimates.filter(~is_inexact).union(_refine_estimates(inexact, values))
    )


def _refine_estimates(estimates: DataFrame, values: DataFrame) -> DataFrame:
    """Replace each estimate with the exact value nearest the target rank among those that cast to the same double."""
    group_cols = ["store_type", "quantile_level", "value_count"]
    joined = values.join(
        estimates,
        F.expr("sold_in <=> store_type AND double(value) <= double(order_value)"),
    )
    counts = joined.groupBy(
        *group_cols,
        F.expr("if(double(value) = double(order_value), value, NULL) AS real"),
    ).count()
    rank = F.sum("count").over(Window.partitionBy(*group_cols).orderBy("real"))
    refined_value = F.expr(
        "coalesce(min(if(rank >= quantile_level * value_count, real, NULL)), max(real))"
    )
    return counts.withColumn("rank", rank).groupBy(*group_cols).agg(refined_value)
