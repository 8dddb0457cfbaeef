"""Customer analytics: lifetime value, retention, entity resolution and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.profiling import SKETCH_BITS
from tillhouse.operators.similarity import find_similar_pairs
from tillhouse.plans.star import (
    StarSource,
    open_star,
    sale_date,
    sale_month,
    sale_year,
    total_sales,
)
from tillhouse.plans.tables import DATES, ORDERS, PRODUCTS, STORES, USERS
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

CUSTOMER_SKETCHES = "summaries/customer_sketches"


def customer_value(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return each user's sale count, spend, first and last sale, and recency in days as of the latest sale overall."""
    star = open_star(spark, source)
    purchases = (
        star.orders_with({PRODUCTS: ["product_price"], DATES: [sale_date()]})
        .groupBy("user_uuid")
        .agg(
            F.count_distinct("date_uuid").alias("sales"),
            total_sales(),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
    )
    customers = materialize(
        star[USERS].select("user_uuid").join(purchases, "user_uuid", "left"),
        "customers",
    )
    return customers.select(
        "user_uuid",
        F.expr("coalesce(sales, 0) AS sale_count"),
        F.expr("double(coalesce(total_sales, 0)) AS total_spend"),
        "first_sale",
        "last_sale",
        F.datediff(customers.select(F.max("last_sale")).scalar(), "last_sale").alias(
            "recency_days"
        ),
    )


def cohort_retention(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return active users and retention rate for each monthly signup cohort, by months since joining."""
    star = open_star(spark, source)
    user_cohorts = star[USERS].select(
        "user_uuid", truncate_to_month("join_date").alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    # Deduplicate to one row per user and month first, so high-volume users do not skew the join.
    active_months = (
        star.orders_with({DATES: [sale_month()]})
        .select("user_uuid", "sale_month")
        .distinct()
    )
    return (
        active_months.join(user_cohorts, "user_uuid")
        .groupBy(
            "cohort_month",
            F.months_between("sale_month", "cohort_month")
            .cast("int")
            .alias("months_since_join"),
        )
        .agg(F.count("*").alias("active_users"))
        .filter("months_since_join >= 0")
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "months_since_join",
            "cohort_size",
            "active_users",
            "active_users / cohort_size AS retention",
        )
    )


def approx_customers_per_store(
    spark: SparkSession, source: StarSource, target_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per store and year. Rows with a null year cover all years.

    The HyperLogLog sketch for each store and year is written to the warehouse, so the sketches can
    later be merged into other groupings without rescanning the orders.
    """
    sketches = (
        open_star(spark, source)
        .orders_with({STORES: [], DATES: [sale_year()]})
        .groupBy("store_code", "sale_year")
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("user_uuid", SKETCH_BITS).alias("customers"),
        )
    )
    # Union the sketch with itself to make the estimate independent of insertion order.
    merged_sketch = F.hll_union_agg("customers")
    estimate = F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch))
    return (
        Warehouse(spark, target_dir)
        .replace(CUSTOMER_SKETCHES, sketches)
        .groupingSets(
            [["store_code", "sale_year"], ["store_code"]], "store_code", "sale_year"
        )
        .agg(
            F.sum("order_count").alias("order_count"),
            estimate.alias("approx_customers"),
        )
    )


def similar_users(
    spark: SparkSession, source: StarSource, max_distance: int = 2
) -> DataFrame:
    """Find user pairs with the same birth date and country whose names are within edit distance `max_distance`."""
    users = open_star(spark, source)[USERS]
    blocking_keys = ["date_of_birth", "country_code"]
    name_cols = ["first_name", "last_name"]
    return find_similar_pairs(
        users, "user_uuid", blocking_keys, name_cols, max_distance
    ).withColumnRenamed("distance", "name_distance")


def linked_customer_groups(spark: SparkSession, source: StarSource) -> DataFrame:
    """Group users into connected components, linked directly or transitively by shared payment cards."""
    user_cards = materialize(
        open_star(spark, source)[ORDERS].select("user_uuid", "card_number").distinct(),
        "payments",
    )
    # Link each card's users to one representative, which needs one edge per user instead of one per pair.
    cardholders = user_cards.groupBy("card_number").agg(
        F.min("user_uuid").alias("holder"), F.count("*").alias("users")
    )
    edges = lookup_join(
        user_cards, cardholders.filter("users > 1"), "card_number"
    ).select("user_uuid", "holder")
    components = find_connected_components(edges).toDF("user_uuid", "root")

    members = materialize(
        user_cards.selectExpr("user_uuid", "0 AS cards")
        .unionByName(cardholders.selectExpr("holder AS user_uuid", "1 AS cards"))
        .groupBy("user_uuid")
        .agg(F.sum("cards").alias("cards"))
        .join(components, "user_uuid", "left")
        .selectExpr("user_uuid", "coalesce(root, user_uuid) AS group_id", "cards"),
        "members",
    )
    sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_users"), F.sum("cards").alias("group_cards")
    )
    return lookup_join(members, sizes, "group_id").select(
        "user_uuid", "group_id", "group_users", "group_cards"
    )


def frequent_baskets(
    spark: SparkSession,
    source: StarSource,
    min_baskets: int = 5,
    min_share: float = 0.0005,
) -> DataFrame:
    """Find frequent itemsets of products that occur in at least `min_baskets` sales with support >= `min_share`."""
    order_lines = (
        open_star(spark, source)
        .orders_with({PRODUCTS: []})
        .filter("product_quantity > 0")
    )
    return find_frequent_itemsets(
        order_lines.select("date_uuid", "product_code"), min_baskets, min_share
    ).selectExpr(
        "array_join(items, ',') AS product_set",
        "size(items) AS set_size",
        "basket_count",
        "support",
    )
