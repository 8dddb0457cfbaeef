"""Product recommendations.

A product's score for a customer is the probability that their next purchase is in its category,
times the product's share of that category's buyers. The ranking within a category is therefore the
same for every customer, so the best candidates come from the top of a few bestseller lists. Scanning
only the required ranks gives the exact top k without a customer-product cross join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.learning import DEFAULT_CUTOFF
from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.operators.sequences import BlockedWindow
from tillhouse.plans.star import StarSource, open_star, sale_date
from tillhouse.plans.tables import DATES, PRODUCTS, USERS
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

# Weight, in purchases, of the global prior used to smooth each customer's category preferences.
PRIOR_PURCHASES = 5.0

# Key of the bestseller list across all products. Cleaning rejects this value as a category name.
_GLOBAL_LIST = "*"
# Number of hash buckets for equally popular products, so that a large tie is not sorted in a single task.
_TIE_BUCKETS = 256
# Maximum number of ranks in a list that one task scans for one customer.
_PLACES_PER_STRETCH = 10_000
# Number of ranks in a list's head. Customers who need deeper ranks are split across tasks, with the same result.
_HEAD_PLACES = 500


def recommend_products(
    spark: SparkSession, source: StarSource, k: int = 10, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend to each customer `k` products that others bought before `cutoff` and they did not."""
    purchases = (
        open_star(spark, source)
        .orders_with({DATES: [sale_date()], PRODUCTS: ["category"], USERS: []})
        .filter((F.col("product_quantity") > 0) & (F.col("sale_date") < cutoff))
    )
    return recommend(purchases, k)


def recommend(purchases: DataFrame, k: int) -> DataFrame:
    """For rows of (user_uuid, product_code, its category), give (user_uuid, list_rank, product_code, score).

    Most customers need only the heads of the lists, which are few enough to be handed to every task.
    Their candidates are made, scored and ranked in one place, and never shuffled.
    """
    owned = materialize(
        purchases.select("user_uuid", "product_code", "category").distinct(), "owned"
    )
    owned_by_list = owned.withColumn(
        "list", F.explode(F.array("category", F.lit(_GLOBAL_LIST)))
    )
    bestsellers = _rank_bestsellers(owned_by_list)
    top_sellers = materialize(
        bestsellers.filter(F.col("rank") <= _HEAD_PLACES).repartition("list"),
        "bestsellers",
    )
    profiles = materialize(
        _build_customer_profiles(owned_by_list, top_sellers), "tastes"
    )
    is_heavy_buyer = (F.col("list") == _GLOBAL_LIST) & (
        F.col("owned") + k > _HEAD_PLACES
    )
    heavy_buyers = materialize(
        profiles.filter(is_heavy_buyer).select("user_uuid"), "tastes"
    )

    def join_heavy_buyers(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, heavy_buyers, "user_uuid", how)

    regular_scores = _score_candidates(
        _unowned_top_ranks(join_heavy_buyers(profiles, "left_anti"), k), top_sellers
    )
    heavy_scores = _score_candidates(
        _candidate_ranks(join_heavy_buyers(profiles, "left_semi"), k), bestsellers
    )
    heavy_scores = heavy_scores.join(
        join_heavy_buyers(owned, "left_semi"),
        ["user_uuid", "product_code"],
        "left_anti",
    )
    return union_by_name([_best(regular_scores, k), _best(heavy_scores, k)])


def _list_scoped_key(column: str) -> Column:
    return F.concat_ws("#", "list", column)


def _rank_bestsellers(owned_by_list: DataFrame) -> DataFrame:
    """Rank each list's products by buyer count, with their share of that list's purchases and of all purchases."""
    buyer_counts = materialize(
        owned_by_list.groupBy("list", "product_code").agg(F.count("*").alias("buyers")),
        "bestsellers",
    )
    totals = materialize(
        buyer_counts.groupBy("list").agg(F.sum("buyers").alias("total")), "bestsellers"
    )
    block = F.struct(-F.col("buyers"), F.pmod(F.hash("product_code"), _TIE_BUCKETS))
    popularity_window = BlockedWindow(["list"], "order", block)
    ranked = popularity_window.numbered(
        buyer_counts.withColumn("order", F.struct(block, "product_code")), "rank"
    )
    bestsellers = lookup_join(ranked, totals, "list").select(
        "list",
        "rank",
        "product_code",
        F.expr("buyers / total AS share_of_list"),
        (F.col("buyers") / totals.select(F.max("total")).scalar()).alias(
            "share_of_all"
        ),
    )
    return materialize(bestsellers, "bestsellers")


def _build_customer_profiles(
    owned_by_list: DataFrame, top_sellers: DataFrame
) -> DataFrame:
    """Count owned products per customer and list, and collect the ranks of those in `top_sellers`."""
    join_key = _list_scoped_key("product_code").alias("entry")
    return (
        lookup_join(
            owned_by_list.select("user_uuid", "list", join_key),
            top_sellers.select(join_key, "rank"),
            "entry",
            "left",
        )
        .groupBy("user_uuid", "list")
        .agg(F.count("*").alias("owned"), F.collect_list("rank").alias("owned_ranks"))
    )


def _unowned_top_ranks(profiles: DataFrame, k: int) -> DataFrame:
    """Like `_candidate_ranks`, but exclude owned products and keep each customer's ranks in one partition."""
    unowned_ranks = F.array_except(
        F.sequence(F.lit(1), F.col("owned") + k), "owned_ranks"
    )
    return profiles.repartition(
        get_shuffle_partitions(profiles), "user_uuid"
    ).withColumn("rank", F.explode(unowned_ranks))


def _candidate_ranks(profiles: DataFrame, k: int) -> DataFrame:
    """Generate the top `owned + k` ranks per customer and list, so that at least `k` are not already owned."""
    chunk_start = F.explode(
        F.sequence(F.lit(1), F.col("owned") + k, F.lit(_PLACES_PER_STRETCH))
    )
    chunks = profiles.withColumn("first", chunk_start).repartition(
        get_shuffle_partitions(profiles), "user_uuid", "first"
    )
    chunk_end = F.least(F.col("owned") + k, F.col("first") + _PLACES_PER_STRETCH - 1)
    return chunks.withColumn("rank", F.explode(F.sequence("first", chunk_end)))


def _score_candidates(candidate_ranks: DataFrame, bestsellers: DataFrame) -> DataFrame:
    """Look up the product at each candidate rank and score it for the customer."""
    # The global list covers the categories in which the customer has no purchases yet.
    affinity = (
        F.when(F.col("list") == _GLOBAL_LIST, 0)
        .otherwise(F.col("owned"))
        .alias("taste")
    )
    score = F.col("taste") * F.col("share_of_list") + PRIOR_PURCHASES * F.col(
        "share_of_all"
    )
    join_key = _list_scoped_key("rank").alias("place")
    product_shares = bestsellers.select(
        join_key, "product_code", "share_of_list", "share_of_all"
    )
    candidates = lookup_join(
        candidate_ranks.select("user_uuid", affinity, join_key), product_shares, "place"
    )
    return candidates.select("user_uuid", "product_code", score.alias("score"))


def _best(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` products per customer. A product that appears in two lists keeps its higher score."""
    score_window = Window.partitionBy("user_uuid").orderBy(
        F.desc("score"), "product_code"
    )
    return (
        candidates.groupBy("user_uuid", "product_code")
        .agg(F.max("score").alias("score"))
        .select(
            "user_uuid",
            F.row_number().over(score_window).alias("list_rank"),
            "product_code",
            "score",
        )
        .filter(F.col("list_rank") <= k)
    )
