"""Level-wise frequent itemset mining.

MLlib's FP-growth is not used because it serialises its trees recursively: a single basket of a
few hundred frequent items overflows the stack and crashes the executor.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, union_by_name
from tillhouse.storage.scratch import materialize


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, min_support: float
) -> DataFrame:
    """Return exact (items, basket_count, support) for every frequent itemset in the (basket, item) rows.

    Infrequent items are pruned before baskets are assembled. At most (mean basket size / `min_support`)
    items are frequent, which bounds the size of a basket however many rows it had. Identical baskets
    are then merged into one weighted row, and only a basket's frequent itemsets are extended.
    """
    basket_items = materialize(
        basket_items.toDF("basket", "item").distinct(), "baskets"
    )
    num_baskets = basket_items.select("basket").distinct().count()
    threshold = max(min_baskets, math.ceil(Fraction(str(min_support)) * num_baskets))

    def filter_frequent(candidates: DataFrame) -> DataFrame:
        counts = candidates.groupBy("items").agg(F.sum("weight").alias("basket_count"))
        return materialize(
            counts.filter(F.col("basket_count") >= threshold), "itemsets"
        )

    levels = [
        filter_frequent(basket_items.selectExpr("array(item) AS items", "1L AS weight"))
    ]
    prefixes = _extend_itemsets(
        lookup_join(
            basket_items, levels[0].selectExpr("items[0] AS item"), "item", "left_semi"
        )
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .filter("size(rest) > 1")
        .groupBy("rest")
        .agg(F.count("*").alias("weight"))
        .withColumn("items", F.slice("rest", 1, 0))
    )
    while True:
        prefixes = materialize(prefixes.filter("size(rest) > 0"), "baskets")
        candidates = _extend_itemsets(prefixes)
        level = filter_frequent(candidates)
        if level.isEmpty():
            return union_by_name(levels).withColumn(
                "support", F.try_divide("basket_count", F.lit(num_baskets))
            )
        levels.append(level)
        # The join only prunes, so hash collisions are harmless: an infrequent itemset has no frequent superset.
        items_hash = F.xxhash64("items").alias("label")
        prefixes = lookup_join(
            candidates.select("*", items_hash),
            level.select(items_hash),
            "label",
            "left_semi",
        ).drop("label")


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each itemset with each subsequent item in its basket."""
    return prefixes.selectExpr("*", "posexplode(rest) AS (place, item)").selectExpr(
        "array_append(items, item) AS items",
        "slice(rest, place + 2, size(rest)) AS rest",
        "weight",
    )
