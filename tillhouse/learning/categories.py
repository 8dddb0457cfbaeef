"""Classify new products by name to check their stated category."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.changes.upserts import PRODUCT_VERSION_COLUMNS, validate_product_updates
from tillhouse.functions.columns import collection_literal, quoted
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merging import get_latest_per_key
from tillhouse.operators.screening import get_valid_rows
from tillhouse.plans.star import ExtractStar
from tillhouse.plans.tables import PRODUCTS
from tillhouse.sources.extracts import PRODUCT_UPDATES
from tillhouse.storage.scratch import materialize

# Additive smoothing: the pseudocount given to every word in every category.
SMOOTHING = 0.1


def predict_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict a category for each new product in the updates, training on the catalogue's product names."""
    columns = ["product_code", "product_name", "category"]
    catalogue = materialize(
        ExtractStar(spark, source_dir)[PRODUCTS].select(*columns), "catalogue"
    )
    updates = get_valid_rows(
        validate_product_updates(PRODUCT_UPDATES.read(spark, source_dir))
    )
    new_products = (
        get_latest_per_key(
            updates.select(*columns, *PRODUCT_VERSION_COLUMNS),
            ["product_code"],
            PRODUCT_VERSION_COLUMNS,
        )
        .join(catalogue, "product_code", "left_anti")
        .selectExpr("product_code", "product_name", "category AS stated_category")
    )
    return with_predicted_category(new_products, catalogue)


def with_predicted_category(products: DataFrame, training_data: DataFrame) -> DataFrame:
    """Add `predicted_category` using naive Bayes on the case-insensitive words of `product_name`.

    The vocabulary is not capped: word counts stay in a DataFrame and names are scored with a join.
    Names with only out-of-vocabulary words get the most frequent category. The prediction is null
    if `training_data` is empty.
    """
    word_counts = (
        training_data.select("category", F.explode(_words()).alias("word"))
        .groupBy("word", "category")
        .count()
    )
    word_counts = materialize(word_counts, "words")
    # Per category, the log-likelihood ratio of each observed word relative to an unseen word.
    log_ratios = F.map_from_entries(
        F.collect_list(F.struct("category", F.log1p(F.col("count") / SMOOTHING)))
    )
    vocabulary = materialize(
        word_counts.groupBy("word").agg(log_ratios.alias("lifts")), "words"
    )
    categories = _category_log_probabilities(
        training_data, word_counts, vocabulary.count()
    )

    def score_category(category: Column) -> Column:
        def add_log_likelihood(acc: Column, word_log_ratios: Column) -> Column:
            return (
                acc
                + category["unseen"]
                + F.coalesce(word_log_ratios[category["name"]], F.lit(0.0))
            )

        # Round to remove floating-point differences caused by summation order.
        return F.struct(
            F.round(F.aggregate("known", category["prior"], add_log_likelihood), 9),
            category["name"].alias("name"),
        )

    normalized_products = materialize(
        products.withColumn("_wording", F.array_join(_words(), " ")), "names"
    )
    words = (
        normalized_products.select("_wording")
        .distinct()
        .withColumn("word", F.explode(F.split("_wording", " ")))
    )
    features = (
        lookup_join(words, vocabulary, "word")
        .groupBy("_wording")
        .agg(F.collect_list("lifts").alias("known"))
    )
    best_category = F.array_max(F.transform(categories, score_category))["name"]
    predictions = materialize(
        features.select("_wording", best_category.alias("_best")), "predictions"
    )
    most_frequent_category = F.get(categories, 0)["name"]
    return lookup_join(normalized_products, predictions, "_wording", "left").select(
        *map(quoted, products.columns),
        F.coalesce("_best", most_frequent_category).alias("predicted_category"),
    )


def _category_log_probabilities(
    training_data: DataFrame, word_counts: DataFrame, vocabulary_size: int
) -> Column:
    """Return each category's unnormalized log prior and unseen-word log probability, most frequent category first."""
    word_totals = word_counts.groupBy("category").agg(F.sum("count").alias("words"))
    category_counts = (
        training_data.groupBy("category")
        .count()
        .join(word_totals, "category")
        .orderBy(F.desc("count"), "category")
    )
    log_probabilities = [
        {
            "name": category,
            "prior": math.log(product_count),
            "unseen": -math.log(word_count / SMOOTHING + vocabulary_size),
        }
        for category, product_count, word_count in category_counts.collect()
    ]
    return collection_literal(
        log_probabilities, "array<struct<name: string, prior: double, unseen: double>>"
    )


def _words() -> Column:
    """Tokenize `product_name` into distinct words, or one empty token if it has none.

    Words are uppercased so that 'ß' matches 'SS'.
    """
    words = F.regexp_extract_all(F.upper("product_name"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.when(F.size(words) > 0, F.array_distinct(words)).otherwise(F.lit([""]))
