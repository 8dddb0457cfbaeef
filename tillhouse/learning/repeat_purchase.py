"""Repeat purchase prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.learning import DEFAULT_CUTOFF
from tillhouse.plans.star import StarSource, open_star, sale_date
from tillhouse.plans.tables import DATES, USERS
from tillhouse.storage.scratch import materialize


def predict_repeat_purchase(
    spark: SparkSession, source: StarSource, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each existing customer's probability of buying in the year from `cutoff`, with the actual outcome.

    A logistic regression is trained on a snapshot taken one year earlier, so all training labels
    come from before the cutoff.
    """
    star = open_star(spark, source)
    cutoff_col = F.lit(cutoff)
    purchase_dates = (
        star.orders_with({DATES: [sale_date()]})
        .select("user_uuid", "sale_date")
        .distinct()
    )
    customers = materialize(
        purchase_dates.groupBy("user_uuid")
        .agg(
            _features_and_label_as_of(F.add_months(cutoff_col, -12)).alias(
                "year_before"
            ),
            _features_and_label_as_of(cutoff_col).alias("at_cutoff"),
        )
        .join(star[USERS].select("user_uuid"), "user_uuid"),
        "customers",
    )
    training_df, scoring_df = (
        customers.filter(F.isnotnull(snapshot))
        .select("user_uuid", f"{snapshot}.*")
        .withColumn("features", array_to_vector(F.col("habits")))
        for snapshot in ("year_before", "at_cutoff")
    )

    total, positives = training_df.agg(F.count("*"), F.count_if("bought_again")).first()
    if positives in (0, total):
        # Training needs both classes, so fall back to the smoothed base rate.
        return scoring_df.select(
            "user_uuid",
            F.lit((positives + 1) / (total + 2)).alias("buy_probability"),
            "bought_again",
        )
    estimator = LogisticRegression(regParam=0.01, tol=1e-4)
    model = estimator.fit(
        training_df.withColumn("label", F.col("bought_again").cast("double"))
    )
    probability = vector_to_array(F.col("probability"))[1].alias("buy_probability")
    return model.transform(scoring_df).select("user_uuid", probability, "bought_again")


def _features_and_label_as_of(as_of: Column) -> Column:
    """Aggregate features before `as_of` and a purchase label for the year from it; null if there is no earlier sale."""
    days_ago = F.when(F.col("sale_date") < as_of, F.datediff(as_of, "sale_date"))
    recent_visits = [F.count_if(days_ago <= days) for days in (365, 730)]
    features = [F.min(days_ago), F.max(days_ago), F.count(days_ago), *recent_visits]
    bought_again = F.bool_or(
        (F.col("sale_date") >= as_of) & (F.col("sale_date") < F.add_months(as_of, 12))
    )
    snapshot = F.struct(
        F.array(*map(F.log1p, features)).alias("habits"),
        bought_again.alias("bought_again"),
    )
    return F.when(F.count(days_ago) > 0, snapshot)
