"""Customer segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.customers import customer_value
from tillhouse.plans.star import StarSource

# Log-transform the features so that a few outlier customers do not form their own clusters.
RFM_EXPRESSIONS = {
    "recency_score": "ln(1 + recency_days)",
    "frequency_score": "ln(sale_count)",
    "spend_score": "ln(1 + greatest(total_spend, 0))",
}


def customer_segments(
    spark: SparkSession, source: StarSource, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster buyers with k-means on their standardised recency, frequency and spend."""
    buyers = customer_value(spark, source).filter("sale_count > 0")
    rfm_df = buyers.selectExpr(
        "user_uuid", *(f"{expr} AS {name}" for name, expr in RFM_EXPRESSIONS.items())
    )
    z_scores = _z_score_expressions(rfm_df)
    scaled_df = rfm_df.withColumns(
        {name: z_scores.get(name, F.lit(0.0)) for name in RFM_EXPRESSIONS}
    )
    if not z_scores:
        return scaled_df.withColumn("segment", F.lit(0))
    features_df = scaled_df.withColumn(
        "features", array_to_vector(F.array(*RFM_EXPRESSIONS))
    )
    model = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _z_score_expressions(df: DataFrame) -> dict[str, Column]:
    """Return a z-score expression for each non-constant RFM column."""
    stats_exprs = [
        f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
        for name in RFM_EXPRESSIONS
    ]
    return {
        name: (F.col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(
            RFM_EXPRESSIONS, df.selectExpr(*stats_exprs).first()
        )
        if has_variance
    }
