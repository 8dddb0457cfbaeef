"""Store count and staffing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.star import StarSource, open_star
from tillhouse.plans.tables import STORES


def stores_per_country(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count stores per country. The web store is counted under its own country code."""
    return (
        open_star(spark, source)[STORES]
        .groupBy("country_code")
        .agg(F.count("*").alias("total_stores"))
    )


def stores_per_locality(spark: SparkSession, source: StarSource) -> DataFrame:
    """Rank all localities by store count."""
    counts = (
        open_star(spark, source)[STORES]
        .groupBy("locality")
        .agg(F.count("*").alias("total_stores"))
    )
    return counts.orderBy(F.desc("total_stores"), F.asc_nulls_last("locality"))


def staff_per_country(spark: SparkSession, source: StarSource) -> DataFrame:
    """Return the total headcount per country."""
    return (
        open_star(spark, source)[STORES]
        .groupBy("country_code")
        .agg(F.sum("staff_numbers").alias("total_staff"))
    )
