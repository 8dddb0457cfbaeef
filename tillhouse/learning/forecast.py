"""Demand forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.learning import DEFAULT_CUTOFF
from tillhouse.plans.star import StarSource, open_star, sale_month
from tillhouse.plans.tables import DATES, PRODUCTS
from tillhouse.storage.scratch import materialize

# Exponential decay for category shares: each year's weight relative to the following year.
YEARLY_DECAY = 0.5


def forecast_category_demand(
    spark: SparkSession, source: StarSource, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual orders per category for twelve months, starting with the month of `cutoff`.

    Each forecast is the projected annual total times the category's share times the calendar month's
    share. Trend and seasonality are pooled across categories to stabilize low-volume forecasts.
    """
    start_month = F.lit(cutoff.replace(day=1))
    demand = materialize(
        open_star(spark, source)
        .orders_with({PRODUCTS: ["category"], DATES: [sale_month()]})
        .groupBy("category", "sale_month")
        .agg(F.count("*").alias("orders")),
        "demand",
    )
    years_back = F.floor((F.months_between(start_month, "sale_month") - 1) / 12)
    history = demand.filter(F.col("sale_month") < start_month).withColumn(
        "years_back", years_back
    )
    weighted_orders = F.sum(F.col("orders") * F.pow(F.lit(YEARLY_DECAY), "years_back"))
    totals = history.agg(
        F.sum("orders").alias("orders"),
        weighted_orders.alias("recent_orders"),
        F.array(
            *(
                F.expr(f"coalesce(sum(if(years_back = {lag}, orders, 0)), 0)")
                for lag in range(3)
            )
        ).alias("years"),
    ).first()

    share = F.try_divide(weighted_orders, F.lit(totals.recent_orders))
    category_shares = history.groupBy("category").agg(share.alias("share"))
    seasonal_totals = history.groupBy(F.month("sale_month").alias("season")).agg(
        F.sum("orders").alias("season_orders")
    )
    # Add-one smoothing avoids a zero forecast for calendar months with no history.
    seasonal_share = (F.coalesce("season_orders", F.lit(0)) + 1) / (
        (totals.orders or 0) + 12
    )
    return (
        category_shares.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .withColumn("sale_month", F.add_months(start_month, F.col("ahead")))
        .join(seasonal_totals, F.month("sale_month") == F.col("season"), "left")
        .join(demand, ["category", "sale_month"], "left")
        .select(
            "category",
            "sale_month",
            (
                _forecast_next_total(*totals.years)
                * F.coalesce("share", F.lit(0))
                * seasonal_share
            ).alias("forecast_orders"),
            F.coalesce("orders", F.lit(0)).alias("actual_orders"),
        )
    )


def _forecast_next_total(
    orders_lag_1: int, orders_lag_2: int, orders_lag_3: int
) -> float:
    """Return last year's orders plus the mean year-over-year change across up to three years of sales history."""
    trend = (
        (orders_lag_1 - orders_lag_3) / 2
        if orders_lag_3
        else orders_lag_1 - orders_lag_2 if orders_lag_2 else 0
    )
    return max(orders_lag_1 + trend, 0)
