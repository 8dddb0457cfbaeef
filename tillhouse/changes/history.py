"""Change history: SCD Type 2 product prices and a change log for stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.changes.upserts import validate_product_updates
from tillhouse.functions.columns import to_struct
from tillhouse.functions.dates import truncate_to_month
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.screening import get_valid_rows
from tillhouse.operators.sequences import BlockedWindow
from tillhouse.operators.skew import find_hot_keys, null_safe_isin
from tillhouse.plans.star import ExtractStar, cast_to_double
from tillhouse.plans.tables import DATES, PRODUCTS
from tillhouse.sources.extracts import PRODUCT_UPDATES, STORE_COLUMNS, STORE_RESPONSES
from tillhouse.sources.service import extract_store_records
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

PRICE_HISTORY = "history/product_prices"


def product_price_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write product price and availability as an SCD Type 2 table with [`valid_from`, `valid_to`) intervals.

    The catalogue row is the first version and has a null `valid_from`. Updates are ordered by effective
    time, even if they arrive late. An update that changes neither value does not create a version.
    """
    raw_updates = PRODUCT_UPDATES.read(spark, source_dir)
    state = F.struct("product_price", "is_removed")
    events = (
        union_by_name(
            [
                ExtractStar(spark, source_dir)[PRODUCTS],
                get_valid_rows(validate_product_updates(raw_updates)),
            ]
        )
        .groupBy("product_code", F.col("changed_at").alias("instant"))
        .agg(F.max_by(state, F.struct("update_id")).alias("state"))
    )
    events, window = _build_product_timeline(events, [raw_updates])
    versions = window.previous(events, "state", "before").filter("NOT state <=> before")
    versions = window.numbered(
        window.following(versions, "instant", "valid_to"), "version_no"
    )
    history = versions.selectExpr(
        "product_code",
        "CAST(version_no AS int) AS version_no",
        "state.*",
        "instant AS valid_from",
        "valid_to",
    )
    return Warehouse(spark, target_dir).replace(PRICE_HISTORY, history)


def sales_at_historic_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue at both the price in effect at the time of sale and the catalogue price.

    The as-of join unions sales and price changes into one timeline per product. Joining on product
    and filtering by time would pair every sale of a popular product with every one of its prices.
    """
    star = ExtractStar(spark, source_dir)
    raw_updates = PRODUCT_UPDATES.read(spark, source_dir)
    sales = star.orders_with({DATES: ["complete_timestamp"]}).selectExpr(
        "product_code",
        "complete_timestamp AS instant",
        "product_quantity",
        "1 AS is_order",
    )
    # Wrap the price in a struct so an update to a null price still counts as a change.
    price_changes = get_valid_rows(validate_product_updates(raw_updates)).selectExpr(
        "product_code",
        "changed_at AS instant",
        "update_id",
        "named_struct('price', product_price) AS change",
    )
    events = (
        union_by_name([sales, price_changes])
        .groupBy("product_code", "instant")
        .agg(
            F.count("is_order").alias("orders"),
            F.sum("product_quantity").alias("units"),
            F.max_by("change", "update_id").alias("change"),
        )
    )
    events, window = _build_product_timeline(events, [star.order_keys(), raw_updates])
    effective_change = F.coalesce("change", "earlier_change")
    per_product = (
        window.previous(events, "change", "earlier_change")
        .filter("orders > 0")
        .groupBy("product_code", truncate_to_month("instant").alias("sale_month"))
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("units").alias("units"),
            F.sum(F.when(effective_change.isNull(), F.col("units"))).alias(
                "units_before_changes"
            ),
            F.sum(F.col("units") * effective_change["price"]).alias(
                "sales_after_changes"
            ),
        )
    )
    sales_before = F.expr("sum(units_before_changes * product_price)")
    sales_after = F.sum("sales_after_changes")
    monthly_sales = (
        per_product.join(
            star[PRODUCTS].select("product_code", "product_price"), "product_code"
        )
        .groupBy("sale_month")
        .agg(
            F.sum("orders").alias("order_count"),
            F.expr("sum(units * product_price) AS catalogue_sales"),
            F.coalesce(sales_before + sales_after, sales_before, sales_after).alias(
                "historic_sales"
            ),
        )
    )
    return cast_to_double(monthly_sales, "catalogue_sales", "historic_sales")


def store_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a column-level change log comparing consecutive successful fetches of each store."""
    snapshots = extract_store_records(STORE_RESPONSES.read(spark, source_dir)).select(
        "store_number", "crawl_id", to_struct(["crawl_id", *STORE_COLUMNS]).alias("new")
    )
    snapshots = materialize(snapshots, "fetches")
    # Split n crawls into about sqrt(n) blocks of sqrt(n) each, whether the IDs are counters or timestamps.
    width_expr = "(double(max(crawl_id)) - min(crawl_id)) / sqrt(greatest(approx_count_distinct(crawl_id), 1))"
    block_width = snapshots.selectExpr(width_expr).first()[0] or 1
    window = BlockedWindow(
        ["store_number"], "crawl_id", F.floor(F.col("crawl_id") / block_width)
    )
    stack_args = ", ".join(
        f"'{name}', old.crawl_id, old.{name}, new.{name}" for name in STORE_COLUMNS
    )
    return (
        window.previous(snapshots, "new", "old")
        .filter("old IS NOT NULL")
        .selectExpr(
            "store_number",
            "crawl_id",
            f"stack({len(STORE_COLUMNS)}, {stack_args}) AS (column_name, previous_crawl_id, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )


def _build_product_timeline(
    events: DataFrame, sources: Sequence[DataFrame]
) -> tuple[DataFrame, BlockedWindow]:
    """Return the events with a sort key, and a per-product window ordered by `instant` with nulls first.

    Products that are hot keys in any of `sources` are also partitioned by day to reduce skew. In that
    case the events are read more than once, so they are materialized first.
    """
    hot_keys = [
        code
        for df in sources
        for code in find_hot_keys(df, ["product_code"])["product_code"]
        if code is not None
    ]
    day = F.when(
        null_safe_isin("product_code", hot_keys),
        F.struct(F.col("instant").cast("date")),
    )
    events = events.withColumn("position", F.struct("instant"))
    return materialize(events, "timeline") if hot_keys else events, BlockedWindow(
        ["product_code"], "position", day
    )
