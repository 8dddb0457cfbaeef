"""Streaming jobs that load source data into warehouse tables."""

from __future__ import annotations

import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.changes.upserts import write_product_patch
from tillhouse.functions.columns import quoted
from tillhouse.loading.building import build_missing_tables
from tillhouse.loading.outputs import (
    read_recorded_inputs,
    write_with_quarantine,
    write_star_table,
)
from tillhouse.operators.keys import reject_orphans
from tillhouse.plans.star import StoredStar, staged_table_name, star_table_name
from tillhouse.plans.tables import DATES, DIMENSIONS, ORDERS, PRODUCTS, USERS
from tillhouse.sources.extracts import BUCKET_OBJECTS, PRODUCT_UPDATES
from tillhouse.sources.json_files import json_records
from tillhouse.storage.files import Folder
from tillhouse.storage.warehouse import Snapshot, Warehouse
from tillhouse.streaming.runner import (
    BatchOutput,
    TriggerConfig,
    deduplicate_stream,
    read_stream,
    check_table_ownership,
    run_stream,
)

DELIVERED_SALE_TIMES = "staged/delivered_sale_times"

# Spark formats URI scheme prefixes inconsistently, so strip them before comparing paths.
_URI_SCHEME_PATTERN = r"\A[\w+.-]+:/+"


def stream_orders_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append incoming orders to the fact table and quarantine those with a null or unmatched foreign key.

    Skips files already loaded by a batch refresh from the same folder. Raises `TableOwnershipError`
    if the fact table was loaded from any other source.
    """
    warehouse = Warehouse(spark, target_dir)
    _get_loaded_order_files(
        build_missing_tables(warehouse, source_dir, DIMENSIONS), source_dir
    )

    def write_batch(orders: DataFrame, snapshot: Snapshot) -> BatchOutput:
        if loaded_files := _get_loaded_order_files(snapshot, source_dir):
            orders = orders.join(
                spark.createDataFrame(pa.table({"_file": loaded_files})),
                "_file",
                "left_anti",
            )
        validated = reject_orphans(
            ORDERS.assess(orders.drop("_file")),
            StoredStar(snapshot).dimensions_by_key(),
        )
        return BatchOutput(append=write_star_table(warehouse, ORDERS, validated))

    orders = read_stream(spark, ORDERS.source, source_dir, pace)
    orders = orders.withColumn(
        "_file", F.regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "")
    )
    return run_stream(warehouse, "orders_load", orders, write_batch, pace).read(
        star_table_name(ORDERS)
    )


def stream_clean_users(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Drop exact duplicates of incoming users across all batches, then clean and append them to the staged table.

    Raises `TableOwnershipError` if another job loaded the table, as there is no record of which raw rows it processed.
    """
    warehouse = Warehouse(spark, target_dir)
    table_name = staged_table_name(USERS)
    check_table_ownership(warehouse.current(), table_name, "clean_users")

    def write_batch(users: DataFrame, snapshot: Snapshot) -> BatchOutput:
        check_table_ownership(snapshot, table_name, "clean_users")
        return BatchOutput(
            append=write_with_quarantine(
                warehouse,
                table_name,
                USERS.clean_each(users),
                USERS.source.name,
                USERS.key,
            )
        )

    users = deduplicate_stream(read_stream(spark, USERS.source, source_dir, pace))
    return run_stream(warehouse, "clean_users", users, write_batch, pace).read(
        table_name
    )


def stream_bucket_dates(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append the cleaned sale times from each incoming JSON object, with its URI, to a staged table."""
    warehouse = Warehouse(spark, target_dir)

    def write_batch(df: DataFrame, _: Snapshot) -> BatchOutput:
        written = write_with_quarantine(
            warehouse, DELIVERED_SALE_TIMES, df, BUCKET_OBJECTS.name, DATES.key, ["uri"]
        )
        return BatchOutput(append=written)

    records = json_records(
        read_stream(spark, BUCKET_OBJECTS, source_dir, pace), DATES.source.columns
    )
    cleaned = DATES.clean_each(records)
    return run_stream(warehouse, "bucket_dates", cleaned, write_batch, pace).read(
        DELIVERED_SALE_TIMES
    )


def stream_product_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert incoming catalogue updates into the product dimension. An older update never overwrites a newer one.

    Each micro-batch writes only its own updates. Returns the dimension with version columns that
    identify the update each row came from.
    """
    warehouse = Warehouse(spark, target_dir)
    build_missing_tables(warehouse, source_dir, [PRODUCTS])

    def write_batch(updates: DataFrame, snapshot: Snapshot) -> BatchOutput:
        incoming, patched = write_product_patch(snapshot, updates)
        return BatchOutput(replace=patched, append=incoming)

    updates = read_stream(spark, PRODUCT_UPDATES, source_dir, pace)
    snapshot = run_stream(warehouse, "product_upsert", updates, write_batch, pace)
    products = warehouse.load(snapshot.files(star_table_name(PRODUCTS)).with_version())
    return products.select(
        *map(quoted, products.drop("changed_at").columns), "changed_at"
    )


def _get_loaded_order_files(snapshot: Snapshot, source_dir: str) -> list[str]:
    """Return the source files a batch job already loaded into the fact table. Raise if it has any other source."""
    warehouse = snapshot.warehouse
    table_name = star_table_name(ORDERS)
    inputs = (
        read_recorded_inputs(warehouse, snapshot.files(table_name))
        if table_name in snapshot
        else None
    )
    files = [re.sub(_URI_SCHEME_PATTERN, "", file) for file in inputs or []]
    source_path = re.sub(
        _URI_SCHEME_PATTERN,
        "",
        Folder(warehouse.spark, ORDERS.source.path(source_dir)).location,
    )
    if inputs is None or not all(
        unquote(file).startswith(source_path) for file in files
    ):
        check_table_ownership(snapshot, table_name, "orders_load")
    return files
