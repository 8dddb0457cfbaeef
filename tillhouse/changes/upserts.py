"""Upsert incremental deliveries into the stored product and card dimensions.

A dimension missing from the warehouse is first built from its extract. Merges are copy-on-write
and published atomically, so readers never see a partially updated table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.loading.building import build_missing_tables
from tillhouse.loading.deliveries import LINE_ID
from tillhouse.loading.outputs import write_with_quarantine
from tillhouse.loading.scans import paged_table_scan
from tillhouse.operators.keys import reject_null_keys
from tillhouse.operators.merging import ACTION, upsert
from tillhouse.operators.screening import validate_rows, with_tracking_columns
from tillhouse.plans.star import star_table_name
from tillhouse.plans.tables import CARD_VERSION, CARDS, PRODUCTS, TableSpec
from tillhouse.sources.extracts import CARD_PAGES, PRODUCT_UPDATES
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Snapshot, Warehouse, WrittenTables

# Keep the latest change, breaking ties by the highest update ID.
PRODUCT_VERSION_COLUMNS = ("changed_at", "update_id")
# Number of streaming patches that triggers compaction of the dimension.
MAX_PATCHES = 32

_PRODUCT_VERSION_FIELDS = [
    PRODUCT_UPDATES.schema[name].jsonValue() for name in PRODUCT_VERSION_COLUMNS
]


def staging_table_name(table: TableSpec) -> str:
    """Return the name of the staging table for a dimension's valid incoming changes."""
    return f"incoming/{table.name}"


def merge_log_name(table: TableSpec) -> str:
    """Return the name of the table holding a dimension's last merge result, with each row's merge action."""
    return f"last_merge/{table.name}"


def upsert_products(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert catalogue updates, which may arrive out of order, into the product dimension.

    Returns the merged dimension, with each row's merge action and the ID of the applied update.
    """
    warehouse = Warehouse(spark, target_dir)
    snapshot = build_missing_tables(warehouse, source_dir, [PRODUCTS])
    written_tables = write_product_merge(
        snapshot, PRODUCT_UPDATES.read(spark, source_dir)
    )
    merge_log = warehouse.publish(written_tables, based_on=snapshot).read(
        merge_log_name(PRODUCTS)
    )
    applied_update_id = F.when(F.col(ACTION) != "kept", F.col("update_id"))
    return (
        merge_log.withColumn("applied", applied_update_id)
        .drop(*PRODUCT_VERSION_COLUMNS)
        .withColumnRenamed("applied", "update_id")
    )


def upsert_cards(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert new and renewed cards from the card documents. Returns the dimension with each row's merge action."""
    warehouse = Warehouse(spark, target_dir)
    snapshot = build_missing_tables(warehouse, source_dir, [CARDS])
    written_tables = write_card_merge(snapshot, paged_table_scan(spark, source_dir))
    return warehouse.publish(written_tables, based_on=snapshot).read(
        merge_log_name(CARDS)
    )


def validate_product_updates(updates: DataFrame) -> DataFrame:
    """Add tracking columns and check that each update has a timestamp, passes the product rules and has a valid code."""
    tracked_updates = validate_rows(
        with_tracking_columns(updates), changed_at=F.isnotnull("changed_at")
    )
    return reject_null_keys(
        PRODUCTS.conform(PRODUCTS.row_rules(tracked_updates)), [PRODUCTS.key]
    )


def write_product_merge(edition: Snapshot, updates: DataFrame) -> WrittenTables:
    """Stage valid updates, quarantine invalid ones and write the merged product dimension.

    Row versions are stored in hidden columns so a late-arriving change in a later merge cannot overwrite newer data.
    """
    staged_tables = _write_updates(edition.warehouse, updates)
    table_name = star_table_name(PRODUCTS)
    merged_tables = _write_merged(
        edition, PRODUCTS, staged_tables, PRODUCT_VERSION_COLUMNS
    )
    return (
        staged_tables
        | merged_tables
        | {
            table_name: replace(
                merged_tables[table_name].without(*PRODUCT_VERSION_COLUMNS),
                version=_PRODUCT_VERSION_FIELDS,
            )
        }
    )


def write_product_patch(
    edition: Snapshot, updates: DataFrame
) -> tuple[WrittenTables, WrittenTables]:
    """Stage valid updates as a merge-on-read patch to the product dimension and quarantine invalid ones.

    Returns the staged tables and the patched dimension. Existing products are not read or rewritten
    until `MAX_PATCHES` patches trigger compaction.
    """
    staged_tables = _write_updates(edition.warehouse, updates)
    table_name = star_table_name(PRODUCTS)
    patches = (
        edition.files(table_name).patches
        + staged_tables[staging_table_name(PRODUCTS)].folders
    )
    files = replace(
        edition.files(table_name),
        version=_PRODUCT_VERSION_FIELDS,
        patch_key=PRODUCTS.key,
        patches=patches,
    )
    return staged_tables, (
        edition.warehouse.rewrite(table_name, files)
        if len(patches) >= MAX_PATCHES
        else {table_name: files}
    )


def write_card_merge(edition: Snapshot, printed_cards: DataFrame) -> WrittenTables:
    """Stage valid cards parsed from documents, quarantine invalid ones and write the merged card dimension."""
    validated_cards = CARDS.assess(materialize(printed_cards, "parsed"), LINE_ID)
    staged_tables = write_with_quarantine(
        edition.warehouse,
        staging_table_name(CARDS),
        validated_cards,
        CARD_PAGES.name,
        CARDS.key,
        LINE_ID,
    )
    return staged_tables | _write_merged(edition, CARDS, staged_tables, CARD_VERSION)


def _write_updates(warehouse: Warehouse, updates: DataFrame) -> WrittenTables:
    validated_updates = validate_product_updates(updates)
    return write_with_quarantine(
        warehouse,
        staging_table_name(PRODUCTS),
        validated_updates,
        PRODUCT_UPDATES.name,
        PRODUCTS.key,
    )


def _write_merged(
    edition: Snapshot,
    table: TableSpec,
    staged_tables: WrittenTables,
    version: tuple[str, ...],
) -> WrittenTables:
    warehouse = edition.warehouse
    table_name = star_table_name(table)
    target = warehouse.load(edition.files(table_name).with_version())
    changes = warehouse.load(staged_tables[staging_table_name(table)])
    merged = upsert(target, changes, table.key, version)
    files = warehouse.write(
        table_name, merged, bucket_key=table.key if table.bucketed else None
    )[table_name]
    return {table_name: files.without(ACTION), merge_log_name(table): files}
