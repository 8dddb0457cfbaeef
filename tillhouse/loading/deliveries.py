"""Load a dimension end to end from object storage, the store API or documents instead of its extract.

The same validation rules apply as for the extract. Quarantined rows also include lineage columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.loading.outputs import write_star_table
from tillhouse.loading.scans import (
    PAGE_ID,
    RAW_STORES,
    paged_table_scan,
    write_store_responses,
)
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.merging import get_latest_per_key
from tillhouse.plans.star import star_table_name
from tillhouse.plans.tables import CARDS, DATES, PRODUCTS, STORES, TableSpec
from tillhouse.sources.csv_files import CORRUPT_RECORD, csv_records
from tillhouse.sources.extracts import (
    BUCKET_OBJECTS,
    CARD_PAGES,
    STORE_RESPONSES,
    Extract,
)
from tillhouse.sources.json_files import json_records
from tillhouse.sources.large_csv import read_large_csv
from tillhouse.sources.objects import (
    DEFAULT_MOUNT,
    ObjectSource,
    load_objects,
    get_rejected_objects,
)
from tillhouse.sources.pages import PageSource
from tillhouse.sources.service_client import StoreService
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse, WrittenTables

LINE_ID = (*PAGE_ID, "line_no")


def load_products_from_bucket(
    spark: SparkSession, source: ObjectSource, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the product dimension from CSV files in object storage. Rejected objects are also quarantined."""
    warehouse = Warehouse(spark, target_dir)
    objects_df = load_objects(spark, source)
    raw_df = union_by_name(
        [
            csv_records(objects_df, PRODUCTS.source.columns),
            get_rejected_objects(objects_df),
        ]
    )
    written = _write_delivery(
        warehouse, PRODUCTS, raw_df, BUCKET_OBJECTS, ["uri", CORRUPT_RECORD]
    )
    return warehouse.publish(written).read(star_table_name(PRODUCTS))


def load_large_catalogue_file(
    spark: SparkSession,
    address: str,
    target_dir: str | None = None,
    mount: str = DEFAULT_MOUNT,
) -> DataFrame:
    """Overwrite the product dimension from a single CSV object of any size, read in parallel across tasks."""
    warehouse = Warehouse(spark, target_dir)
    raw_df = read_large_csv(spark, address, PRODUCTS.source.columns, mount)
    written = _write_delivery(
        warehouse, PRODUCTS, raw_df, BUCKET_OBJECTS, ["uri", CORRUPT_RECORD]
    )
    return warehouse.publish(written).read(star_table_name(PRODUCTS))


def load_dates_from_bucket(
    spark: SparkSession, source: ObjectSource, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the date dimension from JSON files in object storage. Rejected objects are also quarantined."""
    warehouse = Warehouse(spark, target_dir)
    objects_df = load_objects(spark, source)
    raw_df = union_by_name(
        [
            json_records(objects_df, DATES.source.columns),
            get_rejected_objects(objects_df),
        ]
    )
    return warehouse.publish(
        _write_delivery(warehouse, DATES, raw_df, BUCKET_OBJECTS, ["uri"])
    ).read(star_table_name(DATES))


def load_stores_from_api(
    spark: SparkSession, source: str | StoreService, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the store dimension from each store's latest successful response across all crawls."""
    warehouse = Warehouse(spark, target_dir)
    response_tables = write_store_responses(warehouse, source)
    latest_df = get_latest_per_key(
        warehouse.load(response_tables[RAW_STORES]), ["store_number"], ["crawl_id"]
    )
    written = _write_delivery(
        warehouse, STORES, latest_df, STORE_RESPONSES, ["crawl_id", "attempts"]
    )
    return warehouse.publish(response_tables | written).read(star_table_name(STORES))


def load_cards_from_documents(
    spark: SparkSession, source: PageSource, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the card dimension from the tables in the card documents."""
    warehouse = Warehouse(spark, target_dir)
    written = _write_delivery(
        warehouse, CARDS, paged_table_scan(spark, source), CARD_PAGES, LINE_ID
    )
    return warehouse.publish(written).read(star_table_name(CARDS))


def _write_delivery(
    warehouse: Warehouse,
    table: TableSpec,
    raw_df: DataFrame,
    source: Extract,
    lineage_columns: Sequence[str],
) -> WrittenTables:
    """Validate and write parsed rows, materializing them first so that hot key detection does not reparse them."""
    return write_star_table(
        warehouse,
        table,
        table.assess(materialize(raw_df, "parsed"), lineage_columns),
        source,
        lineage_columns,
    )
