"""Ingest object storage files, store service responses and card documents into raw tables."""

from __future__ import annotations

import time
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.loading.outputs import quarantine_table_name, write_with_quarantine
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.screening import with_tracking_columns
from tillhouse.sources.csv_files import CORRUPT_RECORD, csv_record_count, csv_records
from tillhouse.sources.extracts import (
    BUCKET_OBJECTS,
    CARD_COLUMNS,
    CARD_DETAILS,
    CARD_PAGES,
    DATE_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCTS,
    STORE_RESPONSES,
    Extract,
)
from tillhouse.sources.json_files import json_records, parse_json_document
from tillhouse.sources.objects import (
    ObjectSource,
    has_format,
    load_objects,
    classify_objects,
)
from tillhouse.sources.pages import PageSource, parse_text_tables
from tillhouse.sources.pdf_files import (
    PageExtractor,
    parse_positioned_tables,
    read_pdf_pages,
)
from tillhouse.sources.service import (
    DEAD_LETTER_COLUMNS,
    RECORD_COLUMNS,
    crawl_stores,
    resolve_request_outcomes,
)
from tillhouse.sources.service_client import StoreService
from tillhouse.storage.warehouse import PARTITION_COLUMN, Warehouse, WrittenTables


def raw_table_name(source_name: str) -> str:
    """Return the warehouse table name for a source's raw rows."""
    return f"raw/{source_name}"


RAW_PRODUCTS = raw_table_name("delivered_products")
RAW_SALE_TIMES = raw_table_name("delivered_sale_times")
RAW_STORES = raw_table_name("fetched_stores")
STORE_RESPONSES_TABLE = raw_table_name("store_answers")
PDF_PAGES = raw_table_name("pdf_pages")
DEAD_LETTERS = "dead_letters/store_requests"

PAGE_ID = ("document_id", "page_no")


def snapshot_extract(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    extract: Extract = PRODUCTS,
) -> DataFrame:
    """Copy an extract to the warehouse unchanged, overwriting the previous copy."""
    return Warehouse(spark, target_dir).replace(
        raw_table_name(extract.name), extract.read(spark, source_dir)
    )


def object_store_scan(spark: SparkSession, source: ObjectSource) -> DataFrame:
    """Return each object's file format and record count, or its rejection reason."""
    json_count = F.coalesce(
        F.array_size(parse_json_document("content", DATE_COLUMNS)), F.lit(0)
    )
    record_count = F.when(has_format("csv"), csv_record_count("content")).when(
        has_format("json"), json_count
    )
    return classify_objects(load_objects(spark, source)).select(
        "uri",
        "bucket",
        "object_key",
        "file_format",
        "status",
        record_count.cast("bigint").alias("record_count"),
    )


def csv_scan(
    spark: SparkSession, source: ObjectSource, target_dir: str | None = None
) -> DataFrame:
    """Ingest product CSV files into one raw table. Records with more fields than their header are quarantined."""
    records_df = csv_records(load_objects(spark, source), PRODUCT_COLUMNS)
    return _publish_records(
        Warehouse(spark, target_dir),
        RAW_PRODUCTS,
        with_tracking_columns(records_df, origin=[CORRUPT_RECORD]),
    )


def json_scan(
    spark: SparkSession, source: ObjectSource, target_dir: str | None = None
) -> DataFrame:
    """Ingest sale-time JSON files into one raw table. Unreadable documents are quarantined."""
    records_df = json_records(load_objects(spark, source), DATE_COLUMNS)
    return _publish_records(
        Warehouse(spark, target_dir), RAW_SALE_TIMES, with_tracking_columns(records_df)
    )


def rest_scan(
    spark: SparkSession, source: str | StoreService, target_dir: str | None = None
) -> DataFrame:
    """Ingest records from successful store requests. Failed requests go to the dead-letter table.

    `source` is a directory of recorded responses or a live service to crawl.
    """
    warehouse = Warehouse(spark, target_dir)
    return warehouse.publish(write_store_responses(warehouse, source)).read(RAW_STORES)


def rest_dead_letters(
    spark: SparkSession, source: str | StoreService, target_dir: str | None = None
) -> DataFrame:
    """Run the same ingestion as `rest_scan` and return the failed requests with their reason and backoff time."""
    warehouse = Warehouse(spark, target_dir)
    return warehouse.publish(write_store_responses(warehouse, source)).read(
        DEAD_LETTERS
    )


def paged_table_scan(spark: SparkSession, source: PageSource) -> DataFrame:
    """Deduplicate the pages of all documents and parse their card tables into one DataFrame."""
    pages_df = (
        CARD_PAGES.checked(source)
        if isinstance(source, DataFrame)
        else CARD_PAGES.read(spark, source)
    )
    return parse_text_tables(
        pages_df.select(*CARD_PAGES.columns).distinct(), PAGE_ID, CARD_COLUMNS
    )


def all_card_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the card extract and card documents for lineage tracing. Page columns are null for extract rows."""
    return union_by_name(
        [CARD_DETAILS.read(spark, source_dir), paged_table_scan(spark, source_dir)]
    )


def extract_pdf_tables(
    spark: SparkSession,
    documents: str | DataFrame,
    extractor: PageExtractor,
    target_dir: str | None = None,
) -> DataFrame:
    """Extract and combine card tables from PDF files, given as a directory or a DataFrame of (path, content).

    `extractor` wraps the PDF library of your choice. Positioned text is stored, and unreadable files are quarantined.
    """
    warehouse = Warehouse(spark, target_dir)
    pages_df = read_pdf_pages(spark, documents, extractor)
    pages_df = pages_df.withColumn(
        PARTITION_COLUMN, F.expr("if(error IS NULL, 'read', 'unreadable')")
    )
    partition_outputs = {
        "read": (PDF_PAGES, ["document", "page_no", "pieces"]),
        "unreadable": (quarantine_table_name(PDF_PAGES), ["document", "error"]),
    }
    published_pages_df = warehouse.publish(
        warehouse.write_parts(pages_df, partition_outputs)
    ).read(PDF_PAGES)
    return parse_positioned_tables(
        published_pages_df, ["document", "page_no"], CARD_COLUMNS
    )


def write_store_responses(
    warehouse: Warehouse, source: str | StoreService
) -> WrittenTables:
    """Write fetched store records to the raw table and failed requests to the dead-letter table.

    A live crawl is first appended to the warehouse's response table, so downstream steps never repeat a request.
    """
    if isinstance(source, str | PathLike):
        responses_df = STORE_RESPONSES.read(warehouse.spark, source)
    else:
        crawled_df = crawl_stores(
            warehouse.spark, source, crawl_id=time.time_ns() // 1_000_000
        )
        responses_df = warehouse.publish(
            append=warehouse.write(STORE_RESPONSES_TABLE, crawled_df)
        ).read(STORE_RESPONSES_TABLE)
    outcomes_df = resolve_request_outcomes(responses_df).withColumn(
        PARTITION_COLUMN, F.expr("if(reason IS NULL, 'fetched', 'failed')")
    )
    partition_outputs = {
        "fetched": (RAW_STORES, RECORD_COLUMNS),
        "failed": (DEAD_LETTERS, DEAD_LETTER_COLUMNS),
    }
    return warehouse.write_parts(outcomes_df, partition_outputs)


def _publish_records(
    warehouse: Warehouse, table_name: str, records_df: DataFrame
) -> DataFrame:
    return warehouse.publish(
        write_with_quarantine(
            warehouse, table_name, records_df, BUCKET_OBJECTS.name, "uri"
        )
    ).read(table_name)
