"""Source feeds that supply a table's raw rows.

Data that must be fetched or parsed is landed in the warehouse first, so that work runs only once.
Unreadable records go to the landed table's quarantine or to the dead-letter table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame

from tillhouse.loading.deliveries import LINE_ID
from tillhouse.loading.outputs import write_with_quarantine
from tillhouse.loading.scans import RAW_STORES, paged_table_scan, write_store_responses
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.merging import get_latest_per_key
from tillhouse.operators.screening import with_tracking_columns
from tillhouse.plans.tables import DATES, TableSpec
from tillhouse.sources.csv_files import CORRUPT_RECORD, csv_records
from tillhouse.sources.extracts import BUCKET_OBJECTS
from tillhouse.sources.json_files import json_records
from tillhouse.sources.large_csv import read_large_csv
from tillhouse.sources.objects import (
    DEFAULT_MOUNT,
    ObjectSource,
    load_objects,
    read_objects,
    get_rejected_objects,
)
from tillhouse.sources.pages import PageSource
from tillhouse.sources.service_client import StoreService
from tillhouse.storage.database import Database, read_table, uuid_boundaries
from tillhouse.storage.warehouse import Warehouse, WrittenTables


@dataclass(frozen=True)
class LandedData:
    """Raw rows, the names of their lineage columns, and the tables written while landing them."""

    rows: DataFrame
    origin: Sequence[str] = ()
    written: WrittenTables = field(default_factory=dict)


class Feed(Protocol):
    def land(
        self, warehouse: Warehouse, table: TableSpec, landing_table: str
    ) -> LandedData:
        """Return raw rows for `table`, writing them to `landing_table` if needed. Raises if the source is unreadable."""


@dataclass(frozen=True)
class ExtractFeed:
    """Reads the table's extract from a source directory."""

    source_dir: str

    def land(
        self, warehouse: Warehouse, table: TableSpec, landing_table: str
    ) -> LandedData:
        return LandedData(table.source.read(warehouse.spark, self.source_dir))


@dataclass(frozen=True)
class DatabaseFeed:
    """Reads a database table. The table name defaults to the extract name."""

    database: Database
    table_name: str | None = None

    def land(
        self, warehouse: Warehouse, table: TableSpec, landing_table: str
    ) -> LandedData:
        partition_bounds = uuid_boundaries(self.database.connections)
        raw_df = read_table(
            warehouse.spark,
            self.database,
            self.table_name or table.source.name,
            table.key,
            partition_bounds,
        )
        return _load_landed_data(
            warehouse,
            landing_table,
            warehouse.write(
                landing_table, table.source.checked(raw_df).drop(*table.discarded)
            ),
        )


@dataclass(frozen=True)
class DocumentFeed:
    """Parses the tables in card documents."""

    pages: PageSource

    def land(
        self, warehouse: Warehouse, table: TableSpec, landing_table: str
    ) -> LandedData:
        return _load_landed_data(
            warehouse,
            landing_table,
            warehouse.write(
                landing_table, paged_table_scan(warehouse.spark, self.pages)
            ),
            LINE_ID,
        )


@dataclass(frozen=True)
class StoreServiceFeed:
    """Reads each store's latest successful response from a directory of recorded responses or a live crawl."""

    service: str | StoreService

    def land(
        self, warehouse: Warehouse, table: TableSpec, landing_table: str
    ) -> LandedData:
        response_tables = write_store_responses(warehouse, self.service)
        latest_df = get_latest_per_key(
            warehouse.load(response_tables[RAW_STORES]), ["store_number"], ["crawl_id"]
        )
        return _load_landed_data(
            warehouse,
            landing_table,
            response_tables | warehouse.write(landing_table, latest_df),
            ["crawl_id", "attempts"],
        )


@dataclass(frozen=True)
class ObjectFeed:
    """Reads files from object storage: JSON for sale times, CSV for all other tables."""

    objects: ObjectSource

    def land(
        self, warehouse: Warehouse, table: TableSpec, landing_table: str
    ) -> LandedData:
        objects_df = load_objects(warehouse.spark, self.objects)
        parse_records = json_records if table is DATES else csv_records
        return _land_records(
            warehouse,
            landing_table,
            union_by_name(
                [
                    parse_records(objects_df, table.source.columns),
                    get_rejected_objects(objects_df),
                ]
            ),
        )


@dataclass(frozen=True)
class ObjectUriFeed:
    """Applies `ObjectFeed` to the files at an object storage URI. The object key may contain wildcards."""

    address: str
    mount: str = DEFAULT_MOUNT

    def land(
        self, warehouse: Warehouse, table: TableSpec, landing_table: str
    ) -> LandedData:
        return ObjectFeed(
            read_objects(warehouse.spark, [self.address], self.mount)
        ).land(warehouse, table, landing_table)


@dataclass(frozen=True)
class LargeCsvFeed:
    """Reads a single CSV object of any size."""

    address: str
    mount: str = DEFAULT_MOUNT

    def land(
        self, warehouse: Warehouse, table: TableSpec, landing_table: str
    ) -> LandedData:
        records_df = read_large_csv(
            warehouse.spark, self.address, table.source.columns, self.mount
        )
        return _land_records(warehouse, landing_table, records_df)


def _land_records(
    warehouse: Warehouse, landing_table: str, records_df: DataFrame
) -> LandedData:
    written = write_with_quarantine(
        warehouse,
        landing_table,
        with_tracking_columns(records_df, origin=[CORRUPT_RECORD]),
        BUCKET_OBJECTS.name,
        "uri",
    )
    return _load_landed_data(warehouse, landing_table, written, ["uri"])


def _load_landed_data(
    warehouse: Warehouse,
    landing_table: str,
    written: WrittenTables,
    lineage_columns: Sequence[str] = (),
) -> LandedData:
    return LandedData(warehouse.load(written[landing_table]), lineage_columns, written)
