"""Warehouse maintenance jobs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.warehouse import Warehouse

_TABLE_LIST_SCHEMA = pa.schema({"table_name": pa.string(), "folder": pa.string()})
_REPLACED_FOLDERS_SCHEMA = pa.schema(
    {"folder": pa.string(), "last_edition": pa.int64()}
)


def list_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the published tables and their folders, which a retention policy must keep."""
    snapshot = Warehouse(spark, warehouse_dir).current()
    active_folders = [
        {"table_name": name, "folder": path}
        for name in sorted(snapshot.tables)
        for path in snapshot.folders(name)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(active_folders, _TABLE_LIST_SCHEMA)
    )


def list_replaced_folders(
    spark: SparkSession, warehouse_dir: str, keep: int = 1
) -> DataFrame:
    """List previously published folders that are not referenced by the latest `keep` snapshots.

    This job deletes nothing; use the storage system's lifecycle policy to reclaim the space. Folders
    of in-progress runs, or of runs that a refresh may resume from, are never listed.
    """
    if keep < 1:
        raise ValueError("the current edition must be kept")
    warehouse = Warehouse(spark, warehouse_dir)
    latest_version = warehouse.current().number
    last_version_by_folder: dict[str, int] = {}
    for snapshot in map(warehouse.edition, range(1, latest_version + 1)):
        last_version_by_folder |= {
            folder: snapshot.number
            for name in snapshot.tables
            for folder in snapshot.folders(name)
        }
    replaced_folders = [
        {"folder": folder, "last_edition": version}
        for folder, version in last_version_by_folder.items()
        if version <= latest_version - keep
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(replaced_folders, _REPLACED_FOLDERS_SCHEMA)
    )


def show_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read any published table, such as quarantine/star/orders_table."""
    return Warehouse(spark, warehouse_dir).read(name)


def compact_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Compact a table that streaming writes have fragmented across many folders. Stop the stream first."""
    return Warehouse(spark, warehouse_dir).compact(name).read(name)
