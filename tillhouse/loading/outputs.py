"""Write rows with tracking columns to a target table, its quarantine table and its nulled-values table."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.screening import (
    TRACKING_COLUMNS,
    NULLED,
    REASON,
    data_columns,
    quarantine_columns,
)
from tillhouse.plans.star import star_table_name
from tillhouse.plans.tables import TableSpec
from tillhouse.sources.extracts import Extract
from tillhouse.storage.warehouse import (
    PARTITION_COLUMN,
    TableFiles,
    Warehouse,
    WrittenTables,
)

_INPUTS_FILE = "_inputs.json"


def quarantine_table_name(table_name: str) -> str:
    """Return the name of the table that holds rows rejected from `table_name`."""
    return f"quarantine/{table_name}"


def nulled_values_table_name(table_name: str) -> str:
    """Return the name of the table that records values nulled by type casting in `table_name`."""
    return f"nulled_values/{table_name}"


def write_star_table(
    warehouse: Warehouse,
    table: TableSpec,
    df: DataFrame,
    source: Extract | None = None,
    origin: Sequence[str] = (),
) -> WrittenTables:
    """Write a star table's validated rows using `write_with_quarantine`. `source` defaults to the table's extract.

    Deduplication has already partitioned a dimension by its key, and a bucketed table keeps that partitioning.
    """
    source_name = (source or table.source).name
    return write_with_quarantine(
        warehouse,
        star_table_name(table),
        df,
        source_name,
        table.key,
        origin,
        table.bucketed,
    )


def record_input_files(
    warehouse: Warehouse, written: WrittenTables, table_name: str, raw_df: DataFrame
) -> WrittenTables:
    """Record the files behind `raw_df` as the exact inputs of `table_name`, so a stream can continue from there."""
    inputs_path = f"{written[table_name].folders[0]}/{_INPUTS_FILE}"
    warehouse.root.create_text(inputs_path, json.dumps(raw_df.inputFiles()))
    return written | {table_name: replace(written[table_name], origin=inputs_path)}


def read_recorded_inputs(warehouse: Warehouse, files: TableFiles) -> list[str] | None:
    """Return the input files saved for a table by `record_input_files`, or None if there is no such record."""
    return (
        json.loads(warehouse.root.read_text(files.origin))
        if files.origin.endswith(_INPUTS_FILE)
        else None
    )


def write_with_quarantine(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    source_name: str,
    key: str,
    origin: Sequence[str] = (),
    bucketed: bool = False,
) -> WrittenTables:
    """Write accepted rows, quarantined rows and, for typed rows, nulled values. Nothing is published.

    All outputs come from a single write partitioned by destination, so the source is read, cleaned
    and shuffled once and nothing has to be cached.
    """
    columns = data_columns(df)
    audit_columns = {"rejected": quarantine_columns(source_name, key, origin)}
    output_tables = {
        "accepted": table_name,
        "rejected": quarantine_table_name(table_name),
    }
    partition_expr = F.expr(f"if({REASON} IS NULL, 'accepted', 'rejected')")
    if NULLED in df.columns:
        # Emit each row once, plus one extra row per nulled value.
        df = df.withColumn("_cell", F.expr(f"explode(array_append({NULLED}, NULL))"))
        audit_columns["nulled"] = {
            field: F.col(f"_cell.{field}") for field in ("column_name", "invalid_value")
        }
        output_tables["nulled"] = nulled_values_table_name(table_name)
        partition_expr = F.when(F.isnull("_cell"), partition_expr).otherwise("nulled")

    # Only accepted rows keep their key value, so each task writes all its other rows to a single bucket.
    column_exprs = (
        {key: F.when(F.col(PARTITION_COLUMN) == "accepted", F.col(key))}
        if bucketed
        else {}
    )
    for partition, fields in audit_columns.items():
        in_partition = F.col(PARTITION_COLUMN) == partition
        for field, value in fields.items():
            # If a source column shares a name with an audit column, accepted rows keep the source value.
            column_exprs[field] = F.when(in_partition, value).otherwise(
                F.col(field) if field in columns else None
            )
    routed_df = (
        df.withColumn(PARTITION_COLUMN, partition_expr)
        .withColumns(column_exprs)
        .drop(*TRACKING_COLUMNS, "_cell")
    )
    partition_outputs = {
        partition: (table, list(audit_columns.get(partition, columns)))
        for partition, table in output_tables.items()
    }
    return warehouse.write_parts(
        routed_df, partition_outputs, key if bucketed else None
    )
