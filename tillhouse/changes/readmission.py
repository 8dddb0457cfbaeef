"""Reprocess quarantined orders after late-arriving dimension records are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.changes.upserts import write_card_merge, write_product_merge
from tillhouse.functions.columns import quoted
from tillhouse.loading.outputs import quarantine_table_name
from tillhouse.loading.refresh import Refresh
from tillhouse.loading.scans import paged_table_scan
from tillhouse.operators.keys import MISSING_KEYS, ORPHAN_PREFIX, with_missing_keys
from tillhouse.plans.star import star_table_name
from tillhouse.plans.tables import DIMENSIONS, ORDERS
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import PRODUCT_UPDATES
from tillhouse.storage.warehouse import Warehouse, merge_writes

READMISSION_LOG = "last_readmission/orders"

_ENTRY_COLUMN = "quarantine_entry"


def readmit_orphan_orders(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert product and card updates, then move orphan orders whose foreign keys now resolve into the fact table.

    The fact table is appended to without being read. The dimension, fact and quarantine tables are committed
    atomically, so reruns do not duplicate orders. If the fact table does not exist, a full refresh runs first.
    Returns every reprocessed orphan order with any foreign keys that are still unmatched.
    """
    warehouse = Warehouse(spark, target_dir)
    fact_table = star_table_name(ORDERS)
    quarantine_table = quarantine_table_name(star_table_name(ORDERS))
    snapshot = warehouse.current()
    if fact_table not in snapshot:
        snapshot = Refresh(warehouse, source_dir).run()
    merge_inputs = {
        write_product_merge: PRODUCT_UPDATES.read(spark, source_dir),
        write_card_merge: paged_table_scan(spark, source_dir),
    }
    merged = merge_writes(
        run_concurrently(
            spark, lambda merge: merge(snapshot, merge_inputs[merge]), merge_inputs
        )
    )
    dimensions = {
        table.key: warehouse.load((snapshot.tables | merged)[star_table_name(table)])
        for table in DIMENSIONS
    }

    quarantined = snapshot.read(quarantine_table)
    fact_schema = StructType.fromJson(snapshot.files(fact_table).schema)
    is_orphan = F.col("reason").startswith(ORPHAN_PREFIX)
    checked = with_missing_keys(
        _parse_quarantined_orders(quarantined.filter(is_orphan), fact_schema),
        dimensions,
    )
    is_resolved = F.col(MISSING_KEYS) == ""
    checked = checked.withColumns(
        {
            MISSING_KEYS: F.when(~is_resolved, F.col(MISSING_KEYS)),
            "readmitted": is_resolved,
        }
    )
    log_files = warehouse.write(READMISSION_LOG, checked)[READMISSION_LOG]

    reprocessed = warehouse.load(log_files)
    entries = reprocessed.filter("NOT readmitted").select(
        f"{_ENTRY_COLUMN}.*", MISSING_KEYS
    )
    unresolved = entries.withColumn(
        "reason", F.concat(F.lit(ORPHAN_PREFIX), MISSING_KEYS)
    ).drop(MISSING_KEYS)
    overwrites = merged | warehouse.write(
        quarantine_table, quarantined.filter(~is_orphan).unionByName(unresolved)
    )
    appends = warehouse.write(
        fact_table,
        reprocessed.filter("readmitted").select(*map(quoted, fact_schema.names)),
    )
    published = warehouse.publish(
        overwrites | {READMISSION_LOG: log_files.without(_ENTRY_COLUMN)},
        appends,
        based_on=snapshot,
    )
    return published.read(READMISSION_LOG)


def _parse_quarantined_orders(entries: DataFrame, fact_schema: StructType) -> DataFrame:
    """Parse quarantine entries into orders with the fact table schema, keeping each entry in a struct column."""
    raw_schema = ", ".join(
        f"{quoted(field.name)} {'string' if field.name in ORDERS.cell_rules else field.dataType.simpleString()}"
        for field in fact_schema
    )
    parsed = entries.select(
        F.from_json("raw_row", raw_schema).alias("raw"),
        F.struct("*").alias(_ENTRY_COLUMN),
    )
    return ORDERS.conform(parsed.select("raw.*", _ENTRY_COLUMN))
