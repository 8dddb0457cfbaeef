"""Streaming jobs that incrementally update sales summaries and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.changes.summary import write_running_totals
from tillhouse.loading.building import build_missing_tables
from tillhouse.operators.joins import (
    two_sided_skew_join,
    union_by_name,
    union_with_label,
)
from tillhouse.operators.screening import get_valid_rows
from tillhouse.plans.star import StoredStar, cast_to_double, sale_date, sales_channel
from tillhouse.plans.tables import DATES, ORDERS, PRODUCTS, STORES
from tillhouse.reports.sales import mean_gap_seconds, compute_yearly_spans
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import Materializer, working_tables
from tillhouse.storage.warehouse import PARTITION_COLUMN, Snapshot, Warehouse
from tillhouse.streaming.runner import (
    BatchOutput,
    TriggerConfig,
    deduplicate_stream,
    read_stream,
    run_stream,
)

DAILY_SALES = "summaries/daily_sales"
YEARLY_SPANS = "summaries/yearly_spans"
TIMED_ORDERS = "marts/timed_orders"
ARRIVED_ORDERS = "arrived/orders"
ARRIVED_TIMES = "arrived/sale_times"
# For each sale and batch: one row per timestamp, plus a null-timestamp row if the batch had orders for that sale.
SALE_INDEX = "arrived/sale_index"
# Compaction threshold. The index is read as a single catalog table whose location lists all of its folders.
MAX_INDEX_FOLDERS = 64

_SALE_TIME = ("date_uuid", "complete_timestamp")


def stream_daily_sales(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update daily order counts and revenue by sales channel (web or physical stores)."""
    warehouse = Warehouse(spark, target_dir)
    attributes = {
        STORES: [sales_channel()],
        PRODUCTS: ["product_price"],
        DATES: [sale_date()],
    }
    build_missing_tables(warehouse, source_dir, list(attributes))

    def write_batch(orders: DataFrame, snapshot: Snapshot) -> BatchOutput:
        enriched = StoredStar(snapshot).enrich(orders, attributes)
        group_keys = ["sale_date", "locality_group"]
        return BatchOutput(
            replace=write_running_totals(
                snapshot, DAILY_SALES, enriched, group_keys, "number_of_sales"
            )
        )

    orders = ORDERS.build(read_stream(spark, ORDERS.source, source_dir, pace))
    return cast_to_double(
        run_stream(warehouse, "daily_sales", orders, write_batch, pace).read(
            DAILY_SALES
        ),
        "total_sales",
    )


def stream_sales_speed(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update the mean time between sales per year, handling out-of-order and duplicate sale times."""
    warehouse = Warehouse(spark, target_dir)

    def write_batch(sales: DataFrame, snapshot: Snapshot) -> BatchOutput:
        spans = compute_yearly_spans(sales)
        if YEARLY_SPANS in snapshot:
            merge_aggs = F.sum("sale_count"), F.min("first_sale"), F.max("last_sale")
            spans = (
                spans.unionByName(snapshot.read(YEARLY_SPANS))
                .groupBy("year")
                .agg(*merge_aggs)
                .toDF(*spans.columns)
            )
        return BatchOutput(replace=warehouse.write(YEARLY_SPANS, spans))

    sales = deduplicate_stream(_read_sale_times_stream(spark, source_dir, pace))
    spans = run_stream(warehouse, "sales_speed", sales, write_batch, pace).read(
        YEARLY_SPANS
    )
    return spans.withColumn("mean_gap_seconds", mean_gap_seconds())


def stream_order_times(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join each order to all timestamps of its sale, regardless of which side arrives first.

    A match can arrive arbitrarily late, so all input must be retained. A stream-stream join would
    hold the whole fact table in the state store, with each hot key in a single partition. Input is
    stored in Parquet instead, with a narrow bucketed index that each batch reads without a shuffle.
    Previous orders are reread only for late-arriving timestamps, and only from the batches containing them.
    """
    warehouse = Warehouse(spark, target_dir)
    partition_tables = {
        "order": (ARRIVED_ORDERS, [*ORDERS.source.columns, "batch"]),
        "time": (ARRIVED_TIMES, _SALE_TIME),
    }

    def write_batch(events: DataFrame, snapshot: Snapshot) -> BatchOutput:
        ingested = warehouse.write_parts(
            events.withColumn("batch", F.lit(snapshot.number).cast("bigint")),
            partition_tables,
        )
        orders = warehouse.load(ingested[ARRIVED_ORDERS])
        times = warehouse.load(ingested[ARRIVED_TIMES])
        buckets = (
            snapshot.files(SALE_INDEX).buckets
            if SALE_INDEX in snapshot
            else get_shuffle_partitions(orders)
        )
        index_df = (
            union_by_name([times, orders.select("date_uuid", "batch")])
            .distinct()
            .repartition(buckets, "date_uuid")
        )
        index_files = warehouse.write(
            SALE_INDEX, index_df, bucket_key="date_uuid", buckets=buckets
        )
        with working_tables(spark, "matches") as store:
            joined = _join_incrementally(
                orders, warehouse.load(index_files[SALE_INDEX]), snapshot, store
            )
            joined_files = warehouse.write(
                TIMED_ORDERS,
                joined.select(*ORDERS.source.columns, "complete_timestamp"),
            )
        needs_compaction = (
            SALE_INDEX in snapshot
            and len(snapshot.folders(SALE_INDEX)) >= MAX_INDEX_FOLDERS
        )
        compacted_index = (
            warehouse.rewrite(SALE_INDEX, snapshot.files(SALE_INDEX))
            if needs_compaction
            else {}
        )
        return BatchOutput(
            replace=compacted_index, append=ingested | index_files | joined_files
        )

    orders = ORDERS.build(read_stream(spark, ORDERS.source, source_dir, pace))
    events = union_with_label(
        PARTITION_COLUMN,
        {"order": orders, "time": _read_sale_times_stream(spark, source_dir, pace)},
    )
    return run_stream(warehouse, "order_times", events, write_batch, pace).read(
        TIMED_ORDERS
    )


def _read_sale_times_stream(
    spark: SparkSession, source_dir: str, pace: TriggerConfig
) -> DataFrame:
    valid_times = get_valid_rows(
        DATES.typed(read_stream(spark, DATES.source, source_dir, pace))
    )
    return valid_times.select(*_SALE_TIME).filter("date_uuid IS NOT NULL")


def _join_incrementally(
    orders: DataFrame, index_df: DataFrame, snapshot: Snapshot, store: Materializer
) -> DataFrame:
    """Join this batch's orders to all known sale times, and previous orders to the sale times new in this batch."""
    times = index_df.select(*_SALE_TIME).dropna()
    if SALE_INDEX not in snapshot:
        return two_sided_skew_join(orders, times, "date_uuid")
    existing_entries = store(
        snapshot.read(SALE_INDEX).join(index_df, "date_uuid", "left_semi")
    )
    existing_times = existing_entries.select(*_SALE_TIME).dropna()
    joined = two_sided_skew_join(
        orders, times.union(existing_times).distinct(), "date_uuid"
    )

    new_times = times.subtract(existing_times)
    affected_entries = existing_entries.dropna(subset="batch").join(
        new_times, "date_uuid", "left_semi"
    )
    if batch_ids := [
        batch_id
        for (batch_id,) in affected_entries.select("batch").distinct().collect()
    ]:
        previous_orders = snapshot.read(ARRIVED_ORDERS).filter(
            F.col("batch").isin(batch_ids)
        )
        joined = joined.unionByName(
            two_sided_skew_join(previous_orders, new_times, "date_uuid")
        )
    return joined
