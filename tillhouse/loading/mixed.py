"""Full refresh from mixed sources: extracts, databases, card documents, the store service and object storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.loading.feeds import (
    Feed,
    ExtractFeed,
    ObjectFeed,
    DocumentFeed,
    StoreServiceFeed,
    LandedData,
)
from tillhouse.loading.outputs import record_input_files, write_star_table
from tillhouse.loading.refresh import publish_star, refresh_counts, write_fact
from tillhouse.loading.scans import raw_table_name
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.screening import RAW, REASON, validate_rows
from tillhouse.operators.skew import source_partition_salt
from tillhouse.plans.star import star_table_name
from tillhouse.plans.tables import (
    CARD_VERSION,
    CARDS,
    DATES,
    DIMENSIONS,
    ORDERS,
    PRODUCTS,
    STORES,
    USERS,
    TableSpec,
)
from tillhouse.session import run_concurrently
from tillhouse.storage.warehouse import Warehouse, WrittenTables, merge_writes

# Quarantine column holding the 1-based index of a row's source in its table's source list.
SOURCE_NO = "source_no"


def refresh_from_sources(
    spark: SparkSession,
    source_dir: str | None = None,
    target_dir: str | None = None,
    users: Sequence[Feed] = (),
    cards: Sequence[Feed] = (),
    stores: Sequence[Feed] = (),
    products: Sequence[Feed] = (),
    sale_times: Sequence[Feed] = (),
    orders: Sequence[Feed] = (),
) -> DataFrame:
    """Run a full refresh of the star schema from each table's sources and return row counts per table.

    A table with no explicit sources defaults to its extract and any delivered objects or pages in
    `source_dir`; stores default to the recorded responses. A table's sources are unioned before its
    key is enforced. Cards are the exception: they are deduplicated per source, then the most recently
    confirmed record is kept. If any source cannot be read, nothing is published.
    """
    extract_feed = ExtractFeed(source_dir)
    object_feed = ObjectFeed(source_dir)
    feed_options = {
        USERS: (users, [extract_feed]),
        CARDS: (cards, [extract_feed, DocumentFeed(source_dir)]),
        STORES: (stores, [StoreServiceFeed(source_dir)]),
        PRODUCTS: (products, [extract_feed, object_feed]),
        DATES: (sale_times, [extract_feed, object_feed]),
        ORDERS: (orders, [extract_feed]),
    }
    if source_dir is None and (
        tables_without_feeds := [
            table.name
            for table, (overrides, _) in feed_options.items()
            if not overrides
        ]
    ):
        raise ValueError(
            f"give a source folder, or sources for {', '.join(tables_without_feeds)}"
        )
    feeds_by_table = {
        table: overrides or defaults
        for table, (overrides, defaults) in feed_options.items()
    }

    warehouse = Warehouse(spark, target_dir)
    base_snapshot = warehouse.current()
    landed_by_table = dict(
        zip(
            feeds_by_table,
            run_concurrently(
                spark,
                lambda table: _land_feeds(warehouse, table, feeds_by_table[table]),
                feeds_by_table,
            ),
        )
    )

    def write_dimension(table: TableSpec) -> WrittenTables:
        raw_df = landed_by_table[table].rows
        lineage_columns = landed_by_table[table].origin
        validated_df = (
            _reject_superseded_cards(
                raw_df, lineage_columns, len(feeds_by_table[table])
            )
            if table is CARDS
            else table.assess(raw_df, lineage_columns)
        )
        return write_star_table(warehouse, table, validated_df, origin=lineage_columns)

    written = merge_writes(run_concurrently(spark, write_dimension, DIMENSIONS))
    raw_orders_df = landed_by_table[ORDERS].rows.drop(SOURCE_NO)
    lineage_columns = landed_by_table[ORDERS].origin[1:]
    written |= write_fact(
        warehouse,
        ORDERS.assess(raw_orders_df, lineage_columns),
        written,
        lineage_columns,
    )
    written = record_input_files(
        warehouse, written, star_table_name(ORDERS), raw_orders_df
    )
    snapshot = publish_star(
        base_snapshot,
        written | merge_writes(landed.written for landed in landed_by_table.values()),
    )
    return refresh_counts(
        snapshot, {table: landed.rows for table, landed in landed_by_table.items()}
    )


def _land_feeds(
    warehouse: Warehouse, table: TableSpec, feeds: Sequence[Feed]
) -> LandedData:
    """Land all feeds and union their rows. `SOURCE_NO` is the first lineage column."""
    landed_by_source = {
        source_no: feed.land(
            warehouse, table, raw_table_name(f"{table.name}_source_{source_no}")
        )
        for source_no, feed in enumerate(feeds, start=1)
    }
    combined_df = union_by_name(
        table.source.checked(landed.rows).withColumn(SOURCE_NO, F.lit(source_no))
        for source_no, landed in landed_by_source.items()
    )
    lineage_columns = dict.fromkeys(
        [
            SOURCE_NO,
            *(name for landed in landed_by_source.values() for name in landed.origin),
        ]
    )
    return LandedData(
        combined_df,
        list(lineage_columns),
        merge_writes(landed.written for landed in landed_by_source.values()),
    )


def _reject_superseded_cards(
    raw_df: DataFrame, lineage_columns: Sequence[str], num_sources: int
) -> DataFrame:
    """Validate cards per source, then reject those superseded by another source. Ties go to the earlier source."""
    validated_df = union_by_name(
        CARDS.assess(raw_df.filter(F.col(SOURCE_NO) == source_no), lineage_columns)
        for source_no in range(1, num_sources + 1)
    )
    version_window = Window.partitionBy(CARDS.key, "_slice").orderBy(
        *map(F.desc, CARD_VERSION), f"{RAW}.{SOURCE_NO}"
    )
    validated_df = validated_df.withColumn(
        "_slice", F.when(F.isnotnull(REASON), source_partition_salt())
    )
    return validate_rows(
        validated_df, superseded=F.row_number().over(version_window) == 1
    ).drop("_slice")
