"""Tests for the physical plan properties that keep jobs fast at scale."""

import re

import pytest

from tests.comparing import assert_matches_sql
from tillhouse.analytics import breakdowns, customers, gaps
from tillhouse.analytics import sales as analytics
from tillhouse.analytics.sql import PRICED_ORDERS
from tillhouse.changes.upserts import upsert_products
from tillhouse.loading import deliveries
from tillhouse.loading.building import build_missing_tables
from tillhouse.plans.star import star_table_name
from tillhouse.plans.tables import CARDS, DATES, ORDERS, PRODUCTS, STORES, TABLES
from tillhouse.quality import integrity, losses
from tillhouse.quality.sql import ORPHAN_ORDERS, REVENUE_RECONCILIATION
from tillhouse.reports import sales
from tillhouse.session import temporary_settings
from tillhouse.sources.csv_files import csv_records
from tillhouse.sources.extracts import BUCKET_OBJECTS
from tillhouse.sources.json_files import json_records
from tillhouse.sources.objects import get_rejected_objects
from tillhouse.storage.warehouse import Warehouse


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "table", [CARDS, STORES, PRODUCTS, DATES, ORDERS], ids=lambda table: table.name
)
def test_cleaning_and_casting_use_no_shuffle_or_python_udf(
    spark, sample_dir, plan_of, table
):
    plan = plan_of(table.conform(table.clean(table.source.read(spark, sample_dir))))
    assert not re.search("Exchange|Python|Pandas", plan)


def test_each_order_key_is_validated_once(spark, sample_dir, plan_of):
    assert (
        plan_of(ORDERS.build(ORDERS.source.read(spark, sample_dir))).count("RLIKE") == 4
    )


@pytest.mark.parametrize("reader", [csv_records, json_records])
def test_file_readers_use_no_shuffle_or_python_udf(spark, sample_dir, plan_of, reader):
    assert not re.search(
        "Exchange|Python|Pandas",
        plan_of(reader(BUCKET_OBJECTS.read(spark, sample_dir), ["a"])),
    )


def test_rejected_objects_scan_prunes_content_column(spark, sample_dir, plan_of):
    assert get_scanned_columns(
        plan_of(get_rejected_objects(BUCKET_OBJECTS.read(spark, sample_dir)))
    ) == [{"uri"}]


def test_warehouse_report_prunes_columns_and_pushes_down_filter(
    spark, awkward_dir, warehouse, target_dir, plan_of
):
    build_missing_tables(warehouse, awkward_dir, [ORDERS, STORES, PRODUCTS])
    plan = plan_of(sales.country_sales_by_store_type(spark, target_dir))
    assert "EqualTo(country_code,DE)" in plan
    assert sorted(get_scanned_columns(plan), key=sorted) == [
        {"country_code", "store_code", "store_type"},
        {"product_code", "product_price"},
        {"product_code", "product_quantity", "store_code"},
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_large_dimension_is_bucketed_and_not_reshuffled(
    spark, sample_dir, tmp_path, plan_of
):
    warehouse = Warehouse(spark, str(tmp_path / "the shop's warehouse"))
    build_missing_tables(warehouse, sample_dir, [ORDERS, DATES, PRODUCTS])
    joined_df = breakdowns.priced_orders(spark, warehouse.root.location)
    assert_matches_sql(joined_df, PRICED_ORDERS, sample_dir)

    upsert_products(spark, sample_dir, warehouse.root.location)
    plan = plan_of(breakdowns.priced_orders(spark, warehouse.root.location))
    assert plan.count("Bucketed: true") == 2 and plan.count("hashpartitioning") == 2
    for partition in ("accepted", "rejected", "nulled"):
        assert (
            len(list(tmp_path.glob(f"*/star/{DATES.name}/*/*={partition}/*.parquet")))
            <= 8
        )
    assert spark.catalog.listTables() == []


def test_all_ten_keys_are_checked_with_one_scan_per_table(spark, sample_dir, plan_of):
    plan = plan_of(integrity.integrity_report(spark, sample_dir))
    assert len(get_scanned_columns(plan)) == len(TABLES) and "Join" not in plan


def test_sales_speed_uses_no_window_function(spark, sample_dir, plan_of):
    assert "Window" not in plan_of(sales.sales_speed(spark, sample_dir))


def test_top_products_applies_group_limit_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(analytics.top_products_per_country(spark, sample_dir)),
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "job",
    [
        sales.best_sales_months,
        sales.sales_share_by_store_type,
        integrity.orphan_orders,
        gaps.next_event_gap,
        gaps.store_sales_speed,
        customers.cohort_retention,
    ],
)
def test_large_tables_are_never_broadcast_or_cross_joined(
    spark, sample_dir, plan_of, job
):
    assert not re.search("Broadcast|Cartesian", plan_of(job(spark, sample_dir)))


def test_small_table_keeps_declared_bucketing_after_compaction(awkward_dir, warehouse):
    build_missing_tables(warehouse, awkward_dir, [DATES, STORES])
    snapshot = warehouse.compact(star_table_name(DATES))
    assert [
        snapshot.files(star_table_name(table)).bucket_key for table in (DATES, STORES)
    ] == ["date_uuid", None]


@pytest.mark.parametrize(("broadcast_limit", "shuffles"), [("-1", 1), ("60k", 0)])
def test_orphan_check_shuffles_orders_at_most_once(
    spark, sample_dir, plan_of, broadcast_limit, shuffles
):
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        orphans_df = integrity.orphan_orders(spark, sample_dir)
        assert (
            len(
                re.findall(
                    r"\) Exchange\nInput .*product_quantity", plan_of(orphans_df)
                )
            )
            == shuffles
        )
        assert_matches_sql(orphans_df, ORPHAN_ORDERS, sample_dir)


@pytest.mark.usefixtures("nothing_is_small")
def test_json_is_parsed_once_before_key_checks(spark, sample_dir, written_plans):
    deliveries.load_dates_from_bucket(spark, sample_dir)
    assert ["from_json" in plan for plan in written_plans] == [True, False]


@pytest.mark.usefixtures("nothing_is_small")
def test_revenue_reconciliation_avoids_shuffle_per_dimension(
    spark, awkward_dir, written_plans, capsys
):
    totals_df = losses.revenue_reconciliation(spark, awkward_dir)
    totals_df.explain()
    join_keys = re.findall(
        r"SortMergeJoin \[(\w+)#.*LeftOuter",
        "\n".join([*written_plans, capsys.readouterr().out]),
    )
    assert set(join_keys) & set(ORDERS.foreign_keys) == {PRODUCTS.key}
    assert_matches_sql(totals_df, REVENUE_RECONCILIATION, awkward_dir)
