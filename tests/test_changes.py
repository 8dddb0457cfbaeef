"""Test upserts and incremental aggregates across multiple runs."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.builders import (
    minimal_extracts,
    order,
    product,
    date_event,
    update,
    write_extracts,
)
from tests.comparing import assert_same_rows, collect_rows
from tillhouse.changes import history, readmission, summary, upserts
from tillhouse.loading.outputs import quarantine_table_name
from tillhouse.plans.star import star_table_name
from tillhouse.plans.tables import CARDS, ORDERS, PRODUCTS
from tillhouse.storage.warehouse import Warehouse


def test_late_arriving_update_does_not_overwrite_newer_record(
    spark, tmp_path, warehouse, target_dir
):
    def run_upsert(folder, updates):
        source_dir = write_extracts(
            tmp_path / folder,
            products=[product(1), product(2)],
            product_updates=updates,
        )
        result_df = upserts.upsert_products(spark, source_dir, target_dir)
        return result_df.select("product_code", "product_price", "action", "update_id")

    first = [
        update(1, "2023-01-01", 1, product_price="£3"),
        update(2, "2023-01-01", 1, product_price="£4"),
    ]
    assert_same_rows(
        run_upsert("first", first),
        [("P0-1", Decimal(4), "updated", 2), ("P0-2", Decimal(10), "kept", None)],
    )

    second = [
        update(3, "2020-01-01", 1),
        update(4, None, 2),
        update(5, "2020-01-01", 3, product_price="?"),
    ]
    expected = [
        ("P0-1", Decimal(4), "kept", None),
        ("P0-2", Decimal(10), "kept", None),
        ("P0-3", None, "inserted", 5),
    ]
    assert_same_rows(run_upsert("second", second), expected)
    quarantined_df = warehouse.read(
        quarantine_table_name(upserts.staging_table_name(PRODUCTS))
    )
    assert_same_rows(
        quarantined_df.select("row_key", "reason"), [("P0-2", "changed_at")]
    )


@pytest.mark.parametrize(
    ("merge", "table"),
    [(upserts.upsert_products, PRODUCTS), (upserts.upsert_cards, CARDS)],
)
def test_upsert_is_idempotent(spark, awkward_dir, warehouse, target_dir, merge, table):
    assert {row.action for row in merge(spark, awkward_dir, target_dir).collect()} == {
        "kept",
        "updated",
        "inserted",
    }
    first_run_df = warehouse.read(star_table_name(table))
    assert {row.action for row in merge(spark, awkward_dir, target_dir).collect()} == {
        "kept"
    }
    assert_same_rows(warehouse.read(star_table_name(table)), first_run_df)
    assert "action" not in first_run_df.columns


def test_price_changes_create_versions_and_sales_use_effective_price(spark, tmp_path):
    extracts = minimal_extracts(
        product_updates=[
            update(1, "2021-04-01", product_price="unknown"),
            update(2, "2021-01-15"),
            update(3, "2021-02-01", product_price="£1"),
            update(4, "2021-02-01", product_price="£12"),
        ],
        date_events=[
            date_event(month, f"2021-{month}-1 00:00:00") for month in (1, 2, 5)
        ],
        orders_table=[order(month) for month in (1, 2, 5)],
    )
    source_dir = write_extracts(tmp_path, **extracts)
    february = datetime(2021, 2, 1)
    april = datetime(2021, 4, 1)
    versions = [
        (1, Decimal(10), None, february),
        (2, Decimal(12), february, april),
        (3, None, april, None),
    ]
    assert_same_rows(
        history.product_price_history(spark, source_dir).drop(
            "product_code", "is_removed"
        ),
        versions,
    )
    restated_sales = [
        (date(2021, month, 1), 1, 10.0, price)
        for month, price in {1: 10.0, 2: 12.0, 5: None}.items()
    ]
    assert_same_rows(
        history.sales_at_historic_prices(spark, source_dir), restated_sales
    )


def test_monthly_summary_applies_each_batch_exactly_once_after_crash(
    spark, tmp_path, target_dir, monkeypatch
):
    events = [date_event(1, "2021-1-9 10:00:00"), date_event(2, "2021-2-9 10:00:00")]
    first_orders = [order(1), order(2, units=None)]
    early_dir = write_extracts(
        tmp_path / "early",
        **minimal_extracts(date_events=events, orders_table=first_orders),
    )
    late_dir = write_extracts(
        tmp_path / "late", orders_table=[order(1, units=2), order(1, units=2), order(7)]
    )

    def fail_publish(*args, **kwargs):
        raise ConnectionError("power cut")

    summary.add_to_monthly_sales(spark, early_dir, target_dir, "monday")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "publish", fail_publish)
        summary.add_to_monthly_sales(spark, late_dir, target_dir, "tuesday")
    results = [
        collect_rows(
            summary.add_to_monthly_sales(spark, late_dir, target_dir, "tuesday")
        )
        for _ in range(2)
    ]
    for rows in results:
        assert_same_rows(
            rows,
            [(date(2021, 1, 1), "ST-1", 3, 50.0), (date(2021, 2, 1), "ST-1", 1, None)],
        )


def test_orphan_orders_are_loaded_once_when_late_dimensions_arrive(
    spark, tmp_path, warehouse, target_dir
):
    page = "card_number|expiry_date|card_provider|date_payment_confirmed\n002|09/26|Maestro|2020-01-02"
    orphan_order = order(card=2, product=2, units=10**6)
    extracts = minimal_extracts(
        orders_table=[
            order(),
            orphan_order,
            orphan_order,
            order(user=9, product=2),
            order(store_code="?"),
        ],
        product_updates=[update(1, "2023-01-01", 2)],
        card_pages=[{"document_id": 1, "page_no": 1, "page_text": page}],
    )
    source_dir = write_extracts(tmp_path / "source", **extracts)
    for readmitted in ([(None, None, True)] * 2, []):
        result_df = readmission.readmit_orphan_orders(spark, source_dir, target_dir)
        assert_same_rows(
            result_df.select(result_df.columns[-3:]),
            [*readmitted, (1, "user_uuid", False)],
        )
        assert warehouse.read(star_table_name(ORDERS)).count() == 3
        quarantined_df = warehouse.read(quarantine_table_name(star_table_name(ORDERS)))
        assert_same_rows(
            quarantined_df.select("reason"), [("null_key",), ("orphan:user_uuid",)]
        )
