"""Tests that streaming output is unaffected by micro-batch boundaries, arrival order, restarts and crashes."""

import random
import re
import threading
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.builders import (
    append_extract_file,
    order,
    product,
    date_event,
    update,
    user,
    write_extracts,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tillhouse.changes import upserts
from tillhouse.loading.building import build_fact_orders
from tillhouse.loading.outputs import quarantine_table_name
from tillhouse.plans.sql import CLEAN_USERS
from tillhouse.plans.star import staged_table_name, star_table_name
from tillhouse.plans.tables import ORDERS, PRODUCTS, USERS
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import loads, sales, sql
from tillhouse.streaming.runner import TriggerConfig

ONE_FILE_PER_BATCH = TriggerConfig(bytes_per_batch=1)

STREAMS = {
    loads.stream_orders_load: (["orders_table"], sql.LOADED_ORDERS),
    loads.stream_clean_users: (["legacy_users"], CLEAN_USERS),
    loads.stream_bucket_dates: (["bucket_objects"], sql.DELIVERED_SALE_TIMES),
    loads.stream_product_upsert: (["product_updates"], sql.UPDATED_PRODUCTS),
    sales.stream_daily_sales: (["orders_table"], sql.DAILY_SALES),
    sales.stream_sales_speed: (["date_events"], sql.YEARLY_SPEED),
    sales.stream_order_times: (["orders_table", "date_events"], sql.TIMED_ORDERS),
}


def crash_at_first_batch(monkeypatch, after_publish: bool) -> None:
    original_publish = Warehouse.publish

    def publish_and_crash(self, replace=None, append=None, marks=None, based_on=None):
        if not marks or after_publish:
            snapshot = original_publish(self, replace, append, marks, based_on)
        if marks:
            raise ConnectionError("power cut")
        return snapshot

    monkeypatch.setattr(Warehouse, "publish", publish_and_crash)


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_recovers_from_crashes_before_and_after_publish(
    spark, tmp_path, target_dir, monkeypatch, stream
):
    streamed_extracts, expected_sql = STREAMS[stream]
    source_dir = str(tmp_path / "source")
    for name, rows in awkward.EXTRACTS.items():
        # Spread adjacent rows, including all duplicates, across different input files.
        append_extract_file(
            source_dir, name, rows[2::3] if name in streamed_extracts else rows
        )

    for after_publish in (False, True):
        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            crash_at_first_batch(patcher, after_publish)
            stream(spark, source_dir, target_dir)
    for name in streamed_extracts:
        for offset in random.Random(name).sample([0, 1], 2):
            append_extract_file(source_dir, name, awkward.EXTRACTS[name][offset::3])

    assert_matches_sql(
        stream(spark, source_dir, target_dir, ONE_FILE_PER_BATCH),
        expected_sql,
        source_dir,
    )


def test_orders_join_date_events_regardless_of_arrival_order(
    spark, tmp_path, target_dir, monkeypatch
):
    monkeypatch.setattr(sales, "MAX_INDEX_FOLDERS", 2)
    source_dir = write_extracts(tmp_path / "source")
    batches = [
        ("orders_table", [order(1), order(1)], 0),
        ("date_events", [date_event(1), date_event(2)], 2),
        ("orders_table", [order(2)], 3),
        ("date_events", [date_event(1), date_event(2, "2020-1-1 00:00:00")], 4),
    ]
    for extract, rows, expected_count in batches:
        append_extract_file(source_dir, extract, rows)
        assert (
            sales.stream_order_times(spark, source_dir, target_dir).count()
            == expected_count
        )


def test_loaded_and_quarantined_order_counts_sum_to_input_count(
    spark, awkward_dir, warehouse, target_dir
):
    loaded_counts = [
        loads.stream_orders_load(spark, awkward_dir, target_dir).count()
        for _ in range(2)
    ]
    quarantined_count = warehouse.read(
        quarantine_table_name(star_table_name(ORDERS))
    ).count()
    assert (
        loaded_counts == [len(awkward.EXTRACTS["orders_table"]) - quarantined_count] * 2
    )


def test_unreadable_object_is_quarantined_with_its_uri(
    spark, awkward_dir, warehouse, target_dir
):
    loads.stream_bucket_dates(spark, awkward_dir, target_dir)
    quarantined = collect_rows(
        warehouse.read(quarantine_table_name(loads.DELIVERED_SALE_TIMES)).select(
            "uri", "reason"
        )
    )
    assert {
        ("s3://shop/cut.json", "unreadable_document"),
        ("s3://shop/records.json", "year"),
    } <= set(quarantined)


def test_stream_with_no_input_files_returns_empty_table(spark, tmp_path):
    Path(USERS.source.path(str(tmp_path))).mkdir()
    assert loads.stream_clean_users(spark, str(tmp_path)).collect() == []


def test_stream_restart_raises_when_checkpoint_is_missing(
    spark, awkward_dir, warehouse, target_dir
):
    warehouse.publish(marks={"_streams/clean_users": 0})
    with pytest.raises(RuntimeError, match="progress"):
        loads.stream_clean_users(spark, awkward_dir, target_dir)


def test_running_stream_picks_up_new_files(spark, tmp_path, warehouse, target_dir):
    source_dir = write_extracts(tmp_path / "source", legacy_users=[user(1)])

    def wait_for_user_count(count: int) -> None:
        deadline = time.monotonic() + 120
        while (
            staged_table_name(USERS) not in warehouse.current()
            or warehouse.read(staged_table_name(USERS)).count() != count
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    thread = threading.Thread(
        target=loads.stream_clean_users,
        args=(spark, source_dir, target_dir, TriggerConfig("1 second")),
    )
    thread.start()
    try:
        wait_for_user_count(1)
        append_extract_file(source_dir, "legacy_users", [user(1), user(2)])
        wait_for_user_count(2)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        thread.join()


def test_late_arriving_updates_do_not_rewrite_products(
    spark, tmp_path, warehouse, target_dir, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_PATCHES", 3)
    source_dir = write_extracts(tmp_path / "source", products=[product(1), product(2)])
    name = star_table_name(PRODUCTS)
    data_dir_counts = []
    for update_id, changed_at in enumerate(
        ["2023-01-01", "2020-01-01", "2021-01-01", "2022-01-01"], start=1
    ):
        append_extract_file(
            source_dir,
            "product_updates",
            [update(update_id, changed_at, product_price=f"£{update_id}")],
        )
        products_df = loads.stream_product_upsert(spark, source_dir, target_dir)
        assert_same_rows(
            products_df.selectExpr("int(product_price)", "update_id"),
            [(1, 1), (10, None)],
        )
        assert len(warehouse.read(name).columns) == 12
        data_dir_counts.append(len(list(Path(target_dir, name).iterdir())))
    assert data_dir_counts == [1, 1, 2, 2]


@pytest.mark.usefixtures("nothing_is_small")
def test_late_batch_avoids_index_shuffle_and_prunes_order_scan(
    spark, tmp_path, target_dir, written_plans
):
    source_dir = write_extracts(
        tmp_path / "source",
        orders_table=[order(1)],
        date_events=[date_event(1), date_event(2)],
    )
    sales.stream_order_times(spark, source_dir, target_dir)

    def run_batch_and_get_plans(
        extract: str, rows: list[dict], expected_count: int
    ) -> list[str]:
        append_extract_file(source_dir, extract, rows)
        written_plans.clear()
        assert (
            sales.stream_order_times(spark, source_dir, target_dir).count()
            == expected_count
        )
        return list(written_plans)

    plans = run_batch_and_get_plans("orders_table", [order(2), order(3)], 2)
    (lookup_plan,) = (plan for plan in plans if "LeftSemi" in plan)
    assert lookup_plan.count("Bucketed: true") == 2 and "Exchange" not in lookup_plan
    assert not re.search(r"(EqualTo|In)\(batch", plans[-1])
    assert re.search(
        r"(EqualTo|In)\(batch",
        run_batch_and_get_plans("date_events", [date_event(3)], 3)[-1],
    )
