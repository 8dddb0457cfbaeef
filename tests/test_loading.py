"""Test what the load jobs write and what they leave unchanged on failure."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import card, order, write_extracts
from tests.comparing import collect_rows
from tillhouse.loading import building, deliveries
from tillhouse.loading.outputs import quarantine_table_name
from tillhouse.plans.star import star_table_name
from tillhouse.plans.tables import CARDS, DATES, ORDERS, PRODUCTS
from tillhouse.storage.warehouse import Warehouse


def count_quarantine_reasons(warehouse: Warehouse, table_name: str) -> Counter:
    return Counter(
        row.reason
        for row in warehouse.read(quarantine_table_name(table_name)).collect()
    )


def test_extra_source_column_can_share_name_with_quarantine_column(
    spark, tmp_path, warehouse, target_dir
):
    cards = [card(1, reason="renewal"), card(2, reason="lost", card_provider="Visa")]
    source_dir = write_extracts(tmp_path / "source", card_details=cards)
    (valid,) = building.build_dim_cards(spark, source_dir, target_dir).collect()
    (rejected,) = warehouse.read(
        quarantine_table_name(star_table_name(CARDS))
    ).collect()
    assert (valid.reason, rejected.reason, json.loads(rejected.raw_row)) == (
        "renewal",
        "card_provider",
        cards[1],
    )


def test_quarantined_rows_include_source_lineage(
    spark, awkward_dir, warehouse, target_dir
):
    deliveries.load_products_from_bucket(spark, awkward_dir, target_dir)
    deliveries.load_dates_from_bucket(spark, awkward_dir, target_dir)
    deliveries.load_cards_from_documents(spark, awkward_dir, target_dir)

    def read_quarantine(table, *lineage_cols):
        return set(
            collect_rows(
                warehouse.read(quarantine_table_name(star_table_name(table))).select(
                    *lineage_cols, "reason"
                )
            )
        )

    rejected_uris = {
        ("ftp://shop/x.csv", "bad_scheme"),
        ("s3://shop/x.csv.bak", "bad_extension"),
    }
    too_many_fields = ("HTTPS://shop.host.example//b.CSV?v=1.json", "too_many_cells")
    assert read_quarantine(PRODUCTS, "uri") >= {
        *rejected_uris,
        too_many_fields,
        ("s3://shop/a.csv", "removed"),
    }
    assert read_quarantine(DATES, "uri") >= {
        *rejected_uris,
        ("s3://shop/cut.json", "unreadable_document"),
    }
    rejected_lines = read_quarantine(CARDS, "document_id", "page_no", "line_no")
    assert rejected_lines >= {(1, 4, 2, "conflicting_key"), (1, 3, 2, "expiry_date")}
