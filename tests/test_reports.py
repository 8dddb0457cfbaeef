"""Tests for the ten reports, using a star schema small enough to verify by hand."""

import pytest

from tests.builders import (
    minimal_extracts,
    order,
    product,
    date_event,
    store,
    write_extracts,
)
from tests.comparing import assert_same_rows
from tillhouse.loading.building import build_missing_tables
from tillhouse.plans.tables import TABLES
from tillhouse.reports import sales
from tillhouse.reports.batch import REPORTS, report_table_name, run_all_reports
from tillhouse.storage.warehouse import Warehouse

EXTRACTS = {
    "store_details": [
        store(0, country_code="GB", store_type="Web Portal", staff_numbers="100"),
        store(1),
        store(2, store_type="Outlet", staff_numbers="20"),
        store(3, country_code="US", locality="Tab\tTown", staff_numbers="5"),
    ],
    "products": [product(1), product(2, product_price="£2.50")],
    "date_events": [
        date_event(1, "2021-2-1 00:00:00"),
        date_event(2, "2021-2-1 06:00:00"),
        date_event(3, "2021-2-3 12:00:00"),
        date_event(4, "2022-10-5 08:00:00"),
        date_event(5, "2022-10-5 09:01:01"),
        date_event(6, "2023-2-1 12:00:00"),
    ],
    "orders_table": [
        order(1, store=0, product=1, units=2),
        order(2, store=1, product=2, units=4),
        order(3, store=2, product=1, units=3),
        order(4, store=3, product=2, units=2),
        order(5, store=0, product=1, units=1),
        order(6, store=1, product=2, units=10),
    ],
}

EXPECTED_ORDERED = {
    "stores_per_locality": [("Berlin", 2), ("online", 1), (None, 1)],
    "best_sales_months": [("2", 85.0), ("10", 15.0)],
    "sales_per_month": [("10", 15.0), ("2", 85.0)],
    "sales_by_year_month": [
        ("2021", "2", 60.0),
        ("2023", "2", 25.0),
        ("2022", "10", 15.0),
    ],
    "sales_speed": [
        (2023, None),
        (2021, "30 hours, 00 minutes, 00 seconds"),
        (2022, "01 hours, 01 minutes, 01 seconds"),
    ],
}
EXPECTED_UNORDERED = {
    "stores_per_country": [("DE", 2), ("GB", 1), ("US", 1)],
    "online_vs_offline": [("web", 3, 2), ("Offline", 19, 4)],
    "sales_share_by_store_type": [
        ("Local", 40.0, 40.0),
        ("Outlet", 30.0, 30.0),
        ("Web Portal", 30.0, 30.0),
    ],
    "staff_per_country": [("DE", 30), ("GB", 100), ("US", 5)],
    "country_sales_by_store_type": [("DE", "Local", 35.0), ("DE", "Outlet", 30.0)],
}


@pytest.fixture(scope="module")
def reported(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse with the typed tables built and all reports run twice."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("reported")))
    build_missing_tables(
        warehouse, write_extracts(tmp_path_factory.mktemp("source"), **EXTRACTS), TABLES
    )
    for _ in range(2):
        run_all_reports(spark, warehouse.root.location, warehouse.root.location)
    return warehouse


@pytest.mark.parametrize("report", REPORTS)
def test_computed_and_stored_reports_match_expected_rows(spark, reported, report):
    name = report.__name__
    for df in (
        report(spark, reported.root.location),
        reported.read(report_table_name(name)),
    ):
        assert_same_rows(
            df,
            (EXPECTED_ORDERED | EXPECTED_UNORDERED)[name],
            ordered=name in EXPECTED_ORDERED,
        )


def test_country_sales_filters_by_requested_country(spark, reported):
    assert_same_rows(
        sales.country_sales_by_store_type(spark, reported.root.location, "US"),
        [("US", "Local", 5.0)],
    )


def test_null_revenue_sorts_first_and_zero_total_gives_null_share(spark, tmp_path):
    extracts = minimal_extracts(
        date_events=[
            date_event(month, f"2021-{month}-1 00:00:00") for month in (1, 2, 3, 10)
        ],
        orders_table=[order(1, units=-2), order(2), order(10), order(3, units=None)],
    )
    source_dir = write_extracts(tmp_path, **extracts)
    expected_ranking = [("3", None), ("10", 10.0), ("2", 10.0), ("1", -20.0)]
    assert_same_rows(
        sales.best_sales_months(spark, source_dir), expected_ranking, ordered=True
    )
    assert_same_rows(
        sales.sales_share_by_store_type(spark, source_dir), [("Local", 0.0, None)]
    )
