"""Test analytics and data quality checks on a star schema small enough to verify by hand.

Sale  Time                 User  Card  Store  Order lines                      Revenue
1     2021-12-31 23:59:50  1     1     1      2 teapots                        20
2     2022-01-01 00:00:00  1     1     1      1 teapot, 4 benches              20
3     2022-01-01 00:00:00  2     2     1      1 teapot returned                -10
4     2022-01-01 00:00:30  2     2     1      100 benches, teapots (null qty)  250
5     2022-12-10 00:00:00  1     2     2      3 teapots, 0 unpriced items      30
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.builders import (
    api_response,
    card,
    order,
    product,
    date_event,
    store,
    uid,
    user,
    write_extracts,
)
from tests.comparing import assert_same_rows
from tillhouse.analytics import breakdowns, customers, gaps, sales
from tillhouse.changes.history import store_changes
from tillhouse.quality import integrity, losses, profiles
from tillhouse.trials import checks

EXTRACTS = {
    "legacy_users": [
        user(1, join_date="2021-12-05"),
        user(2, join_date="2022-02-01", country_code="US"),
        user(3, join_date="2021-12-20"),
    ],
    "card_details": [
        card(1),
        card(2, card_provider="Discover", expiry_date="01/22"),
        card(3, expiry_date="13/22"),
    ],
    "store_details": [
        store(0, store_type="Web Portal", country_code="GB", staff_numbers="0"),
        store(1, opening_date="2022-01-01"),
        store(2, staff_numbers="3"),
    ],
    "products": [
        product(1),
        product(
            2,
            product_name="Bench",
            product_price="£2.50",
            weight="3kg",
            category="garden",
        ),
        product(3, product_price="unknown", weight="1500g"),
    ],
    "date_events": [
        date_event(1, "2021-12-31 23:59:50", time_period="Late"),
        date_event(2, "2022-1-1 00:00:00"),
        date_event(3, "2022-1-1 00:00:00"),
        date_event(4, "2022-1-1 00:00:30"),
        date_event(5, "2022-12-10 00:00:00"),
    ],
    "orders_table": [
        order(1, units=2),
        order(2),
        order(2, product=2, units=4),
        order(3, user=2, card=2, units=-1),
        order(4, user=2, card=2, product=2, units=100),
        order(4, user=2, card=2, units=None),
        order(5, card=2, store=2, units=3),
        order(5, card=2, store=2, product=3, units=0),
        order(1, product=9, user=9),
        order(9, store=1234, units=5),
        order(1, units=7, user_uuid=uid(1)[:-1]),
    ],
    "store_responses": [
        api_response(10**12, 1),
        api_response(2 * 10**12, 1, 1, 500),
        api_response(3 * 10**12, 1, staff_numbers="12"),
        api_response(9 * 10**12, 1, staff_numbers="12", locality=None),
        api_response(9 * 10**12, 2),
    ],
}

DECEMBER = date(2021, 12, 1)
JANUARY = date(2022, 1, 1)
NEXT_DECEMBER = date(2022, 12, 1)
NEW_YEARS_EVE = datetime(2021, 12, 31, 23, 59, 50)
NEW_YEAR = datetime(2022, 1, 1)
LAST_SALE = datetime(2022, 12, 10)
SECONDS_TO_LAST_SALE = 343 * 86_400

EXPECTED_UNORDERED = {
    sales.sales_rollup: [
        (0, None, None, None, 8, 2, 310.0),
        (1, "DE", None, None, 8, 2, 310.0),
        (2, "DE", "Local", None, 8, 2, 310.0),
        (3, "DE", "Local", 2021, 1, 1, 20.0),
        (3, "DE", "Local", 2022, 7, 2, 290.0),
    ],
    sales.top_products_per_country: [
        ("DE", "kitchenware", 1, "P0-1", "Plain teapot", 50.0),
        ("DE", "garden", 1, "P0-2", "Bench", 260.0),
    ],
    sales.monthly_sales_growth: [
        ("DE", DECEMBER, 20.0, 20.0, None, None),
        ("DE", JANUARY, 260.0, 260.0, None, None),
        ("DE", NEXT_DECEMBER, 30.0, 290.0, 20.0, 50.0),
    ],
    sales.store_productivity: [
        ("ST-0", "Web Portal", 0, 0, 0.0, None, 1),
        ("ST-1", "Local", 10, 6, 280.0, 28.0, 1),
        ("ST-2", "Local", 3, 2, 30.0, 10.0, 2),
    ],
    sales.shipping_by_weight_class: [
        (2021, "Offline", "Light", 1, 2, 1.0),
        (2022, "Offline", "Light", 2, 4, 2.0),
        (2022, "Offline", "Mid_Sized", 2, 104, 312.0),
    ],
    sales.sales_by_card_provider: [
        ("GB", "Maestro", 3, 1, 40.0, 400 / 7),
        ("GB", "Discover", 2, 1, 30.0, 300 / 7),
        ("US", "Discover", 3, 1, 240.0, 100.0),
    ],
    customers.customer_value: [
        (uid(1), 3, 70.0, date(2021, 12, 31), date(2022, 12, 10), 0),
        (uid(2), 2, 240.0, JANUARY, JANUARY, 343),
        (uid(3), 0, 0.0, None, None, None),
    ],
    customers.cohort_retention: [
        (DECEMBER, months, 2, 1, 0.5) for months in (0, 1, 12)
    ],
    gaps.store_sales_speed: [
        ("ST-1", 2021, 1, None, None, None),
        ("ST-1", 2022, 3, 15.0, 15.0, 30),
        ("ST-2", 2022, 1, None, None, None),
    ],
    gaps.next_event_gap: [
        (uid(1), 2021, NEW_YEARS_EVE, None),
        (uid(2), 2022, NEW_YEAR, 0),
        (uid(3), 2022, NEW_YEAR, 30),
        (uid(4), 2022, NEW_YEAR.replace(second=30), SECONDS_TO_LAST_SALE - 30),
        (uid(5), 2022, LAST_SALE, None),
    ],
    integrity.sale_date_conflicts: [
        ("before_store_opened", 2021, 1, 1),
        ("before_store_opened", 2022, 7, 0),
        ("before_product_added", 2021, 1, 0),
        ("before_product_added", 2022, 7, 0),
        ("before_user_joined", 2021, 1, 0),
        ("before_user_joined", 2022, 7, 3),
        ("after_card_expired", 2021, 1, 0),
        ("after_card_expired", 2022, 7, 2),
    ],
    breakdowns.total_revenue: [(310.0,)],
    breakdowns.sales_by_category: [
        ("kitchenware", 50.0, 310.0),
        ("garden", 260.0, 310.0),
    ],
    breakdowns.sales_by_time_of_day: [
        ("2021", "Late", 2, 20.0),
        ("2022", "Morning", 107, 290.0),
    ],
    breakdowns.orders_by_size: [
        ("regular", 4, 10),
        ("return", 1, -1),
        ("bulk", 1, 100),
        ("empty", 1, 0),
        ("unknown", 1, None),
    ],
    breakdowns.catalogue_averages: [("kitchenware", 10.0, 1.0), ("garden", 2.5, 3.0)],
    breakdowns.cards_per_provider: [("Maestro", 2, 1), ("Discover", 1, 1)],
    breakdowns.trading_spans: [
        (2021, 1, NEW_YEARS_EVE, NEW_YEARS_EVE, 0),
        (2022, 4, NEW_YEAR, LAST_SALE, SECONDS_TO_LAST_SALE),
    ],
    breakdowns.monthly_sales_speed: [
        (DECEMBER, 1, None),
        (JANUARY, 3, "00 hours, 00 minutes, 15 seconds"),
        (NEXT_DECEMBER, 1, None),
    ],
}
EXPECTED_ORDERED = {
    breakdowns.products_by_revenue: [("P0-3", None), ("P0-2", 260.0), ("P0-1", 50.0)],
    breakdowns.sales_per_day_of_month: [("1", 3), ("10", 1), ("31", 1)],
}

FIRST_ORDER = (uid(1), uid(1), "001", "ST-1", "P0-1", 2)
EXPECTED_DETAIL_ROWS = {
    breakdowns.orders_with_stores: (*FIRST_ORDER, "Local", "Berlin", "DE"),
    breakdowns.priced_orders: (*FIRST_ORDER, NEW_YEARS_EVE, Decimal(10), Decimal(20)),
    sales.sales_wide_table: (
        *(
            uid(1),
            NEW_YEARS_EVE,
            2021,
            uid(1),
            "GB",
            "Maestro",
            "ST-1",
            "Local",
            "DE",
            "Offline",
        ),
        *("P0-1", "kitchenware", "Light", 2, Decimal(10), Decimal(20)),
    ),
}


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("source"), **EXTRACTS)


def test_orphan_orders_list_all_missing_keys(spark, source_dir):
    orphans_df = integrity.orphan_orders(spark, source_dir).select(
        "product_quantity", "missing_keys"
    )
    assert_same_rows(
        orphans_df, [(1, "user_uuid,product_code"), (5, "date_uuid,store_code")]
    )


def test_revenue_reconciliation_accounts_for_all_raw_orders(spark, source_dir):
    rejected = [
        ("no_product", 1, 1, None),
        ("no_date", 1, 5, 50.0),
        ("null_key", 1, 7, 70.0),
    ]
    assert_same_rows(
        losses.revenue_reconciliation(spark, source_dir),
        [("published", 8, 109, 310.0), *rejected],
    )


def test_store_changes_skip_failed_crawls_and_include_changes_to_null(
    spark, source_dir
):
    expected = [
        (1, 3 * 10**12, "staff_numbers", 10**12, "10", "12"),
        (1, 9 * 10**12, "locality", 3 * 10**12, "Berlin", None),
    ]
    assert_same_rows(store_changes(spark, source_dir), expected)


def test_max_text_length_measures_longest_typed_values(spark, source_dir):
    rows = profiles.max_text_length(spark, source_dir).collect()
    max_lengths = {f"{table}.{column}": length for table, column, length in rows}
    expected = {
        "orders_table.store_code": 7,
        "dim_store_details.store_code": 4,
        "dim_date_times.time_period": 7,
    }
    assert (
        expected.items() | {("dim_products.ean", 13), ("dim_date_times.month", 2)}
        <= max_lengths.items()
    )


def test_prices_are_parsed_after_stripping_currency_symbol(spark, source_dir):
    def get_price_results(check_fn):
        prices_df = check_fn(spark, source_dir).filter(
            "source_column = 'products.product_price'"
        )
        return prices_df.drop("source_column", "row_count")

    assert_same_rows(
        get_price_results(checks.cast_double),
        [("£10.00", 10.0), ("£2.50", 2.5), ("unknown", None)],
    )
    assert_same_rows(
        get_price_results(checks.validate_number),
        [("£10.00", "10.00"), ("£2.50", "2.50"), ("unknown", None)],
    )


def test_cast_uuid_accepts_only_valid_uuids(spark, tmp_path):
    expected = [
        (f" {uid(1).upper()}", uid(1)),
        (uid(1)[:-1], None),
        (uid(1).replace("-", ""), None),
    ]
    source_dir = write_extracts(
        tmp_path, legacy_users=[user(user_uuid=raw) for raw, _ in expected]
    )
    assert_same_rows(
        checks.cast_uuid(spark, source_dir).select("raw_value", "typed_value"), expected
    )
