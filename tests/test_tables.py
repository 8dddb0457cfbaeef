"""Tests for each table's cleaning, type casting and key validation, using deliberately malformed rows."""

import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.builders import (
    card,
    append_extract_file,
    order,
    product,
    date_event,
    store,
    uid,
    user,
)
from tests.comparing import assert_same_rows
from tillhouse.operators.conforming import get_nulled_values
from tillhouse.operators.screening import RAW, REASON, get_valid_rows, rejected
from tillhouse.plans.tables import CARDS, DATES, ORDERS, PRODUCTS, STORES, TABLES, USERS


@pytest.fixture
def raw(spark, tmp_path):
    def write_and_read_extract(table, rows):
        append_extract_file(tmp_path, table.source.name, rows)
        return table.source.read(spark, str(tmp_path))

    return write_and_read_extract


VALIDATION_CASES = {
    USERS: [
        (user(1, country_code="GGB"), None),
        (user(2, email_address="NULL", country_code="gb"), "incomplete"),
        (user(3, address=None), "incomplete"),
        (user(4, country_code="gb", country="U.K."), "country_code"),
        (user(5, country="U.K.", date_of_birth="soon"), "country"),
        (user(6, date_of_birth="soon", join_date="later"), "date_of_birth"),
        (user(7, join_date="2005"), "join_date"),
        (user(8, user_uuid=uid(8)[:-1]), "null_key"),
    ],
    CARDS: [
        (card(1, card_number="??001", expiry_date="13/25"), None),
        (card(2, expiry_date="9/26", card_number="x"), "expiry_date"),
        (card(3, card_number="12 34"), "card_number"),
        (
            card(4, date_payment_confirmed=None, card_provider="Visa"),
            "date_payment_confirmed",
        ),
        (card(5, card_provider="Visa"), "card_provider"),
        (card(6), "conflicting_key"),
        (card(6, expiry_date="01/30"), "conflicting_key"),
    ],
    STORES: [
        (store(0, lat="NULL", locality="N/A"), None),
        (store(1, lat="N/A", locality="High Wycombe"), None),
        (store(2, lat="51.5"), None),
        (store(3, lat="51", locality="NULL"), "lat"),
        (store(4, locality="St. Ives"), "locality"),
        (store(5, locality="NULL"), "locality"),
        (store(6, opening_date="never"), "opening_date"),
        (store(7, store_code="ST7"), "null_key"),
    ],
    PRODUCTS: [
        (product(1, weight="5lb", product_name="NULL"), None),
        (product(2, removed=None), "removed"),
        (product(3, weight="1 kg"), "incomplete"),
        (product(4, category="toys and games"), "category"),
        (product(5, date_added="7"), "date_added"),
        (product(6, product_code="P-6"), "null_key"),
    ],
    DATES: [
        (date_event(1, time_period="L8"), None),
        (date_event(2, year="21", day="32"), "year"),
        (date_event(3, day="32"), "timestamp"),
        (date_event(4, month="2"), "conflicting_key"),
        (date_event(4, month="02"), "conflicting_key"),
    ],
    ORDERS: [
        (order(1, product_code="anything", units=40000), None),
        (order(2, card_number="?001"), "null_key"),
        (order(3, product_code=None), "null_key"),
    ],
}


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_rejection_reason_is_first_failed_rule(raw, table):
    rows = [
        {**row, "case": str(case_id)}
        for case_id, (row, _) in enumerate(VALIDATION_CASES[table])
    ]
    reasons = dict(
        table.assess(raw(table, rows), origin=["case"])
        .select(f"{RAW}.case", REASON)
        .collect()
    )
    assert [reasons[row["case"]] for row in rows] == [
        reason for _, reason in VALIDATION_CASES[table]
    ]


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_tracking_preserves_raw_rows_and_matches_untracked_build(
    spark, awkward_dir, table
):
    raw_df = table.source.read(spark, awkward_dir)
    validated_df = table.assess(raw_df)
    assert_same_rows(validated_df.select(f"{RAW}.*"), raw_df.drop(*table.discarded))
    assert_same_rows(get_valid_rows(validated_df), table.build(raw_df))


def test_only_identical_complete_users_are_duplicates(raw):
    rows = (
        [user(1)] * 3
        + [user(1, first_name="ADA")]
        + [user(2, country="?")] * 2
        + [user(3, address="NULL")] * 2
    )
    reason_counts = Counter(
        reason for (reason,) in USERS.clean(raw(USERS, rows)).select(REASON).collect()
    )
    assert reason_counts == {None: 2, "duplicate": 3, "country": 1, "incomplete": 2}


def test_unknown_columns_pass_through_and_are_checked_for_completeness(raw):
    valid_df = get_valid_rows(
        USERS.clean(raw(USERS, [user(1, **{"loyalty.tier": "gold"}), user(2)]))
    )
    assert [(row["user_uuid"], row["loyalty.tier"]) for row in valid_df.collect()] == [
        (uid(1), "gold")
    ]


def test_web_store_missing_values_are_filled_with_placeholders(raw):
    rows = [
        store(
            0,
            address="N/A",
            longitude=None,
            lat="N/A",
            latitude=None,
            locality=None,
            continent="eeEurope",
        )
    ]
    (row,) = STORES.build(raw(STORES, rows)).collect()
    assert (row.address, row.locality, row.longitude, row.lat, row.latitude) == (
        "online",
        "online",
        1.0,
        "1",
        1.0,
    )
    assert row.continent == "Europe"


def test_product_columns_are_cast_and_weight_is_classified(raw):
    row = product(
        1,
        product_price="£2.505",
        weight="12 x 200g",
        date_added="7 June 2015",
        removed="Removed",
    )
    (actual,) = PRODUCTS.build(
        raw(PRODUCTS, [row]).withColumnRenamed("ean", "EAN")
    ).collect()
    assert (actual.product_price, actual.date_added, actual.ean) == (
        Decimal("2.51"),
        date(2015, 6, 7),
        row["ean"],
    )
    assert (actual.weight_in_kg, actual.weight_category, actual.is_removed) == (
        2.4,
        "Mid_Sized",
        True,
    )


def test_cards_differing_only_in_formatting_are_deduplicated(raw):
    rows = [
        card(1),
        card(1, card_number="?001", date_payment_confirmed="Jan 2, 2020"),
        card(1, card_number="1"),
    ]
    expected_values = ("09/26", "Maestro", date(2020, 1, 2), datetime(2026, 9, 1))
    assert_same_rows(
        CARDS.build(raw(CARDS, rows)),
        [("001", *expected_values), ("1", *expected_values)],
    )


def test_nulled_values_are_listed_for_cleaned_rows_only(raw):
    rows = [
        product(1, product_price="£1,299.00", uuid=uid(1).upper()),
        product(2, ean="x", removed="gone"),
    ]
    assert_same_rows(
        get_nulled_values(PRODUCTS.typed(raw(PRODUCTS, rows))),
        [("product_price", "1,299.00")],
    )


def test_quarantine_preserves_all_raw_values(raw):
    row = user(1, first_name=' "Zoë"\n', address=None, country_code="GGB")
    (reject,) = rejected(
        USERS.clean(raw(USERS, [row])), "legacy_users", "user_uuid"
    ).collect()
    assert (reject.source_table, reject.reason, reject.row_key) == (
        "legacy_users",
        "incomplete",
        uid(1),
    )
    assert json.loads(reject.raw_row) == row
