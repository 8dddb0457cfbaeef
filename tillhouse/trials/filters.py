"""Row-level cleaning rules, each applied in isolation to show which rows it retains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import patterns
from tillhouse.functions.text import matches, null_if_token, one_of
from tillhouse.operators.screening import (
    get_valid_rows,
    all_present,
    with_tracking_columns,
)
from tillhouse.plans import cleaning
from tillhouse.sources.extracts import (
    CARD_DETAILS,
    DATE_EVENTS,
    LEGACY_USERS,
    ORDER_KEYS,
    ORDERS,
    STORE_RESPONSES,
)
from tillhouse.sources.service import extract_store_records


def users_with_real_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return users with the legacy system's missing-value token replaced by null."""
    normalized_columns = {
        col_name: null_if_token(col_name, [cleaning.NULL_TOKEN])
        for col_name in LEGACY_USERS.columns
    }
    return LEGACY_USERS.read(spark, source_dir).withColumns(normalized_columns)


def complete_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return users with no missing values."""
    users_df = LEGACY_USERS.read(spark, source_dir)
    return users_df.filter(all_present(users_df.columns, cleaning.NULL_TOKEN))


def distinct_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return users with exact duplicates removed."""
    return LEGACY_USERS.read(spark, source_dir).distinct()


def users_with_readable_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return users whose birth and join dates both parse, with those columns converted to dates."""
    return get_valid_rows(
        cleaning.validate_dates(
            with_tracking_columns(LEGACY_USERS.read(spark, source_dir)),
            "date_of_birth",
            "join_date",
        )
    )


def cards_of_known_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cards whose provider exactly matches an accepted provider."""
    return CARD_DETAILS.read(spark, source_dir).filter(
        one_of("card_provider", *cleaning.CARD_PROVIDERS)
    )


def sale_times_with_a_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sale times with a four-digit year, which distinguishes them from corrupt records."""
    return DATE_EVENTS.read(spark, source_dir).filter(matches("year", patterns.YEAR))


def orders_without_leftovers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with the customer name columns and the extraneous column dropped."""
    return ORDERS.read(spark, source_dir).drop(*cleaning.ORDER_COLUMNS_TO_DROP)


def orders_with_all_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with all five foreign keys present. Key formats are not validated."""
    return orders_without_leftovers(spark, source_dir).filter(all_present(ORDER_KEYS))


def fetched_stores_with_placeholders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return store records from all crawls, with placeholder values filled in for the web store."""
    return cleaning.with_web_store_placeholders(_read_fetched_stores(spark, source_dir))


def fetched_stores_without_junk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return store records from all crawls, excluding those whose `lat` indicates a corrupt record."""
    return _read_fetched_stores(spark, source_dir).filter(cleaning.has_usable_lat())


def fetched_stores_with_a_locality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return store records from all crawls that have a well-formed locality or belong to the web store."""
    return _read_fetched_stores(spark, source_dir).filter(cleaning.has_locality())


def _read_fetched_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract_store_records(STORE_RESPONSES.read(spark, source_dir))
