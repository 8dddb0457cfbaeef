"""The two type enforcement steps, regex validation and casting, each run in isolation on raw values.

These trials show what would happen if a source were loaded without cleaning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import casts, patterns
from tillhouse.functions.casts import DEFAULT_TEXT_WIDTH
from tillhouse.functions.text import null_unless_matches, strip_currency
from tillhouse.plans.cleaning import AVAILABLE, REMOVED
from tillhouse.sources.extracts import (
    CARD_DETAILS,
    DATE_EVENTS,
    LEGACY_USERS,
    ORDERS,
    PRODUCTS,
    STORE_DETAILS,
    Extract,
)
from tillhouse.trials.repairs import DATE_COLUMNS
from tillhouse.trials.values import read_raw_cells, evaluate_rule

_UUID_COLUMNS = {
    ORDERS: ["date_uuid", "user_uuid"],
    DATE_EVENTS: ["date_uuid"],
    LEGACY_USERS: ["user_uuid"],
    PRODUCTS: ["uuid"],
}
_TEXT_COLUMNS = {
    LEGACY_USERS: ["first_name", "last_name"],
    STORE_DETAILS: ["locality", "store_type", "continent"],
}
_NUMERIC_COLUMNS = {
    PRODUCTS: ["product_price"],
    STORE_DETAILS: ["longitude", "latitude"],
    DATE_EVENTS: ["year", "month", "day"],
}


def validate_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that names and labels contain only ASCII letters and basic punctuation."""
    return _validate_columns(spark, source_dir, _TEXT_COLUMNS, patterns.TEXT)


def validate_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that prices (ignoring the currency symbol), coordinates and date parts are plain decimal numbers."""
    values_df = read_raw_cells(spark, source_dir, _NUMERIC_COLUMNS)
    return evaluate_rule(
        values_df,
        lambda col_name: null_unless_matches(
            _strip_currency_if_price(col_name), patterns.NUMBER
        ),
        "valid_value",
    )


def validate_card_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that card numbers contain only digits. Length and check digit are not validated."""
    return _validate_columns(
        spark,
        source_dir,
        {CARD_DETAILS: ["card_number"], ORDERS: ["card_number"]},
        patterns.DIGITS,
    )


def validate_ean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that EANs contain only digits."""
    return _validate_columns(spark, source_dir, {PRODUCTS: ["ean"]}, patterns.DIGITS)


def validate_expiry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that card expiry dates match the MM/YY format. The month range is not validated."""
    return _validate_columns(
        spark, source_dir, {CARD_DETAILS: ["expiry_date"]}, patterns.EXPIRY
    )


def validate_store_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that store codes are well-formed."""
    return _validate_columns(
        spark,
        source_dir,
        {STORE_DETAILS: ["store_code"], ORDERS: ["store_code"]},
        patterns.STORE_CODE,
    )


def validate_product_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that product codes are well-formed, including those in orders, which a load does not validate."""
    return _validate_columns(
        spark,
        source_dir,
        {PRODUCTS: ["product_code"], ORDERS: ["product_code"]},
        patterns.PRODUCT_CODE,
    )


def validate_uuid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that UUIDs are well-formed, ignoring case and leading or trailing spaces."""
    return _validate_columns(spark, source_dir, _UUID_COLUMNS, patterns.UUID)


def validate_iso_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check which raw dates are already in year-month-day format."""
    return _validate_columns(spark, source_dir, DATE_COLUMNS, patterns.ISO_DATE)


def cast_uuid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each UUID to its canonical form, or null if it is invalid."""
    return evaluate_rule(
        read_raw_cells(spark, source_dir, _UUID_COLUMNS), casts.to_uuid, "typed_value"
    )


def cast_varchar(
    spark: SparkSession, source_dir: str, width: int = DEFAULT_TEXT_WIDTH
) -> DataFrame:
    """Truncate each name and label to fit a VARCHAR column of `width` characters."""
    return evaluate_rule(
        read_raw_cells(spark, source_dir, _TEXT_COLUMNS),
        partial(casts.to_text, width=width),
        "typed_value",
    )


def cast_smallint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast quantities to SMALLINT to show which fit in 16 bits."""
    return evaluate_rule(
        read_raw_cells(spark, source_dir, {ORDERS: ["product_quantity"]}),
        casts.to_smallint,
        "typed_value",
    )


def cast_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast raw year-month-day values to DATE to show which are valid calendar dates."""
    iso_dates_df = validate_iso_date(spark, source_dir).dropna(subset="valid_value")
    return iso_dates_df.select(
        "source_column",
        "raw_value",
        casts.to_date("raw_value").alias("typed_value"),
        "row_count",
    )


def cast_double(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast each price, coordinate and date part to DOUBLE."""
    return evaluate_rule(
        read_raw_cells(spark, source_dir, _NUMERIC_COLUMNS),
        lambda col_name: casts.to_double(_strip_currency_if_price(col_name)),
        "typed_value",
    )


def cast_boolean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast each product status to a boolean removal flag. The catalogue's common misspelling becomes null."""
    to_removed_flag = partial(casts.to_flag, true_label=REMOVED, false_label=AVAILABLE)
    return evaluate_rule(
        read_raw_cells(spark, source_dir, {PRODUCTS: ["removed"]}),
        to_removed_flag,
        "typed_value",
    )


def _strip_currency_if_price(col_name: str) -> Column:
    is_price = F.col("source_column") == f"{PRODUCTS.name}.product_price"
    return F.when(is_price, strip_currency(col_name)).otherwise(F.col(col_name))


def _validate_columns(
    spark: SparkSession,
    source_dir: str,
    columns_by_extract: Mapping[Extract, Sequence[str]],
    pattern: str,
) -> DataFrame:
    return evaluate_rule(
        read_raw_cells(spark, source_dir, columns_by_extract),
        partial(null_unless_matches, pattern=pattern),
        "valid_value",
    )
