"""Cleaning and validation rules for each source.

Each `screen_` function takes and returns a DataFrame with tracking columns. Rules are listed in order
of precedence: the first one a row fails sets its reject reason. Columns without a rule pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import patterns
from tillhouse.functions.dates import assemble_timestamp, expiry_month, mixed_date
from tillhouse.functions.measures import weight_to_kg
from tillhouse.functions.text import (
    digits_to_int,
    matches,
    normalize_name,
    null_if_token,
    one_of,
    recode,
    remove_text,
    replace_text,
)
from tillhouse.operators.screening import (
    all_present,
    data_columns,
    update_where,
    validate_rows,
)

# Sentinel that the legacy systems use for a missing value.
NULL_TOKEN = "NULL"
INCOMPLETE = "incomplete"

# Known typos and their corrections.
COUNTRY_CODE_FIXES = {"GGB": "GB"}
CONTINENT_FIXES = {"eeEurope": "Europe", "eeAmerica": "America"}
CARD_NUMBER_NOISE = "?"

# Product statuses, and the catalogue's usual misspelling of the available status.
AVAILABLE, REMOVED = "Still_available", "Removed"
AVAILABLE_MISSPELT = "Still_avaliable"

# The card providers that the retailer accepts.
CARD_PROVIDERS = (
    "Diners Club / Carte Blanche",
    "American Express",
    "JCB 16 digit",
    "JCB 15 digit",
    "Maestro",
    "Mastercard",
    "Discover",
    "VISA 19 digit",
    "VISA 16 digit",
    "VISA 13 digit",
)

# The web store has no physical location, so it gets placeholders that keep it in the dimension.
WEB_STORE_NUMBER = 0
WEB_LOCALITY = "online"
WEB_STORE_PLACEHOLDERS = {
    "address": "online",
    "locality": WEB_LOCALITY,
    "longitude": "1",
    "lat": "1",
    "latitude": "1",
}

# Customer names, and an extraneous column that arrives under either of two names.
ORDER_COLUMNS_TO_DROP = ("first_name", "last_name", "1", "col_1")


def screen_users(rows: DataFrame) -> DataFrame:
    """Normalize user names and country codes, and reject incomplete rows or those with an invalid country or date."""
    rows = validate_rows(
        rows, **{INCOMPLETE: all_present(data_columns(rows), NULL_TOKEN)}
    )
    cleaned_columns = {
        "country_code": recode("country_code", COUNTRY_CODE_FIXES),
        "first_name": normalize_name("first_name"),
        "last_name": normalize_name("last_name"),
    }
    rows = validate_rows(
        rows.withColumns(cleaned_columns),
        country_code=matches("country_code", patterns.COUNTRY_CODE),
        country=matches("country", patterns.PLACE_NAME),
    )
    return validate_dates(rows, "date_of_birth", "join_date")


def screen_cards(rows: DataFrame) -> DataFrame:
    """Clean card numbers, then require an MM/YY expiry, an all-digit number, a valid date and a known provider."""
    cleaned_columns = {
        "card_number": remove_text("card_number", CARD_NUMBER_NOISE),
        "datetime_expiry_date": expiry_month("expiry_date"),
    }
    rows = validate_rows(
        rows.withColumns(cleaned_columns),
        expiry_date=matches("expiry_date", patterns.EXPIRY),
        card_number=matches("card_number", patterns.DIGITS),
    )
    rows = validate_dates(rows, "date_payment_confirmed")
    return validate_rows(rows, card_provider=one_of("card_provider", *CARD_PROVIDERS))


def screen_stores(rows: DataFrame) -> DataFrame:
    """Parse staff counts and fix continents, then reject stores with an invalid `lat`, locality or opening date."""
    cleaned_columns = {
        "staff_numbers": digits_to_int("staff_numbers"),
        "continent": recode("continent", CONTINENT_FIXES),
    }
    rows = with_web_store_placeholders(rows).withColumns(cleaned_columns)
    rows = validate_rows(rows, lat=has_usable_lat(), locality=has_locality())
    return validate_dates(rows, "opening_date")


def with_web_store_placeholders(stores_df: DataFrame) -> DataFrame:
    return update_where(stores_df, _is_web_store(), WEB_STORE_PLACEHOLDERS)


def has_usable_lat() -> Column:
    """Check that the legacy `lat` column is not a junk token. The web store is exempt, as its placeholder matches."""
    return _is_web_store() | F.isnull("lat") | ~matches("lat", patterns.JUNK_TOKEN)


def has_locality() -> Column:
    return _is_web_store() | matches(
        null_if_token("locality", [NULL_TOKEN]), patterns.PLACE_NAME
    )


def _is_web_store() -> Column:
    return F.expr(f"store_number = {WEB_STORE_NUMBER}")


def screen_products(rows: DataFrame) -> DataFrame:
    """Convert weights to kg and fix statuses, then require complete rows with a valid weight, status, category and date."""
    cleaned_columns = {
        "weight_in_kg": weight_to_kg("weight"),
        "removed": replace_text("removed", AVAILABLE_MISSPELT, AVAILABLE),
    }
    rows = rows.withColumns(cleaned_columns)
    rows = validate_rows(
        rows,
        removed=one_of("removed", AVAILABLE, REMOVED),
        incomplete=all_present(data_columns(rows)),
        category=matches("category", patterns.CATEGORY),
    )
    return validate_dates(rows, "date_added")


def screen_sale_times(rows: DataFrame) -> DataFrame:
    """Build the sale timestamp and reject rows where it is invalid. Its component columns are left unchanged."""
    return validate_rows(
        rows.withColumn(
            "complete_timestamp",
            assemble_timestamp("year", "month", "day", "timestamp"),
        ),
        year=matches("year", patterns.YEAR),
        timestamp=F.isnotnull("complete_timestamp"),
    )


def validate_dates(rows: DataFrame, *columns: str) -> DataFrame:
    """Parse string columns as dates and reject failures, using the first unparseable column as the reason."""
    rows = rows.withColumns({name: mixed_date(name) for name in columns})
    return validate_rows(rows, **{name: F.isnotnull(name) for name in columns})
