"""Cleaning transformations, each applied in isolation to show its output for every raw value."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import dates, measures, text
from tillhouse.plans import cleaning
from tillhouse.sources.extracts import (
    CARD_DETAILS,
    DATE_EVENTS,
    LEGACY_USERS,
    PRODUCTS,
    STORE_DETAILS,
    STORE_RESPONSES,
)
from tillhouse.sources.service import extract_store_records
from tillhouse.trials.values import read_raw_cells, evaluate_rule

DATE_COLUMNS = {
    LEGACY_USERS: ["date_of_birth", "join_date"],
    CARD_DETAILS: ["date_payment_confirmed"],
    STORE_DETAILS: ["opening_date"],
    PRODUCTS: ["date_added"],
}


def parse_mixed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse mixed-format date strings from all sources. Unparseable values become null."""
    return evaluate_rule(
        read_raw_cells(spark, source_dir, DATE_COLUMNS), dates.mixed_date, "parsed_date"
    )


def parse_expiry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each card expiry date to show the resolved month and century."""
    return evaluate_rule(
        CARD_DETAILS.read(spark, source_dir).select("expiry_date"),
        dates.expiry_month,
        "datetime_expiry_date",
    )


def assemble_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each sale's timestamp from its date and time columns, or null if they are invalid."""
    datetime_columns = ["year", "month", "day", "timestamp"]
    timestamp_col = dates.assemble_timestamp(*datetime_columns).alias(
        "complete_timestamp"
    )
    return DATE_EVENTS.read(spark, source_dir).select(
        "date_uuid", *datetime_columns, timestamp_col
    )


def normalize_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize each first and last name to its canonical form."""
    return evaluate_rule(_names(spark, source_dir), text.normalize_name, "clean_name")


def fold_to_ascii(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply ASCII folding to each non-ASCII character in names. Type enforcement nulls names with unmapped characters."""
    non_ascii_chars = F.explode(
        F.regexp_extract_all(F.lower("raw_name"), F.lit(r"\P{ASCII}"), 0)
    )
    return evaluate_rule(
        _names(spark, source_dir).select(non_ascii_chars.alias("character")),
        text.fold_to_ascii,
        "folded",
    )


def recode_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correct known typos in country codes and continents."""
    values_df = read_raw_cells(
        spark,
        source_dir,
        {LEGACY_USERS: ["country_code"], STORE_DETAILS: ["continent"]},
    )
    corrections = cleaning.COUNTRY_CODE_FIXES | cleaning.CONTINENT_FIXES
    return evaluate_rule(
        values_df, partial(text.recode, corrections=corrections), "clean_value"
    )


def strip_noise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strip noise characters from each card number."""
    card_numbers_df = CARD_DETAILS.read(spark, source_dir).select("card_number")
    return evaluate_rule(
        card_numbers_df,
        partial(text.remove_text, noise=cleaning.CARD_NUMBER_NOISE),
        "clean_value",
    )


def fix_substring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correct the catalogue's common misspelling in product statuses."""
    fix_spelling = partial(
        text.replace_text, old=cleaning.AVAILABLE_MISSPELT, new=cleaning.AVAILABLE
    )
    return evaluate_rule(
        PRODUCTS.read(spark, source_dir).select("removed"), fix_spelling, "clean_value"
    )


def digits_to_int(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse an integer headcount from each `staff_numbers` value across all store service responses."""
    staff_numbers_df = extract_store_records(
        STORE_RESPONSES.read(spark, source_dir)
    ).select("staff_numbers")
    return evaluate_rule(staff_numbers_df, text.digits_to_int, "headcount")


def strip_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strip the leading currency symbol from each price to show the value passed to validation."""
    return evaluate_rule(
        PRODUCTS.read(spark, source_dir).select("product_price"),
        text.strip_currency,
        "clean_value",
    )


def weight_to_kg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each free-text weight to kilograms."""
    return evaluate_rule(
        PRODUCTS.read(spark, source_dir).select("weight"),
        measures.weight_to_kg,
        "weight_in_kg",
    )


def multipack_to_kg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the pack weight and the loaded weight for values in multipack format. The two differ for '12x100g'."""
    weights_df = weight_to_kg(spark, source_dir)
    return weights_df.withColumn("pack_kg", measures.multipack_to_kg("weight")).dropna(
        subset="pack_kg"
    )


def weight_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the catalogue row count and the minimum and maximum weight for each delivery weight class."""
    return (
        weight_to_kg(spark, source_dir)
        .groupBy(measures.weight_class("weight_in_kg").alias("weight_category"))
        .agg(
            F.min("weight_in_kg").alias("lightest_kg"),
            F.max("weight_in_kg").alias("heaviest_kg"),
            F.sum("row_count").alias("row_count"),
        )
    )


def _names(spark: SparkSession, source_dir: str) -> DataFrame:
    return (
        LEGACY_USERS.read(spark, source_dir)
        .selectExpr("stack(2, first_name, last_name) AS raw_name")
        .dropna()
    )
