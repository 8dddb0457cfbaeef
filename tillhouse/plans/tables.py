"""The six star schema tables and their three build stages: cleaning, type casting and key enforcement."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.casts import to_flag
from tillhouse.functions.measures import weight_class
from tillhouse.operators import conforming as rule
from tillhouse.operators.keys import (
    reject_null_keys,
    enforce_primary_key,
    deduplicate_by_key,
)
from tillhouse.operators.screening import (
    REASON,
    get_valid_rows,
    all_present,
    reject_duplicates,
    with_tracking_columns,
)
from tillhouse.plans import cleaning
from tillhouse.session import run_concurrently
from tillhouse.sources import extracts

Step = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Specification for building a warehouse table from its extract.

    `key` identifies a quarantined row, and is the primary key unless the table has `foreign_keys`.
    `reshape` adds or drops columns after type casting. `discarded` columns are dropped from all outputs.
    `repeats_rejected` makes cleaning deduplicate identical raw rows. A `bucketed` dimension is
    stored hash-bucketed by its key, so that joins do not have to shuffle it.
    """

    name: str
    source: extracts.Extract
    key: str
    cell_rules: Mapping[str, rule.ColumnRule]
    row_rules: Step = _identity
    reshape: Step = _identity
    foreign_keys: Sequence[str] = ()
    discarded: Sequence[str] = ()
    repeats_rejected: bool = False
    bucketed: bool = False

    @property
    def fitted_columns(self) -> list[str]:
        """The string columns whose database width is derived from their values."""
        return [
            name for name, column_rule in self.cell_rules.items() if column_rule.fitted
        ]

    def clean(self, raw_df: DataFrame, origin: Sequence[str] = ()) -> DataFrame:
        """Add tracking columns and clean the raw rows. Rejected rows are flagged rather than dropped."""
        cleaned_df = self.clean_each(raw_df, origin)
        if self.repeats_rejected:
            return reject_duplicates(
                cleaned_df,
                among=~F.col(REASON).eqNullSafe(cleaning.INCOMPLETE),
                key=self.key,
            )
        return cleaned_df

    def clean_each(self, raw_df: DataFrame, origin: Sequence[str] = ()) -> DataFrame:
        """Apply only the row-level part of `clean`, which needs no shuffle and works on streams."""
        return self.row_rules(
            with_tracking_columns(raw_df.drop(*self.discarded), origin)
        )

    def clean_without_repeats(self, raw_df: DataFrame) -> DataFrame:
        """Like `clean`, but drop duplicates instead of flagging them, which is cheaper."""
        return self.clean_each(raw_df.distinct() if self.repeats_rejected else raw_df)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Validate and cast the columns of tracked rows, then apply `reshape`."""
        return self.reshape(rule.conform(rows, self.cell_rules))

    def settle_keys(self, rows: DataFrame) -> DataFrame:
        """Flag tracked, typed rows that have a null foreign key or violate the primary key."""
        return (
            reject_null_keys(rows, self.foreign_keys)
            if self.foreign_keys
            else enforce_primary_key(rows, self.key)
        )

    def assess(self, raw_df: DataFrame, origin: Sequence[str] = ()) -> DataFrame:
        """Run all three stages and return every row, with its final status in the tracking columns."""
        return self.settle_keys(self.conform(self.clean(raw_df, origin)))

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Return the typed rows with tracking columns, before key enforcement."""
        return self.conform(self.clean_without_repeats(raw_df))

    def build(self, raw_df: DataFrame) -> DataFrame:
        """Build the final table: the same rows that `assess` accepts, using a cheaper plan."""
        df = get_valid_rows(self.conform(self.clean_each(raw_df)))
        return (
            df.filter(all_present(self.foreign_keys))
            if self.foreign_keys
            else deduplicate_by_key(df, self.key)
        )


def _drop_store_number(stores: DataFrame) -> DataFrame:
    return stores.drop("store_number")


def _with_product_classes(products: DataFrame) -> DataFrame:
    return products.withColumns(
        {
            "weight_category": weight_class("weight_in_kg"),
            "is_removed": to_flag("removed", cleaning.REMOVED, cleaning.AVAILABLE),
        }
    )


USERS = TableSpec(
    name="dim_users",
    source=extracts.LEGACY_USERS,
    key="user_uuid",
    bucketed=True,
    row_rules=cleaning.screen_users,
    repeats_rejected=True,
    cell_rules={
        "user_uuid": rule.UUID,
        "first_name": rule.NAME,
        "last_name": rule.NAME,
        "date_of_birth": rule.DATE,
        "country_code": rule.LABEL,
        "join_date": rule.DATE,
    },
)

CARDS = TableSpec(
    name="dim_card_details",
    source=extracts.CARD_DETAILS,
    key="card_number",
    bucketed=True,
    row_rules=cleaning.screen_cards,
    cell_rules={
        "card_number": rule.CARD_NUMBER,
        "expiry_date": rule.EXPIRY,
        "date_payment_confirmed": rule.DATE,
    },
)
# When a card has two records, the one confirmed later is the renewal.
CARD_VERSION = ("date_payment_confirmed",)

STORES = TableSpec(
    name="dim_store_details",
    source=extracts.STORE_DETAILS,
    key="store_code",
    row_rules=cleaning.screen_stores,
    reshape=_drop_store_number,
    cell_rules={
        "store_code": rule.STORE_CODE,
        "longitude": rule.DOUBLE,
        "latitude": rule.DOUBLE,
        "locality": rule.NAME,
        "staff_numbers": rule.SMALLINT,
        "opening_date": rule.DATE,
        "store_type": rule.NAME,
        "country_code": rule.LABEL,
        "continent": rule.NAME,
    },
)

PRODUCTS = TableSpec(
    name="dim_products",
    source=extracts.PRODUCTS,
    key="product_code",
    bucketed=True,
    row_rules=cleaning.screen_products,
    reshape=_with_product_classes,
    cell_rules={
        "product_code": rule.PRODUCT_CODE,
        "product_price": rule.PRICE,
        "ean": rule.EAN,
        "date_added": rule.DATE,
        "uuid": rule.UUID,
        "removed": rule.STATE,
        "weight_in_kg": rule.DOUBLE,
    },
)

DATES = TableSpec(
    name="dim_date_times",
    source=extracts.DATE_EVENTS,
    key="date_uuid",
    bucketed=True,
    row_rules=cleaning.screen_sale_times,
    cell_rules={
        "date_uuid": rule.UUID,
        "year": rule.NUMBER_AS_TEXT,
        "month": rule.NUMBER_AS_TEXT,
        "day": rule.NUMBER_AS_TEXT,
        "time_period": rule.LABEL,
    },
)

# product_code has no rule here: a malformed one shows up as an orphan instead of as a null key.
ORDERS = TableSpec(
    name="orders_table",
    source=extracts.ORDERS,
    key="date_uuid",
    foreign_keys=extracts.ORDER_KEYS,
    discarded=cleaning.ORDER_COLUMNS_TO_DROP,
    cell_rules={
        "date_uuid": rule.UUID,
        "user_uuid": rule.UUID,
        "card_number": rule.CARD_NUMBER,
        "store_code": rule.STORE_CODE,
        "product_quantity": rule.SMALLINT,
    },
)

# In the order of the fact table's key columns.
DIMENSIONS = (DATES, USERS, CARDS, STORES, PRODUCTS)
TABLES = (*DIMENSIONS, ORDERS)
PRIMARY_KEYS = {table.name: table.key for table in DIMENSIONS}


def read_extracts(
    spark: SparkSession, source_dir: str, tables: Sequence[TableSpec] = TABLES
) -> dict[TableSpec, DataFrame]:
    """Open the tables' extracts up front to fail fast on a missing file or column."""
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, lambda table: table.source.read(spark, source_dir), tables
            ),
        )
    )
