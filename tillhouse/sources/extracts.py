"""Source extract definitions. Each extract is a Parquet file or directory at `<source_dir>/<extract>.parquet`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillhouse.operators.joins import union_by_name

ORDER_KEYS = ("date_uuid", "user_uuid", "card_number", "store_code", "product_code")
USER_COLUMNS = (
    "user_uuid",
    "first_name",
    "last_name",
    "date_of_birth",
    "email_address",
    "address",
    "country",
    "country_code",
    "join_date",
)
CARD_COLUMNS = ("card_number", "expiry_date", "card_provider", "date_payment_confirmed")
STORE_COLUMNS = (
    "store_code",
    "address",
    "longitude",
    "lat",
    "latitude",
    "locality",
    "staff_numbers",
    "opening_date",
    "store_type",
    "country_code",
    "continent",
)
PRODUCT_COLUMNS = (
    "product_code",
    "product_name",
    "product_price",
    "weight",
    "category",
    "ean",
    "date_added",
    "uuid",
    "removed",
)
DATE_COLUMNS = ("date_uuid", "timestamp", "year", "month", "day", "time_period")

# Columns not listed here default to StringType.
_COLUMN_TYPES: dict[str, DataType] = {
    "product_quantity": LongType(),
    "store_number": LongType(),
    "update_id": LongType(),
    "changed_at": TimestampNTZType(),
    "document_id": LongType(),
    "page_no": IntegerType(),
    "crawl_id": LongType(),
    "attempt": IntegerType(),
    "status_code": IntegerType(),
}


class MissingColumnsError(ValueError):
    """Raised when an extract is missing required columns."""


@dataclass(frozen=True)
class Extract:
    """A raw table and its required columns. Extra columns are allowed."""

    name: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, _COLUMN_TYPES.get(name, StringType()))
                for name in self.columns
            ]
        )

    def path(self, source_dir: str) -> str:
        return f"{source_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read the full extract, including any extra columns."""
        return self.checked(spark.read.parquet(self.path(source_dir)))

    def checked(self, df: DataFrame) -> DataFrame:
        """Return `df` if it has all required columns; otherwise raise `MissingColumnsError`."""
        actual_columns = {name.lower() for name in df.columns}
        missing_columns = [name for name in self.columns if name not in actual_columns]
        if missing_columns:
            raise MissingColumnsError(
                f"{self.name} lacks the columns {', '.join(missing_columns)}"
            )
        return df


LEGACY_USERS = Extract("legacy_users", USER_COLUMNS)
CARD_DETAILS = Extract("card_details", CARD_COLUMNS)
STORE_DETAILS = Extract("store_details", ("store_number", *STORE_COLUMNS))
PRODUCTS = Extract("products", PRODUCT_COLUMNS)
DATE_EVENTS = Extract("date_events", DATE_COLUMNS)
ORDERS = Extract("orders_table", (*ORDER_KEYS, "product_quantity"))

PRODUCT_UPDATES = Extract(
    "product_updates", ("update_id", "changed_at", *PRODUCT_COLUMNS)
)
CARD_PAGES = Extract("card_pages", ("document_id", "page_no", "page_text"))
STORE_RESPONSES = Extract(
    "store_responses", ("crawl_id", "store_number", "attempt", "status_code", "body")
)
BUCKET_OBJECTS = Extract("bucket_objects", ("uri", "content"))


def get_file_signatures(
    spark: SparkSession, source_dir: str, extracts: Sequence[Extract]
) -> dict[str, str]:
    """Return a signature per extract that changes when any of its files change. Reads only file metadata."""
    listings = [
        spark.read.load(
            extract.path(source_dir), "binaryFile", recursiveFileLookup=True
        ).selectExpr(
            f"'{extract.name}' AS extract",
            "CAST(xxhash64(path, length, modificationTime) AS decimal(28)) AS file",
        )
        for extract in extracts
    ]
    hash_sums = dict(
        union_by_name(listings).groupBy("extract").agg(F.sum("file")).collect()
    )
    return {extract.name: str(hash_sums.get(extract.name)) for extract in extracts}
