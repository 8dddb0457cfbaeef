"""Builders for raw rows that pass all validation rules by default. All names, cards and addresses are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources import extracts

SCHEMAS = {
    extract.name: to_arrow_schema(extract.schema)
    for extract in vars(extracts).values()
    if isinstance(extract, extracts.Extract)
}
SCHEMAS["orders_table"] = pa.unify_schemas(
    [
        SCHEMAS["orders_table"],
        pa.schema(dict.fromkeys(["first_name", "last_name", "col_1"], pa.string())),
    ]
)


def uid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012d}"


def user(number: int = 1, /, **cells) -> dict:
    return {
        "user_uuid": uid(number),
        "first_name": "Ada",
        "last_name": "Vell",
        "date_of_birth": "1980-02-03",
        "email_address": "ada@mail.example",
        "address": "1 Test Lane",
        "country": "United Kingdom",
        "country_code": "GB",
        "join_date": "2019-05-06",
        **cells,
    }


def card(number: int = 1, /, **cells) -> dict:
    return {
        "card_number": f"00{number}",
        "expiry_date": "09/26",
        "card_provider": "Maestro",
        "date_payment_confirmed": "2020-01-02",
        **cells,
    }


def store(number: int = 1, /, **cells) -> dict:
    return {
        "store_number": number,
        "store_code": f"ST-{number}",
        "address": "2 Test Road",
        "longitude": "13.4",
        "lat": None,
        "latitude": "52.5",
        "locality": "Berlin",
        "staff_numbers": "10",
        "opening_date": "2010-03-04",
        "store_type": "Local",
        "country_code": "DE",
        "continent": "Europe",
        **cells,
    }


def product(number: int = 1, /, **cells) -> dict:
    return {
        "product_code": f"P0-{number}",
        "product_name": "Plain teapot",
        "product_price": "£10.00",
        "weight": "500g",
        "category": "kitchenware",
        "ean": "0123456789012",
        "date_added": "2015-06-07",
        "uuid": uid(number),
        "removed": "Still_avaliable",
        **cells,
    }


def update(update_id: int, changed_at: str | None, number: int = 1, /, **cells) -> dict:
    timestamp = changed_at and datetime.fromisoformat(changed_at)
    return {"update_id": update_id, "changed_at": timestamp, **product(number, **cells)}


def date_event(
    number: int = 1, event_time: str = "2021-2-1 10:00:00", /, **cells
) -> dict:
    year, month, day, time = event_time.replace("-", " ").split()
    date_parts = {"timestamp": time, "year": year, "month": month, "day": day}
    return {"date_uuid": uid(number), **date_parts, "time_period": "Morning", **cells}


def order(
    sale: int = 1,
    user: int = 1,
    card: int = 1,
    store: int = 1,
    product: int = 1,
    units=1,
    **cells,
) -> dict:
    return {
        "date_uuid": uid(sale),
        "user_uuid": uid(user),
        "card_number": f"00{card}",
        "store_code": f"ST-{store}",
        "product_code": f"P0-{product}",
        "product_quantity": units,
        **cells,
    }


def api_response(
    crawl_id: int, number: int, attempt: int = 1, status: int | None = 200, /, **cells
) -> dict:
    """Build a store API response. `body` replaces the entire response body; other keywords override store fields."""
    body = cells["body"] if "body" in cells else json.dumps(store(number, **cells))
    return {
        "crawl_id": crawl_id,
        "store_number": number,
        "attempt": attempt,
        "status_code": status,
        "body": body,
    }


def append_extract_file(
    folder: Path | str, extract_name: str, rows: Sequence[dict]
) -> None:
    """Append a Parquet file to an extract. Fields not in the extract's schema are added as string columns."""
    schema = SCHEMAS[extract_name]
    for name in dict.fromkeys(
        name for row in rows for name in row if name not in schema.names
    ):
        schema = schema.append(pa.field(name, pa.string()))
    extract_dir = Path(folder) / f"{extract_name}.parquet"
    extract_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, then rename it, so an active streaming query never reads a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), extract_dir / "_arriving")
    (extract_dir / "_arriving").rename(extract_dir / f"{uuid.uuid4().hex}.parquet")


def write_extracts(folder: Path, **rows_by_extract: Sequence[dict]) -> str:
    """Write all extracts to `folder` and return its path. Unspecified extracts are written empty."""
    for name in SCHEMAS:
        append_extract_file(folder, name, rows_by_extract.pop(name, []))
    assert not rows_by_extract, f"unknown extracts: {list(rows_by_extract)}"
    return str(folder)


def minimal_extracts(**overrides: Sequence[dict]) -> dict[str, Sequence[dict]]:
    """Return the six extracts for a star schema with a single order, with optional per-extract overrides."""
    return {
        "legacy_users": [user()],
        "card_details": [card()],
        "store_details": [store()],
        "products": [product()],
        "date_events": [date_event()],
        "orders_table": [order()],
        **overrides,
    }


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
