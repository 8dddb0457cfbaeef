"""Parse incoming CSV files and union them by column name.

Spark's CSV source applies one header to all files by position, but incoming files may reorder, add
or omit columns. This module resolves each file's header separately using column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, quoted, to_column, evaluate_once
from tillhouse.functions.text import null_if_token, replace_text
from tillhouse.operators.screening import REASON
from tillhouse.sources.objects import has_format, classify_objects

# Null markers written by spreadsheet and DataFrame tools.
MISSING_VALUE_TOKENS = (
    "",
    "NULL",
    "null",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Column holding the raw text of a record that could not be mapped to columns.
CORRUPT_RECORD = "unread_record"

# All quantifiers are possessive to prevent backtracking and stack overflows on long fields.
_CELL = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_SKIPPED = r"(?:\A\uFEFF)?+(?:[ \t]*+\r?\n)*+(?![ \t]*+\z)"
_RECORD = rf"\G{_SKIPPED}({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"


def csv_records(objects: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the CSV files in `objects` (uri, content) into one row of strings per record, without a shuffle.

    Header matching is case-insensitive. A record with more fields than its header is marked as
    rejected (too_many_cells), and its raw text is kept in `CORRUPT_RECORD`.
    """
    files = (
        classify_objects(objects)
        .filter(has_format("csv"))
        .select("uri", _split_records("content").alias("records"))
    )
    records = (
        _with_header_layout(files, F.get("records", 0), columns)
        .selectExpr(
            "uri",
            "width",
            "positions",
            "posexplode_outer(records) AS (record_no, record)",
        )
        .filter("record_no > 0")
    )
    return _map_to_columns(records, columns)


def parse_with_header(
    records: DataFrame, header: str, columns: Sequence[str]
) -> DataFrame:
    """Parse (uri, record) rows that share one header, using the same rules as `csv_records`."""
    layout = _with_header_layout(
        records.sparkSession.range(1), F.lit(header), columns
    ).first()
    return _map_to_columns(
        records.withColumns(
            {"width": F.lit(layout.width), "positions": F.lit(layout.positions)}
        ),
        columns,
    )


def csv_record_count(content: ColumnOrName) -> Column:
    """Count the records in a file that `csv_records` accepts."""

    def count_valid_records(widths: Column) -> Column:
        return F.size(
            F.filter(
                widths,
                lambda width, record_no: (record_no > 0) & (width <= F.get(widths, 0)),
            )
        )

    records = _split_records(F.coalesce(content, F.lit("")))
    return evaluate_once(
        F.transform(records, lambda record: F.size(_split_fields(record))),
        count_valid_records,
    )


def _with_header_layout(
    df: DataFrame, header: Column, columns: Sequence[str]
) -> DataFrame:
    """Add the header's field count (`width`) and the index of each requested column (`positions`)."""
    lowercase_names = F.lit([name.lower() for name in columns])
    positions = F.transform(
        lowercase_names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    header_df = df.withColumn(
        "header",
        F.transform(_split_fields(header), lambda field: F.lower(_unquote(field))),
    )
    return header_df.select(
        *df.columns, F.size("header").alias("width"), positions.alias("positions")
    )


def _map_to_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    has_extra_fields = F.size("cells") > F.col("width")
    selected_fields = F.transform(
        "positions", lambda position: _unquote(F.get("cells", position))
    )
    return (
        records.withColumn("cells", _split_fields("record"))
        .withColumns(
            {
                "picked": F.transform(
                    selected_fields,
                    lambda field: null_if_token(field, MISSING_VALUE_TOKENS),
                ),
                CORRUPT_RECORD: F.when(has_extra_fields, F.col("record")),
                REASON: F.when(has_extra_fields, "too_many_cells"),
            }
        )
        .selectExpr(
            "uri",
            *(f"picked[{i}] AS {quoted(name)}" for i, name in enumerate(columns)),
            CORRUPT_RECORD,
            REASON,
        )
    )


def _split_records(content: ColumnOrName) -> Column:
    return F.regexp_extract_all(content, F.lit(_RECORD), 1)


def _split_fields(record: ColumnOrName) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1
    )
    return F.when(to_column(record).contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace_text(F.regexp_replace(field, r'\A"|"\z', ""), '""', '"')
    return F.when(field.startswith('"'), unquoted).otherwise(field)
