"""Parse incoming JSON files, either record-oriented (an array) or column-oriented (`{column: {row label: value}}`)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, evaluate_once
from tillhouse.functions.documents import parse_json, string_struct_schema
from tillhouse.operators.screening import REASON
from tillhouse.sources.objects import has_format, classify_objects


def json_records(objects: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the JSON files in `objects` (uri, content) into one row of strings per record, without a shuffle.

    A document that is missing, malformed, truncated or in an unsupported layout produces no records,
    only a single row marked as rejected (unreadable_document).
    """
    return (
        classify_objects(objects)
        .filter(has_format("json"))
        .select("uri", parse_json_document("content", columns).alias("records"))
        .selectExpr(
            "uri",
            "records",
            f"if(records IS NULL, 'unreadable_document', NULL) AS {REASON}",
        )
        .selectExpr("uri", "explode_outer(records) AS record", REASON)
        .filter(f"record IS NOT NULL OR {REASON} IS NOT NULL")
        .selectExpr("uri", "record.*", REASON)
    )


def parse_json_document(document: ColumnOrName, columns: Sequence[str]) -> Column:
    """Parse a document in either layout into an array of records, or null if it cannot be parsed."""
    record_oriented = parse_json(document, f"array<{string_struct_schema(columns)}>")
    column_oriented = parse_json(document, "map<string, map<string, string>>")
    return F.when(
        F.rlike(document, F.lit(r"\A\s*\[")),
        evaluate_once(
            record_oriented, lambda records: F.when(_has_no_nulls(records), records)
        ),
    ).otherwise(
        evaluate_once(
            column_oriented,
            lambda table: F.when(
                _has_no_nulls(F.map_values(table)),
                _align_columns_by_label(table, columns),
            ),
        )
    )


def _has_no_nulls(elements: Column) -> Column:
    return F.forall(elements, F.isnotnull)


def _align_columns_by_label(table: Column, columns: Sequence[str]) -> Column:
    """Align columns by row label to build an array of records.

    `map_zip_with` hashes the labels, whereas a map lookup per label would take quadratic time.
    """

    def zip_columns(label_map: Column) -> Column:
        def get_aligned_values(name: str) -> Column:
            column_map = F.coalesce(
                F.try_element_at(table, F.lit(name)), F.create_map()
            )
            return F.map_values(
                F.map_zip_with(label_map, column_map, lambda label, _, value: value)
            )

        return F.arrays_zip(*map(get_aligned_values, columns)).cast(
            f"array<{string_struct_schema(columns)}>"
        )

    all_labels = F.array_distinct(
        F.flatten(F.transform(F.map_values(table), F.map_keys))
    )
    return evaluate_once(
        evaluate_once(all_labels, lambda labels: F.map_from_arrays(labels, labels)),
        zip_columns,
    )
