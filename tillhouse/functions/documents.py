"""Strict, standards-compliant JSON parsing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, quoted, evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def string_struct_schema(columns: Iterable[str]) -> str:
    """Build a struct schema that reads each named JSON field as a string."""
    return f"struct<{', '.join(f'{quoted(name)}: string' for name in columns)}>"


def parse_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse `text` as `data_type`. Returns null unless it is exactly one complete JSON document of that type.

    `from_json` alone returns partial results for truncated documents and ignores trailing text.
    Wrapping the input in an envelope detects both, because its last field is only parsed after a
    complete document. The input could inject brackets that close the envelope early, but it cannot
    also close a second envelope that uses the other bracket type.
    """

    def unwrap_document(envelope: Column) -> Column:
        is_valid = (
            envelope["complete"]
            & envelope["error"].isNull()
            & (F.size(envelope["documents"]) == 1)
        )
        return F.when(is_valid, F.get(envelope["documents"], 0))

    envelope_json = F.concat(
        F.lit('{"documents": ['), text, F.lit('], "complete": true}')
    )
    envelope_schema = f"documents array<{data_type}>, complete boolean, error string"
    is_well_formed = F.json_object_keys(
        F.concat(F.lit('{"document": '), text, F.lit("}"))
    ).isNotNull()
    return F.when(
        is_well_formed,
        evaluate_once(
            F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS),
            unwrap_document,
        ),
    )
