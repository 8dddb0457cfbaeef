"""Lossless, equality-preserving binary encoding of strings to reduce shuffle size.

Random identifiers compress poorly in a shuffle, even though each character carries only four bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import patterns
from tillhouse.functions.columns import ColumnOrName, built_once, to_column
from tillhouse.functions.text import matches

# The first byte of a packed value is a type tag identifying the payload encoding.
_TEXT, _UUID, _DIGITS = b"\x00", b"\x01", b"\x02"
_CANONICAL_UUID = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
# Prefixed to digit strings to distinguish their leading zeros from byte-alignment padding.
_START_MARKER = "f"


@built_once
def packed(text: ColumnOrName) -> Column:
    """Encode a string as binary, preserving nulls. Canonical UUIDs and digit strings shrink by about half."""
    text = to_column(text)
    return (
        F.when(
            matches(text, _CANONICAL_UUID),
            F.concat(F.lit(_UUID), F.unhex(F.replace(text, F.lit("-")))),
        )
        .when(
            matches(text, patterns.DIGITS),
            F.concat(F.lit(_DIGITS), F.unhex(F.concat(F.lit(_START_MARKER), text))),
        )
        .otherwise(F.concat(F.lit(_TEXT), text.cast("binary")))
    )


@built_once
def unpacked(value: ColumnOrName) -> Column:
    """Decode the output of `packed` back to the original string."""
    type_tag = F.substring(value, 1, 1)
    payload = F.substr(value, F.lit(2))
    payload_hex = F.lower(F.hex(payload))
    return (
        F.when(
            type_tag == F.lit(_UUID),
            F.concat_ws(
                "-", *(F.substring(payload_hex, *group) for group in _UUID_GROUPS)
            ),
        )
        .when(
            type_tag == F.lit(_DIGITS),
            F.substring_index(payload_hex, _START_MARKER, -1),
        )
        .otherwise(payload.cast("string"))
    )
