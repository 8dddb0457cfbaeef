"""Safe casts to the warehouse's column types. Values that cannot be cast become null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import patterns
from tillhouse.functions.columns import ColumnOrName, to_column
from tillhouse.functions.text import matches

MONEY_TYPE = "decimal(12,2)"
DEFAULT_TEXT_WIDTH = 255


def to_uuid(text: ColumnOrName) -> Column:
    """Validate a UUID and normalize it to a canonical string, since Spark has no UUID type."""
    return F.when(matches(text, patterns.UUID), canonical_uuid(text))


def canonical_uuid(text: ColumnOrName) -> Column:
    """Trim and lowercase an already validated UUID. Use `to_uuid` for unvalidated input."""
    return F.lower(F.trim(text))


def to_text(value: ColumnOrName, width: int | None = None) -> Column:
    """Cast to string, truncating to `width` characters if given."""
    text = to_column(value).cast("string")
    return text if width is None else F.substring(text, 1, width)


def to_smallint(value: ColumnOrName) -> Column:
    return to_column(value).try_cast("smallint")


def to_date(value: ColumnOrName) -> Column:
    return to_column(value).try_cast("date")


def to_double(value: ColumnOrName) -> Column:
    """Cast to a finite double. Spark orders NaN above infinity, so one comparison excludes both."""
    number = to_column(value).try_cast("double")
    return F.when(F.abs(number) < math.inf, number)


def to_money(value: ColumnOrName) -> Column:
    """Cast to a decimal with scale 2, so sums do not depend on row order. Ties round away from zero."""
    return to_column(value).try_cast(MONEY_TYPE)


def to_flag(label: ColumnOrName, true_label: str, false_label: str) -> Column:
    """Map `true_label` and `false_label` to booleans, and any other value to null."""
    label = to_column(label)
    return F.when(label == true_label, True).when(label == false_label, False)
