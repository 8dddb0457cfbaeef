"""Column validation and casting rules. Invalid values are set to null and their rows are kept."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import casts, patterns
from tillhouse.functions.columns import ColumnOrName, built_once, to_struct
from tillhouse.functions.text import matches, strip_currency
from tillhouse.operators.screening import NULLED, REASON

_UNTYPED = "_untyped"


@dataclass(frozen=True)
class ColumnRule:
    """Validation and casting rule for one kind of column.

    `prepare` turns the value into a string that must match `pattern`, and `convert` casts that string
    to the target type. A `fitted` rule yields a string column whose database width is derived from the data.
    """

    name: str
    pattern: str
    convert: Callable[[ColumnOrName], Column] = casts.to_text
    prepare: Callable[[ColumnOrName], Column] = casts.to_text
    fitted: bool = False

    @built_once
    def apply(self, column: ColumnOrName, is_text: bool = True) -> Column:
        """Validate and cast the column.

        Numbers and dates skip the pattern unless the rule is `fitted`: 0.0005 would render as 5.0E-4 and fail it.
        """
        if not is_text and not self.fitted:
            return self.convert(column)
        text = self.prepare(column)
        return F.when(matches(text, self.pattern), self.convert(text))


NAME = ColumnRule(
    "name", patterns.TEXT, partial(casts.to_text, width=casts.DEFAULT_TEXT_WIDTH)
)
LABEL = ColumnRule("label", patterns.TEXT, fitted=True)
STATE = ColumnRule("state", patterns.TEXT)
NUMBER_AS_TEXT = ColumnRule("number_as_text", patterns.NUMBER, fitted=True)
CARD_NUMBER = ColumnRule("card_number", patterns.DIGITS, fitted=True)
EAN = ColumnRule("ean", patterns.DIGITS, fitted=True)
EXPIRY = ColumnRule("expiry", patterns.EXPIRY, fitted=True)
STORE_CODE = ColumnRule("store_code", patterns.STORE_CODE, fitted=True)
PRODUCT_CODE = ColumnRule("product_code", patterns.PRODUCT_CODE, fitted=True)
UUID = ColumnRule("uuid", patterns.UUID, casts.canonical_uuid)
DATE = ColumnRule("date", patterns.ISO_DATE, casts.to_date)
SMALLINT = ColumnRule("smallint", patterns.NUMBER, casts.to_smallint)
DOUBLE = ColumnRule("double", patterns.NUMBER, casts.to_double)
PRICE = ColumnRule("price", patterns.NUMBER, casts.to_money, prepare=strip_currency)


def conform(df: DataFrame, rules: Mapping[str, ColumnRule]) -> DataFrame:
    """Apply a rule to each named column in a single projection.

    A tracked DataFrame also gains an array of the values that were set to null, empty for rejected rows.
    """
    text_columns = {name.lower() for name, dtype in df.dtypes if dtype == "string"}
    typed_columns = {
        name: rule.apply(name, name in text_columns) for name, rule in rules.items()
    }
    if REASON not in df.columns:
        return df.withColumns(typed_columns)
    invalid_values = F.concat(
        *(_capture_invalid_value(name, rule) for name, rule in rules.items())
    )
    return (
        df.withColumns({**typed_columns, _UNTYPED: to_struct(rules)})
        .withColumn(NULLED, invalid_values)
        .drop(_UNTYPED)
    )


@built_once
def _capture_invalid_value(name: str, rule: ColumnRule) -> Column:
    """Return an array holding the value if the rule nulled it in a valid row, or an empty array otherwise."""
    original = f"{_UNTYPED}.{name}"
    entry = F.struct(
        F.lit(name).alias("column_name"),
        rule.prepare(original).cast("string").alias("invalid_value"),
    )
    return F.when(
        F.isnull(name) & F.isnotnull(original) & F.isnull(REASON), F.array(entry)
    ).otherwise(F.array())


def get_nulled_values(df: DataFrame) -> DataFrame:
    """Return one (column_name, invalid_value) row for each value that `conform` set to null."""
    return df.select(F.inline_outer(NULLED)).filter("column_name IS NOT NULL")
