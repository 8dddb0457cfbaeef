"""Expressions for weight conversion, weight classes and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.casts import to_double
from tillhouse.functions.columns import ColumnOrName, built_once, to_column

# Kilograms per unit; a millilitre is treated as a gram.
KG_PER_UNIT = {"kg": 1.0, "g": 0.001, "ml": 0.001, "oz": 0.0283495231}

# Shipping weight classes and their exclusive upper bounds in kilograms.
WEIGHT_CLASSES = {"Light": 2, "Mid_Sized": 40, "Heavy": 140}
HEAVIEST_CLASS = "Truck_Required"
UNKNOWN_CLASS = "Unknown"

# Match single items ('450g', ignoring anything after the unit) and multipacks ('6 x 74g').
SINGLE_ITEM_PATTERN = r"\A([0-9.]+)([A-Za-z]+)"
MULTIPACK_PATTERN = r"\A([0-9]+)\s*x\s*([0-9]+)([A-Za-z]+)\z"


def _kg_per_unit(unit: Column, unknown_unit: float | None) -> Column:
    factors = F.map_from_arrays(
        F.lit(list(KG_PER_UNIT)), F.lit(list(KG_PER_UNIT.values()))
    )
    return F.coalesce(F.try_element_at(factors, F.lower(unit)), F.lit(unknown_unit))


def multipack_to_kg(weight: ColumnOrName, unknown_unit: float | None = 0.0) -> Column:
    """Convert a multipack weight such as '6 x 74g' to total kilograms, or null for any other format."""
    count, amount, unit = (
        F.regexp_extract(weight, MULTIPACK_PATTERN, group) for group in (1, 2, 3)
    )
    total = to_double(count.try_cast("double") * amount.try_cast("double"))
    return F.when(
        F.rlike(weight, F.lit(MULTIPACK_PATTERN)),
        total * _kg_per_unit(unit, unknown_unit),
    )


@built_once
def weight_to_kg(weight: ColumnOrName, unknown_unit: float | None = 0.0) -> Column:
    """Convert a free-text weight to kilograms, or null if it cannot be parsed.

    `unknown_unit` is the conversion factor for units not in `KG_PER_UNIT`; pass None to get null for them.
    The single-item pattern takes precedence, so '12x100g' parses as 12 of the unknown unit 'x'.
    """
    amount, unit = (
        F.regexp_extract(weight, SINGLE_ITEM_PATTERN, group) for group in (1, 2)
    )
    single_item_kg = to_double(amount) * _kg_per_unit(unit, unknown_unit)
    return F.when(
        F.rlike(weight, F.lit(SINGLE_ITEM_PATTERN)), single_item_kg
    ).otherwise(multipack_to_kg(weight, unknown_unit))


@built_once
def weight_class(kilograms: ColumnOrName) -> Column:
    """Return the shipping class for a weight in kilograms."""
    kilograms = to_column(kilograms)
    label = F.when(kilograms.isNull() | kilograms.isNaN(), UNKNOWN_CLASS)
    for class_name, upper_bound in WEIGHT_CLASSES.items():
        label = label.when(kilograms < upper_bound, class_name)
    return label.otherwise(HEAVIEST_CLASS)


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is zero."""
    return F.try_divide(
        to_column(part).cast("double") * 100, to_column(total).cast("double")
    )
