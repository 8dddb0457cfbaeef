"""Test column expressions on edge cases and against plain Python on generated input."""

import math
import string
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import table
from tillhouse.functions import casts, dates, measures, text
from tillhouse.functions.columns import hash_columns
from tillhouse.functions.documents import parse_json
from tillhouse.operators import conforming
from tillhouse.session import temporary_settings

few_large_examples = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Yield a helper that asserts a column function maps inputs to expected outputs, with ANSI mode on and off."""

    def assert_outputs(column_fn, expected: dict, data_type: str = "string") -> None:
        df = table(spark, f"value {data_type}", [(value,) for value in expected])
        results = [result for (result,) in df.select(column_fn("value")).collect()]
        expected_results = [
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected.values()
        ]
        assert list(zip(expected, results)) == list(zip(expected, expected_results))

    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_outputs


def test_normalize_name(check):
    decomposed = unicodedata.normalize("NFD", "Zoë")
    names = {
        " \tJÜRGEN\xa0": "jurgen",
        "Groß": "gross",
        "ÞØRÆ Łuđ": "thorae lud",
        "Zoë": "zoe",
        decomposed: "zoe",
    }
    edge_cases = {
        "O'Neil  2": "o'neil  2",
        "Йован": "йован",
        "ヴェル": "ヴェル",
        "İIı": "iii",
        "\n": "",
        None: None,
    }
    check(text.normalize_name, names | edge_cases)


def test_normalize_name_strips_diacritics_from_all_ascii_base_letters(check):
    letters = [
        chr(code_point)
        for code_point in range(0x80, 0x3000)
        if chr(code_point).isalpha()
    ]
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    check(
        text.normalize_name,
        {
            letter: base.lower()
            for letter, base in bases.items()
            if base in string.ascii_letters
        },
    )


def test_text_cleaning(check):
    check(
        partial(text.remove_text, noise="?"),
        {"???4000?123": "4000123", "0012": "0012", None: None},
    )
    check(partial(text.remove_text, noise="?"), {4000123: "4000123"}, "bigint")
    check(
        partial(text.recode, corrections={"GGB": "GB"}),
        {"GGB": "GB", "GGBR": "GGBR", None: None},
    )
    check(
        partial(text.null_if_token, tokens=["NULL"]),
        {"NULL": None, "null": "null", "NULL ": "NULL "},
    )
    check(
        text.strip_currency,
        {"£9.99": "9.99", "££5£": "5", "9.99£": "9.99£", "£1,299.00": "1,299.00"},
    )


def test_digits_to_int(check):
    check(
        text.digits_to_int,
        {
            "J78": 78,
            "3.5": 35,
            "-4": 4,
            "abc": 0,
            "": 0,
            "٣": 0,
            "9" * 19: None,
            None: None,
        },
    )


def test_parses_mixed_date_formats(check):
    date_strings = [
        "1968-10-16",
        "1968/10/16",
        "1968 October 16",
        "OCT 1968 16",
        "16 oct 1968",
        "October 16, 1968",
    ]
    date_strings += [
        "10/16/1968",
        "16/10/1968",
        "19681016",
        "1968-10-16 9:5:00",
        "  1968-10-16 ",
    ]
    check(dates.mixed_date, dict.fromkeys(date_strings, date(1968, 10, 16)))
    check(
        dates.mixed_date,
        {
            "01/02/2003": date(2003, 1, 2),
            "0001-1-1": date.min,
            "30 Dec 2011": date(2011, 12, 30),
        },
    )


def test_incomplete_and_invalid_dates_parse_to_null(check):
    incomplete = ["2005", "2005-03", "May 2005", "68-10-16", "", "NULL", None]
    out_of_range = [
        "2021-02-30",
        "0000-01-01",
        "13/13/2003",
        "19681316",
        "1968-10-16 24:00:00",
        "1900-02-29",
    ]
    malformed = [
        "16  Oct 1968",
        "16 Octo 1968",
        "16 Sept 1968",
        "\t1968-10-16",
        "1968-10-16\n",
        "1968-10-16T10:00:00",
    ]
    check(dates.mixed_date, dict.fromkeys(incomplete + out_of_range + malformed))


def test_date_formats_can_be_overridden(check):
    parse_day_first = partial(dates.mixed_date, layouts=["D.M.Y"])
    check(
        parse_day_first,
        {
            "1.2.2003": date(2003, 2, 1),
            "2003-02-01": date(2003, 2, 1),
            "1/2/2003": None,
        },
    )


@few_large_examples
@given(st.lists(st.dates(min_value=date(1000, 1, 1)), min_size=30, max_size=60))
def test_dates_round_trip_through_each_format(spark, days):
    formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%Y %B %d",
        "%b %Y %d",
        "%d %B %Y",
        "%b %d, %Y",
        "%m/%d/%Y",
        "%Y%m%d",
    ]
    df = table(
        spark,
        "text string, day date",
        [(day.strftime(fmt), day) for day in days for fmt in formats],
    )
    assert df.filter(~dates.mixed_date("text").eqNullSafe(df["day"])).collect() == []


def test_parses_expiry_months(check):
    valid = {
        "09/26": datetime(2026, 9, 1),
        "01/68": datetime(2068, 1, 1),
        "01/69": datetime(1969, 1, 1),
    }
    check(
        dates.expiry_month,
        valid | dict.fromkeys(["13/25", "00/25", "9/26", "09/2026", None]),
    )


def test_assemble_timestamp_requires_valid_components(spark):
    cases = [
        ("2012", "9", "1", "22:00:06", datetime(2012, 9, 1, 22, 0, 6)),
        ("2011", "12", "30", "7:4:2", datetime(2011, 12, 30, 7, 4, 2)),
        ("2012", "9", "31", "22:00:06", None),
        ("2012", "9", "1", "22:00:60", None),
        ("2012", "9", "1", "22:00", None),
        ("2012", " 9", "1", "22:00:06", None),
        ("2012", None, "1", "22:00:06", None),
        ("0000", "9", "1", "22:00:06", None),
    ]
    df = table(
        spark, "y string, m string, d string, t string", [case[:4] for case in cases]
    )
    rows = df.select(dates.assemble_timestamp("y", "m", "d", "t")).collect()
    assert [timestamp for (timestamp,) in rows] == [case[4] for case in cases]


def test_format_duration(check):
    expected = {
        3661.9: "01 hours, 01 minutes, 01 seconds",
        360059.0: "100 hours, 00 minutes, 59 seconds",
        None: None,
    }
    check(dates.format_duration, expected, "double")


def test_weight_to_kg(check):
    single = {
        "1.6kg": 1.6,
        "2KG": 2.0,
        "500ml": 0.5,
        "16oz": 0.4535923696,
        "77g .": 0.077,
        "5.g": 0.005,
        "5lb": 0.0,
    }
    multipacks = {"12 x 100g": 1.2, "12 x100G": 1.2, "12x100g": 0.0}
    unparseable = [
        "1 kg",
        "heavy",
        "1.2.3kg",
        ".g",
        "2 x 1.5kg",
        "12 X 100g",
        "2 x 1g .",
        "9" * 400 + "g",
        None,
    ]
    check(measures.weight_to_kg, single | multipacks | dict.fromkeys(unparseable))
    check(partial(measures.weight_to_kg, unknown_unit=None), {"5lb": None, "5kg": 5.0})


def test_weight_classes(check):
    light_and_mid = {
        0.0: "Light",
        1.999: "Light",
        2.0: "Mid_Sized",
        39.999: "Mid_Sized",
    }
    heavy_and_unknown = {
        40.0: "Heavy",
        140.0: "Truck_Required",
        None: "Unknown",
        math.nan: "Unknown",
    }
    check(measures.weight_class, light_and_mid | heavy_and_unknown, "double")


@pytest.mark.parametrize(
    ("rule", "valid", "invalid"),
    [
        (
            conforming.LABEL,
            ["o'neil", "St. Ives", "Late_Hours"],
            ["abc1", "München", "", "a\n"],
        ),
        (
            conforming.NUMBER_AS_TEXT,
            ["12", "-0.5", ".5"],
            ["5.", "+1", "1e3", "1,299.00", "N/A", "-"],
        ),
        (conforming.CARD_NUMBER, ["0012"], ["12 34", "?12", "١٢"]),
        (conforming.EAN, ["0123456789012"], ["12A"]),
        (conforming.EXPIRY, ["09/26", "13/25"], ["9/26", "09/2026"]),
        (conforming.STORE_CODE, ["WEB-0", "st-12AB"], ["ST12", "A-B-C", " ST-1"]),
        (conforming.PRODUCT_CODE, ["P0-17x"], ["P-17", "PPP-17"]),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_rules_keep_valid_text_and_nullify_invalid_text(check, rule, valid, invalid):
    check(rule.apply, {value: value for value in valid} | dict.fromkeys(invalid))


def test_rules_normalize_and_cast_values(check):
    canonical = "00007377-74a3-a303-4528-91335f9934a8"
    check(
        conforming.UUID.apply,
        {f" {canonical.upper()} ": canonical, canonical.replace("-", ""): None},
    )
    check(conforming.NAME.apply, {"x" * 300: "x" * 255, "x" * 300 + "1": None})
    check(conforming.SMALLINT.apply, {"32767": 32767, "40000": None, "1.5": None})
    check(
        conforming.DATE.apply,
        {"2020-2-3": date(2020, 2, 3), "2020": None, "2020-02-30": None},
    )
    prices = {
        "£2.505": Decimal("2.51"),
        "-2.505": Decimal("-2.51"),
        ".5": Decimal("0.5"),
        "£9999999999.995": None,
    }
    check(conforming.PRICE.apply, prices)


def test_numbers_are_not_validated_as_text(check):
    check(
        partial(conforming.DOUBLE.apply, is_text=False),
        {0.0005: 0.0005, math.nan: None, math.inf: None},
        "double",
    )
    check(
        partial(conforming.SMALLINT.apply, is_text=False),
        {-32768: -32768, -32769: None},
        "bigint",
    )
    check(
        partial(conforming.CARD_NUMBER.apply, is_text=False),
        {4000123: "4000123", -1: None},
        "bigint",
    )


def test_to_flag_maps_labels_to_booleans(check):
    check(
        partial(casts.to_flag, true_label="yes", false_label="no"),
        {"yes": True, "no": False, "Yes": None},
    )


def test_parse_json_requires_single_complete_document(check):
    invalid = [
        "[1, 2",
        "[1] x",
        "[1][2]",
        "[1], [2]",
        "[1]]}",
        "[1,]",
        "[01]",
        "[NaN]",
        "{}",
        "",
        "null",
        None,
    ]
    check(
        partial(parse_json, data_type="array<int>"),
        {" [1, 2]\n": [1, 2], "[]": []} | dict.fromkeys(invalid),
    )


def test_hash_columns_distinguishes_nulls_and_value_positions(spark):
    df = table(
        spark,
        "a string, b string",
        [(None, "x"), ("x", None), ("", "x"), ("x", ""), (None, None)],
    )
    assert df.select(hash_columns(["a", "b"])).distinct().count() == 5
