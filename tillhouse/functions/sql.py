"""The column expressions of this package, stated again as DuckDB SQL. The tests compare the two."""

ASCII_SPACE = r" \t\n\v\f\r"
TEXT = "[A-Za-z ._''-]+"
NUMBER = "-?[0-9]*[.]?[0-9]+"
DIGITS = "[0-9]+"
EXPIRY = "[0-9]{2}/[0-9]{2}"
STORE_CODE = "[A-Za-z0-9]+-[A-Za-z0-9]+"
PRODUCT_CODE = "[A-Za-z0-9]{2}-[A-Za-z0-9]+"
PLACE_NAME = f"[A-Za-z{ASCII_SPACE}-]+"
UUID = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"

_DATE_FORMATS = [
    (r"\d{4}-\d\d?-\d\d?", ["%Y-%m-%d"]),
    (r"\d{4}/\d\d?/\d\d?", ["%Y/%m/%d"]),
    (r"\d{4} [A-Za-z]+ \d\d?", ["%Y %B %d", "%Y %b %d"]),
    (r"[A-Za-z]+ \d{4} \d\d?", ["%B %Y %d", "%b %Y %d"]),
    (r"\d\d? [A-Za-z]+ \d{4}", ["%d %B %Y", "%d %b %Y"]),
    (r"[A-Za-z]+ \d\d?, \d{4}", ["%B %d, %Y", "%b %d, %Y"]),
    (r"\d\d?/\d\d?/\d{4}", ["%m/%d/%Y", "%d/%m/%Y"]),
    (r"\d{8}", ["%Y%m%d"]),
    (r"\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d", ["%Y-%m-%d %H:%M:%S"]),
]
_TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "þ": "th",
    "ø": "o",
    "ł": "l",
    "đ": "d",
    "ð": "d",
    "ı": "i",
}


def matches_pattern(value: str, pattern: str) -> str:
    return f"coalesce(regexp_full_match({value}, '{pattern}'), false)"


def null_unless_matches(value: str, pattern: str) -> str:
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN {value} END"


def lower(value: str) -> str:
    """By Unicode's full rules a dotted capital I keeps its dot, which DuckDB drops."""
    return f"lower(replace({value}, 'İ', 'i' || chr(775)))"


def normalize_uuid(value: str) -> str:
    return null_unless_matches(f"lower(trim({value}, ' '))", UUID)


def parse_mixed_date(value: str) -> str:
    text = f"trim({value}, ' ')"
    readings = " ".join(
        f"WHEN regexp_full_match({text}, '{shape}') THEN try_strptime({text}, {formats})"
        for shape, formats in _DATE_FORMATS
    )
    return rf"CAST(CASE WHEN regexp_matches({text}, '(^|\D)0000') THEN NULL {readings} END AS DATE)"


def parse_expiry_month(value: str) -> str:
    return f"try_strptime({null_unless_matches(value, EXPIRY)}, '%m/%y')"


SALE_TIMESTAMP = rf"""
    CASE WHEN {matches_pattern("year", "[0-9]{4}")} AND year <> '0000'
          AND regexp_full_match(month, '\d\d?') AND regexp_full_match(day, '\d\d?')
          AND regexp_full_match("timestamp", '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
         THEN try_strptime(concat_ws(' ', year, month, day, "timestamp"), '%Y %m %d %H:%M:%S') END"""


def fold_accents(value: str) -> str:
    spelt = " ".join(
        f"WHEN letter = '{letter}' THEN '{plain}'"
        for letter, plain in _TRANSLITERATIONS.items()
    )
    return f"""array_to_string(list_transform(string_split({value}, ''), lambda letter: CASE {spelt}
        WHEN unicode(letter) BETWEEN 768 AND 879 THEN ''
        WHEN regexp_full_match(strip_accents(letter), '[a-z]') THEN strip_accents(letter)
        ELSE letter END), '')"""


def normalize_name(value: str) -> str:
    space = r"[\t-\r\x{85}\pZ]+"
    return fold_accents(f"regexp_replace(lower({value}), '^{space}|{space}$', '', 'g')")


def extract_digits(value: str) -> str:
    return f"TRY_CAST('0' || regexp_replace({value}, '[^0-9]', '', 'g') AS BIGINT)"


def strip_currency(value: str) -> str:
    return (
        f"CASE WHEN {value} LIKE '£%' THEN replace({value}, '£', '') ELSE {value} END"
    )


def parse_price(value: str) -> str:
    return f"TRY_CAST({null_unless_matches(strip_currency(value), NUMBER)} AS DECIMAL(12, 2))"


def _kg_per_unit(unit: str) -> str:
    return f"""CAST(CASE lower({unit}) WHEN 'kg' THEN '1' WHEN 'g' THEN '0.001' WHEN 'ml' THEN '0.001'
                    WHEN 'oz' THEN '0.0283495231' ELSE '0' END AS DOUBLE)"""


def multipack_to_kg(value: str) -> str:
    pack = f"^([0-9]+)[{ASCII_SPACE}]*x[{ASCII_SPACE}]*([0-9]+)([A-Za-z]+)$"
    count, amount, unit = (
        f"regexp_extract({value}, '{pack}', {group})" for group in (1, 2, 3)
    )
    return f"TRY_CAST({count} AS DOUBLE) * TRY_CAST({amount} AS DOUBLE) * {_kg_per_unit(unit)}"


def weight_to_kg(value: str) -> str:
    item = "^([0-9.]+)([A-Za-z]+)"
    amount, unit = (f"regexp_extract({value}, '{item}', {group})" for group in (1, 2))
    return f"""CASE WHEN regexp_matches({value}, '{item}') THEN TRY_CAST({amount} AS DOUBLE) * {_kg_per_unit(unit)}
                    ELSE {multipack_to_kg(value)} END"""


def format_duration(seconds: str) -> str:
    whole = f"CAST(floor({seconds}) AS BIGINT)"
    return f"printf('%02d hours, %02d minutes, %02d seconds', {whole} // 3600, {whole} // 60 % 60, {whole} % 60)"
