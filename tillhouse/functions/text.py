"""Validation and cleaning expressions for string columns."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, built_once, to_column

ASCII_SPACE = " \t\n\v\f\r"
# Every character with Unicode's White_Space property.
UNICODE_SPACE = ASCII_SPACE + "".join(
    map(
        chr,
        [
            0x0085,
            0x00A0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# ASCII transliterations for Latin letters that have no Unicode decomposition.
TRANSLITERATIONS = {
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
_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))
_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))


def _build_accent_fold_map() -> dict[str, str]:
    base_letters = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for block in _LATIN_BLOCKS
        for code in block
    }
    accent_map = {
        letter: base for letter, base in base_letters.items() if "a" <= base <= "z"
    }
    return accent_map | {
        letter: replacement
        for letter, replacement in TRANSLITERATIONS.items()
        if len(replacement) == 1
    }


_ACCENT_FOLD_MAP = _build_accent_fold_map()


@built_once
def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches `pattern`. Nulls propagate."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    return F.when(matches(text, pattern), to_column(text))


@built_once
def replace_text(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace every occurrence of the substring `old` with `new`."""
    return F.replace(text, F.lit(old), F.lit(new))


@built_once
def remove_text(value: ColumnOrName, noise: str) -> Column:
    """Cast to string and remove every occurrence of the substring `noise`."""
    return replace_text(to_column(value).cast("string"), noise, "")


@built_once
def one_of(text: ColumnOrName, *allowed: str) -> Column:
    """Check whether the string equals one of the allowed values. Nulls propagate."""
    return to_column(text).isin(*allowed)


def recode(text: ColumnOrName, corrections: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `corrections`, leaving all others unchanged."""
    result = original = to_column(text)
    for old_value, new_value in corrections.items():
        result = F.when(original == old_value, new_value).otherwise(result)
    return result


def null_if_token(text: ColumnOrName, tokens: Iterable[str]) -> Column:
    """Replace a source's missing-value placeholders with null."""
    return F.when(~one_of(text, *tokens), to_column(text))


def fold_to_ascii(text: ColumnOrName) -> Column:
    """Transliterate lowercase Latin letters to ASCII, preserving digits, punctuation and other scripts."""
    folded = F.translate(
        text,
        "".join(_ACCENT_FOLD_MAP) + _COMBINING_MARKS,
        "".join(_ACCENT_FOLD_MAP.values()),
    )
    for letter, replacement in TRANSLITERATIONS.items():
        if len(replacement) > 1:
            folded = replace_text(folded, letter, replacement)
    return folded


@built_once
def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name, trim whitespace and fold Latin letters to ASCII."""
    return fold_to_ascii(F.btrim(F.lower(name), F.lit(UNICODE_SPACE)))


@built_once
def digits_to_int(text: ColumnOrName) -> Column:
    """Strip non-digits and cast to bigint ('J78' becomes 78). Returns 0 if there are no digits, null on overflow."""
    return F.concat(F.lit("0"), F.regexp_replace(text, "[^0-9]", "")).try_cast("bigint")


def strip_currency(price: ColumnOrName, sign: str = "£") -> Column:
    """Remove every currency sign from a price that starts with one. Other prices are unchanged."""
    price = to_column(price)
    return F.when(price.startswith(sign), replace_text(price, sign, "")).otherwise(
        price
    )
