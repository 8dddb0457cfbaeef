"""Validation regexes. Each is ASCII-only and must match the entire value."""

# Cleaning rules: a non-matching value causes the row to be rejected.
COUNTRY_CODE = r"[A-Z]{2}"
PLACE_NAME = r"[A-Za-z\s-]+"
CATEGORY = r"[A-Za-z-]+"
YEAR = r"[0-9]{4}"

# Every column of a junk row matches this pattern.
JUNK_TOKEN = r"[A-Za-z0-9]+"

# Type casting: a non-matching value is set to null.
TEXT = r"[A-Za-z ._'-]+"
NUMBER = r"-?(?:[0-9]+|[0-9]*\.[0-9]+)"
DIGITS = r"[0-9]+"
EXPIRY = r"[0-9]{2}/[0-9]{2}"
STORE_CODE = r"[A-Za-z0-9]+-[A-Za-z0-9]+"
PRODUCT_CODE = r"[A-Za-z0-9]{2}-[A-Za-z0-9]+"
UUID = r" *\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12} *"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TIME_OF_DAY = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
