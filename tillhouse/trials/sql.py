"""DuckDB SQL reference queries for the trials. Tests compare their results with the PySpark output."""

from tillhouse.functions import sql as cell
from tillhouse.loading.sql import STORE_RECORDS
from tillhouse.plans.sql import CLEAN_ORDERS, HAS_ALL_KEYS, PROVIDERS, STAGES, union_all


def _build_value_counts_query(source: str, col_name: str, result_expr: str) -> str:
    return f"SELECT {col_name}, {result_expr}, count(*) AS row_count FROM {source} GROUP BY {col_name}"


def _build_raw_cell_query(columns: str, result_expr: str) -> str:
    """Build a trial query over raw values. `columns` is a whitespace-separated list of extract.column names."""
    return union_all(
        f"SELECT '{table}.{col_name}' AS source_column, *"
        f" FROM ({_build_value_counts_query(f'(SELECT {col_name} AS raw_value FROM {table})', 'raw_value', result_expr)})"
        for table, col_name in (
            qualified_name.split(".") for qualified_name in columns.split()
        )
    )


def _build_clean_cell_query(columns: str, typed_expr: str) -> str:
    """Build a trial query over cleaned values. `columns` is a whitespace-separated list of table.column names."""
    return union_all(
        f"""SELECT '{table}.{col_name}' AS source_column, CAST(cell AS VARCHAR) AS clean_value, {typed_expr} AS typed_value,
                   count(*) AS row_count
            FROM (SELECT {col_name} AS cell FROM ({STAGES[table].cleaned})) GROUP BY cell"""
        for table, col_name in (
            qualified_name.split(".") for qualified_name in columns.split()
        )
    )


def _build_validation_query(columns: str, pattern: str) -> str:
    return _build_raw_cell_query(
        columns, f"{cell.null_unless_matches('raw_value', pattern)} AS valid_value"
    )


_DATE_COLUMNS = """legacy_users.date_of_birth legacy_users.join_date card_details.date_payment_confirmed
            store_details.opening_date products.date_added"""
_UUID_COLUMNS = "orders_table.date_uuid orders_table.user_uuid date_events.date_uuid legacy_users.user_uuid products.uuid"
_TEXT_COLUMNS = """legacy_users.first_name legacy_users.last_name
            store_details.locality store_details.store_type store_details.continent"""
# Maps each group of numeric columns to the SQL expression for the string to parse.
_NUMERIC_COLUMNS = {
    "products.product_price": cell.strip_currency("raw_value"),
    "store_details.longitude store_details.latitude date_events.year date_events.month date_events.day": "raw_value",
}
_NAMES_SUBQUERY = "(FROM (SELECT unnest([first_name, last_name]) AS raw_name FROM legacy_users) WHERE raw_name IS NOT NULL)"
_ISO_DATE_PATTERN = r"([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d?-\d\d?"

PARSED_DATES = _build_raw_cell_query(
    _DATE_COLUMNS, f"{cell.parse_mixed_date('raw_value')} AS parsed_date"
)
PARSED_EXPIRIES = _build_value_counts_query(
    "card_details",
    "expiry_date",
    f"{cell.parse_expiry_month('expiry_date')} AS datetime_expiry_date",
)
ASSEMBLED_TIMESTAMPS = f"""
SELECT date_uuid, year, month, day, "timestamp", {cell.SALE_TIMESTAMP} AS complete_timestamp FROM date_events"""
NORMALIZED_NAMES = _build_value_counts_query(
    _NAMES_SUBQUERY, "raw_name", f"{cell.normalize_name('raw_name')} AS clean_name"
)
FOLDED_CHARACTERS = _build_value_counts_query(
    f"(SELECT unnest(regexp_extract_all({cell.lower('raw_name')}, '[^[:ascii:]]')) AS character FROM {_NAMES_SUBQUERY})",
    "character",
    f"{cell.fold_accents('character')} AS folded",
)
RECODED_VALUES = _build_raw_cell_query(
    "legacy_users.country_code store_details.continent",
    """CASE raw_value WHEN 'GGB' THEN 'GB' WHEN 'eeEurope' THEN 'Europe' WHEN 'eeAmerica' THEN 'America'
            ELSE raw_value END AS clean_value""",
)
CLEANED_CARD_NUMBERS = _build_value_counts_query(
    "card_details", "card_number", "replace(card_number, '?', '') AS clean_value"
)
CORRECTED_PRODUCT_STATUSES = _build_value_counts_query(
    "products",
    "removed",
    "replace(removed, 'Still_avaliable', 'Still_available') AS clean_value",
)
HEADCOUNTS = _build_value_counts_query(
    f"({STORE_RECORDS})",
    "staff_numbers",
    f"{cell.extract_digits('staff_numbers')} AS headcount",
)
PRICES_WITHOUT_CURRENCY = _build_value_counts_query(
    "products",
    "product_price",
    f"{cell.strip_currency('product_price')} AS clean_value",
)
WEIGHTS_IN_KG = _build_value_counts_query(
    "products", "weight", f"{cell.weight_to_kg('weight')} AS weight_in_kg"
)
MULTIPACKS_IN_KG = f"""
SELECT *, {cell.multipack_to_kg("weight")} AS pack_kg FROM ({WEIGHTS_IN_KG}) WHERE pack_kg IS NOT NULL"""
WEIGHT_CLASSES = f"""
SELECT CASE WHEN kg >= 140 THEN 'Truck_Required' WHEN kg >= 40 THEN 'Heavy' WHEN kg >= 2 THEN 'Mid_Sized'
            WHEN kg < 2 THEN 'Light' ELSE 'Unknown' END AS weight_category,
       min(kg) AS lightest_kg, max(kg) AS heaviest_kg, count(*) AS row_count
FROM (SELECT {cell.weight_to_kg("weight")} AS kg FROM products) GROUP BY ALL"""

USERS_WITH_NORMALIZED_NULLS = (
    r"""SELECT nullif(COLUMNS(*), 'NULL') AS "\0" FROM legacy_users"""
)
COMPLETE_USERS = "SELECT * FROM legacy_users WHERE COLUMNS(*) <> 'NULL'"
DISTINCT_USERS = "SELECT DISTINCT * FROM legacy_users"
USERS_WITH_PARSEABLE_DATES = f"""
SELECT * FROM (SELECT * REPLACE ({cell.parse_mixed_date("date_of_birth")} AS date_of_birth,
                                 {cell.parse_mixed_date("join_date")} AS join_date) FROM legacy_users)
WHERE date_of_birth IS NOT NULL AND join_date IS NOT NULL"""
CARDS_OF_KNOWN_PROVIDERS = (
    f"SELECT * FROM card_details WHERE card_provider IN {PROVIDERS}"
)
SALE_TIMES_WITH_A_YEAR = (
    f"SELECT * FROM date_events WHERE {cell.matches_pattern('year', '[0-9]{4}')}"
)
ORDERS_WITH_ALL_KEYS = f"{CLEAN_ORDERS} WHERE {HAS_ALL_KEYS}"
FETCHED_STORES_WITH_PLACEHOLDERS = f"""
SELECT * FROM ({STORE_RECORDS}) WHERE store_number <> 0
UNION ALL
SELECT * REPLACE ('online' AS address, 'online' AS locality, '1' AS longitude, '1' AS lat, '1' AS latitude)
FROM ({STORE_RECORDS}) WHERE store_number = 0"""
FETCHED_STORES_WITHOUT_CORRUPT_ROWS = f"""
SELECT * FROM ({STORE_RECORDS}) WHERE store_number = 0 OR NOT {cell.matches_pattern("lat", "[A-Za-z0-9]+")}"""
FETCHED_STORES_WITH_A_LOCALITY = f"""
SELECT * FROM ({STORE_RECORDS})
WHERE store_number = 0 OR locality <> 'NULL' AND {cell.matches_pattern("locality", cell.PLACE_NAME)}"""

VALID_TEXTS = _build_validation_query(_TEXT_COLUMNS, cell.TEXT)
VALID_NUMBERS = union_all(
    _build_raw_cell_query(
        columns, f"{cell.null_unless_matches(value_expr, cell.NUMBER)} AS valid_value"
    )
    for columns, value_expr in _NUMERIC_COLUMNS.items()
)
VALID_CARD_NUMBERS = _build_validation_query(
    "card_details.card_number orders_table.card_number", cell.DIGITS
)
VALID_ARTICLE_NUMBERS = _build_validation_query("products.ean", cell.DIGITS)
VALID_EXPIRIES = _build_validation_query("card_details.expiry_date", cell.EXPIRY)
VALID_STORE_CODES = _build_validation_query(
    "store_details.store_code orders_table.store_code", cell.STORE_CODE
)
VALID_PRODUCT_CODES = _build_validation_query(
    "products.product_code orders_table.product_code", cell.PRODUCT_CODE
)
VALID_UUIDS = _build_validation_query(_UUID_COLUMNS, f"(?i) *{cell.UUID} *")
VALID_ISO_DATES = _build_validation_query(_DATE_COLUMNS, _ISO_DATE_PATTERN)

AS_UUIDS = _build_raw_cell_query(
    _UUID_COLUMNS, f"{cell.normalize_uuid('raw_value')} AS typed_value"
)
AS_BOUNDED_TEXT = _build_raw_cell_query(
    _TEXT_COLUMNS, "left(raw_value, 255) AS typed_value"
)
AS_SMALLINTS = _build_raw_cell_query(
    "orders_table.product_quantity", "TRY_CAST(raw_value AS SMALLINT) AS typed_value"
)
AS_DATES = f"""
SELECT source_column, raw_value, TRY_CAST(raw_value AS DATE) AS typed_value, row_count
FROM ({VALID_ISO_DATES}) WHERE valid_value IS NOT NULL"""
_DOUBLE_CAST_TEMPLATE = "if(isfinite(TRY_CAST({0} AS DOUBLE)) AND NOT contains({0}, '_'), TRY_CAST({0} AS DOUBLE), NULL)"
AS_DOUBLES = union_all(
    _build_raw_cell_query(
        columns, f"{_DOUBLE_CAST_TEMPLATE.format(value_expr)} AS typed_value"
    )
    for columns, value_expr in _NUMERIC_COLUMNS.items()
)
AS_FLAGS = _build_raw_cell_query(
    "products.removed",
    "CASE raw_value WHEN 'Removed' THEN true WHEN 'Still_available' THEN false END AS typed_value",
)

TYPED_DATE_PARTS = _build_clean_cell_query(
    "dim_date_times.year dim_date_times.month dim_date_times.day",
    cell.null_unless_matches("cell", cell.NUMBER),
)
TYPED_LABELS = _build_clean_cell_query(
    "dim_users.country_code dim_store_details.country_code dim_date_times.time_period",
    cell.null_unless_matches("cell", cell.TEXT),
)
TYPED_NAMES = _build_clean_cell_query(
    """dim_users.first_name dim_users.last_name
       dim_store_details.locality dim_store_details.store_type dim_store_details.continent""",
    f"left({cell.null_unless_matches('cell', cell.TEXT)}, 255)",
)
TYPED_STORE_CODES = _build_clean_cell_query(
    "dim_store_details.store_code orders_table.store_code",
    cell.null_unless_matches("cell", cell.STORE_CODE),
)
TYPED_PRODUCT_CODES = _build_clean_cell_query(
    "dim_products.product_code", cell.null_unless_matches("cell", cell.PRODUCT_CODE)
)
TYPED_CARD_NUMBERS = _build_clean_cell_query(
    "dim_card_details.card_number orders_table.card_number",
    cell.null_unless_matches("cell", cell.DIGITS),
)
TYPED_EXPIRIES = _build_clean_cell_query(
    "dim_card_details.expiry_date", cell.null_unless_matches("cell", cell.EXPIRY)
)
TYPED_ARTICLE_NUMBERS = _build_clean_cell_query(
    "dim_products.ean", cell.null_unless_matches("cell", cell.DIGITS)
)
TYPED_UUIDS = _build_clean_cell_query(
    "orders_table.date_uuid orders_table.user_uuid dim_date_times.date_uuid dim_users.user_uuid dim_products.uuid",
    cell.normalize_uuid("cell"),
)
TYPED_DATES = _build_clean_cell_query(
    """dim_users.date_of_birth dim_users.join_date dim_card_details.date_payment_confirmed
       dim_store_details.opening_date dim_products.date_added""",
    "cell",
)
TYPED_COUNTS = _build_clean_cell_query(
    "orders_table.product_quantity dim_store_details.staff_numbers",
    "TRY_CAST(cell AS SMALLINT)",
)
TYPED_MEASURES = union_all(
    _build_clean_cell_query(columns, f"CAST({value_expr} AS DOUBLE)")
    for columns, value_expr in {
        "dim_store_details.longitude dim_store_details.latitude": cell.null_unless_matches(
            "cell", cell.NUMBER
        ),
        "dim_products.weight_in_kg": "cell",
        "dim_products.product_price": cell.parse_price("cell"),
    }.items()
)
TYPED_PRODUCT_STATUSES = f"""
SELECT *, typed_value = 'Removed' AS is_removed
FROM ({_build_clean_cell_query("dim_products.removed", cell.null_unless_matches("cell", cell.TEXT))})"""
