"""The data-quality results, stated again as DuckDB SQL. The tests compare the two."""

from tillhouse.functions import sql as cell
from tillhouse.plans import sql as tables
from tillhouse.plans.sql import (
    FACT_ORDERS,
    HAS_ALL_KEYS,
    STAGES,
    TYPED_ORDERS,
    with_star_ctes,
    union_all,
)

_ORDER_PARENTS = {
    "date_uuid": "dim_dates",
    "user_uuid": "dim_users",
    "card_number": "dim_cards",
    "store_code": "dim_stores",
    "product_code": "dim_products",
}
_DIMENSIONS = {
    name: (key, typed) for name, (_, key, _, typed, _) in STAGES.items() if key
}

# The quarantine without raw_row, whose JSON the tests read back instead.
REJECTED_KEYS = union_all(
    f"SELECT '{source}' AS source_table, reason, {key} AS row_key FROM ({screened}) WHERE reason IS NOT NULL"
    for source, key, screened in [
        ("legacy_users", "user_uuid", tables.VALIDATED_USERS),
        (
            "card_details",
            "raw_key",
            tables.validated_cards(
                "(SELECT *, card_number AS raw_key FROM card_details)"
            ),
        ),
        ("store_details", "store_code", tables.validated_stores()),
        ("products", "product_code", tables.validated_products()),
        ("date_events", "date_uuid", tables.validated_sale_times()),
    ]
)

_TEXT = cell.null_unless_matches("cell", cell.TEXT)
_NUMBER = cell.null_unless_matches("cell", cell.NUMBER)
_UUID = cell.normalize_uuid("cell")
_DIGITS = cell.null_unless_matches("cell", cell.DIGITS)
_STORE_CODE = cell.null_unless_matches("cell", cell.STORE_CODE)
_SMALLINT = "TRY_CAST(cell AS SMALLINT)"
_CHECKED_CELLS = {
    "dim_users": {
        "user_uuid": _UUID,
        "first_name": _TEXT,
        "last_name": _TEXT,
        "country_code": _TEXT,
    },
    "dim_store_details": {
        "store_code": _STORE_CODE,
        "longitude": _NUMBER,
        "latitude": _NUMBER,
        "staff_numbers": _SMALLINT,
        **dict.fromkeys(["locality", "store_type", "country_code", "continent"], _TEXT),
    },
    "dim_products": {
        "product_code": cell.null_unless_matches("cell", cell.PRODUCT_CODE),
        "product_price": f"TRY_CAST({_NUMBER} AS DECIMAL(12, 2))",
        "ean": _DIGITS,
        "uuid": _UUID,
    },
    "dim_date_times": {"date_uuid": _UUID, "time_period": _TEXT},
    "orders_table": {
        "date_uuid": _UUID,
        "user_uuid": _UUID,
        "card_number": _DIGITS,
        "store_code": _STORE_CODE,
        "product_quantity": _SMALLINT,
    },
}
INVALID_VALUES = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, CAST(cell AS VARCHAR) AS invalid_value,
               count(*) AS row_count
        FROM (SELECT {cell.strip_currency(name) if name == "product_price" else name} AS cell
              FROM ({STAGES[table].cleaned}))
        WHERE cell IS NOT NULL AND {typed} IS NULL GROUP BY cell"""
    for table, columns in _CHECKED_CELLS.items()
    for name, typed in columns.items()
)

DUPLICATE_KEYS = union_all(
    f"""SELECT '{name}' AS table_name, {key} AS key_value, count(*) AS row_count, count(DISTINCT whole) AS distinct_rows
        FROM ({typed}) whole WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for name, (key, typed) in _DIMENSIONS.items()
)


def _duplicate_key_count(name: str) -> str:
    key, typed = _DIMENSIONS[name]
    return f"(SELECT count({key}) FROM (SELECT {key} FROM ({typed}) GROUP BY {key} HAVING count(*) > 1))"


def _primary_key_check(name: str) -> str:
    key, typed = _DIMENSIONS[name]
    return f"""
    SELECT *, violations = 0 AS ok
    FROM (SELECT '{name}' AS table_name, '{key}' AS column_name, 'primary' AS key_type, count(*) AS row_count,
                 count(*) - count({key}) AS null_keys, {_duplicate_key_count(name)} AS violations FROM ({typed}))"""


def _foreign_key_check(name: str, checked_orders: str) -> str:
    key, typed = _DIMENSIONS[name]
    return f"""
    SELECT *, violations = 0 AND {_duplicate_key_count(name)} = 0 AS ok
    FROM (SELECT 'orders_table' AS table_name, '{key}' AS column_name, 'foreign' AS key_type, count(*) AS row_count,
                 count(*) - count({key}) AS null_keys,
                 (SELECT count({key}) FROM ({checked_orders}) ANTI JOIN ({typed}) USING ({key})) AS violations
          FROM ({TYPED_ORDERS}))"""


PRIMARY_KEY_CHECKS = union_all(map(_primary_key_check, _DIMENSIONS))
PRODUCT_KEY_CHECKS = union_all(
    [
        _primary_key_check("dim_products"),
        _foreign_key_check("dim_products", TYPED_ORDERS),
    ]
)
INTEGRITY_REPORT = union_all(
    [
        PRIMARY_KEY_CHECKS,
        *(_foreign_key_check(name, FACT_ORDERS) for name in _DIMENSIONS),
    ]
)


def _is_orphan_key(key: str) -> str:
    return f"{key} NOT IN (SELECT {key} FROM {_ORDER_PARENTS[key]})"


ORPHAN_ORDERS = with_star_ctes(f"""
SELECT * FROM (
    SELECT *, concat_ws(',', {", ".join(f"CASE WHEN {_is_orphan_key(key)} THEN '{key}' END" for key in _ORDER_PARENTS)})
              AS missing_keys
    FROM fact_orders)
WHERE missing_keys <> ''""")

UNKNOWN_PRODUCTS = with_star_ctes("""
SELECT product_code, count(*) AS order_count
FROM fact_orders ANTI JOIN dim_products USING (product_code) GROUP BY ALL""")

_KEY_OUTCOMES = union_all(f"""SELECT '{STAGES[name].source}',
               CASE WHEN {key} IS NULL THEN 'null_key'
                    WHEN count(DISTINCT whole) OVER (PARTITION BY {key}) > 1 THEN 'conflicting_key'
                    WHEN row_number() OVER (PARTITION BY {key}) > 1 THEN 'duplicate' ELSE 'accepted' END
        FROM ({typed}) whole""" for name, (key, typed) in _DIMENSIONS.items())
REJECT_RATES = f"""
SELECT source_table, reason AS outcome, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS percentage
FROM (SELECT source_table, reason FROM ({REJECTED_KEYS}) UNION ALL {_KEY_OUTCOMES}
      UNION ALL SELECT 'orders_table', if({HAS_ALL_KEYS}, 'accepted', 'null_key') FROM ({TYPED_ORDERS}))
GROUP BY source_table, reason"""

COLUMN_PROFILE = union_all(
    f"""SELECT '{name}' AS table_name, column_name,
               replace(replace(lower(figures.kind), 'varchar', 'string'), 'timestamp', 'timestamp_ntz') AS data_type,
               figures.total AS row_count, figures.total - figures.known AS null_count
        FROM (UNPIVOT (SELECT {{kind: typeof(first(COLUMNS(*))), total: count(*), known: count(COLUMNS(*))}}
                       FROM ({built}))
              ON COLUMNS(*) INTO NAME column_name VALUE figures)"""
    for name, (_, _, _, _, built) in STAGES.items()
)

_FITTED_COLUMNS = {
    "orders_table": ["card_number", "store_code"],
    "dim_users": ["country_code"],
    "dim_store_details": ["store_code", "country_code"],
    "dim_products": ["ean", "product_code"],
    "dim_date_times": ["day", "month", "year", "time_period"],
    "dim_card_details": ["card_number", "expiry_date"],
}
TEXT_WIDTHS = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
               CAST(coalesce(max(length({name})), 255) AS INTEGER) AS max_length FROM ({STAGES[table].typed})"""
    for table, columns in _FITTED_COLUMNS.items()
    for name in columns
)

REVENUE_RECONCILIATION = with_star_ctes(f"""
SELECT CASE WHEN NOT ({HAS_ALL_KEYS}) THEN 'null_key'
            WHEN {_is_orphan_key("product_code")} THEN 'no_product' WHEN {_is_orphan_key("date_uuid")} THEN 'no_date'
            WHEN {_is_orphan_key("store_code")} THEN 'no_store' WHEN {_is_orphan_key("user_uuid")} THEN 'no_user'
            WHEN {_is_orphan_key("card_number")} THEN 'no_card' ELSE 'published' END AS outcome,
       count(*) AS order_count, CAST(sum(product_quantity) AS BIGINT) AS total_quantity,
       {tables.TOTAL_SALES} AS total_sales
FROM ({TYPED_ORDERS}) LEFT JOIN dim_products USING (product_code) GROUP BY outcome""")

_SALE_DAY = "CAST(complete_timestamp AS DATE)"
SALE_DATE_CONFLICTS = with_star_ctes(
    union_all(
        f"""SELECT '{rule}' AS rule_name, {tables.SALE_YEAR} AS sale_year, count(*) AS checked_orders,
                   count(*) FILTER ({comparison} {boundary}) AS conflicts
            FROM fact_orders JOIN dim_dates USING (date_uuid) JOIN {_ORDER_PARENTS[key]} USING ({key})
            WHERE {boundary} IS NOT NULL GROUP BY sale_year"""
        for rule, key, comparison, boundary in [
            ("before_store_opened", "store_code", f"{_SALE_DAY} <", "opening_date"),
            ("before_product_added", "product_code", f"{_SALE_DAY} <", "date_added"),
            ("before_user_joined", "user_uuid", f"{_SALE_DAY} <", "join_date"),
            (
                "after_card_expired",
                "card_number",
                f"{_SALE_DAY} >",
                "last_day(datetime_expiry_date)",
            ),
        ]
    )
)
