"""The cleaned, typed and keyed tables, stated again as DuckDB SQL. The tests compare the two.

The extracts are expected as views under their own names. The functions take another source in
their place, written as a table name or as a query in brackets.
"""

from typing import NamedTuple

from tillhouse.functions import sql as cell
from tillhouse.sources.extracts import ORDER_KEYS, PRODUCT_COLUMNS, USER_COLUMNS

PROVIDERS = """('Diners Club / Carte Blanche', 'American Express', 'JCB 16 digit', 'JCB 15 digit', 'Maestro',
    'Mastercard', 'Discover', 'VISA 19 digit', 'VISA 16 digit', 'VISA 13 digit')"""

REVENUE = "product_quantity * CAST(product_price AS DECIMAL(30, 2))"
TOTAL_SALES = f"CAST(sum({REVENUE}) AS DOUBLE)"
SALES_CHANNEL = "CASE WHEN locality = 'online' THEN 'web' ELSE 'Offline' END"
SALE_MONTH = "CAST(date_trunc('month', complete_timestamp) AS DATE)"
SALE_YEAR = "CAST(year(complete_timestamp) AS INTEGER)"
HAS_ALL_KEYS = " AND ".join(f"{key} IS NOT NULL" for key in ORDER_KEYS)


def select_valid(screened: str) -> str:
    return f"SELECT * EXCLUDE (reason) FROM ({screened}) WHERE reason IS NULL"


def select_unique_by_key(typed: str, key: str) -> str:
    return f"""SELECT * FROM (SELECT DISTINCT * FROM ({typed}) WHERE {key} IS NOT NULL)
               QUALIFY count(*) OVER (PARTITION BY {key}) = 1"""


VALIDATED_USERS = f"""
SELECT * EXCLUDE (copy_no) REPLACE (
           {cell.normalize_name("first_name")} AS first_name,
           {cell.normalize_name("last_name")} AS last_name,
           {cell.parse_mixed_date("date_of_birth")} AS date_of_birth,
           if(country_code = 'GGB', 'GB', country_code) AS country_code,
           {cell.parse_mixed_date("join_date")} AS join_date),
       CASE WHEN {" OR ".join(f"coalesce({name}, 'NULL') = 'NULL'" for name in USER_COLUMNS)} THEN 'incomplete'
            WHEN copy_no > 1 THEN 'duplicate'
            WHEN NOT {cell.matches_pattern("country_code", "GGB|[A-Z]{2}")} THEN 'country_code'
            WHEN NOT {cell.matches_pattern("country", cell.PLACE_NAME)} THEN 'country'
            WHEN {cell.parse_mixed_date("date_of_birth")} IS NULL THEN 'date_of_birth'
            WHEN {cell.parse_mixed_date("join_date")} IS NULL THEN 'join_date' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(USER_COLUMNS)}) AS copy_no FROM legacy_users)"""


def validated_cards(source: str = "card_details") -> str:
    return f"""
    SELECT * REPLACE (replace(card_number, '?', '') AS card_number,
                      {cell.parse_mixed_date("date_payment_confirmed")} AS date_payment_confirmed),
           {cell.parse_expiry_month("expiry_date")} AS datetime_expiry_date,
           CASE WHEN NOT {cell.matches_pattern("expiry_date", cell.EXPIRY)} THEN 'expiry_date'
                WHEN NOT {cell.matches_pattern("replace(card_number, '?', '')", cell.DIGITS)} THEN 'card_number'
                WHEN {cell.parse_mixed_date("date_payment_confirmed")} IS NULL THEN 'date_payment_confirmed'
                WHEN coalesce(card_provider, '') NOT IN {PROVIDERS} THEN 'card_provider' END AS reason
    FROM {source}"""


def validated_stores(source: str = "store_details") -> str:
    return f"""
    SELECT * REPLACE (
               if(store_number = 0, 'online', address) AS address,
               if(store_number = 0, 'online', locality) AS locality,
               if(store_number = 0, '1', longitude) AS longitude,
               if(store_number = 0, '1', lat) AS lat,
               if(store_number = 0, '1', latitude) AS latitude,
               {cell.extract_digits("staff_numbers")} AS staff_numbers,
               {cell.parse_mixed_date("opening_date")} AS opening_date,
               if(continent IN ('eeEurope', 'eeAmerica'), continent[3:], continent) AS continent),
           CASE WHEN store_number <> 0 AND {cell.matches_pattern("lat", "[A-Za-z0-9]+")} THEN 'lat'
                WHEN store_number <> 0 AND NOT {cell.matches_pattern("nullif(locality, 'NULL')", cell.PLACE_NAME)} THEN 'locality'
                WHEN {cell.parse_mixed_date("opening_date")} IS NULL THEN 'opening_date' END AS reason
    FROM {source}"""


def validated_products(source: str = "products") -> str:
    return f"""
    SELECT * REPLACE (replace(removed, 'Still_avaliable', 'Still_available') AS removed,
                      {cell.parse_mixed_date("date_added")} AS date_added),
           CASE WHEN coalesce(removed, '') NOT IN ('Still_avaliable', 'Still_available', 'Removed') THEN 'removed'
                WHEN {" OR ".join(f"{name} IS NULL" for name in (*PRODUCT_COLUMNS, "weight_in_kg"))} THEN 'incomplete'
                WHEN NOT {cell.matches_pattern("category", "[A-Za-z-]+")} THEN 'category'
                WHEN {cell.parse_mixed_date("date_added")} IS NULL THEN 'date_added' END AS reason
    FROM (SELECT *, {cell.weight_to_kg("weight")} AS weight_in_kg FROM {source})"""


def validated_sale_times(source: str = "date_events") -> str:
    return f"""
    SELECT *, CASE WHEN NOT {cell.matches_pattern("year", "[0-9]{4}")} THEN 'year'
                   WHEN complete_timestamp IS NULL THEN 'timestamp' END AS reason
    FROM (SELECT *, {cell.SALE_TIMESTAMP} AS complete_timestamp FROM {source})"""


CLEAN_USERS = select_valid(VALIDATED_USERS)
CLEAN_CARDS = select_valid(validated_cards())
CLEAN_STORES = select_valid(validated_stores())
CLEAN_PRODUCTS = select_valid(validated_products())
CLEAN_SALE_TIMES = select_valid(validated_sale_times())
CLEAN_ORDERS = "SELECT * EXCLUDE (first_name, last_name, col_1) FROM orders_table"


def typed_stores(cleaned: str) -> str:
    return f"""
    SELECT * EXCLUDE (store_number) REPLACE (
               {cell.null_unless_matches("store_code", cell.STORE_CODE)} AS store_code,
               CAST({cell.null_unless_matches("longitude", cell.NUMBER)} AS DOUBLE) AS longitude,
               CAST({cell.null_unless_matches("latitude", cell.NUMBER)} AS DOUBLE) AS latitude,
               left({cell.null_unless_matches("locality", cell.TEXT)}, 255) AS locality,
               TRY_CAST(staff_numbers AS SMALLINT) AS staff_numbers,
               left({cell.null_unless_matches("store_type", cell.TEXT)}, 255) AS store_type,
               {cell.null_unless_matches("country_code", cell.TEXT)} AS country_code,
               left({cell.null_unless_matches("continent", cell.TEXT)}, 255) AS continent)
    FROM ({cleaned})"""


def typed_products(cleaned: str) -> str:
    return f"""
    SELECT * REPLACE ({cell.null_unless_matches("product_code", cell.PRODUCT_CODE)} AS product_code,
                      {cell.parse_price("product_price")} AS product_price,
                      {cell.null_unless_matches("ean", cell.DIGITS)} AS ean,
                      {cell.normalize_uuid("uuid")} AS uuid),
           CASE WHEN weight_in_kg < 2 THEN 'Light' WHEN weight_in_kg < 40 THEN 'Mid_Sized'
                WHEN weight_in_kg < 140 THEN 'Heavy' ELSE 'Truck_Required' END AS weight_category,
           removed = 'Removed' AS is_removed
    FROM ({cleaned})"""


def typed_sale_times(cleaned: str) -> str:
    return f"""
    SELECT * REPLACE ({cell.normalize_uuid("date_uuid")} AS date_uuid, {cell.null_unless_matches("time_period", cell.TEXT)} AS time_period)
    FROM ({cleaned})"""


TYPED_USERS = f"""
SELECT * REPLACE ({cell.normalize_uuid("user_uuid")} AS user_uuid,
                  left({cell.null_unless_matches("first_name", cell.TEXT)}, 255) AS first_name,
                  left({cell.null_unless_matches("last_name", cell.TEXT)}, 255) AS last_name,
                  {cell.null_unless_matches("country_code", cell.TEXT)} AS country_code)
FROM ({CLEAN_USERS})"""
TYPED_CARDS = CLEAN_CARDS
TYPED_STORES = typed_stores(CLEAN_STORES)
TYPED_PRODUCTS = typed_products(CLEAN_PRODUCTS)
TYPED_SALE_TIMES = typed_sale_times(CLEAN_SALE_TIMES)
TYPED_ORDERS = f"""
SELECT * REPLACE ({cell.normalize_uuid("date_uuid")} AS date_uuid,
                  {cell.normalize_uuid("user_uuid")} AS user_uuid,
                  {cell.null_unless_matches("card_number", cell.DIGITS)} AS card_number,
                  {cell.null_unless_matches("store_code", cell.STORE_CODE)} AS store_code,
                  TRY_CAST(product_quantity AS SMALLINT) AS product_quantity)
FROM ({CLEAN_ORDERS})"""

DIM_USERS = select_unique_by_key(TYPED_USERS, "user_uuid")
DIM_CARDS = select_unique_by_key(TYPED_CARDS, "card_number")
DIM_STORES = select_unique_by_key(TYPED_STORES, "store_code")
DIM_PRODUCTS = select_unique_by_key(TYPED_PRODUCTS, "product_code")
DIM_DATES = select_unique_by_key(TYPED_SALE_TIMES, "date_uuid")
FACT_ORDERS = f"SELECT * FROM ({TYPED_ORDERS}) WHERE {HAS_ALL_KEYS}"

_STAR = {
    "dim_users": DIM_USERS,
    "dim_cards": DIM_CARDS,
    "dim_stores": DIM_STORES,
    "dim_products": DIM_PRODUCTS,
    "dim_dates": DIM_DATES,
    "fact_orders": FACT_ORDERS,
}


def with_star_ctes(query: str) -> str:
    """Complete a query on fact_orders, dim_users, dim_cards, dim_stores, dim_products and dim_dates."""
    tables = ",\n".join(
        f"{name} AS MATERIALIZED ({table})"
        for name, table in _STAR.items()
        if name in query
    )
    return f"WITH {tables}\nSELECT * FROM ({query})"


PUBLISHED_ORDERS = """
SELECT * FROM fact_orders
SEMI JOIN dim_dates USING (date_uuid) SEMI JOIN dim_users USING (user_uuid) SEMI JOIN dim_cards USING (card_number)
SEMI JOIN dim_stores USING (store_code) SEMI JOIN dim_products USING (product_code)"""


class TableStages(NamedTuple):
    """A warehouse table's extract and primary key, and its rows after each step."""

    source: str
    key: str | None
    cleaned: str
    typed: str
    built: str


STAGES = {
    "dim_users": TableStages(
        "legacy_users", "user_uuid", CLEAN_USERS, TYPED_USERS, DIM_USERS
    ),
    "dim_card_details": TableStages(
        "card_details", "card_number", CLEAN_CARDS, TYPED_CARDS, DIM_CARDS
    ),
    "dim_store_details": TableStages(
        "store_details", "store_code", CLEAN_STORES, TYPED_STORES, DIM_STORES
    ),
    "dim_products": TableStages(
        "products", "product_code", CLEAN_PRODUCTS, TYPED_PRODUCTS, DIM_PRODUCTS
    ),
    "dim_date_times": TableStages(
        "date_events", "date_uuid", CLEAN_SALE_TIMES, TYPED_SALE_TIMES, DIM_DATES
    ),
    "orders_table": TableStages(
        "orders_table", None, CLEAN_ORDERS, TYPED_ORDERS, FACT_ORDERS
    ),
}


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
