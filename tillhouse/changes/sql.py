"""The merged tables and histories, stated again as DuckDB SQL. The tests compare the two."""

from tillhouse.loading.sql import CARDS_FROM_DOCUMENTS, STORE_RECORDS
from tillhouse.plans.sql import (
    SALE_MONTH,
    TOTAL_SALES,
    select_valid,
    with_star_ctes,
    validated_products,
    typed_products,
    union_all,
)
from tillhouse.quality.sql import ORPHAN_ORDERS
from tillhouse.sources.extracts import STORE_COLUMNS

VALID_UPDATES = f"""
SELECT * FROM ({typed_products(select_valid(validated_products("product_updates")))})
WHERE changed_at IS NOT NULL AND product_code IS NOT NULL"""

CURRENT_PRODUCTS = f"""
WITH winners AS (SELECT * FROM ({VALID_UPDATES})
                 QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT * FROM dim_products ANTI JOIN winners USING (product_code)
UNION ALL BY NAME
SELECT * FROM winners"""

UPSERTED_PRODUCTS = with_star_ctes(f"""
SELECT * EXCLUDE (update_id, changed_at),
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN product_code IN (SELECT product_code FROM dim_products) THEN 'updated' ELSE 'inserted' END AS action,
       update_id
FROM ({CURRENT_PRODUCTS})""")

UPSERTED_CARDS = with_star_ctes(
    f"""
WITH taken AS (
    SELECT printed.*, if(stored.card_number IS NULL, 'inserted', 'updated') AS action
    FROM ({CARDS_FROM_DOCUMENTS}) printed LEFT JOIN dim_cards stored ON printed.card_number = stored.card_number
    WHERE stored.card_number IS NULL OR printed.date_payment_confirmed > stored.date_payment_confirmed)
SELECT * FROM taken UNION ALL SELECT *, 'kept' FROM dim_cards ANTI JOIN taken USING (card_number)"""
)

READMITTED_ORDERS = f"""
SELECT * EXCLUDE (supplied, lacking) REPLACE (nullif(lacking, '') AS missing_keys), lacking = '' AS readmitted
FROM (SELECT *, coalesce(array_to_string(
          list_filter(string_split(missing_keys, ','), lambda name: name NOT IN supplied), ','), '') AS lacking
      FROM (SELECT *, [if(card_number IN (SELECT card_number FROM ({UPSERTED_CARDS})), 'card_number', ''),
                       if(product_code IN (SELECT product_code FROM ({UPSERTED_PRODUCTS})), 'product_code', '')
                      ] AS supplied
            FROM ({ORPHAN_ORDERS})))"""

_PRICE_VERSIONS = f"""
WITH entries AS (
    SELECT product_code, product_price, is_removed, changed_at FROM ({VALID_UPDATES})
    QUALIFY row_number() OVER (PARTITION BY product_code, changed_at ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT product_code, product_price, is_removed, NULL FROM dim_products),
starts AS (
    SELECT * FROM entries WINDOW in_time AS (PARTITION BY product_code ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR product_price IS DISTINCT FROM lag(product_price) OVER in_time
         OR is_removed IS DISTINCT FROM lag(is_removed) OVER in_time)
SELECT product_code, CAST(row_number() OVER by_start AS INTEGER) AS version_no, product_price, is_removed,
       changed_at AS valid_from, lead(changed_at) OVER by_start AS valid_to
FROM starts WINDOW by_start AS (PARTITION BY product_code ORDER BY changed_at NULLS FIRST)"""

PRODUCT_PRICE_HISTORY = with_star_ctes(_PRICE_VERSIONS)

SALES_AT_HISTORIC_PRICES = with_star_ctes(f"""
SELECT {SALE_MONTH} AS sale_month, count(*) AS order_count, {TOTAL_SALES} AS catalogue_sales,
       CAST(sum(product_quantity * CAST(historic_price AS DECIMAL(30, 2))) AS DOUBLE) AS historic_sales
FROM fact_orders JOIN dim_dates USING (date_uuid) JOIN dim_products USING (product_code)
JOIN (SELECT product_code, product_price AS historic_price, valid_from, valid_to
      FROM ({_PRICE_VERSIONS})) USING (product_code)
WHERE coalesce(valid_from <= complete_timestamp, true) AND coalesce(complete_timestamp < valid_to, true)
GROUP BY ALL""")

STORE_CHANGES = f"WITH fetches AS MATERIALIZED ({STORE_RECORDS})\n" + union_all(
    f"""SELECT store_number, crawl_id, '{name}' AS column_name,
               lag(crawl_id) OVER (PARTITION BY store_number ORDER BY crawl_id) AS previous_crawl_id,
               lag({name}) OVER (PARTITION BY store_number ORDER BY crawl_id) AS old_value, {name} AS new_value
        FROM fetches QUALIFY previous_crawl_id IS NOT NULL AND old_value IS DISTINCT FROM new_value"""
    for name in STORE_COLUMNS
)

MONTHLY_SALES = with_star_ctes(
    f"""
SELECT {SALE_MONTH} AS sale_month, store_code, count(*) AS order_count, {TOTAL_SALES} AS total_sales
FROM fact_orders JOIN dim_dates USING (date_uuid) JOIN dim_products USING (product_code) GROUP BY ALL"""
)
