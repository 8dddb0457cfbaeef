"""The analyses, stated again as DuckDB SQL, by brute force where that is plainest. The tests compare the two."""

from tillhouse.functions.sql import format_duration
from tillhouse.plans.sql import (
    REVENUE,
    SALE_MONTH,
    SALE_YEAR,
    SALES_CHANNEL,
    TOTAL_SALES,
    with_star_ctes,
)

_JOIN_DATES = "JOIN dim_dates USING (date_uuid)"
_JOIN_USERS = "JOIN dim_users USING (user_uuid)"
_JOIN_CARDS = "JOIN dim_cards USING (card_number)"
_JOIN_STORES = "JOIN dim_stores USING (store_code)"
_JOIN_PRODUCTS = "JOIN dim_products USING (product_code)"

WIDE_SALES = with_star_ctes(
    f"""
SELECT date_uuid, complete_timestamp, {SALE_YEAR} AS sale_year, user_uuid, dim_users.country_code AS user_country,
       card_provider, store_code, store_type, dim_stores.country_code AS store_country,
       {SALES_CHANNEL} AS locality_group, product_code, category, weight_category, product_quantity, product_price,
       CAST({REVENUE} AS DECIMAL(18, 2)) AS revenue
FROM fact_orders {_JOIN_DATES} {_JOIN_USERS} {_JOIN_CARDS} {_JOIN_STORES} {_JOIN_PRODUCTS}"""
)

SALES_ROLLUP = with_star_ctes(f"""
SELECT CAST(3 - grouping(country_code) - grouping(store_type) - grouping(sale_year) AS INTEGER) AS detail_level,
       country_code, store_type, sale_year, count(*) AS order_count, count(DISTINCT user_uuid) AS customers,
       {TOTAL_SALES} AS total_sales
FROM (SELECT *, {SALE_YEAR} AS sale_year FROM fact_orders {_JOIN_DATES} {_JOIN_STORES} {_JOIN_PRODUCTS})
GROUP BY ROLLUP (country_code, store_type, sale_year) HAVING count(*) > 0""")

TOP_PRODUCTS_PER_COUNTRY = with_star_ctes(f"""
SELECT country_code, category,
       CAST(row_number() OVER (PARTITION BY country_code, category ORDER BY sum({REVENUE}) DESC, product_code)
            AS INTEGER) AS sales_rank,
       product_code, product_name, {TOTAL_SALES} AS total_sales
FROM fact_orders {_JOIN_STORES} {_JOIN_PRODUCTS} WHERE {REVENUE} IS NOT NULL
GROUP BY country_code, category, product_code, product_name QUALIFY sales_rank <= 10""")

MONTHLY_SALES_GROWTH = with_star_ctes(f"""
WITH months AS (SELECT country_code, {SALE_MONTH} AS sale_month, sum({REVENUE}) AS sales
                FROM fact_orders {_JOIN_DATES} {_JOIN_STORES} {_JOIN_PRODUCTS} WHERE {REVENUE} IS NOT NULL GROUP BY ALL)
SELECT later.country_code, later.sale_month, CAST(later.sales AS DOUBLE) AS total_sales,
       CAST(sum(later.sales) OVER (PARTITION BY later.country_code, year(later.sale_month) ORDER BY later.sale_month)
            AS DOUBLE) AS year_to_date,
       CAST(earlier.sales AS DOUBLE) AS prior_year_sales,
       CASE WHEN earlier.sales > 0 THEN 100 * CAST(later.sales - earlier.sales AS DOUBLE) / earlier.sales END
           AS growth_percent
FROM months later LEFT JOIN months earlier
  ON earlier.country_code IS NOT DISTINCT FROM later.country_code
 AND earlier.sale_month = later.sale_month - INTERVAL 12 MONTH""")

STORE_PRODUCTIVITY = with_star_ctes(
    f"""
SELECT *, total_sales / nullif(staff_numbers, 0) AS sales_per_staff,
       CAST(rank() OVER (PARTITION BY store_type ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
FROM (SELECT store_code, store_type, staff_numbers, count(product_code) AS order_count,
             coalesce({TOTAL_SALES}, 0) AS total_sales
      FROM dim_stores LEFT JOIN (SELECT * FROM fact_orders {_JOIN_PRODUCTS}) USING (store_code) GROUP BY ALL)"""
)

SHIPPING_BY_WEIGHT_CLASS = with_star_ctes(
    f"""
SELECT {SALE_YEAR} AS sale_year, {SALES_CHANNEL} AS locality_group, weight_category, count(*) AS order_count,
       CAST(sum(product_quantity) AS BIGINT) AS units, sum(product_quantity * weight_in_kg) AS total_kg
FROM fact_orders {_JOIN_DATES} {_JOIN_STORES} {_JOIN_PRODUCTS} WHERE product_quantity > 0 GROUP BY ALL"""
)

SALES_BY_CARD_PROVIDER = with_star_ctes(
    f"""
SELECT country_code, card_provider, count(*) AS order_count, count(DISTINCT card_number) AS cards_used,
       {TOTAL_SALES} AS total_sales,
       100 * {TOTAL_SALES} / nullif(CAST(sum(sum({REVENUE})) OVER (PARTITION BY country_code) AS DOUBLE), 0)
           AS percentage_of_country
FROM fact_orders {_JOIN_USERS} {_JOIN_CARDS} {_JOIN_PRODUCTS} GROUP BY country_code, card_provider"""
)

CUSTOMER_VALUE = with_star_ctes(
    f"""
SELECT *, CAST(max(last_sale) OVER () - last_sale AS INTEGER) AS recency_days
FROM (SELECT user_uuid, count(DISTINCT date_uuid) AS sale_count, coalesce({TOTAL_SALES}, 0) AS total_spend,
             CAST(min(complete_timestamp) AS DATE) AS first_sale, CAST(max(complete_timestamp) AS DATE) AS last_sale
      FROM dim_users LEFT JOIN (SELECT * FROM fact_orders {_JOIN_DATES} {_JOIN_PRODUCTS}) USING (user_uuid) GROUP BY ALL)"""
)

COHORT_RETENTION = with_star_ctes(f"""
SELECT cohort_month, CAST(date_diff('month', cohort_month, {SALE_MONTH}) AS INTEGER) AS months_since_join, cohort_size,
       count(DISTINCT user_uuid) AS active_users, count(DISTINCT user_uuid) / cohort_size AS retention
FROM fact_orders {_JOIN_DATES}
JOIN (SELECT user_uuid, CAST(date_trunc('month', join_date) AS DATE) AS cohort_month,
             count(*) OVER (PARTITION BY date_trunc('month', join_date)) AS cohort_size
      FROM dim_users) USING (user_uuid)
WHERE months_since_join >= 0 GROUP BY cohort_month, months_since_join, cohort_size""")

NEXT_EVENT_GAP = with_star_ctes(f"""
SELECT date_uuid, {SALE_YEAR} AS year, complete_timestamp,
       date_diff('second', complete_timestamp, lead(complete_timestamp) OVER (
           PARTITION BY {SALE_YEAR} ORDER BY complete_timestamp, date_uuid)) AS gap_seconds
FROM dim_dates""")

STORE_SALES_SPEED = with_star_ctes(f"""
SELECT store_code, sale_year, count(*) AS sale_count, avg(gap) AS mean_gap_seconds, median(gap) AS median_gap_seconds,
       max(gap) AS max_gap_seconds
FROM (SELECT *, date_diff('second', complete_timestamp, lead(complete_timestamp) OVER (
                    PARTITION BY store_code, sale_year ORDER BY complete_timestamp)) AS gap
      FROM (SELECT DISTINCT store_code, date_uuid, complete_timestamp, {SALE_YEAR} AS sale_year
            FROM fact_orders {_JOIN_DATES} {_JOIN_STORES}))
GROUP BY ALL""")

SIMILAR_USERS = with_star_ctes("""
SELECT a.user_uuid AS user_uuid_a, b.user_uuid AS user_uuid_b,
       CAST(levenshtein(a.first_name, b.first_name) + levenshtein(a.last_name, b.last_name) AS INTEGER) AS name_distance
FROM dim_users a JOIN dim_users b USING (date_of_birth, country_code)
WHERE a.user_uuid < b.user_uuid AND name_distance <= 2""")

LINKED_CUSTOMER_GROUPS = with_star_ctes(
    """
WITH RECURSIVE payments AS MATERIALIZED (SELECT DISTINCT user_uuid, card_number FROM fact_orders),
reached (user_uuid, origin) AS (
    SELECT DISTINCT user_uuid, user_uuid FROM payments
    UNION
    SELECT other.user_uuid, origin
    FROM reached JOIN payments own USING (user_uuid) JOIN payments other USING (card_number)
    WHERE origin < other.user_uuid),
members AS (SELECT user_uuid, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT user_uuid, group_id, group_users, group_cards
FROM members JOIN (SELECT group_id, count(DISTINCT user_uuid) AS group_users, count(DISTINCT card_number) AS group_cards
                   FROM members JOIN payments USING (user_uuid) GROUP BY ALL) USING (group_id)"""
)

FREQUENT_BASKETS = with_star_ctes(f"""
WITH RECURSIVE contents AS MATERIALIZED (
    SELECT DISTINCT date_uuid, product_code FROM fact_orders {_JOIN_PRODUCTS} WHERE product_quantity > 0),
total AS MATERIALIZED (SELECT count(DISTINCT date_uuid) AS baskets FROM contents),
found (date_uuid, items) AS (
    SELECT DISTINCT date_uuid, CAST([] AS VARCHAR[]) FROM contents
    UNION ALL
    SELECT date_uuid, list_append(items, product_code) FROM found JOIN contents USING (date_uuid)
    WHERE product_code > coalesce(items[-1], '')
    QUALIFY count(*) OVER (PARTITION BY items, product_code) >= (SELECT greatest(5, baskets * 0.0005) FROM total))
SELECT array_to_string(items, ',') AS product_set, CAST(len(items) AS INTEGER) AS set_size, count(*) AS basket_count,
       count(*) / (SELECT baskets FROM total) AS support
FROM found WHERE len(items) > 0 GROUP BY items""")

ORDERS_WITH_STORES = with_star_ctes(
    f"SELECT fact_orders.*, store_type, locality, country_code FROM fact_orders {_JOIN_STORES}"
)

PRICED_ORDERS = with_star_ctes(f"""
SELECT fact_orders.*, complete_timestamp, product_price, CAST({REVENUE} AS DECIMAL(18, 2)) AS revenue
FROM fact_orders {_JOIN_DATES} {_JOIN_PRODUCTS}""")

TOTAL_REVENUE = with_star_ctes(
    f"SELECT {TOTAL_SALES} AS total_sales FROM fact_orders {_JOIN_DATES} {_JOIN_PRODUCTS}"
)

SALES_BY_CATEGORY = with_star_ctes(f"""
SELECT category, {TOTAL_SALES} AS total_sales, CAST(sum(sum({REVENUE})) OVER () AS DOUBLE) AS overall_sales
FROM fact_orders {_JOIN_PRODUCTS} GROUP BY category""")

SALES_BY_TIME_OF_DAY = with_star_ctes(f"""
SELECT year, time_period, CAST(sum(product_quantity) AS BIGINT) AS units, {TOTAL_SALES} AS total_sales
FROM fact_orders {_JOIN_DATES} {_JOIN_PRODUCTS} GROUP BY ALL""")

PRODUCTS_BY_REVENUE = with_star_ctes(f"""
SELECT product_code, {TOTAL_SALES} AS total_sales FROM fact_orders {_JOIN_PRODUCTS}
GROUP BY ALL ORDER BY 2 DESC NULLS FIRST, 1""")

ORDERS_BY_SIZE = with_star_ctes("""
SELECT CASE WHEN product_quantity IS NULL THEN 'unknown' WHEN product_quantity >= 100 THEN 'bulk'
            WHEN product_quantity > 0 THEN 'regular' WHEN product_quantity = 0 THEN 'empty'
            ELSE 'return' END AS order_size,
       count(*) AS order_count, CAST(sum(product_quantity) AS BIGINT) AS units
FROM fact_orders GROUP BY ALL""")

CATALOGUE_AVERAGES = with_star_ctes(
    """
SELECT category, avg(product_price) AS mean_price, avg(weight_in_kg) AS mean_kg FROM dim_products GROUP BY ALL"""
)

CARDS_PER_PROVIDER = with_star_ctes("""
SELECT card_provider, count(*) AS cards, count(datetime_expiry_date) AS cards_with_expiry
FROM dim_cards GROUP BY ALL""")

SALES_PER_DAY_OF_MONTH = with_star_ctes(
    "SELECT day, count(*) AS sale_count FROM dim_dates GROUP BY ALL ORDER BY day"
)


def _sale_gaps_sql(period: str) -> str:
    return f"""SELECT {period} AS period, complete_timestamp, date_diff('second', complete_timestamp,
                      lead(complete_timestamp) OVER (PARTITION BY {period} ORDER BY complete_timestamp)) AS gap
               FROM dim_dates"""


TRADING_SPANS = with_star_ctes(f"""
SELECT period AS year, count(*) AS sale_count, min(complete_timestamp) AS first_sale,
       max(complete_timestamp) AS last_sale, CAST(coalesce(sum(gap), 0) AS BIGINT) AS span_seconds
FROM ({_sale_gaps_sql(SALE_YEAR)}) GROUP BY period""")

MONTHLY_SALES_SPEED = with_star_ctes(f"""
SELECT period AS sale_month, count(*) AS sale_count, {format_duration("avg(gap)")} AS actual_time_taken
FROM ({_sale_gaps_sql(SALE_MONTH)}) GROUP BY period""")

# The exact figures that the two estimates are tested against.
CUSTOMERS_PER_STORE = with_star_ctes(
    f"""
SELECT store_code, {SALE_YEAR} AS sale_year, count(*) AS order_count, count(DISTINCT user_uuid) AS customers
FROM fact_orders {_JOIN_DATES} {_JOIN_STORES} GROUP BY store_code, ROLLUP (sale_year)"""
)

ORDER_VALUES = with_star_ctes(
    f"""
SELECT store_type, list({REVENUE} ORDER BY {REVENUE}) AS order_values
FROM fact_orders {_JOIN_STORES} {_JOIN_PRODUCTS} WHERE {REVENUE} IS NOT NULL GROUP BY ALL"""
)
