"""DuckDB reference queries that the tests compare with each stream's output once all input has been processed."""

from tillhouse.changes.sql import CURRENT_PRODUCTS
from tillhouse.loading.sql import JSON_RECORDS
from tillhouse.plans import sql as tables
from tillhouse.plans.sql import SALE_YEAR, SALES_CHANNEL, TOTAL_SALES, with_star_ctes

_SALE_TIMES = f"""
SELECT DISTINCT date_uuid, complete_timestamp FROM ({tables.TYPED_SALE_TIMES}) WHERE date_uuid IS NOT NULL"""

LOADED_ORDERS = with_star_ctes(tables.PUBLISHED_ORDERS)

DELIVERED_SALE_TIMES = tables.select_valid(
    tables.validated_sale_times(f"({JSON_RECORDS})")
)

UPDATED_PRODUCTS = with_star_ctes(CURRENT_PRODUCTS)

DAILY_SALES = with_star_ctes(f"""
SELECT CAST(complete_timestamp AS DATE) AS sale_date, {SALES_CHANNEL} AS locality_group, count(*) AS number_of_sales,
       {TOTAL_SALES} AS total_sales
FROM fact_orders JOIN dim_dates USING (date_uuid) JOIN dim_stores USING (store_code)
JOIN dim_products USING (product_code) GROUP BY ALL""")

TIMED_ORDERS = with_star_ctes(
    f"SELECT * FROM fact_orders JOIN ({_SALE_TIMES}) USING (date_uuid)"
)

YEARLY_SPEED = f"""
SELECT year, count(*) AS sale_count, min(complete_timestamp) AS first_sale, max(complete_timestamp) AS last_sale,
       avg(gap) AS mean_gap_seconds
FROM (SELECT {SALE_YEAR} AS year, complete_timestamp, date_diff('second', complete_timestamp,
                 lead(complete_timestamp) OVER (PARTITION BY {SALE_YEAR} ORDER BY complete_timestamp)) AS gap
      FROM ({_SALE_TIMES}))
GROUP BY year"""
