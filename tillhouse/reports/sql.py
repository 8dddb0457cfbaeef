"""The business reports, stated again as DuckDB SQL. The tests compare the two."""

from tillhouse.functions.sql import format_duration
from tillhouse.plans.sql import (
    REVENUE,
    SALE_YEAR,
    SALES_CHANNEL,
    TOTAL_SALES,
    with_star_ctes,
    union_all,
)

STORES_PER_COUNTRY = with_star_ctes(
    "SELECT country_code, count(*) AS total_stores FROM dim_stores GROUP BY ALL"
)

STORES_PER_LOCALITY = with_star_ctes(
    """
SELECT locality, count(*) AS total_stores FROM dim_stores GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST"""
)

STAFF_PER_COUNTRY = with_star_ctes(
    """
SELECT country_code, CAST(sum(staff_numbers) AS BIGINT) AS total_staff FROM dim_stores GROUP BY ALL"""
)

_SALES_WITH_DATES = "fact_orders JOIN dim_products USING (product_code) JOIN dim_dates USING (date_uuid)"
_SALES_WITH_STORES = "fact_orders JOIN dim_products USING (product_code) JOIN dim_stores USING (store_code)"

BEST_SALES_MONTHS = with_star_ctes(
    f"""
SELECT month, {TOTAL_SALES} AS total_sales FROM {_SALES_WITH_DATES} GROUP BY ALL ORDER BY 2 DESC NULLS FIRST, 1"""
)

SALES_PER_MONTH = with_star_ctes(
    f"SELECT month, {TOTAL_SALES} AS total_sales FROM {_SALES_WITH_DATES} GROUP BY ALL ORDER BY 1"
)

SALES_BY_YEAR_MONTH = with_star_ctes(
    f"""
SELECT year, month, {TOTAL_SALES} AS total_sales FROM {_SALES_WITH_DATES} GROUP BY ALL ORDER BY 3 DESC NULLS FIRST, 1, 2"""
)

ONLINE_VS_OFFLINE = with_star_ctes(f"""
SELECT {SALES_CHANNEL} AS locality_group,
       CAST(sum(product_quantity) AS BIGINT) AS product_quantity_count, count(*) AS number_of_sales
FROM fact_orders JOIN dim_stores USING (store_code) GROUP BY ALL""")

SALES_SHARE_BY_STORE_TYPE = with_star_ctes(f"""
SELECT store_type, {TOTAL_SALES} AS total_sales,
       100 * {TOTAL_SALES} / nullif(CAST(sum(sum({REVENUE})) OVER () AS DOUBLE), 0) AS percentage_total
FROM {_SALES_WITH_STORES} GROUP BY store_type""")

COUNTRY_SALES_BY_STORE_TYPE = with_star_ctes(
    f"""
SELECT country_code, store_type, {TOTAL_SALES} AS total_sales FROM {_SALES_WITH_STORES} WHERE country_code = 'DE' GROUP BY ALL"""
)

SALES_SPEED = with_star_ctes(f"""
SELECT sale_year AS year, {format_duration("avg(gap)")} AS actual_time_taken
FROM (SELECT sale_year, moment - lag(moment) OVER (PARTITION BY sale_year ORDER BY moment) AS gap
      FROM (SELECT {SALE_YEAR} AS sale_year, CAST(epoch(complete_timestamp) AS BIGINT) AS moment FROM dim_dates))
GROUP BY sale_year ORDER BY avg(gap) DESC NULLS FIRST, sale_year""")

_REPORTS = {
    "stores_per_country": STORES_PER_COUNTRY,
    "stores_per_locality": STORES_PER_LOCALITY,
    "best_sales_months": BEST_SALES_MONTHS,
    "sales_per_month": SALES_PER_MONTH,
    "online_vs_offline": ONLINE_VS_OFFLINE,
    "sales_share_by_store_type": SALES_SHARE_BY_STORE_TYPE,
    "sales_by_year_month": SALES_BY_YEAR_MONTH,
    "staff_per_country": STAFF_PER_COUNTRY,
    "country_sales_by_store_type": COUNTRY_SALES_BY_STORE_TYPE,
    "sales_speed": SALES_SPEED,
}

REPORT_SIZES = union_all(
    f"SELECT '{name}' AS report_name, {number} AS report_number, count(*) AS row_count FROM ({report})"
    for number, (name, report) in enumerate(_REPORTS.items(), start=1)
)
