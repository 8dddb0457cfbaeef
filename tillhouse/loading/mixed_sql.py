"""The star from mixed sources, stated again as DuckDB SQL. The tests compare the two."""

from tillhouse.changes.sql import UPSERTED_CARDS
from tillhouse.loading.sql import (
    CSV_RECORDS,
    JSON_RECORDS,
    PAGE_ROWS,
    STORE_RECORDS,
    STORES_FROM_SERVICE,
)
from tillhouse.plans import sql as tables
from tillhouse.plans.sql import (
    select_valid,
    validated_products,
    typed_products,
    union_all,
)

_MIXED_ROWS = {
    "dim_users": "legacy_users",
    "dim_card_details": f"(FROM card_details UNION ALL BY NAME ({PAGE_ROWS}))",
    "dim_store_details": f"(SELECT DISTINCT store_number FROM ({STORE_RECORDS}))",
    "dim_products": f"(FROM products UNION ALL BY NAME SELECT * EXCLUDE (uri) FROM ({CSV_RECORDS}))",
    "dim_date_times": f"(FROM date_events UNION ALL BY NAME SELECT * EXCLUDE (uri) FROM ({JSON_RECORDS}))",
    "orders_table": "orders_table",
}
_MIXED_DIMENSIONS = {
    "dim_users": tables.DIM_USERS,
    "dim_card_details": f"SELECT * EXCLUDE (action) FROM ({UPSERTED_CARDS})",
    "dim_store_details": STORES_FROM_SERVICE,
    "dim_products": tables.select_unique_by_key(
        typed_products(select_valid(validated_products(_MIXED_ROWS["dim_products"]))),
        "product_code",
    ),
    "dim_date_times": tables.select_unique_by_key(
        tables.typed_sale_times(
            select_valid(tables.validated_sale_times(_MIXED_ROWS["dim_date_times"]))
        ),
        "date_uuid",
    ),
}
MIXED_STAR = _MIXED_DIMENSIONS | {
    "orders_table": f"SELECT * FROM ({tables.FACT_ORDERS})"
    + "".join(
        f" SEMI JOIN ({rows}) USING ({tables.STAGES[name].key})"
        for name, rows in _MIXED_DIMENSIONS.items()
    )
}
MIXED_REFRESH_COUNTS = union_all(
    f"""SELECT '{name}' AS table_name, *, rows_read - rows_published AS rows_quarantined
        FROM (SELECT (SELECT count(*) FROM {_MIXED_ROWS[name]}) AS rows_read, count(*) AS rows_published
              FROM ({rows}))""" for name, rows in MIXED_STAR.items()
)
