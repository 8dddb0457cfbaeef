"""The results of the loading jobs, stated again as DuckDB SQL. The tests compare the two."""

from tillhouse.functions.sql import ASCII_SPACE
from tillhouse.plans import sql as tables
from tillhouse.plans.sql import (
    HAS_ALL_KEYS,
    PUBLISHED_ORDERS,
    STAGES,
    select_valid,
    select_unique_by_key,
    with_star_ctes,
    union_all,
)
from tillhouse.quality.sql import INTEGRITY_REPORT, INVALID_VALUES
from tillhouse.sources.csv_files import MISSING_VALUE_TOKENS
from tillhouse.sources.extracts import (
    CARD_COLUMNS,
    DATE_COLUMNS,
    PRODUCT_COLUMNS,
    STORE_COLUMNS,
)


def _count_subquery(rows: str) -> str:
    return f"(SELECT count(*) FROM ({rows}))"


STAGING_COUNTS = union_all(
    f"""SELECT '{name}' AS table_name, *, rows_read - rows_loaded AS rows_rejected
        FROM (SELECT {_count_subquery(f"FROM {source}")} AS rows_read, {_count_subquery(cleaned)} AS rows_loaded)"""
    for name, (source, _, cleaned, _, _) in STAGES.items()
)

_TYPING_COUNTS = union_all(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_in,
               count(*) FILTER ({f"{key} IS NOT NULL" if key else HAS_ALL_KEYS}) AS rows_out FROM ({typed})"""
    for name, (_, key, _, typed, _) in STAGES.items()
)
CONFORMING_COUNTS = f"""
SELECT table_name, rows_in, CAST(coalesce(cells, 0) AS BIGINT) AS cells_nulled, rows_in - rows_out AS null_key_rows,
       rows_out, (SELECT bool_and(ok) FROM ({INTEGRITY_REPORT})) AS committed
FROM ({_TYPING_COUNTS})
LEFT JOIN (SELECT table_name, sum(row_count) AS cells FROM ({INVALID_VALUES}) GROUP BY ALL) USING (table_name)"""

_PUBLISHED = union_all(
    f"""SELECT '{name}' AS table_name, {f"'{key}'" if key else "NULL"} AS primary_key,
               {_count_subquery(f"FROM {source}")} AS rows_read,
               {_count_subquery(built if key else with_star_ctes(PUBLISHED_ORDERS))} AS rows_published"""
    for name, (source, key, _, _, built) in STAGES.items()
)
REFRESH_COUNTS = f"""
SELECT table_name, rows_read, rows_published, rows_read - rows_published AS rows_quarantined FROM ({_PUBLISHED})"""

EXPORTED_TABLES = f"""
SELECT table_name, rows_published AS row_count, primary_key, if(primary_key IS NULL, 5, 0) AS foreign_keys
FROM ({_PUBLISHED})"""

RAW_PRODUCT_ROWS = "SELECT * FROM products"

_ROUTED = """
SELECT *, CASE WHEN object_key ILIKE '%.csv' THEN 'csv' WHEN object_key ILIKE '%.json' THEN 'json' END AS file_format
FROM (SELECT uri, content,
             CASE lower(part.scheme) WHEN 's3' THEN part.host
                                     WHEN 'https' THEN split_part(part.host, '.', 1) END AS bucket,
             CASE WHEN bucket IS NOT NULL THEN ltrim(part.path, '/') END AS object_key
      FROM (SELECT *, regexp_extract(uri, '^([^:?#]*)://([^/?#]*)([^?#]*)', ['scheme', 'host', 'path']) AS part
            FROM bucket_objects))"""

_CSV_TABLES = rf"""
SELECT uri, list_transform(
    list_filter(regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\n])+'),
                lambda record: NOT regexp_full_match(record, '[ \t]*\r?')),
    lambda record: list_transform(
        regexp_extract_all(',' || regexp_replace(record, '\r$', ''), ',((?:"[^"]*"|[^",])*)', 1),
        lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell))) AS records
FROM ({_ROUTED}) WHERE file_format = 'csv'"""

CSV_RECORDS = f"""
SELECT uri, {", ".join(f"if({name} IN {MISSING_VALUE_TOKENS}, NULL, {name}) AS {name}" for name in PRODUCT_COLUMNS)}
FROM (SELECT uri, {", ".join(f"cells[list_position(header, '{name}')] AS {name}" for name in PRODUCT_COLUMNS)}
      FROM (SELECT uri, list_transform(records[1], lambda name: lower(name)) AS header, unnest(records[2:]) AS cells
            FROM ({_CSV_TABLES}))
      WHERE len(cells) <= len(header))"""

_JSON_MEMBERS = f"""
SELECT uri, json_type(document) AS layout, member.key AS name, member.value AS body
FROM (SELECT uri, TRY_CAST(content AS JSON) AS document FROM ({_ROUTED}) WHERE file_format = 'json'),
     LATERAL json_each(document) member
QUALIFY bool_and(member.type = 'OBJECT') OVER (PARTITION BY uri)"""

JSON_RECORDS = f"""
SELECT uri, {", ".join(f'''body ->> '{name}' AS "{name}"''' for name in DATE_COLUMNS)}
FROM ({_JSON_MEMBERS}) WHERE layout = 'ARRAY'
UNION ALL
SELECT uri, {", ".join(f"max(cell.value ->> '$') FILTER (name = '{name}')" for name in DATE_COLUMNS)}
FROM ({_JSON_MEMBERS}), LATERAL json_each(body) cell WHERE layout = 'OBJECT' GROUP BY uri, cell.key"""

ROUTED_OBJECTS = f"""
SELECT uri, bucket, object_key, file_format,
       CASE WHEN bucket IS NULL THEN 'bad_scheme' WHEN file_format IS NULL THEN 'bad_extension' ELSE 'ok' END AS status,
       CASE WHEN file_format IS NOT NULL THEN coalesce(records, 0) END AS record_count
FROM ({_ROUTED})
LEFT JOIN (SELECT uri, count(*) AS records
           FROM (SELECT uri FROM ({CSV_RECORDS}) UNION ALL SELECT uri FROM ({JSON_RECORDS}))
           GROUP BY uri) USING (uri)"""

_REQUEST_OUTCOMES = """
SELECT crawl_id, store_number, CAST(count(attempt) AS INTEGER) AS attempts,
       arg_max_null(status_code, attempt) AS last_status, TRY_CAST(arg_max_null(body, attempt) AS JSON) AS store,
       CAST(2 ** (count(*) FILTER (status_code = 429) + 1) - 2 AS INTEGER) AS wait_seconds,
       CASE WHEN attempts = 0 OR last_status = 429 THEN 'rate_limited' WHEN last_status IS NULL THEN 'connection'
            WHEN last_status >= 400 THEN 'http_error'
            WHEN json_type(store) IS DISTINCT FROM 'OBJECT' THEN 'bad_body' END AS reason
FROM (SELECT DISTINCT crawl_id, store_number FROM store_responses)
LEFT JOIN (SELECT * FROM store_responses WHERE attempt BETWEEN 1 AND 5
           QUALIFY attempt <= coalesce(min(attempt) FILTER (status_code IS DISTINCT FROM 429)
                                       OVER (PARTITION BY crawl_id, store_number), 5)) USING (crawl_id, store_number)
GROUP BY crawl_id, store_number"""

STORE_RECORDS = f"""
SELECT crawl_id, store_number, attempts, {", ".join(f"store ->> '{name}' AS {name}" for name in STORE_COLUMNS)}
FROM ({_REQUEST_OUTCOMES}) WHERE reason IS NULL"""

DEAD_LETTERS = f"""
SELECT crawl_id, store_number, reason, attempts, last_status AS status_code, wait_seconds
FROM ({_REQUEST_OUTCOMES}) WHERE reason IS NOT NULL"""

PAGE_ROWS = f"""
SELECT document_id, page_no, CAST(line_no AS INTEGER) AS line_no,
       {", ".join(f"nullif(cells[list_position(header, '{name}')], '') AS {name}" for name in CARD_COLUMNS)}
FROM (SELECT *, first(cells) OVER (PARTITION BY document_id, page_no ORDER BY line_no) AS header
      FROM (SELECT *, list_transform(string_split(line, '|'),
                          lambda cell: regexp_replace(cell, '^[{ASCII_SPACE}]+|[{ASCII_SPACE}]+$', '', 'g')) AS cells
            FROM (SELECT document_id, page_no, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
                  FROM (SELECT DISTINCT *, string_split(page_text, chr(10)) AS lines FROM card_pages))
            WHERE contains(line, '|')))
WHERE cells <> header"""

ALL_CARD_ROWS = f"SELECT * FROM card_details UNION ALL BY NAME ({PAGE_ROWS})"

_CSV_PRODUCTS = tables.validated_products(
    f"(SELECT * EXCLUDE (uri) FROM ({CSV_RECORDS}))"
)
PRODUCTS_FROM_BUCKET = select_unique_by_key(
    tables.typed_products(select_valid(_CSV_PRODUCTS)), "product_code"
)

_JSON_SALE_TIMES = tables.validated_sale_times(
    f"(SELECT * EXCLUDE (uri) FROM ({JSON_RECORDS}))"
)
DATES_FROM_BUCKET = select_unique_by_key(
    tables.typed_sale_times(select_valid(_JSON_SALE_TIMES)), "date_uuid"
)

_LATEST_STORES = tables.validated_stores(f"""(
SELECT * EXCLUDE (crawl_id, attempts) FROM ({STORE_RECORDS})
QUALIFY crawl_id = max(crawl_id) OVER (PARTITION BY store_number))""")
STORES_FROM_SERVICE = select_unique_by_key(
    tables.typed_stores(select_valid(_LATEST_STORES)), "store_code"
)

_DOCUMENT_CARDS = tables.validated_cards(
    f"(SELECT {', '.join(CARD_COLUMNS)} FROM ({PAGE_ROWS}))"
)
CARDS_FROM_DOCUMENTS = select_unique_by_key(
    select_valid(_DOCUMENT_CARDS), "card_number"
)
