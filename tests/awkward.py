"""Small source extracts covering edge cases that are rare in or absent from the sample data.

All data is synthetic, including the malformed values and files.
"""

import json

from tests.builders import (
    api_response,
    card,
    order,
    product,
    date_event,
    store,
    uid,
    update,
    user,
)

_USERS = [
    user(1),
    user(1),
    user(1, first_name="ADA"),
    user(2, first_name="Ida", join_date="March 2021 15"),
    user(
        3,
        first_name="\tJÜRGEN\xa0",
        last_name="Groß",
        country_code="GGB",
        date_of_birth="30/12/2011",
    ),
    user(4, address="one place"),
    user(4, address="another"),
    user(5, first_name="Ad4", last_name="x" * 300, country_code="US"),
    user(6, user_uuid=f" {uid(6).upper()} ", last_name="Vlel"),
    user(7, user_uuid="not a uuid"),
    user(8, email_address="NULL"),
    user(8, email_address="NULL"),
    user(9, country_code="gb"),
    user(9, country_code="gb"),
    user(10, country="U.K."),
    user(11, date_of_birth="2005"),
    user(12, join_date="2021-02-30"),
    user(13),
    dict.fromkeys(user()),
]

_CARDS = [
    card(1),
    card(1, card_number="??001", date_payment_confirmed="January 2, 2020"),
    card(2, expiry_date="02/21", card_provider="Discover"),
    card(3, expiry_date="13/25"),
    card(4),
    card(4, expiry_date="01/69"),
    card(5, card_provider="Visa"),
    card(6, card_number="???"),
    card(7, expiry_date="09/26\n"),
    dict.fromkeys(card()),
]

_STORE_DETAILS = [
    store(
        0,
        address="N/A",
        lat="NULL",
        locality=None,
        store_type="Web Portal",
        country_code="GB",
    ),
    store(1),
    store(
        2,
        staff_numbers="abc",
        store_type="Outlet",
        continent="eeEurope",
        opening_date="2022/1/1",
    ),
    store(
        3,
        staff_numbers="40000",
        store_type="24h",
        country_code=None,
        locality="Tab\tTown",
        longitude="5.",
    ),
    store(4, staff_numbers=None, store_type=None, country_code="de", lat="51.5"),
    store(5, staff_numbers="9" * 20, store_type="Outlet"),
    store(6, store_code="ST-1"),
    store(7, lat="51"),
    store(8, locality="München"),
    store(9, store_code="ST9"),
]

_PRODUCTS = [
    product(1),
    product(
        2,
        product_price="££2.505",
        weight="12 x 200g",
        category="pet-care",
        product_name='Dog "bowl", red',
    ),
    product(
        3,
        product_price="£1,299.00",
        weight="140kg",
        removed="Removed",
        ean="12A",
        uuid="short",
    ),
    product(4, product_price="£9999999999.99", weight="5lb", date_added="20230101"),
    product(5, product_price="£9999999999.995", weight="40KG ."),
    product(6),
    product(6, product_price="£11"),
    product(7, weight="1 kg"),
    product(8, category="toys and games"),
    product(9, product_code="PPP-9"),
    dict.fromkeys(product()),
]

_DATE_EVENTS = [
    date_event(1, "2021-2-1 00:00:00"),
    date_event(1, "2021-2-1 00:00:00"),
    date_event(2, "2021-02-01 0:0:0"),
    date_event(3, "2021-4-4 03:30:00"),
    date_event(4, "2021-12-31 23:59:59", time_period="L8"),
    date_event(5, "2022-2-1 08:00:00"),
    date_event(6, "2023-10-5 09:01:01"),
    date_event(7, "2024-3-1 12:00:00"),
    date_event(8, "2011-12-30 12:00:00"),
    date_event(9, "2022-5-5 05:05:05"),
    date_event(9, "2022-5-5 06:06:06"),
    date_event(10, "2022-2-30 10:00:00"),
    date_event(11, "2022-2-1 24:00:00"),
    date_event(12, "22-2-1 10:00:00"),
    date_event(13, "0000-1-1 10:00:00"),
    date_event(14, "0001-1-2 10:00:00"),
    date_event(15, date_uuid=None),
]

_ORDERS = [
    order(1, store=0, units=2, first_name="Ada"),
    order(1, store=0, units=2),
    order(1, store=0, product=2, units=4),
    order(2, user=2, card=2, product=2, units=-3),
    order(3, user=2, card=2, store=2, units=0),
    order(3, user=3, card=2, store=2, product=3),
    order(4, user=3, card=3, store=3, product=4, units=32767),
    order(4, user=5, card=3, store=3, product=5, units=32768),
    order(5, store=1, units=None),
    order(5, store=0, units=7),
    order(5, store=1, product=2, units=5),
    order(6, user=6, card=8, store=4, product=3, date_uuid=uid(6).upper()),
    order(6, store=1, units=3),
    order(7, user=2, store=1, product=2),
    order(8, store=1, product=2),
    order(9),
    order(14),
    order(99, user=4, card=4, store=7, product=6),
    order(product_code="p0-1"),
    order(card_number="?001"),
    order(store_code=None, units=9),
    dict.fromkeys(order()),
]

_UPDATES = [
    update(1, "2022-02-01 08:00:00", 1, product_price="£12"),
    update(1, "2022-02-01 08:00:00", 1, product_price="£12"),
    update(2, "2023-01-01", 1, product_price="£13"),
    update(3, "2023-01-01", 1, product_price="13£"),
    update(4, "2021-01-01", 1, product_price="£10"),
    update(5, "2021-06-01", 2, removed="Removed"),
    update(6, None, 2, product_price="£99"),
    update(7, "2021-03-01", 3, product_price="£5"),
    update(8, "2020-01-01", 20, product_name="RED DOG BOWL", product_price="free"),
    update(
        9,
        "2020-01-02",
        20,
        product_name="Red dog bowl",
        product_price="gratis",
        category="pet-care",
    ),
    update(10, "2024-01-01", 4, weight="heavy"),
    update(11, "2024-01-01", 9, product_code="PPP-9"),
    update(12, "2024-01-01", 21, product_name="???"),
]

_HEADER = "card_number | expiry_date | card_provider | date_payment_confirmed"
_PAGES = [
    f"Title\n\n{_HEADER}\n001 | 09/30 | Maestro | 2024-01-01\n{_HEADER}\n002|02/21|Maestro|2020-01-02|surplus\nPage 1",
    "date_payment_confirmed|card_number|note|card_provider|expiry_date\r\n2024-01-01|0020||Discover|01/30\r\n|\r\n",
    "card_number|card_number|expiry_date\n0021|0022|NULL\n0023|",
    f"{_HEADER}\n0030 | 01/30 | Maestro | 2024-01-01\n0030 | 02/30 | Maestro | 2024-01-01",
    "No table here",
    None,
]

_API_RESPONSES = [
    api_response(1, 0, locality="N/A"),
    api_response(1, 1, 1, 429),
    api_response(1, 1, 2, 429),
    api_response(1, 1, 3, staff_numbers=12),
    api_response(1, 1, 4, 500),
    api_response(2, 1, 1, 404),
    api_response(2, 1, 2),
    api_response(3, 1, lat="N/A", address=None),
    api_response(2**21, 1, store_type="Outlet", extra={"nested": [1]}),
    *(api_response(1, 2, attempt, 429) for attempt in range(1, 6)),
    api_response(1, 2, 6),
    api_response(1, 3, 7),
    api_response(1, 4, 2, 429),
    api_response(1, 4, 4, None),
    api_response(1, 5, body='{"store_code": "ST-5"'),
    api_response(2, 5, body='{"store_code": "ST-5"} and more'),
    api_response(3, 5, body="[{}]"),
    api_response(4, 5, body=None),
    api_response(5, 5, 1, 304, body="{}"),
]

_CSV_HEADER = "product_code,product_name,product_price,weight,category,EAN,date_added,uuid,removed"
_CSV_TAIL = f"1kg,pantry,1,2020-01-01,{uid(1)},Removed"
_S3_OBJECTS = {
    "s3://shop/a.csv": (
        f'\N{BYTE ORDER MARK},{_CSV_HEADER}\r\n0,P0-1,"Jam, ""red""\r\nlarge",£1,{_CSV_TAIL}\r\n\r\n1,P0-2,N/A\r\n'
    ),
    "HTTPS://shop.host.example//b.CSV?v=1.json": f"{_CSV_HEADER}\nP0-3,a\\,£2,{_CSV_TAIL}\nP0-4,b,£2,{_CSV_TAIL},more",
    "s3://shop/c.csv": 'removed,"product_code"\n"",""""\n,\n',
    "s3://shop/header.csv": _CSV_HEADER,
    "s3://shop/empty.csv": "",
    "s3://shop/null.csv": None,
    "s3://shop/records.json": json.dumps(
        [date_event(1), date_event(1), date_event(2, year=2021, note="x"), {}], indent=1
    ),
    "s3://shop/columns.json#top": json.dumps(
        {
            **{name: {"b": value} for name, value in date_event(3).items()},
            "year": {"a": "NULL", "b": 2021},
            "x": {"c": 1},
        }
    ),
    "s3://shop/cut.json": json.dumps([date_event(4), date_event(5)])[:-20],
    "s3://shop/mixed.json": json.dumps([date_event(6), 7]),
    "s3://shop/flat.json": json.dumps(date_event(7)),
    "s3://shop/none.json": "[]",
    "s3://shop/null.json": None,
    "s3://shop/x.csv.bak": _CSV_HEADER,
    "s3://shop": "",
    "ftp://shop/x.csv": _CSV_HEADER,
    "x.csv": _CSV_HEADER,
}

_PAGE_ROWS = [
    {"document_id": 1, "page_no": page_no, "page_text": text}
    for page_no, text in enumerate(_PAGES, start=1)
]

EXTRACTS = {
    "legacy_users": _USERS,
    "card_details": _CARDS,
    "store_details": _STORE_DETAILS,
    "products": _PRODUCTS,
    "date_events": _DATE_EVENTS,
    "orders_table": _ORDERS,
    "product_updates": _UPDATES,
    "card_pages": [*_PAGE_ROWS, _PAGE_ROWS[0]],
    "store_responses": _API_RESPONSES,
    "bucket_objects": [
        {"uri": uri, "content": content} for uri, content in _S3_OBJECTS.items()
    ],
}
