"""Tests for the source readers. All files, pages, keys and malformed inputs are synthetic."""

import csv
import io
import json
import random
from collections import Counter
from urllib.error import HTTPError, URLError

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.builders import store, table
from tests.comparing import assert_same_rows
from tillhouse.loading import deliveries, scans
from tillhouse.loading.outputs import quarantine_table_name
from tillhouse.operators.screening import REASON
from tillhouse.session import temporary_settings
from tillhouse.sources import service_client
from tillhouse.sources.csv_files import (
    MISSING_VALUE_TOKENS,
    CORRUPT_RECORD,
    csv_records,
)
from tillhouse.sources.json_files import json_records
from tillhouse.sources.large_csv import read_large_csv
from tillhouse.sources.objects import to_hadoop_path, read_objects, classify_objects
from tillhouse.sources.pages import parse_text_tables
from tillhouse.sources.service import resolve_request_outcomes
from tillhouse.sources.service_client import HttpStoreService, fetch_with_retries

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def objects(spark, extension: str, *contents):
    rows = [
        (f"s3://shop/{index}.{extension}", content)
        for index, content in enumerate(contents)
    ]
    return table(spark, "uri string, content string", rows)


def test_uris_are_classified_by_scheme_and_extension(spark):
    expected = [
        ("s3://my.shop/a/B.CSV", "my.shop", "a/B.CSV", "csv", "ok"),
        (
            "HTTPS://shop.host.example//a%20b.json?v=1.csv",
            "shop",
            "a%20b.json",
            "json",
            "ok",
        ),
        ("s3://shop/a.csv.bak", "shop", "a.csv.bak", None, "bad_extension"),
        ("s3://shop#a.csv", "shop", "", None, "bad_extension"),
        ("http://shop.host.example/a.csv", None, None, None, "bad_scheme"),
    ]
    assert_same_rows(
        classify_objects(table(spark, "uri string", [row[:1] for row in expected])),
        expected,
    )
    for uri, bucket, key, _, status in expected:
        if status == "ok":
            assert to_hadoop_path(uri) == f"s3a://{bucket}/{key}"
        else:
            with pytest.raises(ValueError, match="only"):
                to_hadoop_path(uri)


def test_objects_are_read_by_uri(spark, tmp_path):
    (tmp_path / "shop").mkdir()
    (tmp_path / "shop" / "a.csv").write_text(
        "product_code,product_price\nP0-1,£1", encoding="utf-8"
    )
    (tmp_path / "shop" / "b.csv").write_text(
        "product_price,product_code\n£2,P0-2", encoding="utf-8"
    )
    objects_df = read_objects(
        spark, ["https://shop.host.example/*.csv"], mount=f"{tmp_path}/"
    )
    actual_df = scans.csv_scan(spark, objects_df).select(
        "uri", "product_code", "product_price"
    )
    assert_same_rows(
        actual_df,
        [("s3://shop/a.csv", "P0-1", "£1"), ("s3://shop/b.csv", "P0-2", "£2")],
    )


@few_large_examples
@given(
    st.lists(
        st.tuples(*[st.text(',"\r\n\\ aN/Aé', max_size=5)] * 3),
        min_size=25,
        max_size=50,
    ),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_python_csv_writer_output_round_trips(spark, records, line_terminator, quoting):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        [("C", "other", "a"), *records]
    )
    actual_df = csv_records(
        objects(spark, "csv", buffer.getvalue()), ["a", "b", "c"]
    ).select("a", "b", "c", REASON)
    cleaned_records = [
        [None if value in MISSING_VALUE_TOKENS else value for value in record]
        for record in records
    ]
    assert_same_rows(actual_df, [(a, None, c, None) for c, _, a in cleaned_records])


def test_csv_reader_handles_wrong_field_counts_and_blank_lines(spark):
    content = '\N{BYTE ORDER MARK}\r\n"a",b\n\nshort\n \n1,2,3\n5" nail, x \n""\n'
    actual_df = csv_records(objects(spark, "csv", content, "", None), ["a", "b"])
    valid_df = actual_df.filter(actual_df[REASON].isNull()).select("a", "b")
    assert_same_rows(valid_df, [("short", None), ('5" nail', " x "), (None, None)])
    assert_same_rows(
        actual_df.dropna(subset=REASON).select(CORRUPT_RECORD, REASON),
        [("1,2,3", "too_many_cells")],
    )


def test_long_csv_field_is_not_truncated(spark):
    field = 'say ""hi"",\n' * 100_000
    (record,) = csv_records(objects(spark, "csv", f'a\n"{field}"'), ["a"]).collect()
    assert record.a == field.replace('""', '"')


def write_and_read_large_csv(
    spark, mount_dir, content: str, columns, part_bytes: int = 1 << 20
):
    (mount_dir / "shop").mkdir()
    (mount_dir / "shop" / "0.csv").write_bytes(content.encode())
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(part_bytes)}
    ):
        return read_large_csv(spark, "s3://shop/0.csv", columns, mount=f"{mount_dir}/")


def test_large_csv_reads_missing_value_tokens_as_null(spark, tmp_path):
    actual_df = write_and_read_large_csv(
        spark, tmp_path, 'a,b.c\nN/A,"x ""y"""\n001,None\n', ["a", "b.c"]
    )
    assert_same_rows(actual_df.select("a", "`b.c`"), [(None, 'x "y"'), ("001", None)])


def test_large_csv_handles_input_splits_inside_quoted_fields(spark, tmp_path):
    rng = random.Random(5)
    buffer = io.StringIO(newline="")
    records = [
        ["".join(rng.choices(',"\r\n\n\\ aé', k=rng.randint(0, 9))) for _ in "ab"]
        for _ in range(150)
    ]
    csv.writer(buffer).writerows(
        [*records, ("1,2\n" * 200, "looks like records"), "too long"]
    )
    content = f'\N{BYTE ORDER MARK}\n"B",a\r\n5" nail,x\n\n{buffer.getvalue()}short'
    actual_df = write_and_read_large_csv(
        spark, tmp_path, content, ["a", "b"], part_bytes=150
    )
    assert_same_rows(actual_df, csv_records(objects(spark, "csv", content), ["a", "b"]))


def test_large_csv_raises_on_truncated_or_missing_file(spark, tmp_path):
    with pytest.raises(ValueError, match="cut off"):
        write_and_read_large_csv(spark, tmp_path, 'a\n1\n"open\n2\n', ["a"])
    with pytest.raises(AnalysisException):
        deliveries.load_large_catalogue_file(
            spark, "s3://shop/absent.csv", mount=f"{tmp_path}/"
        )


_JSON_VALUES = st.none() | st.integers() | st.text('"\\{}[],:\né NUL', max_size=4)


@few_large_examples
@given(
    st.lists(
        st.dictionaries(st.sampled_from("abAz"), _JSON_VALUES, min_size=1), min_size=20
    ),
    st.randoms(),
)
def test_record_and_column_oriented_json_yield_same_rows(spark, records, rng):
    by_column = {}
    for name in "abAz":
        entries = [
            (str(index), record[name])
            for index, record in enumerate(records)
            if name in record
        ]
        by_column[name] = dict(rng.sample(entries, len(entries)))
    expected = [
        tuple(None if record.get(name) is None else str(record[name]) for name in "abc")
        for record in records
    ]
    for document in (
        json.dumps(records),
        json.dumps(by_column, indent=2, ensure_ascii=False),
    ):
        assert_same_rows(
            json_records(objects(spark, "json", document), "abc").select(*"abc"),
            expected,
        )


def test_malformed_json_is_rejected_without_partial_records(spark):
    malformed = [
        '[{"a": "1"}, {"a"',
        '[{"a": "1"}, null]',
        '{"a": {"0": "1"}, "b": 2}',
        '{"a": null}',
        "7",
        "",
        None,
    ]
    actual_df = json_records(objects(spark, "json", *malformed, "[]", "{}"), ["a"])
    assert_same_rows(
        actual_df.select("a", REASON), [(None, "unreadable_document")] * len(malformed)
    )


def test_json_with_trailing_content_is_rejected(spark):
    suffixes = ['], "x": [1', '], "complete": true} ', '}, "x": {"y": 1', ', "x": 1']
    actual_df = json_records(
        objects(spark, "json", *('[{"a": "1"}]' + suffix for suffix in suffixes)), ["a"]
    )
    assert_same_rows(
        actual_df.select("a", REASON), [(None, "unreadable_document")] * len(suffixes)
    )

    rows = [
        (1, store_number, 1, 200, '{"store_code": "A-1"}' + suffix)
        for store_number, suffix in enumerate(suffixes)
    ]
    responses_df = table(
        spark,
        "crawl_id bigint, store_number bigint, attempt int, status_code int, body string",
        rows,
    )
    assert_same_rows(
        resolve_request_outcomes(responses_df).select("reason"),
        [("bad_body",)] * len(suffixes),
    )


def test_text_tables_are_parsed_with_per_page_headers(spark):
    texts = [
        "Title\n a | b \n1|2\na|b\n3|\r\n4|5|6\nPage 1",
        "b|x|b\r\nNULL|7|8",
        "Nothing",
        None,
    ]
    actual_df = parse_text_tables(
        table(spark, "page int, page_text string", enumerate(texts)),
        ["page"],
        ["a", "b"],
    )
    assert_same_rows(
        actual_df,
        [(0, 3, "1", "2"), (0, 5, "3", None), (0, 6, "4", "5"), (1, 2, None, "NULL")],
    )


def test_pdf_cells_are_mapped_to_columns_by_header_position(
    spark, tmp_path, warehouse, target_dir
):
    header = [
        (200, "card_number"),
        (50, "expiry_date"),
        (300, "note"),
        (400, "card_provider"),
    ]
    lines = [
        [(50, "Cards")],
        header,
        [(50, "09/26"), (200.2, " 001"), (300, "new"), (400, "Discover")],
        [(200, "002"), (400, "Maestro")],
        header,
        [(120, "Page 3")],
    ]
    table_page = [
        (x, 700 - 12 * row + x / 1000, text)
        for row, line in enumerate(lines)
        for x, text in line
    ]
    pages = json.dumps([[], [(50, 700, "Nothing here")], table_page[::-1]])
    documents_dir = tmp_path / "documents"
    (documents_dir / "later").mkdir(parents=True)
    for name, content in {
        "a.pdf": pages,
        "later/b.PDF": pages,
        "broken.pdf": "hello",
        "c.txt": pages,
    }.items():
        (documents_dir / name).write_text(content)

    def extract_pages(content: bytes) -> list:
        return [map(tuple, page) for page in json.loads(content)]

    cards_df = scans.extract_pdf_tables(
        spark, str(documents_dir), extract_pages, target_dir
    ).drop("document")
    assert_same_rows(
        cards_df,
        [(3, 3, "001", "09/26", "Discover", None), (3, 4, "002", None, "Maestro", None)]
        * 2,
    )
    (quarantined_row,) = warehouse.read(
        quarantine_table_name(scans.PDF_PAGES)
    ).collect()
    assert quarantined_row.document.endswith("broken.pdf")


def test_first_unthrottled_response_determines_outcome(spark):
    statuses_by_store = {
        1: [429, 429, 200, 500],
        2: [404, 200],
        3: [429] * 5 + [200],
        4: [429, None],
        5: [204],
    }
    rows = [
        (1, store_number, attempt, status, '{"store_code": 7}' if status == 200 else "")
        for store_number, statuses in statuses_by_store.items()
        for attempt, status in enumerate(statuses, start=1)
    ]
    responses_df = table(
        spark,
        "crawl_id bigint, store_number bigint, attempt int, status_code int, body string",
        rows,
    )
    expected = [
        (1, None, 3, 200, 6, "7"),
        (2, "http_error", 1, 404, 0, None),
        (3, "rate_limited", 5, 429, 62, None),
        (4, "connection", 2, None, 2, None),
        (5, "bad_body", 1, 204, 0, None),
    ]
    columns = [
        "store_number",
        "reason",
        "attempts",
        "status_code",
        "wait_seconds",
        "store_code",
    ]
    assert_same_rows(resolve_request_outcomes(responses_df).select(*columns), expected)


def test_api_crawl_runs_once_and_falls_back_to_previous_crawl(
    spark, tmp_path, warehouse, target_dir
):
    request_log = tmp_path / "requests.log"

    class FakeStoreService:
        def __init__(self, responses):
            self.answers = responses

        def store_count(self):
            return len(self.answers)

        def fetch(self, store_number):
            with request_log.open("a") as file:
                file.write(f"{store_number}\n")
            return self.answers[store_number].pop(0)

        def wait(self, seconds):
            pass

    def ok_response(store_number, staff_count):
        return 200, json.dumps(store(store_number, staff_numbers=staff_count))

    deliveries.load_stores_from_api(
        spark,
        FakeStoreService(
            [[ok_response(0, "1")], [ok_response(1, "2")], [(None, None)]]
        ),
        target_dir,
    )
    flaky_service = FakeStoreService(
        [[(429, ""), ok_response(0, "3")], [(500, "")], [(429, "")] * 9]
    )
    stores_df = deliveries.load_stores_from_api(spark, flaky_service, target_dir)

    expected = [("ST-0", "online", 3), ("ST-1", "Berlin", 2)]
    assert_same_rows(
        stores_df.select("store_code", "locality", "staff_numbers"), expected
    )
    failures_df = warehouse.read(scans.DEAD_LETTERS).select("store_number", "reason")
    assert_same_rows(
        failures_df, [(2, "connection"), (1, "http_error"), (2, "rate_limited")]
    )
    assert Counter(request_log.read_text().split()) == {"0": 3, "1": 2, "2": 6}


def test_http_client_sends_api_key_and_retries_with_backoff(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    throttled = HTTPError("", 429, "slow down", None, None)
    responses = [
        FakeResponse(b'{"number_stores": 451}'),
        throttled,
        throttled,
        FakeResponse(b"{}"),
        URLError("no route"),
    ]
    requests, backoff_delays = [], []

    def fake_urlopen(request, timeout):
        requests.append((request.full_url, request.get_header("X-api-key")))
        if isinstance(response := responses.pop(0), Exception):
            raise response
        return response

    monkeypatch.setattr(service_client.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(
        HttpStoreService, "wait", lambda _, seconds: backoff_delays.append(seconds)
    )
    # Dummy API key, not a real credential.
    headers = {"x-api-key": "abc"}
    service = HttpStoreService(
        "https://stores.example/{}", "https://stores.example/count", headers=headers
    )

    assert service.store_count() == 451
    assert list(fetch_with_retries(service, 7)) == [
        (1, 429, "slow down"),
        (2, 429, "slow down"),
        (3, 200, "{}"),
    ]
    assert [status for _, status, _ in fetch_with_retries(service, 8)] == [None]
    assert backoff_delays == [2, 4]
    assert requests[-1] == ("https://stores.example/8", "abc")
    assert "abc" not in repr(service)
