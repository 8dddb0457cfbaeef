"""Test writing and reading WARC archives. The pages and deliberately corrupted records are synthetic."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from tests.builders import table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import random_text, with_conflicting_columns
from tillhouse.llm.queries import archive_pages
from tillhouse.llm.sql import ARCHIVED_PAGES
from tillhouse.llm.warc import extract_page_id, read_archives, write_archives
from tillhouse.llm.warc_format import read_records

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    b"WARC-Target-URI: https://a.example/\r\nNote: folded\r\n\tline\r\n"
    b"WARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def compress_frame(record: bytes = RECORD, **options) -> bytes:
    return zstandard.ZstdCompressor(
        write_checksum=True, write_content_size=False, **options
    ).compress(record)


def read_payloads_or_errors(archive: bytes) -> list:
    return [
        record.get("error") or record["payload"]
        for record in read_records(io.BytesIO(archive))
    ]


def test_archives_sample_data_with_dictionary_and_one_frame_per_record(
    spark, sample_dir, tmp_path
):
    archived_df = archive_pages(spark, sample_dir, str(tmp_path / "archives"))
    assert_matches_sql(archived_df, ARCHIVED_PAGES, sample_dir)

    (data,) = (path.read_bytes() for path in (tmp_path / "archives").glob("*.warc.zst"))
    magic, dict_size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + dict_size]))
    )
    remaining, records = data[8 + dict_size :], []
    while remaining:
        frame_decompressor = decompressor.decompressobj()
        records.append(frame_decompressor.decompress(remaining))
        remaining = frame_decompressor.unused_data
    assert [record.count(b"WARC/1.1\r\n") for record in records if record] == [
        1
    ] * archived_df.count()


def test_edge_case_pages_round_trip_as_responses_or_revisits(spark, tmp_path):
    long_text = random_text(400_000, "long")
    text_with_delimiters = "é\r\n\r\nWARC/1.1\r\n\r\n\0"
    pages = {
        (1, "https://a.example/ü x\r\nInjected: 1", text_with_delimiters): None,
        (2, None, None): None,
        (3, "", ""): 2,
        (-4, "u", long_text): None,
        (5, "u", long_text): -4,
        (None, "u", long_text): -4,
    }
    archive_dir = str(tmp_path / "the archives")
    input_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [*pages, (2, None, None)])
    )
    write_archives(input_df, archive_dir, archive_bytes=1)

    def build_expected_row(page_id, html, original_id) -> tuple:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        return page_id, record_type, original_id, stored_payload, len(payload), digest

    expected = [
        build_expected_row(page_id, html, original_id)
        for (page_id, _, html), original_id in pages.items()
    ]
    for whole_file_bytes in (0, 1 << 30):
        records_df = read_archives(spark, archive_dir, whole_file_bytes)
        header_columns = (
            extract_page_id("record_id"),
            "record_type",
            extract_page_id("refers_to"),
        )
        actual_df = records_df.select(
            *header_columns, "payload", "payload_bytes", "payload_digest"
        )
        assert_same_rows(actual_df, [*expected, build_expected_row(2, None, None)])
    expected_uris = {
        "about:blank",
        "u",
        "https://a.example/%C3%BC%20x%0D%0AInjected:%201",
    }
    assert {
        row.target_uri for row in records_df.select("target_uri").collect()
    } == expected_uris


@pytest.mark.usefixtures("nothing_is_small")
def test_deduplicates_skewed_payloads_unless_below_min_revisit_bytes(spark, tmp_path):
    html_expr = "CASE id % 3 WHEN 0 THEN 'common' WHEN 1 THEN 'ab' ELSE concat('page ', id) END AS html"
    pages_df = spark.range(6000).selectExpr("id AS page_id", "'u' AS url", html_expr)
    write_archives(pages_df, f"{tmp_path}/a", min_revisit_bytes=3)
    counts_df = (
        read_archives(spark, f"{tmp_path}/a")
        .groupBy("record_type", extract_page_id("refers_to"))
        .count()
    )
    assert_same_rows(counts_df, [("response", None, 4001), ("revisit", 0, 1999)])


def test_writer_handles_empty_input_and_rejects_existing_directory(spark, tmp_path):
    write_archives(table(spark, PAGES_SCHEMA, []), f"{tmp_path}/a")
    assert read_archives(spark, f"{tmp_path}/a").collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_archives(table(spark, PAGES_SCHEMA, []), f"{tmp_path}/a")


@pytest.mark.parametrize("compressed", [False, True])
def test_reads_third_party_dictionary_and_extension_frames(compressed):
    dictionary = zstandard.train_dictionary(
        2048, [RECORD + random_text(30, seed).encode() for seed in range(200)]
    )
    dict_bytes = (
        zstandard.compress(dictionary.as_bytes())
        if compressed
        else dictionary.as_bytes()
    )
    dict_frame = struct.pack("<II", 0x184D2A5D, len(dict_bytes)) + dict_bytes
    extension_frame = struct.pack("<II", 0x184D2A51, 2) + b".."
    record_frame = compress_frame(dict_data=dictionary)
    first, second = read_records(
        io.BytesIO(dict_frame + record_frame + extension_frame + record_frame)
    )
    assert (first["offset"], first["headers"]["note"], second["payload"]) == (
        len(dict_frame),
        "folded line",
        b"hello",
    )
    assert "ictionary" in read_payloads_or_errors(record_frame)[0]


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (compress_frame(RECORD.replace(b"Length: 5", b"Length: 4")), "content-length"),
        (
            compress_frame(RECORD.replace(b"Length: 5", b"Length: five")),
            "content-length",
        ),
        (compress_frame(RECORD + RECORD), "content-length"),
        (compress_frame(RECORD[:-2]), "content-length"),
        (compress_frame(RECORD.replace(b"hello", b"jello")), "digest"),
        (
            compress_frame(RECORD.replace(b"WARC-Target", b"Other")),
            "warc-target-uri is missing",
        ),
        (compress_frame(RECORD.replace(b"2020-01", b"January")), "warc-date"),
        (compress_frame(RECORD.replace(b"Note:", b"Note")), "no name"),
        (compress_frame(b"\0" * 300_000), "not a WARC record"),
        (compress_frame()[:-4] + b"????", "checksum"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, complaint):
    before, error, after = read_payloads_or_errors(
        compress_frame() + damaged + compress_frame()
    )
    assert complaint in error and before == after == b"hello"


def test_reports_error_for_truncated_or_non_zstd_file():
    for length in range(1, len(compress_frame())):
        payload, error = read_payloads_or_errors(
            compress_frame() + compress_frame()[:length]
        )
        assert payload == b"hello" and isinstance(error, str)
    assert read_payloads_or_errors(b"plain text") == ["not a Zstandard frame"]
    assert read_payloads_or_errors(b"") == []
