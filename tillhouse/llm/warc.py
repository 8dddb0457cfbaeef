"""Read and write Zstandard-compressed web archives (WARC)."""

from __future__ import annotations

import io
import string
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.functions.columns import ColumnOrName
from tillhouse.llm.batches import MAX_SLICE_BYTES, slice_batches
from tillhouse.llm.carrying import ColumnPacker, id_sort_key
from tillhouse.llm.warc_format import (
    digest,
    format_record,
    compress_archive,
    read_records,
    build_skippable_frame,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import working_tables

EXTENSION = ".warc.zst"
# The WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
_BYTES_PER_HEADER_SET = 1024


def write_archives(
    pages: DataFrame,
    target_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 << 20,
    captured_at: str = "1970-01-01T00:00:00Z",
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one record per row to archives of about `archive_bytes` uncompressed. `target_dir` must not exist.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest id (nulls last)
    becomes a response record, and the others become revisit records that refer to it and omit the payload.
    Ties on id are broken by a hash of the URL. Duplicate rows are written as identical records.

    A null payload is written as empty, and payloads are never truncated. A null or empty URL becomes
    `about:blank`, and invalid URL characters are percent-encoded. `extract_page_id` recovers the page id
    from a record id. Empty input writes no records. Other columns are ignored.
    """

    def build_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_record(captured_at, **page)
            for batch in slice_batches(batches)
            for page in batch.to_pylist()
        )
        for archive in _batch_by_size(records, len, archive_bytes):
            # Spark's text writer appends a newline to each row, which completes the trailing skippable frame.
            yield pa.record_batch(
                {
                    "archive": [
                        compress_archive(archive) + build_skippable_frame(b"\n")[:-1]
                    ]
                }
            )

    rows = ColumnPacker(
        pages, id=id_column, url=url_column, payload=payload_column
    ).rows
    rows = rows.withColumn(
        "payload", F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    )
    record_id = F.format_string(
        "<urn:page:%s:%016x>", F.col("id").cast("string"), F.xxhash64("url", "payload")
    )
    rows = rows.withColumns({"record_id": record_id, "content": F.sha2("payload", 256)})
    original_id = F.min(F.struct(id_sort_key(), "record_id"))["record_id"].alias(
        "original"
    )
    by_content = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("content")

    with working_tables(pages.sparkSession, "archives") as store:
        duplicates = store(
            by_content.agg(original_id, F.count("*").alias("times"))
            .where("times > 1")
            .drop("times")
        )
        joined = lookup_join(
            rows.select("content", "record_id", "url", "payload"),
            duplicates,
            "content",
            "left",
        )
        archives = joined.drop("content").mapInArrow(build_archives, "archive binary")
        # Use Spark's built-in writer because it supports any file system and commits each task's files exactly once.
        writer = archives.select(F.col("archive").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(target_dir, compression="none", lineSep="\n")
    folder = Folder(pages.sparkSession, target_dir)
    for name in folder.names("part-*.txt"):
        folder.rename(name, name.removesuffix(".txt") + EXTENSION)


def read_archives(
    spark: SparkSession, location: str, streaming_threshold_bytes: int = 64 << 20
) -> DataFrame:
    """Read every `.warc.zst` file at or under `location`, returning one row per record.

    Columns: archive, offset (of the frame), record_id, record_type, target_uri, refers_to, headers (keyed
    by lowercase name), payload, payload_bytes, payload_digest and error. A revisit record has no payload
    but reports the length and digest of the original. A record with an invalid frame, headers, length or
    digest has only archive, offset and error set. Empty files and directories produce no rows.

    Spark loads files of up to `streaming_threshold_bytes` into memory. Larger files are streamed frame by
    frame through Arrow's file systems, so memory usage does not grow with archive size.
    """

    def parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            file for batch in slice_batches(batches) for file in batch.to_pylist()
        ):
            with _open(**file) as stream:
                records = (
                    {"archive": file["path"], **record}
                    for record in read_records(stream)
                )
                for chunk in _batch_by_size(
                    records, _estimate_record_size, MAX_SLICE_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)

    files = spark.read.load(
        location, "binaryFile", pathGlobFilter=f"*{EXTENSION}", recursiveFileLookup=True
    )
    small_files = files.where(F.col("length") <= streaming_threshold_bytes).select(
        "path", "content"
    )
    large_files = files.where(F.col("length") > streaming_threshold_bytes).select(
        "path", F.lit(None).cast("binary")
    )
    header_by_column = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "target_uri": "warc-target-uri",
        "refers_to": "warc-refers-to",
    }
    header_columns = [
        F.col("headers")[header].alias(name)
        for name, header in header_by_column.items()
    ]
    records = small_files.union(large_files).mapInArrow(
        parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.select(
        *_RECORD_SCHEMA.names[:2], *header_columns, *_RECORD_SCHEMA.names[2:]
    )


def extract_page_id(record_id: ColumnOrName) -> Column:
    """Extract the page id from a record id generated by `write_archives`, or null if there is none."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _build_record(
    captured_at: str,
    record_id: str,
    url: str | None,
    payload: bytes,
    original: str | None,
) -> bytes:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original in (None, record_id):
        return format_record(headers, http_headers.encode() + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original,
    }
    return format_record(
        {**headers, **revisit_headers, "WARC-Truncated": "length"},
        http_headers.encode(),
    )


def _open(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    scheme, _, rest = path.partition(":")
    fs, fs_path = pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
    return fs.open_input_stream(fs_path, compression=None, buffer_size=MAX_SLICE_BYTES)


def _estimate_record_size(record: dict) -> int:
    return _BYTES_PER_HEADER_SET + len(record.get("payload", b""))


def _batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
