"""Read a single CSV file of any size in parallel, with support for multiline quoted fields.

A task cannot tell whether its file split starts inside quotes. The first pass computes each split's
final quote state for both possible initial states, which determines how every split starts. The
second pass assembles lines into records, then merges the few records that span split boundaries.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.csv_files import parse_with_header
from tillhouse.sources.objects import DEFAULT_MOUNT, to_hadoop_path
from tillhouse.storage.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches complete fields followed by an unclosed quoted field. Quotes open only at the start of a field.
_UNCLOSED_QUOTE_PATTERN = re.compile(
    rb'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+'
)
_RECORDS_PER_BATCH = 4096


def read_large_csv(
    spark: SparkSession, uri: str, columns: Sequence[str], mount: str = DEFAULT_MOUNT
) -> DataFrame:
    """Read the file at `uri` with the same output as `csv_records`. Raises ValueError if it ends inside quotes."""
    text_df = spark.read.text(to_hadoop_path(uri, mount), lineSep="\n")
    if len(text_df.inputFiles()) > 1:
        raise ValueError(f"{uri} names more than one object")
    lines = text_df.selectExpr(
        "_metadata.file_block_start AS part", "binary(value) AS line"
    )

    quote_states = lines.mapInArrow(
        _scan_quote_states, "part bigint, outside array<boolean>, inside array<boolean>"
    )
    # Map each split that starts inside quotes to the split where that record began.
    origin_splits, origin_split = {}, None
    for split, *transitions in sorted(quote_states.collect()):
        if origin_split is not None:
            origin_splits[split] = origin_split
        ends_in_quotes, has_record_end = transitions[origin_split is not None]
        if origin_split is None or has_record_end:
            origin_split = split if ends_in_quotes else None
    if origin_split is not None:
        raise ValueError(f"{uri} is cut off inside a quoted cell")

    fragments = lines.mapInArrow(
        lambda batches: _assemble_records(batches, origin_splits),
        "part bigint, number bigint, text binary, began_in bigint",
    )
    fragments = materialize(
        fragments.selectExpr(
            "struct(part, number) AS place", "string(text)", "began_in"
        ),
        "records",
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "text")))["text"], "\n"
    )
    merged_records = (
        fragments.dropna(subset="began_in")
        .groupBy("began_in")
        .agg(F.min("place"), merged_text)
    )
    records = (
        fragments.filter("began_in IS NULL")
        .drop("began_in")
        .union(merged_records.drop("began_in"))
    )
    records = records.filter(~F.col("text").rlike(r"\A[ \t]*\r?\z"))
    records = records.select(
        "place", F.regexp_replace("text", r"\r\z", "").alias("record")
    )

    (split, index), header = records.orderBy("place").first() or ((0, 0), "")
    data_records = records.filter(
        (F.col("place.part") != split) | (F.col("place.number") != index)
    )
    return parse_with_header(
        data_records.select(F.lit(uri).alias("uri"), "record"), header, columns
    )


def _group_lines_by_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[bytes]]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["part"].to_pylist(), batch["line"].to_pylist())
    )
    for split, split_rows in groupby(rows, key=lambda row: row[0]):
        yield split, (line for _, line in split_rows)


def _ends_inside_quotes(line: bytes, in_quotes: bool) -> bool:
    return (
        bool(_UNCLOSED_QUOTE_PATTERN.fullmatch(b'"' * in_quotes + line))
        if b'"' in line
        else in_quotes
    )


def _scan_quote_states(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split and initial quote state, report whether it ends in quotes and whether any record ends in it."""
    for split, lines in _group_lines_by_partition(batches):
        in_quotes, has_record_end = [False, True], [False, False]
        for line in lines:
            next_states = {
                state: _ends_inside_quotes(line, state) for state in set(in_quotes)
            }
            in_quotes = [next_states[state] for state in in_quotes]
            has_record_end = [
                ended or not state for ended, state in zip(has_record_end, in_quotes)
            ]
        from_unquoted, from_quoted = zip(in_quotes, has_record_end)
        yield pa.record_batch(
            {"part": [split], "outside": [from_unquoted], "inside": [from_quoted]}
        )


def _assemble_records(
    batches: Iterable[pa.RecordBatch], origin_splits: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's records in order, tagging cross-split fragments with the split where their record began."""

    def iter_fragments(
        split: int, lines: Iterable[bytes]
    ) -> Iterator[tuple[bytes, int | None]]:
        buffer = []
        origin_split = origin_splits.get(split)
        in_quotes = origin_split is not None
        for line in lines:
            buffer.append(line)
            if not (in_quotes := _ends_inside_quotes(line, in_quotes)):
                yield b"\n".join(buffer), origin_split
                buffer, origin_split = [], None
        if buffer:
            yield b"\n".join(buffer), split if origin_split is None else origin_split

    schema = pa.schema(
        {
            "part": pa.int64(),
            "number": pa.int64(),
            "text": pa.binary(),
            "began_in": pa.int64(),
        }
    )
    for split, lines in _group_lines_by_partition(batches):
        indexed_fragments = (
            (split, index, *fragment)
            for index, fragment in enumerate(iter_fragments(split, lines))
        )
        for rows in batched(indexed_fragments, _RECORDS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=schema
            )
