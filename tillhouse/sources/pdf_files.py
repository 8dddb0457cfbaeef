"""Parse tables from PDF files. A caller-supplied extractor reads the text, and its coordinates determine the cells."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.functions.columns import evaluate_once
from tillhouse.functions.text import ASCII_SPACE

# Parses a file's bytes into pages of (x, y, text) fragments, with y increasing upwards.
PageExtractor = Callable[[bytes], Iterable[Iterable[tuple[float, float, str]]]]

# Coordinates that differ by less than this many points are treated as equal.
POSITION_TOLERANCE = 1.0


def read_pdf_pages(
    spark: SparkSession, documents: str | DataFrame, extractor: PageExtractor
) -> DataFrame:
    """Return one (document, page_no, pieces, error) row per PDF page.

    `documents` is a folder path or a DataFrame of (path, content). `extractor` runs on the executors.
    If it raises, the file produces a single row containing only the document path and the error.
    """
    pieces_type = pa.list_(
        pa.struct({"x": pa.float64(), "y": pa.float64(), "text": pa.string()})
    )
    schema = pa.schema(
        {
            "document": pa.string(),
            "page_no": pa.int32(),
            "pieces": pieces_type,
            "error": pa.string(),
        }
    )

    def extract_pages(path: str, content: bytes | None) -> list[dict]:
        try:
            pages = enumerate(extractor(content or b""), start=1)
            return [
                {"document": path, "page_no": page_no, "pieces": list(pieces)}
                for page_no, pieces in pages
            ]
        except Exception as error:
            return [{"document": path, "error": repr(error)}]

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(extract_pages(**file), schema)

    if not isinstance(documents, DataFrame):
        documents = spark.read.load(
            documents,
            "binaryFile",
            pathGlobFilter="*.[pP][dD][fF]",
            recursiveFileLookup=True,
        )
    return documents.select("path", "content").mapInArrow(
        extract_partition, from_arrow_schema(schema)
    )


def parse_positioned_tables(
    pages: DataFrame, page_id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Parse the table in each page's `pieces` and union the results by column name.

    Each row has the page ID columns, `line_no` (counted from the top) and one string per requested column.
    The header is the topmost line containing a requested column name. Cells are matched to headings by their
    left edge, so a blank cell is null and does not shift the others. Titles, footers and repeated headers are skipped.
    """
    trimmed = F.transform(
        "pieces",
        lambda piece: piece.withField(
            "text", F.btrim(piece["text"], F.lit(ASCII_SPACE))
        ),
    )
    lines = evaluate_once(
        F.sort_array(F.filter(trimmed, lambda piece: piece["text"] != "")),
        _group_into_lines,
    )
    rows = evaluate_once(
        lines, lambda page_lines: _extract_table_rows(page_lines, F.lit(list(columns)))
    )
    cell_columns = [
        F.col("cells")[index].alias(name) for index, name in enumerate(columns)
    ]
    return pages.select(*page_id_columns, F.inline(rows)).select(
        *page_id_columns, "line_no", *cell_columns
    )


def _group_into_lines(pieces: Column) -> Column:
    """Group text fragments into lines by y coordinate, ordered from top to bottom."""

    def get_line_tops(y_coords: Column) -> Column:
        return F.filter(
            y_coords,
            lambda y, i: (i == 0) | (F.get(y_coords, i - 1) - y >= POSITION_TOLERANCE),
        )

    def get_line(top: Column) -> Column:
        return F.filter(
            pieces,
            lambda piece: (piece["y"] <= top) & (piece["y"] > top - POSITION_TOLERANCE),
        )

    return F.transform(
        evaluate_once(
            F.sort_array(F.array_distinct(pieces["y"]), asc=False), get_line_tops
        ),
        get_line,
    )


def _extract_table_rows(lines: Column, column_names: Column) -> Column:
    def parse_rows_below_header(header_no: Column) -> Column:
        header = F.get(lines, header_no - 1)

        def get_cell_text(line: Column, heading: Column) -> Column:
            return F.get(
                F.filter(
                    line,
                    lambda piece: F.abs(piece["x"] - heading["x"]) < POSITION_TOLERANCE,
                ),
                0,
            )["text"]

        def parse_line(line: Column, line_index: Column) -> Column:
            def build_row(cells: Column) -> Column:
                is_data_row = (
                    (line_index >= header_no)
                    & F.exists(cells, F.isnotnull)
                    & (cells != header["text"])
                )
                indices = F.transform(
                    column_names,
                    lambda name: F.array_position(header["text"], name).cast("int") - 1,
                )
                selected_cells = F.transform(indices, lambda index: F.get(cells, index))
                return F.when(
                    is_data_row,
                    F.struct(
                        (line_index + 1).alias("line_no"), selected_cells.alias("cells")
                    ),
                )

            return evaluate_once(
                F.transform(header, lambda heading: get_cell_text(line, heading)),
                build_row,
            )

        return F.filter(F.transform(lines, parse_line), F.isnotnull)

    has_column_name = F.transform(
        lines, lambda line: F.arrays_overlap(line["text"], column_names)
    )
    return evaluate_once(
        F.array_position(has_column_name, True).cast("int"), parse_rows_below_header
    )
