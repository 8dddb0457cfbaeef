"""Parse delimited text tables from document pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, quoted
from tillhouse.functions.text import ASCII_SPACE

# A source directory, or a (document_id, page_no, page_text) DataFrame.
PageSource = str | DataFrame


def parse_text_tables(
    pages: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    separator: str = "|",
) -> DataFrame:
    """Union the tables in `page_text` by column name, returning `id_cols`, `line_no` and `columns` (as strings).

    The first line containing the separator is the page's header, so column order may vary by page.
    Titles, footers and repeated headers are skipped. Missing and empty fields become null.
    """

    def split_fields(line: ColumnOrName) -> Column:
        return F.transform(
            F.split(line, rf"\Q{separator}\E"),
            lambda field: F.btrim(field, F.lit(ASCII_SPACE)),
        )

    header_line = F.regexp_extract("page_text", rf"(?md)^.*\Q{separator}\E.*$", 0)
    positions = F.transform(
        F.lit(list(columns)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    field_exprs = [
        f"nullif(get(cells, positions[{i}]), '') AS {quoted(name)}"
        for i, name in enumerate(columns)
    ]
    return (
        pages.withColumn("header", split_fields(header_line))
        .withColumn("positions", positions)
        .select(
            *id_cols,
            "header",
            "positions",
            F.posexplode(F.split("page_text", "\n")).alias("lines_above", "line"),
        )
        .filter(F.col("line").contains(separator))
        .withColumn("cells", split_fields("line"))
        .filter("cells != header")
        .selectExpr(*id_cols, "lines_above + 1 AS line_no", *field_exprs)
    )
