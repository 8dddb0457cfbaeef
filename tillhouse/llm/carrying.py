"""Helpers for passing a caller's columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ID = 2**63 - 1


class ColumnPacker:
    """Alias an operator's input columns to fixed names and pack all other columns into the `carried` struct.

    `inputs` maps each fixed name to the caller's column name. The packed DataFrame is available as `rows`.
    """

    def __init__(self, df: DataFrame, **inputs: str):
        self._names = df.columns
        if missing := [
            column for column in inputs.values() if column not in self._names
        ]:
            raise ValueError(f"no column {missing[0]!r} among {self._names}")
        self._inputs = {
            self._names.index(column): name for name, column in inputs.items()
        }
        internal_names = [
            self._inputs.get(index, f"c{index}") for index in range(len(self._names))
        ]
        # Parquet and Arrow do not support empty structs, so fall back to a placeholder field.
        passthrough_columns = [
            name for name in internal_names if name not in inputs
        ] or [F.lit(0).alias("none")]
        self.rows = df.toDF(*internal_names).select(
            *inputs, F.struct(*passthrough_columns).alias("carried")
        )

    def restore(self, df: DataFrame, *added_columns: str) -> DataFrame:
        """Restore the original columns and append `added_columns`, which replace any with the same name."""
        original_columns = [
            F.col(self._inputs.get(index, f"carried.c{index}")).alias(name)
            for index, name in enumerate(self._names)
            if name.lower() not in added_columns
        ]
        return df.select(*original_columns, *added_columns)


def id_sort_key() -> Column:
    """Return a sort key that orders rows by the input `id`, with nulls last."""
    return F.coalesce(F.col("id").cast("bigint"), F.lit(_MAX_ID))


def document_key() -> list[Column]:
    """Return the composite key (`seniority`, `variant`) that identifies packed documents even with null or duplicate ids.

    Rows count as the same document only if they are equal in every column.
    """
    return [id_sort_key().alias("seniority"), _row_hash().alias("variant")]


def join_on_document_key(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join packed documents to `results`, which must have at most one row per `document_key`."""
    join_condition = (id_sort_key() == F.col("seniority")) & (
        _row_hash() == F.col("variant")
    )
    return documents.join(results, join_condition, how).drop("seniority", "variant")


def find_first_occurrences(
    occurrences: DataFrame, key: str, sole: bool = False
) -> DataFrame:
    """Collect each key's first position into `places`, per document. With `sole`, keep only keys that occur once.

    `occurrences` must contain the key, the `document_key` columns and `place`. Keys are partially
    aggregated before the shuffle and the results are grouped by document, so hot keys cause no skew.
    """
    earliest = F.min(F.struct("seniority", "variant", "place")).alias("earliest")
    key_stats = occurrences.groupBy(key).agg(earliest, F.count("*").alias("times"))
    first_occurrences = (key_stats.filter("times = 1") if sole else key_stats).select(
        "earliest.*"
    )
    return first_occurrences.groupBy("seniority", "variant").agg(
        F.collect_list("place").alias("places")
    )


def _row_hash() -> Column:
    return F.xxhash64(
        "text", F.struct(F.isnull("text"), "id", "carried").cast("string")
    )
