"""Read and write Parquet folders bucketed by a key, so that joins on that key avoid shuffling them.

Spark only tracks bucketing in its catalog, so each read and write registers an external table and
drops it immediately afterwards. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


def write_buckets(
    spark: SparkSession, writer: DataFrameWriter, path: str, key: str, num_buckets: int
) -> None:
    """Write bucketed Parquet using a configured writer. Each task writes one file per bucket it has rows for."""
    with _temporary_table_name(spark) as table_name:
        writer.bucketBy(num_buckets, key).saveAsTable(table_name, "parquet", path=path)


def read_buckets(
    spark: SparkSession,
    schema: StructType,
    paths: Sequence[str],
    key: str,
    num_buckets: int,
) -> DataFrame:
    """Read folders written by `write_buckets`. The key and bucket count must match those used to write them."""
    # A table has a single location, so combine multiple folders into a glob pattern.
    prefix = os.path.commonprefix(paths)
    location = (
        paths[0]
        if len(paths) == 1
        else f"{prefix}{{{','.join(path.removeprefix(prefix) for path in paths)}}}"
    )
    with _temporary_table_name(spark) as table_name:
        bucket_clause = f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION {location!r}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
