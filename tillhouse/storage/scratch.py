"""Scratch space for intermediate results, located under `spark.checkpoint.dir`."""

from __future__ import annotations

import itertools
import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import temporary_settings
from tillhouse.storage.files import Folder

# Writes a DataFrame to shared storage and returns a DataFrame backed by the written files.
Materializer = Callable[[DataFrame], DataFrame]


def create_scratch_folder(
    spark: SparkSession, label: str, temporary: bool = False
) -> str:
    """Create an empty folder accessible to all executors and return its path."""
    scratch_root = Folder(spark, _get_shared_location(spark))
    return scratch_root.path(scratch_root.new_folder(f"tillhouse/{label}", temporary))


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write `rows` to scratch space and read them back, so that they are computed only once.

    This survives executor loss, truncates the lineage, and gives the planner accurate size statistics.
    """
    return _materialize(
        rows, f"{create_scratch_folder(rows.sparkSession, label, temporary=True)}/rows"
    )


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose output is deleted when the `with` block exits.

    Inside the block, each step's shuffle files are also cleaned up as soon as its output is written,
    so the largest step determines peak shuffle disk usage. Call `materialize` on any result that
    must outlive the block.
    """
    step_ids = itertools.count()
    with (
        Folder(spark, _get_shared_location(spark)).passing_folder(
            f"tillhouse/{label}"
        ) as folder,
        temporary_settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ),
    ):
        yield lambda rows: _materialize(rows, f"{folder}/{next(step_ids)}")


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_location(spark: SparkSession) -> str:
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if location:
        return location
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
