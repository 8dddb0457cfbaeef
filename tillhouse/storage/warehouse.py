"""A Parquet warehouse with atomic multi-table commits.

Every write goes to a new folder. Publishing then commits a snapshot: a small, numbered JSON manifest
that lists each table's folders. Readers use the latest snapshot, so they see all of a job's output
or none of it, and a failed job leaves the tables unchanged. Files are never overwritten or deleted;
a retention policy can use `Snapshot.folders` to find the folders still in use.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.merging import merge_latest
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.buckets import read_buckets, write_buckets
from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import create_scratch_folder

PARTITION_COLUMN = "written_to"

# Used unless the session sets a codec. Spark's default, Snappy, does not compress random identifiers.
_COMPRESSION = "zstd"

_PUBLISH_LOCK = threading.Lock()


class ConcurrentModificationError(RuntimeError):
    """Raised when another job modified a table between this job's read and its commit."""


@dataclass(frozen=True)
class TableFiles:
    """Table metadata: data folders (relative to the warehouse root), JSON schema and physical layout.

    `origin` identifies what created the table, for jobs that append to it. `version` lists hidden
    version columns. Patches are merged on read: for each `patch_key` value in `folders` and
    `patches`, readers see the row with the highest version.
    """

    folders: list[str]
    schema: dict
    bucket_key: str | None = None
    buckets: int = 0
    partition_by: list[str] = field(default_factory=list)
    origin: str = ""
    version: list[dict] = field(default_factory=list)
    patch_key: str | None = None
    patches: list[str] = field(default_factory=list)

    @property
    def version_names(self) -> list[str]:
        return [column["name"] for column in self.version]

    def without(self, *columns: str) -> TableFiles:
        """Return a copy whose read schema excludes the given columns."""
        remaining_fields = [
            column for column in self.schema["fields"] if column["name"] not in columns
        ]
        return replace(self, schema={**self.schema, "fields": remaining_fields})

    def with_version(self) -> TableFiles:
        """Return a copy whose read schema includes the version columns, which are null for rows never updated."""
        data_fields = self.without(*self.version_names).schema["fields"]
        return replace(
            self, schema={**self.schema, "fields": data_fields + self.version}
        )


WrittenTables = dict[str, TableFiles]


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of the warehouse that remains readable after later commits.

    `marks` holds metadata committed together with the tables, such as the deliveries they include.
    """

    warehouse: Warehouse
    number: int = 0
    tables: WrittenTables = field(default_factory=dict)
    marks: dict[str, object] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def files(self, name: str) -> TableFiles:
        if name not in self:
            raise LookupError(
                f"no table {name} has been published in {self.warehouse.root.location}"
            )
        return self.tables[name]

    def read(self, name: str) -> DataFrame:
        return self.warehouse.load(self.files(name))

    def folders(self, name: str) -> list[str]:
        """Return the table's Parquet folder paths. Run `compact` before reading a patched table with external tools."""
        files = self.files(name)
        return [
            self.warehouse.root.path(folder) for folder in files.folders + files.patches
        ]


class Warehouse:
    """A set of tables stored under `location`, which defaults to a new folder in the cluster's scratch space."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.root = Folder(spark, location or create_scratch_folder(spark, "warehouse"))

    def current(self) -> Snapshot:
        latest_manifest = self.root.last_match("_editions/*.json")
        return (
            self.edition(int(latest_manifest.removesuffix(".json")))
            if latest_manifest
            else Snapshot(self)
        )

    def edition(self, number: int) -> Snapshot:
        """Load the snapshot with the given commit number."""
        if not self.root.exists(_snapshot_path(number)):
            raise LookupError(f"{self.root.location} has no edition {number}")
        manifest = json.loads(self.root.read_text(_snapshot_path(number)))
        return Snapshot(
            self,
            number,
            written_tables_from_json(manifest["tables"]),
            manifest["marks"],
        )

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    def load(self, files: TableFiles) -> DataFrame:
        """Read a table's files, whether published or not, and merge any patches."""
        stored = files.with_version() if files.patches else files
        schema = StructType.fromJson(stored.schema)
        paths = [self.root.path(folder) for folder in files.folders]
        if files.bucket_key:
            df = read_buckets(
                self.spark, schema, paths, files.bucket_key, files.buckets
            )
        else:
            df = self.spark.read.schema(schema).parquet(*paths)
        if not files.patches:
            return df
        patches = self.spark.read.schema(schema).parquet(
            *map(self.root.path, files.patches)
        )
        return merge_latest(df, patches, files.patch_key, files.version_names).to(
            StructType.fromJson(files.schema)
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        bucket_key: str | None = None,
        buckets: int = 0,
    ) -> WrittenTables:
        """Write a table without publishing it.

        Set `bucket_key` only if `df` is already hash-partitioned by it into `buckets` partitions (by
        default, the session's shuffle partition count). Each partition then maps directly to one bucket.
        """
        folder = self.root.new_folder(f"{name}/run")
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", _COMPRESSION)
        writer = (
            df.write.mode("append")
            .option("compression", codec)
            .partitionBy(*partition_by)
        )
        if bucket_key:
            buckets = buckets or get_shuffle_partitions(df)
            write_buckets(
                self.spark, writer, self.root.path(folder), bucket_key, buckets
            )
        else:
            writer.parquet(self.root.path(folder))
        schema = df.schema.toNullable().jsonValue()
        return {
            name: TableFiles([folder], schema, bucket_key, buckets, list(partition_by))
        }

    def write_parts(
        self,
        df: DataFrame,
        partition_tables: Mapping[str, tuple[str, Sequence[str]]],
        bucket_key: str | None = None,
    ) -> WrittenTables:
        """Write several tables in one pass over `df`, without publishing them.

        Rows are split by `PARTITION_COLUMN`. `partition_tables` maps each of its values to a table name and columns.
        """
        first_table, _ = next(iter(partition_tables.values()))
        combined_files = self.write(first_table, df, [PARTITION_COLUMN], bucket_key)[
            first_table
        ]
        written = {}
        schema = StructType.fromJson(combined_files.schema)
        for partition_value, (name, columns) in partition_tables.items():
            folder = f"{combined_files.folders[0]}/{PARTITION_COLUMN}={partition_value}"
            self.root.make(folder)
            table_schema = StructType(
                [schema[column] for column in columns]
            ).jsonValue()
            bucket_spec = (
                (bucket_key, combined_files.buckets) if bucket_key in columns else ()
            )
            written[name] = TableFiles([folder], table_schema, *bucket_spec)
        return written

    def publish(
        self,
        replace: WrittenTables | None = None,
        append: WrittenTables | None = None,
        marks: Mapping[str, object] | None = None,
        based_on: Snapshot | None = None,
    ) -> Snapshot:
        """Atomically commit written tables as a new snapshot. Other tables are left unchanged.

        For optimistic concurrency control, pass the snapshot the output was computed from as `based_on`.
        The commit then fails instead of overwriting another job's later changes to the same tables.
        """
        replace, append = replace or {}, append or {}
        with _PUBLISH_LOCK:
            while True:
                latest = self.current()
                for name in [*replace, *append] if based_on else []:
                    if latest.tables.get(name) != based_on.tables.get(name):
                        raise ConcurrentModificationError(
                            f"{name} changed after edition {based_on.number}; run the job again"
                        )
                tables, merged_marks = latest.tables | replace, {
                    **latest.marks,
                    **(marks or {}),
                }
                tables |= {
                    name: _append_table_files(name, tables.get(name), files)
                    for name, files in append.items()
                }
                manifest = {
                    "number": latest.number + 1,
                    "tables": written_tables_to_json(tables),
                    "marks": merged_marks,
                }
                if self.root.create_text(
                    _snapshot_path(manifest["number"]), json.dumps(manifest)
                ):
                    return Snapshot(self, manifest["number"], tables, merged_marks)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write and publish one table, replacing any previous version, and read it back."""
        return self.publish(self.write(name, df, partition_by)).read(name)

    def compact(self, name: str) -> Snapshot:
        """Compact a table's appends and patches into a single folder, preserving its partitioning and bucketing."""
        snapshot = self.current()
        return self.publish(self.rewrite(name, snapshot.files(name)), based_on=snapshot)

    def rewrite(self, name: str, files: TableFiles) -> WrittenTables:
        """Rewrite `files` into a single folder with the same layout, without publishing it."""
        df = self.load(files.with_version())
        if files.bucket_key:
            df = df.repartition(files.buckets, files.bucket_key)
        folders = self.write(
            name, df, files.partition_by, files.bucket_key, files.buckets
        )[name].folders
        return {name: replace(files, folders=folders, patches=[])}


def merge_writes(writes: Iterable[WrittenTables]) -> WrittenTables:
    return {name: files for written in writes for name, files in written.items()}


def written_tables_to_json(written: WrittenTables) -> dict:
    return {name: asdict(files) for name, files in written.items()}


def written_tables_from_json(serialized: Mapping[str, dict]) -> WrittenTables:
    return {name: TableFiles(**files) for name, files in serialized.items()}


def _snapshot_path(number: int) -> str:
    return f"_editions/{number:012d}.json"


def _append_table_files(
    name: str, existing: TableFiles | None, appended: TableFiles
) -> TableFiles:
    if existing is None:
        return appended
    if existing.schema != appended.schema:
        raise ValueError(f"the rows added to {name} do not have its columns")
    if (existing.bucket_key, existing.buckets) != (
        appended.bucket_key,
        appended.buckets,
    ):
        raise ValueError(f"the rows added to {name} do not have its buckets")
    return replace(existing, folders=existing.folders + appended.folders)
