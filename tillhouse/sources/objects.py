"""Read files from object storage. The URI alone determines whether and how a file is read."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.screening import REASON
from tillhouse.sources.extracts import BUCKET_OBJECTS

# A source directory, or a (uri, content) DataFrame such as the output of `read_objects`.
ObjectSource = str | DataFrame

FORMATS = ("csv", "json")
DEFAULT_MOUNT = "s3a://"

# Matches s3://bucket/key or https://bucket.host/key, excluding any query string or fragment.
_S3_URI_PATTERN = (
    r"\A(?:[sS]3://([^/?#]*)|[hH][tT][tT][pP][sS]://([^./?#]*)[^/?#]*)/*([^?#]*)"
)


def load_objects(spark: SparkSession, source: ObjectSource) -> DataFrame:
    return (
        BUCKET_OBJECTS.checked(source)
        if isinstance(source, DataFrame)
        else BUCKET_OBJECTS.read(spark, source)
    )


def classify_objects(objects: DataFrame) -> DataFrame:
    """Parse `uri` to add bucket, object_key, file_format and status (ok, bad_scheme or bad_extension)."""
    is_supported_uri = F.rlike("uri", F.lit(_S3_URI_PATTERN))
    s3_bucket, https_bucket, key = (
        F.regexp_extract("uri", _S3_URI_PATTERN, group) for group in (1, 2, 3)
    )
    extension = F.regexp_extract("object_key", rf"(?i)\.({'|'.join(FORMATS)})\z", 1)
    status = (
        F.when(F.isnull("bucket"), "bad_scheme")
        .when(F.isnull("file_format"), "bad_extension")
        .otherwise("ok")
    )
    return (
        objects.withColumn(
            "bucket", F.when(is_supported_uri, F.concat(s3_bucket, https_bucket))
        )
        .withColumn("object_key", F.when(is_supported_uri, key))
        .withColumn("file_format", F.nullif(F.lower(extension), F.lit("")))
        .withColumn("status", status)
    )


def has_format(file_format: str) -> Column:
    return F.col("file_format") == file_format


def get_rejected_objects(objects: DataFrame) -> DataFrame:
    """Return the URI and rejection reason of each unsupported object, without reading its content."""
    return (
        classify_objects(objects)
        .filter("status != 'ok'")
        .select("uri", F.col("status").alias(REASON))
    )


def to_hadoop_path(uri: str, mount: str = DEFAULT_MOUNT) -> str:
    """Convert an object URI to a Hadoop path. Raises ValueError for URIs that `classify_objects` rejects."""
    uri_match = re.match(_S3_URI_PATTERN, uri)
    if not uri_match:
        raise ValueError(f"only s3 and https addresses can be read, not {uri}")
    s3_bucket, https_bucket, key = uri_match.groups("")
    if not key.lower().endswith(tuple(f".{extension}" for extension in FORMATS)):
        raise ValueError(f"only CSV and JSON files can be read, not {uri}")
    return f"{mount}{s3_bucket or https_bucket}/{key}"


def read_objects(
    spark: SparkSession, uris: Sequence[str], mount: str = DEFAULT_MOUNT
) -> DataFrame:
    """Read objects on the executors into a (uri, content) DataFrame. Keys may contain wildcards.

    `mount` is the root path under which each bucket is a directory. Each file is loaded as one value, so
    this scales with the number of files; use `large_csv.read_large_csv` for a single very large file.
    """
    files = spark.read.load([to_hadoop_path(uri, mount) for uri in uris], "binaryFile")
    mount_dir = re.sub(r"\A\w+:", "", mount).lstrip("/")
    uri = F.regexp_replace("path", rf"\A\w+:/+\Q{mount_dir}\E", "s3://")
    return files.select(uri.alias("uri"), F.col("content").cast("string"))
