"""Crawl the store service and parse its responses.

A crawl only records raw responses, one row per attempt. Parsing is a separate step, so live and
recorded crawls go through the same logic.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.documents import parse_json, string_struct_schema
from tillhouse.sources import service_client
from tillhouse.sources.extracts import STORE_COLUMNS, STORE_RESPONSES
from tillhouse.sources.service_client import (
    BACKOFF_BASE,
    MAX_ATTEMPTS,
    HTTP_TOO_MANY_REQUESTS,
    StoreService,
    fetch_with_retries,
)

REQUEST_KEY_COLUMNS = ("crawl_id", "store_number")
RECORD_COLUMNS = (*REQUEST_KEY_COLUMNS, "attempts", *STORE_COLUMNS)
DEAD_LETTER_COLUMNS = (
    *REQUEST_KEY_COLUMNS,
    "reason",
    "attempts",
    "status_code",
    "wait_seconds",
)

# Serialize the client module with the tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(service_client)


def crawl_stores(
    spark: SparkSession, service: StoreService, crawl_id: int, concurrency: int = 4
) -> DataFrame:
    """Fetch all stores using `concurrency` tasks. Each action repeats the requests, so materialize the result first."""
    schema = STORE_RESPONSES.schema

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            store_numbers = batch["id"].tolist()
            responses = [
                (crawl_id, number, *response)
                for number in store_numbers
                for response in fetch_with_retries(service, number)
            ]
            yield pd.DataFrame(responses, columns=schema.names)

    return spark.range(service.store_count(), numPartitions=concurrency).mapInPandas(
        fetch_partition, schema
    )


def resolve_request_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row per request, with `RECORD_COLUMNS` and `DEAD_LETTER_COLUMNS`; `reason` is null on success.

    The first non-throttled attempt within `MAX_ATTEMPTS` determines the outcome. Later responses are ignored.
    """
    within_limit = F.col("attempt").between(1, MAX_ATTEMPTS)
    is_throttled = F.col("status_code").eqNullSafe(HTTP_TOO_MANY_REQUESTS)
    attempts = responses.groupBy(*REQUEST_KEY_COLUMNS).agg(
        F.min(
            F.when(
                within_limit & ~is_throttled, F.struct("attempt", "status_code", "body")
            )
        ).alias("final"),
        # Bit n is set if attempt n was throttled.
        F.bit_or(
            F.when(
                within_limit & is_throttled, F.expr("shiftleft(1, attempt)")
            ).otherwise(0)
        ).alias("throttled"),
    )
    num_backoffs = F.expr(
        f"bit_count(throttled % shiftleft(1, coalesce(final.attempt, {MAX_ATTEMPTS + 1})))"
    )
    total_wait_seconds = [
        sum(BACKOFF_BASE**n for n in range(1, count + 1))
        for count in range(MAX_ATTEMPTS + 1)
    ]
    has_final_attempt = F.isnotnull("final")
    status = F.col("final.status_code")
    reason = (
        F.when(~has_final_attempt, "rate_limited")
        .when(status.isNull(), "connection")
        .when(status >= 400, "http_error")
        .when(F.isnull("store"), "bad_body")
    )
    store = F.when(
        status < 400, parse_json("final.body", string_struct_schema(STORE_COLUMNS))
    )
    return attempts.withColumn("store", store).select(
        *REQUEST_KEY_COLUMNS,
        reason.alias("reason"),
        (num_backoffs + has_final_attempt.cast("int")).alias("attempts"),
        F.when(has_final_attempt, status)
        .when(num_backoffs > 0, HTTP_TOO_MANY_REQUESTS)
        .alias("status_code"),
        F.get(F.lit(total_wait_seconds), num_backoffs).alias("wait_seconds"),
        "store.*",
    )


def extract_store_records(responses: DataFrame) -> DataFrame:
    """Return the store record from each successful request."""
    return (
        resolve_request_outcomes(responses)
        .where("reason IS NULL")
        .selectExpr(*RECORD_COLUMNS)
    )
