"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints.

Grouping depends only on the text, so ids may be null or duplicated. A text that is null or has no
words gets fingerprint zero and is matched like any other. Texts are never truncated, and empty
input gives empty output. Fingerprints are deduplicated before the search.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import collection_literal
from tillhouse.llm.batches import as_bytes, with_arrow_columns
from tillhouse.llm.carrying import ColumnPacker, document_key
from tillhouse.llm.linking import connect_buckets, with_roots, with_component_min_id
from tillhouse.llm.pigeonhole import BITS, bit_products, plan_partitions
from tillhouse.llm.shingles import hash_shingle_strings
from tillhouse.storage.scratch import Materializer, materialize, working_tables

_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, hexadecimal `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected when they differ in at most `max_distance` bits. `component_id` is null
    only if every id in the component is null. Other columns are ignored.
    """
    rows = ColumnPacker(documents, id=id_column, text=text_column).rows
    with working_tables(documents.sparkSession, "simhash") as store:
        hashed = store(_with_simhash(rows.select("id", "text"), shingle_words))
        labelled = with_component_min_id(
            hashed,
            find_hamming_components(hashed.select("node"), max_distance, store),
            store,
        )
        groups = materialize(
            labelled.select(
                "id",
                F.lower(F.lpad(F.hex("node"), 16, "0")).alias("code"),
                "smallest_id",
            )
        )
    return groups.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept, nulls last. Ties are broken by row hash, and exact
    duplicate rows are reduced to one.
    """
    packer = ColumnPacker(documents, id=id_column, text=text_column)
    with working_tables(documents.sparkSession, "simhash") as store:
        hashed = store(
            _with_simhash(packer.rows.select(*document_key(), "text"), shingle_words)
        )
        labelled = with_roots(
            hashed, find_hamming_components(hashed.select("node"), max_distance, store)
        )
        first_per_component = labelled.groupBy("root").agg(
            F.min(F.struct("seniority", "variant")).alias("first")
        )
        canonical_keys = materialize(first_per_component.select("first.*"))
    canonical_rows = packer.rows.select("*", *document_key()).join(
        canonical_keys, ["seniority", "variant"], "left_semi"
    )
    return packer.restore(canonical_rows.dropDuplicates(["seniority", "variant"]))


def find_hamming_components(
    codes: DataFrame, max_distance: int, store: Materializer = materialize
) -> DataFrame:
    """Find connected components of codes, with an edge between codes that differ in at most `max_distance` bits.

    `codes` has a single column of 64-bit integers. Returns (node, root) rows, where root is the
    smallest code in the component. Roots themselves are omitted.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    distinct_codes = store(codes.toDF("node").distinct())
    probes = [
        {"mask": partition.mask, "flip": flip}
        for partition in plan_partitions(bit_products(distinct_codes), max_distance)
        for flip in partition.flips()
    ]
    probe_rows = distinct_codes.select(
        "node",
        F.inline(
            collection_literal(probes, "array<struct<mask: bigint, flip: bigint>>")
        ),
    )
    masked_code = F.col("node").bitwiseAND(F.col("mask"))
    probe_key = masked_code.bitwiseXOR(F.col("flip"))
    bucket_members = probe_rows.filter(probe_key <= masked_code).select(
        F.xxhash64("mask", probe_key).alias("bucket"),
        "node",
        F.lit(1).alias("weight"),
        (F.col("flip") == 0).alias("resident"),
    )

    def make_verifier(
        batch: pa.RecordBatch,
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        values = batch["node"].to_numpy().view(np.uint64)
        return (
            lambda left, right: np.bitwise_count(values[left] ^ values[right])
            <= max_distance
        )

    return connect_buckets(bucket_members, make_verifier, store)


def _with_simhash(df: DataFrame, shingle_words: int) -> DataFrame:
    def compute_fingerprints(batch: pa.RecordBatch) -> list[pa.Array]:
        majority_bits = [
            _compute_majority_bits(hash_shingle_strings(text, shingle_words))
            for text in as_bytes(batch["text"])
        ]
        return [pa.array(np.packbits(majority_bits).view(np.int64))]

    return with_arrow_columns(df, compute_fingerprints, "node bigint", ["text"])


def _compute_majority_bits(hashes: np.ndarray) -> np.ndarray:
    """Return whether each bit, in memory order, is set in more than half of the hashes."""
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
