"""MinHash signatures and near-duplicate clustering with locality-sensitive hashing (LSH).

Null texts are treated as empty. Texts with no words match each other and nothing else. Texts are never
truncated, each input row produces one output row, and empty input yields empty output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, to_column
from tillhouse.llm.batches import with_arrow_columns
from tillhouse.llm.carrying import ColumnPacker, id_sort_key
from tillhouse.llm.linking import connect_buckets, with_component_min_id
from tillhouse.llm.shingles import hash_shingles_from_word_hashes
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.skew import find_hot_keys, null_safe_isin
from tillhouse.storage.scratch import Materializer, materialize, working_tables

_SLOT_BYTES = 4
# Sized so that all permutations of one batch of shingles fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 512
# This many bytes of text add as much weight to a block as one extra member.
_BYTES_PER_WEIGHT = 16_384
_PARITY_BITS = 1024


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash signatures with permutations `a * x + b` modulo 2^64, whose upper 32 bits are universal hashes.

    With the defaults, two texts with Jaccard similarity 0.8 share a band with probability 0.998.
    """

    shingle_words: int = 5
    bands: int = 21
    band_slots: int = 6
    seed: int = 0

    @cached_property
    def _coefficients(self) -> np.ndarray:
        random_bytes = hashlib.shake_128(str(self.seed).encode()).digest(
            16 * self.bands * self.band_slots
        )
        return np.frombuffer(random_bytes, "<u8").reshape(2, -1, 1) | np.uint64(1)

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's signature: the upper four bytes of the minimum shingle hash under each permutation."""
        encoded_texts = texts.cast(pa.string()).fill_null("").dictionary_encode()
        signatures = map(
            self._minima,
            hash_shingles_from_word_hashes(
                encoded_texts.dictionary, self.shingle_words
            ),
        )
        return pa.array(signatures, pa.binary()).take(encoded_texts.indices)

    def _minima(self, shingles: np.ndarray) -> bytes:
        multipliers, offsets = self._coefficients
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes >> np.uint64(32)).astype(">u4").tobytes()


def with_signatures(
    df: DataFrame,
    columns: Mapping[str, str] | None = None,
    hasher: MinHasher = MinHasher(),
) -> DataFrame:
    """Add binary MinHash signature columns.

    `columns` maps each output column to its input text column and defaults to `{"signature": "text"}`.
    Other columns are preserved unless an output column has the same name.
    """
    columns = dict(columns or {"signature": "text"})
    input_columns = [f"text{index}" for index in range(len(columns))]

    def compute_signatures(batch: pa.RecordBatch) -> list[pa.Array]:
        signatures = hasher.sign(
            pa.concat_arrays([batch[name].cast(pa.string()) for name in input_columns])
        )
        return [
            signatures.slice(index * len(batch), len(batch))
            for index in range(len(input_columns))
        ]

    packer = ColumnPacker(df, **dict(zip(input_columns, columns.values())))
    signatures_df = with_arrow_columns(
        packer.rows, compute_signatures, ", ".join(f"{name} binary" for name in columns)
    )
    return packer.restore(signatures_df, *columns)


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts as the fraction of matching slots in their signatures."""
    left, right, slot_size = to_column(left), to_column(right), F.lit(_SLOT_BYTES)
    slot_starts = F.sequence(F.lit(1), F.length(left), slot_size)
    matches = F.filter(
        slot_starts,
        lambda start: left.substr(start, slot_size) == right.substr(start, slot_size),
    )
    return F.size(matches) * slot_size / F.length(left)


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    hasher: MinHasher = MinHasher(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and `class_id`, the minimum id in its connected component of near-duplicates.

    Two texts are connected if their signatures share a band and the exact Jaccard similarity of their
    shingles is at least `threshold`. Clustering depends only on the text, so ids may be null or duplicated;
    `class_id` is null only if every id in the component is null. Other columns are ignored.
    """
    df = ColumnPacker(documents, id=id_column, text=text_column).rows
    text = F.coalesce("text", F.lit(""))
    texts = df.select(
        "id",
        text.alias("text"),
        F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("node"),
    )
    band_bytes = hasher.band_slots * _SLOT_BYTES
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(hasher.bands)
    ]

    with working_tables(documents.sparkSession, "minhash") as store:
        signatures_df = with_arrow_columns(
            texts,
            lambda batch: [hasher.sign(batch["text"])],
            "signature binary",
            ["text"],
        )
        banded_df = store(
            signatures_df.select("id", "node", F.array(*band_hashes).alias("buckets"))
        )
        candidates = store(_find_candidates(banded_df, store))
        candidate_ids = store(candidates.select("holder").distinct())
        candidate_texts = texts.join(
            candidate_ids, id_sort_key() == F.col("holder"), "left_semi"
        )
        candidates_with_text = store(
            candidate_texts.select("node", "text")
            .dropDuplicates(["node"])
            .join(candidates, "node")
        )
        members = candidates_with_text.select(
            "node",
            "text",
            F.explode("buckets").alias("bucket"),
            F.lit(True).alias("resident"),
        )
        members = members.withColumn(
            "weight", 1 + F.octet_length("text") / _BYTES_PER_WEIGHT
        )
        verifier = partial(_JaccardVerifier, hasher.shingle_words, threshold)
        roots = connect_buckets(members, verifier, store, first_share=0.25)
        classes = materialize(
            with_component_min_id(banded_df.drop("buckets"), roots, store).select(
                "id", "smallest_id"
            )
        )
    return classes.toDF(id_column, "class_id")


def _find_candidates(banded_df: DataFrame, store: Materializer) -> DataFrame:
    """Return (node, holder, buckets) for each distinct text that shares an LSH bucket with another.

    `holder` is the id sort key of a representative row with that text.
    """
    distinct_nodes = store(
        banded_df.groupBy("node", "buckets").agg(F.min(id_sort_key()).alias("holder"))
    )
    entries = distinct_nodes.select(
        F.explode("buckets").alias("bucket"), "node", "holder"
    )
    # One shuffle covers all bands. Hot buckets are known to be shared, so their entries stay spread out to avoid skew.
    is_hot = null_safe_isin("bucket", find_hot_keys(entries, ["bucket"])["bucket"])
    bucket_size = F.count("*").over(
        Window.partitionBy("bucket", F.when(is_hot, F.col("node")))
    )
    shared_entries = store(
        entries.withColumn("is_shared", is_hot | (bucket_size > 1)).filter("is_shared")
    )

    # Near-duplicates share most bands, so deduplicate buckets that have the same members.
    node_hash = F.xxhash64("node")
    members_fingerprint = F.struct(
        F.count("*"), F.min(node_hash), F.bit_xor(node_hash)
    ).alias("members")
    distinct_buckets = (
        shared_entries.groupBy("bucket")
        .agg(members_fingerprint)
        .groupBy("members")
        .agg(F.min("bucket").alias("bucket"))
    )
    deduplicated_df = lookup_join(
        shared_entries, store(distinct_buckets.select("bucket")), "bucket", "left_semi"
    )
    return deduplicated_df.groupBy("node", "holder").agg(
        F.collect_list("bucket").alias("buckets")
    )


def _unique_shingles(shingles: np.ndarray) -> np.ndarray:
    sorted_shingles = np.sort(shingles)
    return sorted_shingles[
        np.concatenate([[True], sorted_shingles[1:] != sorted_shingles[:-1]])
    ]


class _JaccardVerifier:
    """Checks which row pairs in a batch have shingle sets that meet the Jaccard similarity threshold."""

    def __init__(self, shingle_words: int, threshold: float, batch: pa.RecordBatch):
        encoded_texts = batch["text"].dictionary_encode()
        self._threshold = threshold
        self._text_of = encoded_texts.indices.to_numpy()
        self._sets = [
            _unique_shingles(shingles)
            for shingles in hash_shingles_from_word_hashes(
                encoded_texts.dictionary, shingle_words
            )
        ]
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        counts = (
            np.bincount((shingles % _PARITY_BITS).astype(int), minlength=_PARITY_BITS)
            for shingles in self._sets
        )
        self._parities = np.array(
            [np.packbits(count % 2).view(np.uint64) for count in counts]
        )

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left = self._text_of[left]
        right = self._text_of[right]
        total_size = self._sizes[left] + self._sizes[right]
        # Each differing parity bit implies a shingle in the symmetric difference. This bound prunes most dissimilar pairs.
        hamming_distance = np.bitwise_count(
            self._parities[left] ^ self._parities[right]
        ).sum(axis=1, dtype=int)
        intersection_size = (
            total_size
            - np.maximum(hamming_distance, abs(self._sizes[left] - self._sizes[right]))
        ) // 2
        for pair in np.flatnonzero(self._reaches(intersection_size, total_size)):
            intersection_size[pair] = len(
                np.intersect1d(
                    self._sets[left[pair]], self._sets[right[pair]], assume_unique=True
                )
            )
        return self._reaches(intersection_size, total_size)

    def _reaches(
        self, intersection_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        return (total_size == 0) | (
            intersection_size / np.maximum(total_size - intersection_size, 1)
            >= self._threshold
        )
