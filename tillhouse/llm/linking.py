"""Cluster bucketed candidates into connected components without materializing every pair in a bucket.

Each task verifies its own candidates, skips pairs that it has already connected, and emits only a
spanning forest. An oversized bucket is split into blocks that share one member, which connects any
number of near-duplicates in linear time. A second pass compares the members outside the bucket's
largest component with all the others, block by block, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import slice_batches
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import Materializer

# Target total `weight` per block. This only affects how the work is partitioned.
BLOCK_WEIGHT = 512

# Takes a batch and returns a vectorized predicate that checks which pairs of row indices are similar.
Verifier = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def connect_buckets(
    members: DataFrame,
    verifier: Verifier,
    store: Materializer,
    first_share: float = 1.0,
) -> DataFrame:
    """Return (node, root) for every node connected to a smaller node by a path of verified pairs.

    `members` must have `bucket`, `node`, `weight`, `resident` and any columns that `verifier` reads. Two
    members of a bucket are a candidate pair if at least one is resident. `first_share` scales the block
    weight in the first pass: smaller blocks replicate few extra rows and balance the tasks better when
    verification is expensive.
    """
    bucket_stats = members.groupBy("bucket").agg(
        F.sum("weight").alias("load"), F.min("node").alias("shared")
    )
    oversized_buckets = store(
        bucket_stats.select(
            "bucket", "shared", _block_count("load", "blocks", first_share)
        ).filter("blocks > 1")
    )
    joined_df = lookup_join(members, oversized_buckets, "bucket", "left")
    assigned_block = F.array(_assign_block(F.coalesce("blocks", F.lit(1))))
    block_ids = F.when(
        F.col("node") == F.col("shared"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(assigned_block)
    tiled_df = joined_df.select(
        *members.columns,
        F.col("node").alias("root"),
        F.explode(block_ids).alias("tile"),
    )
    roots = find_connected_components(_find_verified_edges(tiled_df, verifier), store)
    if oversized_buckets.isEmpty():
        return roots

    labeled_df = store(
        with_roots(
            joined_df.filter(F.isnotnull("blocks")).select(*members.columns), roots
        )
    )
    new_edges = store(
        _find_verified_edges(_remaining_tiles(labeled_df, store), verifier)
    )
    return (
        roots
        if new_edges.isEmpty()
        else find_connected_components(roots.union(new_edges), store)
    )


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component `root` of each row's `node`, defaulting to the node itself if no smaller node is connected."""
    return lookup_join(df, roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def with_component_min_id(
    df: DataFrame, roots: DataFrame, store: Materializer
) -> DataFrame:
    """Add `smallest_id`, the minimum `id` in the connected component of each row's `node`."""
    labeled_df = store(with_roots(df, roots))
    component_stats = labeled_df.groupBy("root").agg(
        F.min("id").alias("smallest_id"), F.count("*").alias("members")
    )
    min_ids = store(component_stats.filter("members > 1").drop("members"))
    return lookup_join(labeled_df, min_ids, "root", "left").withColumn(
        "smallest_id", F.coalesce("smallest_id", "id")
    )


def _remaining_tiles(labeled_df: DataFrame, store: Materializer) -> DataFrame:
    """Build a tile for each pair of blocks in a bucket, unless both belong to its largest component.

    Blocks outside the largest component are numbered first.
    """
    component_weights = labeled_df.groupBy("bucket", "root").agg(
        F.sum("weight").alias("load")
    )
    bucket_stats = component_weights.groupBy("bucket").agg(
        F.max(F.struct("load", "root")).alias("largest"),
        (F.sum("load") - F.max("load")).alias("stray_load"),
    )
    block_layout = bucket_stats.filter("stray_load > 0").select(
        "bucket",
        F.col("largest.root").alias("main"),
        _block_count("stray_load", "strays"),
        _block_count("largest.load", "mains"),
    )
    num_residual_blocks = F.col("strays")
    num_main_blocks = F.col("mains")
    is_residual = F.col("root") != F.col("main")
    block_pairs = lookup_join(labeled_df, store(block_layout), "bucket").select(
        *labeled_df.columns,
        F.when(is_residual, _assign_block(num_residual_blocks))
        .otherwise(num_residual_blocks + _assign_block(num_main_blocks))
        .alias("own"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_residual, num_residual_blocks + num_main_blocks).otherwise(
                    num_residual_blocks
                )
                - 1,
            )
        ).alias("other"),
    )
    tile_id = F.xxhash64(F.least("own", "other"), F.greatest("own", "other"))
    return block_pairs.filter("own != other").select(
        *labeled_df.columns, tile_id.alias("tile")
    )


def _block_count(weight_column: str, name: str, weight_fraction: float = 1.0) -> Column:
    return F.ceil(F.col(weight_column) / (weight_fraction * BLOCK_WEIGHT)).alias(name)


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), num_blocks)


def _find_verified_edges(tiled_df: DataFrame, verifier: Verifier) -> DataFrame:
    """Return edges between the `root`s of similar rows within each tile.

    Rows are fully sorted so that task retries are deterministic.
    """

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(slice_batches(batches)):
            yield _spanning_forest(batch, verifier)

    keyed_df = tiled_df.withColumn("tile", F.xxhash64("bucket", "tile")).drop(
        "bucket", "weight"
    )
    sorted_df = keyed_df.repartition(
        get_shuffle_partitions(keyed_df), "tile"
    ).sortWithinPartitions("tile", F.desc("resident"), "node")
    node_type = dict(tiled_df.dtypes)["node"]
    return sorted_df.mapInArrow(find_edges, f"node {node_type}, root {node_type}")


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile is split across batches."""
    buffer, current_tile = [], None
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if tiles[-1] != current_tile and (buffer or last_tile_start):
            yield pa.concat_batches([*buffer, batch.slice(0, last_tile_start)])
            buffer = []
        buffer.append(batch.slice(last_tile_start))
        current_tile = tiles[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def _spanning_forest(batch: pa.RecordBatch, verifier: Verifier) -> pa.RecordBatch:
    tiles = batch["tile"].to_numpy()
    encoded_roots = batch["root"].dictionary_encode()
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    labels = encoded_roots.indices.to_numpy()
    parents = np.arange(len(encoded_roots.dictionary))
    is_similar, components = verifier(batch), labels
    probe_indices = np.flatnonzero(batch["resident"].to_numpy(zero_copy_only=False))
    offset = 1
    while len(
        probe_indices := probe_indices[
            probe_indices + offset < tile_ends[probe_indices]
        ]
    ):
        candidates = probe_indices[
            components[probe_indices] != components[probe_indices + offset]
        ]
        if len(matches := candidates[is_similar(candidates, candidates + offset)]):
            parents = _union_pairs(parents, labels[matches], labels[matches + offset])
            components = parents[labels]
        offset += 1
    children = np.flatnonzero(parents != np.arange(len(parents)))
    return pa.record_batch(
        {
            "node": encoded_roots.dictionary.take(children),
            "root": encoded_roots.dictionary.take(parents[children]),
        }
    )


def _union_pairs(
    parents: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge pairs with vectorized union-find. `parents` is fully path-compressed on both input and output."""
    while (parents[left] != parents[right]).any():
        left, right = parents[left], parents[right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return parents
