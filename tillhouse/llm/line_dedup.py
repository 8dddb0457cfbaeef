"""Deduplicate multi-line blocks across a corpus using only column expressions.

Each text is split at the local minima of a rolling hash over its line hashes (Bjørner, Blass and
Gurevich, "Content-dependent chunking for differential compression", 2010). A chunk boundary depends
only on the few surrounding lines, so a block is split the same way wherever it appears.

Chunking alone misses short blocks, the edges of long blocks, and runs of identical lines, which have no
local minimum. Every line pair is therefore compared too: two consecutive non-blank lines, plus any blank
lines between them. Pairs cover a duplicate block from its first non-blank line to its last, regardless
of the chunk boundaries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import evaluate_once
from tillhouse.llm.carrying import (
    ColumnPacker,
    join_on_document_key,
    find_first_occurrences,
    document_key,
)

# Blocks with fewer non-blank lines than this are never removed.
MIN_LINES = 2


def remove_repeated_chunks(
    documents: DataFrame,
    window_size: int = 2,
    drop_emptied: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all but the first occurrence of each multi-line block, and add `removed_lines`.

    `window_size` is the number of lines covered by the rolling hash. Chunks average three lines. Hashes
    only identify candidate duplicates, which are then compared byte for byte. A block that overlaps its
    first occurrence is not a duplicate, so a long run of identical lines keeps its first two.

    Occurrences are ordered by id (nulls last), then by position in the text; ties on id are broken by a
    row hash. Fully identical rows are treated as one document and get the same result. Null and empty
    texts are unchanged. Every row is returned, unless `drop_emptied` is set and deduplication leaves its
    text blank. Runtime is linear in text length, and empty input yields empty output. Other columns are
    preserved, but an existing `removed_lines` column is overwritten.
    """
    packer = ColumnPacker(documents, id=id_column, text=text_column)
    blocks = extract_line_blocks(F.col("text"), window_size)

    blocks_df = packer.rows.select(*document_key(), "text").select(
        "seniority", "variant", F.inline(blocks)
    )
    hashed_df = blocks_df.withColumn("hash", _chunk_hash(F.col("content")))
    unique_blocks_df = find_first_occurrences(
        hashed_df, "hash", sole=True
    ).withColumnRenamed("places", "sole")

    # Both downstream steps reuse this join, so Spark shuffles the texts only once.
    joined_df = join_on_document_key(packer.rows, unique_blocks_df)
    candidate_blocks = evaluate_once(
        blocks, lambda all_blocks: _blocks_except(all_blocks, F.col("sole"))
    )
    candidates_df = joined_df.select(*document_key(), "text", "sole").select(
        "seniority", "variant", F.inline(candidate_blocks)
    )
    verified_df = join_on_document_key(
        joined_df, find_first_occurrences(candidates_df, "content")
    )

    # Emit the result through a generator so that filtering on it does not recompute it.
    deduplicated_df = verified_df.select(
        "id",
        "carried",
        F.inline(F.transform(F.array(blocks), _remove_duplicate_blocks)),
    )
    if drop_emptied:
        deduplicated_df = deduplicated_df.filter(
            (F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")
        )
    return packer.restore(deduplicated_df, "removed_lines")


def extract_line_blocks(text: Column, window_size: int = 2) -> Column:
    """Return the blocks to compare as an array of (place, line_numbers, content): line pairs in order, then chunks."""

    def build_blocks(lines: Column) -> Column:
        def find_line_ranges(filled: Column) -> Column:
            chunks = F.filter(
                _content_defined_chunks(lines, window_size),
                lambda chunk: evaluate_once(
                    _take_at_indices(filled, chunk), _exceeds_pair
                ),
            )
            return F.concat(_pairs(filled), chunks)

        def to_block_struct(line_numbers: Column, index: Column) -> Column:
            content = F.concat_ws("\n", _take_at_indices(lines, line_numbers))
            return F.struct(
                index.alias("place"),
                line_numbers.alias("line_numbers"),
                content.alias("content"),
            )

        non_blank_mask = F.transform(
            lines, lambda line: F.btrim(line, F.lit(" \t\r")) != ""
        )
        return F.transform(
            evaluate_once(non_blank_mask, find_line_ranges), to_block_struct
        )

    return evaluate_once(F.split(text, "\n"), build_blocks)


def _content_defined_chunks(lines: Column, window_size: int) -> Column:
    """Return the line numbers of each content-defined chunk."""

    def split_at_bounds(bounds: Column) -> Column:
        return F.transform(
            F.slice(bounds, 2, F.size(bounds)),
            lambda end, index: F.sequence(bounds[index], end - 1),
        )

    rolling_hashes = evaluate_once(
        F.transform(lines, lambda line: F.xxhash64(line)),
        lambda hashes: _rolling_hash(hashes, window_size),
    )
    return evaluate_once(evaluate_once(rolling_hashes, _bounds), split_at_bounds)


def _pairs(filled: Column) -> Column:
    """Return the line numbers from each non-blank line through the next, given the non-blank mask `filled`."""

    def pair_consecutive(endpoints: Column) -> Column:
        return F.transform(
            F.slice(endpoints, 2, F.size(endpoints)),
            lambda end, index: F.sequence(endpoints[index], end),
        )

    return evaluate_once(
        F.filter(_array_indices(filled), lambda index: filled[index]), pair_consecutive
    )


def _exceeds_pair(filled: Column) -> Column:
    """Check whether a chunk contains a line pair plus at least one more line.

    A chunk that is exactly one pair would be listed twice and treated as a duplicate of itself.
    """
    non_blank_count = F.size(F.array_remove(filled, False))
    return (non_blank_count > MIN_LINES) | (
        (non_blank_count == MIN_LINES) & ~(filled[0] & F.element_at(filled, -1))
    )


def _rolling_hash(hashes: Column, window_size: int) -> Column:
    """At each line, compute the cyclic polynomial hash of the last `window_size` line hashes, each rotated by its lag."""

    def rotate_left(value: Column, bits: int) -> Column:
        return F.shiftleft(value, bits).bitwiseOR(
            F.shiftrightunsigned(value, 64 - bits)
        )

    def hash_window(current_hash: Column, index: Column) -> Column:
        previous_hashes = (
            rotate_left(F.coalesce(F.get(hashes, index - lag), F.lit(0)), lag)
            for lag in range(1, window_size)
        )
        return reduce(
            lambda acc, value: acc.bitwiseXOR(value), previous_hashes, current_hash
        )

    return F.transform(hashes, hash_window)


def _bounds(rolling: Column) -> Column:
    """Return each chunk's start index, followed by the line count. No split produces a single-line chunk."""

    def find_boundary(value: Column, index: Column) -> Column:
        is_minimum = (value < F.get(rolling, index - 1)) & (
            value < F.get(rolling, index + 1)
        )
        return F.when(is_minimum & (index + 2 < F.size(rolling)), index + 1)

    return F.concat(
        F.array(F.lit(0)),
        F.filter(F.transform(rolling, find_boundary), F.isnotnull),
        F.array(F.size(rolling)),
    )


def _chunk_hash(content: Column) -> Column:
    return F.xxhash64(content)


def _blocks_except(blocks: Column, *index_arrays: Column) -> Column:
    excluded_indices = F.concat(
        *(F.coalesce(indices, F.array()) for indices in index_arrays)
    )
    return _take_at_indices(blocks, F.array_except(blocks["place"], excluded_indices))


def _overlapping_copies(blocks: Column, first_indices: Column) -> Column:
    """Return the indices of blocks that share a line with their own first occurrence.

    Only the pair immediately after a first occurrence can overlap it.
    """

    def overlaps_first(index: Column) -> Column:
        first_block = blocks[index - 1]
        next_block = F.get(blocks, index)
        shares_line = next_block["line_numbers"][0] == F.element_at(
            first_block["line_numbers"], -1
        )
        return shares_line & (next_block["content"] == first_block["content"])

    return F.filter(F.transform(first_indices, lambda index: index + 1), overlaps_first)


def _remove_duplicate_blocks(blocks: Column) -> Column:
    first_indices = F.col("places")
    duplicates = _blocks_except(
        blocks, F.col("sole"), first_indices, _overlapping_copies(blocks, first_indices)
    )

    def remove_lines(lines: Column) -> Column:
        def build_result(retained_indices: Column) -> Column:
            removed_count = F.coalesce(
                F.size(lines) - F.size(retained_indices), F.lit(0)
            ).cast("bigint")
            return F.struct(
                F.array_join(_take_at_indices(lines, retained_indices), "\n").alias(
                    "text"
                ),
                removed_count.alias("removed_lines"),
            )

        return evaluate_once(
            F.array_except(
                _array_indices(lines), F.flatten(duplicates["line_numbers"])
            ),
            build_result,
        )

    return evaluate_once(F.split("text", "\n"), remove_lines)


def _array_indices(items: Column) -> Column:
    return F.transform(items, lambda _, index: index)


def _take_at_indices(items: Column, indices: Column) -> Column:
    """Return the elements at `indices`. Unlike `slice`, this has no cost for unselected elements."""
    return F.transform(indices, lambda index: items[index])
