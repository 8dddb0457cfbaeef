"""An exact self-join on edit distance that avoids all-pairs comparison within a block."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import to_struct
from tillhouse.operators.joins import lookup_join, two_sided_skew_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

# The number of deletion variants grows polynomially with length, so longer strings are matched by segment.
MAX_VARIANT_LENGTH = 40

_SIDES = ("left", "right")


def find_similar_pairs(
    df: DataFrame,
    key: str,
    blocking_keys: Sequence[str],
    fields: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Find all pairs of rows with equal `blocking_keys` whose `fields` are at most `max_distance` edits apart in total.

    Returns (<key>_a, <key>_b, distance) with the smaller key first. Rows with a null blocking key or
    field are ignored. The search runs on distinct strings: those with no possible match are pruned,
    and the rest become candidate pairs only if they share a deletion variant or, for long strings,
    a segment. Hashes are used only to generate candidates; each pair is verified against the
    actual values.
    """
    columns = [*blocking_keys, *fields]
    records = df.dropna(subset=columns).select(
        F.xxhash64(*columns).alias("spelling"), key, *columns
    )
    records = materialize(records, "spellings")
    text = F.concat_ws("\n", *fields).alias("text")
    strings = records.groupBy(
        "spelling", F.xxhash64(*blocking_keys).alias("block"), text
    ).count()

    signatures = materialize(
        _with_shared_segments(strings.drop("count"), max_distance), "segments"
    )
    short_strings = signatures.filter(
        F.length("text") <= MAX_VARIANT_LENGTH + max_distance
    ).drop("segment")
    long_strings = signatures.filter(F.length("text") > MAX_VARIANT_LENGTH)
    fuzzy_pairs = _match_by_deletion_variant(short_strings, max_distance).union(
        _match_by_segment(long_strings, max_distance)
    )
    exact_pairs = strings.filter("count > 1").selectExpr(
        "spelling AS left", "spelling AS right"
    )
    pairs = materialize(fuzzy_pairs.unionByName(exact_pairs).distinct(), "spellings")
    for side, alias in (("left", "a"), ("right", "b")):
        side_records = records.select(
            F.col("spelling").alias(side), to_struct([key, *columns]).alias(alias)
        )
        pairs = two_sided_skew_join(side_records, pairs, side)

    distance = " + ".join(f"levenshtein(a.{name}, b.{name})" for name in fields)
    return (
        pairs.filter(f"left != right OR a.{key} < b.{key}")
        .filter(" AND ".join(f"a.{name} = b.{name}" for name in blocking_keys))
        .selectExpr(
            f"least(a.{key}, b.{key}) AS {key}_a",
            f"greatest(a.{key}, b.{key}) AS {key}_b",
            f"{distance} AS distance",
        )
        .filter(F.col("distance") <= max_distance)
    )


def _with_shared_segments(strings: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per string and `segment` shared with another string, using counts rather than a self-join.

    If the shorter of two similar strings is split into `max_edits` + 1 segments, one of them appears
    unchanged at nearly the same position in the other (Li et al., "Pass-Join", 2011).
    """
    segments = [
        _hash_segment(index, max_edits + 1, length_diff, shift)
        for length_diff in range(max_edits + 1)
        for index in range(max_edits + 1)
        for shift in range(
            max(-index, length_diff - max_edits + index),
            min(index, length_diff + max_edits - index) + 1,
        )
    ]
    signatures = strings.select(
        "*", F.explode(F.array_distinct(F.array(*segments))).alias("segment")
    )
    shared_segments = materialize(
        signatures.groupBy("segment").count().filter("count > 1").select("segment"),
        "segments",
    )
    return lookup_join(signatures, shared_segments, "segment", "left_semi")


def _hash_segment(
    index: int, num_segments: int, length_diff: int, shift: int
) -> Column:
    """Hash the substring that aligns, at offset `shift`, with a segment of a string `length_diff` characters shorter."""
    length = f"(length(text) - {length_diff})"
    start, end = (
        f"CAST({length} * {boundary} DIV {num_segments} AS int)"
        for boundary in (index, index + 1)
    )
    return F.expr(
        f"xxhash64(block, {length}, {index}, substring(text, {start} + {shift + 1}, {end} - {start}))"
    )


def _match_by_segment(signatures: DataFrame, max_edits: int) -> DataFrame:
    """Return (left, right) pairs of distinct strings that share a segment and are within `max_edits` of each other."""
    left, right = (
        signatures.selectExpr("segment", f"spelling AS {side}", f"text AS {side}_text")
        for side in _SIDES
    )
    is_similar = F.levenshtein("left_text", "right_text", max_edits) >= 0
    return (
        two_sided_skew_join(left, right, "segment")
        .filter((F.col("left") < F.col("right")) & is_similar)
        .select(*_SIDES)
    )


def _match_by_deletion_variant(strings: DataFrame, max_edits: int) -> DataFrame:
    """Return (left, right) pairs of distinct strings that are equal after up to `max_edits` deletions from each."""
    # Each string explodes into hundreds of variants, so repartition even a small input across all partitions.
    variants = (
        strings.repartition(get_shuffle_partitions(strings), "spelling")
        .distinct()
        .withColumn("cut", F.lit(1))
    )
    for _ in range(max_edits):
        # Deleting just past the end is a no-op. Deletion positions are non-decreasing.
        variants = variants.withColumn(
            "cut", F.explode(F.sequence("cut", F.length("text") + 1))
        )
        variants = variants.withColumn("text", F.overlay("text", F.lit(""), "cut", 1))
    # Deduplicate, since deleting any character from a run of repeats gives the same variant.
    variants = variants.select(F.xxhash64("block", "text"), "spelling").distinct()
    # Spark's size estimate ignores the explode, so without the merge hint it might broadcast the variants.
    pairs = variants.toDF("variant", "left").join(
        variants.toDF("variant", "right").hint("merge"), "variant"
    )
    return pairs.filter("left < right").select("left", "right")
