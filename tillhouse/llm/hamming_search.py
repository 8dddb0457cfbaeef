"""Exact nearest-neighbour search over binary codes, using multi-index hashing.

Codes are split into m segments, and every row is indexed under each of them. A code within m * r + s
bits of a query is within r bits of it in one of the first s + 1 segments, or within r - 1 in one of
the others (Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index
Hashing", 2014). Each pass therefore increases the radius r by one, and a query is complete as soon as
its probes cover the distance to its kth neighbour.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, to_column
from tillhouse.llm.carrying import ColumnPacker
from tillhouse.operators.joins import SALTS_PER_PARTITION, lookup_join, salted_join
from tillhouse.operators.skew import KeyFrequencies
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import Materializer, materialize, working_tables

_WORD_BITS = 64
# An index key stores the segment's value in this many low bits, with the segment number above them.
_MAX_SEGMENT_BITS = 48
# Keys with at most this many entries are not worth salting.
_SMALL_ENTRY_COUNT = 32

# The half-open bit range [start, end) of each segment.
Spans = list[tuple[int, int]]


def sign_code(vector: ColumnOrName, bits: int) -> Column:
    """Binarise a vector into an array of 64-bit words, setting bit i if component i is positive.

    Missing, null and NaN components map to 0. A null vector produces a null code.
    """
    vector = to_column(vector)

    def pack_word(start: int) -> Column:
        def append_bit(code: Column, index: Column) -> Column:
            is_positive = F.nanvl(F.get(vector, index).cast("double"), F.lit(0.0)) > 0
            return F.shiftleft(code, 1).bitwiseOR(F.when(is_positive, 1).otherwise(0))

        return F.aggregate(
            F.sequence(F.lit(min(start + _WORD_BITS, bits) - 1), F.lit(start)),
            F.lit(0).cast("bigint"),
            append_bit,
        )

    return F.when(
        vector.isNotNull(), F.array(*map(pack_word, range(0, bits, _WORD_BITS)))
    )


def nearest_codes(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bits: int = 64,
    segments: int | None = None,
    id_column: str = "vec_id",
    code_column: str = "code",
) -> DataFrame:
    """Return (query_id, rank, neighbour_id, distance) for each query's `k` nearest items by Hamming distance.

    Both inputs need an id and a code in the `sign_code` format. Only the first `bits` bits are compared,
    and missing words count as zero. By default, `segments` is chosen to give about log2(items) bits each.

    Ties are broken by the smaller id. A query that is also an item matches itself. If there are fewer
    than `k` items, all are returned, so an empty table gives no rows. Rows with a null id or code are
    dropped, duplicate rows count once, and other columns are ignored.
    """
    if k < 1 or bits < 1:
        raise ValueError("k and bits must be positive")
    items, queries = (
        _normalize_codes(df, bits, id_column, code_column) for df in (items, queries)
    )
    with working_tables(items.sparkSession, "search") as store:
        # Among items with the same code, only the k smallest ids can appear in any result.
        ids_by_code = store(
            _top_k_per_key(items, k, "code", "id")
            .groupBy("code")
            .agg(F.collect_list("id").alias("ids"))
        )
        queries = store(queries.distinct())
        hits_by_code = _search(
            ids_by_code, queries.select("code").distinct(), k, bits, segments, store
        )
        join_key = F.col("code").cast("string")
        hits_by_query = lookup_join(
            queries.select("id", join_key),
            hits_by_code.select(join_key, "hits"),
            "code",
        )
        exploded = hits_by_query.selectExpr(
            "id AS query_id", "posexplode(hits) AS (place, hit)"
        )
        return materialize(
            exploded.selectExpr(
                "query_id",
                "place + 1 AS rank",
                "hit.id AS neighbour_id",
                "hit.distance",
            )
        )


def _search(
    ids_by_code: DataFrame,
    query_codes: DataFrame,
    k: int,
    bits: int,
    segments: int | None,
    store: Materializer,
) -> DataFrame:
    """Find each query code's nearest neighbours (`hits`) among the distinct item codes and their `ids`."""
    num_codes, num_ids = ids_by_code.selectExpr(
        "count(*)", "coalesce(sum(size(ids)), 0)"
    ).first()
    empty_hits = F.array().cast("array<struct<distance: int, id: bigint>>")
    searching = query_codes.withColumns({"hits": empty_hits, "reach": F.lit(bits)})
    if not num_codes:
        return searching

    spans = _segment_spans(
        bits, segments or math.ceil(bits / math.log2(max(num_codes, 4)))
    )
    index_entries = ids_by_code.select(
        F.col("code").alias("other"), "ids", F.inline(_segment_keys(spans))
    )
    index = store(index_entries.drop("segment", "width"))
    hot_keys = _find_hot_keys(index, num_codes * len(spans))
    distance = sum(
        F.bit_count(F.expr(f"code[{word}] ^ other[{word}]"))
        for word in range(math.ceil(bits / _WORD_BITS))
    )
    is_hit = (distance <= F.col("reach")) & (
        F.col("step") == _first_matching_step(spans)
    )

    completed = searching.limit(0)
    for radius in itertools.count():
        # Force a sort-merge join: Spark's size estimate ignores the probe fan-out and could trigger a broadcast.
        probes = _probes(searching, spans, radius).hint("merge")
        matches = salted_join(
            index, probes, "key", "inner", hot_keys, scatter_by=["other"]
        ).filter(is_hit)
        hits = matches.withColumn("id", F.explode("ids")).select(
            "code", F.struct(distance.alias("distance"), "id")
        )
        previous_hits = searching.select("code", F.explode_outer("hits").alias("hit"))
        top_hits = store(_best(previous_hits.union(hits), min(k, num_ids), bits))
        is_complete = F.col("reach") < len(spans) * (radius + 1)
        completed = completed.union(top_hits.filter(is_complete))
        searching = top_hits.filter(~is_complete)
        if searching.isEmpty():
            return completed


def _find_hot_keys(index: DataFrame, num_entries: int) -> KeyFrequencies:
    """Find keys larger than an average shuffle partition. There are always fewer such keys than partitions.

    Each gets one salt per partition's worth of entries. Any extra salt would replicate its probes and emit k more hits each.
    """
    key_counts = (
        index.groupBy("key")
        .count()
        .filter(
            F.col("count")
            > max(num_entries / get_shuffle_partitions(index), _SMALL_ENTRY_COUNT)
        )
    )
    return {
        key: count / num_entries / SALTS_PER_PARTITION
        for key, count in key_counts.collect()
    }


def _normalize_codes(
    df: DataFrame, bits: int, id_column: str, code_column: str
) -> DataFrame:
    """Return non-null (id, code) rows, with each code zero-padded or truncated to `bits` bits."""
    words = [
        F.expr(
            f"coalesce(get(code, {start // _WORD_BITS}), 0) & shiftrightunsigned(-1L, {max(start + _WORD_BITS - bits, 0)})"
        )
        for start in range(0, bits, _WORD_BITS)
    ]
    valid_df = ColumnPacker(df, id=id_column, code=code_column).rows.dropna(
        subset=["id", "code"]
    )
    return valid_df.select(F.col("id").cast("bigint"), F.array(*words).alias("code"))


def _segment_spans(bits: int, segments: int) -> Spans:
    segments = min(max(segments, math.ceil(bits / _MAX_SEGMENT_BITS)), bits)
    return list(itertools.pairwise(bits * i // segments for i in range(segments + 1)))


def _segment_sql(code: str, start: int, end: int) -> str:
    """Build a SQL expression that extracts bits [start, end) of a code."""
    word, shift = divmod(start, _WORD_BITS)
    expr = f"shiftrightunsigned({code}[{word}], {shift})"
    if shift + end - start > _WORD_BITS:
        expr += f" | shiftleft({code}[{word + 1}], {_WORD_BITS - shift})"
    return f"(({expr}) & {(1 << end - start) - 1}L)"


def _segment_keys(spans: Spans) -> Column:
    """Return an array with a (segment, width, key) struct for each segment of `code`."""
    entries = (
        f"({i}, {end - start}, {_segment_sql('code', start, end)} | {i << _MAX_SEGMENT_BITS}L)"
        for i, (start, end) in enumerate(spans)
    )
    return F.expr(f"array({', '.join(entries)})").cast(
        "array<struct<segment: int, width: int, key: bigint>>"
    )


def _first_matching_step(spans: Spans) -> Column:
    """Return the first search `step` at which `code` matches `other`. Only that step emits the pair, to avoid duplicates."""
    steps = (
        f"bit_count({_segment_sql('code', *span)} ^ {_segment_sql('other', *span)}) * {len(spans)} + {i}"
        for i, span in enumerate(spans)
    )
    return F.expr(f"array_min(array({', '.join(steps)}))")


def _probes(searching: DataFrame, spans: Spans, radius: int) -> DataFrame:
    """Generate probe keys exactly `radius` bits from each query's segment keys, skipping steps beyond its `reach`.

    Once a probe's `step` completes, every code within that many bits has been found.
    """
    queries = searching.select("code", "reach").repartition(
        get_shuffle_partitions(searching), "code"
    )
    probes = queries.select("*", F.inline(_segment_keys(spans)), F.lit(-1).alias("bit"))
    probes = probes.withColumn("step", len(spans) * radius + F.col("segment"))
    probes = probes.filter(
        (F.col("step") <= F.col("reach")) & (F.col("width") >= radius)
    )
    for remaining_flips in range(radius, 0, -1):
        probes = probes.withColumn(
            "bit",
            F.explode(F.sequence(F.col("bit") + 1, F.col("width") - remaining_flips)),
        )
        probes = probes.withColumn("key", F.expr("key ^ shiftleft(1L, bit)"))
    return probes.select("key", "code", "reach", "step")


def _best(hits: DataFrame, k: int, bits: int) -> DataFrame:
    """Return each query code's sorted top-k `hits` and `reach`, the maximum distance that can still enter the top k."""
    top_hits = (
        _top_k_per_key(hits, k, "code", "hit")
        .groupBy("code")
        .agg(F.sort_array(F.collect_list("hit")).alias("hits"))
    )
    return top_hits.withColumn(
        "reach", F.coalesce(F.get("hits", k - 1)["distance"], F.lit(bits))
    )


def _top_k_per_key(df: DataFrame, k: int, key: str, order: str) -> DataFrame:
    """Return the first `k` distinct rows per key. Spark applies the limit in each task before the shuffle."""
    rank = F.dense_rank().over(Window.partitionBy(key).orderBy(F.asc_nulls_last(order)))
    return (
        df.withColumn("place", rank)
        .filter(F.col("place") <= k)
        .drop("place")
        .distinct()
    )
