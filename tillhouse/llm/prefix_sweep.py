"""A sort-merge range join of keys to their prefixes, using only column expressions.

Keys that share a prefix form a contiguous interval, and these intervals are either nested or disjoint.
A sweep in key order pushes each prefix onto a stack at the start of its interval and pops it at the
end, so at any key the stack holds exactly that key's prefixes. The key space is range-partitioned and
swept in parallel, with each prefix replicated to every range that its interval overlaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.key_ranges import (
    MAX_KEY_SENTINEL,
    compute_range_bounds,
    find_range_index,
)


def join_prefixes(
    points: DataFrame, prefixes: DataFrame, longest_only: bool = False
) -> DataFrame:
    """Return a (point, prefix) row for every prefix that matches a point's key, or only for the longest match.

    `points` has the columns `key` and `point`, and `prefixes` has `key` and `prefix`. Keys must be
    non-null strings, unique within each input. Both inputs are scanned three times, so materialize them first.
    """
    points, prefixes = (
        df.withColumn("key", F.col("key").cast("binary")) for df in (points, prefixes)
    )
    bounds = compute_range_bounds(points.select("key").union(prefixes.select("key")))
    start = F.col("key")
    end = F.concat("key", F.lit(MAX_KEY_SENTINEL))

    point_events = points.select(
        find_range_index(start, bounds).alias("range"),
        "key",
        F.lit(0).alias("step"),
        "point",
    )
    replicated = prefixes.withColumn(
        "range",
        F.explode(
            F.sequence(find_range_index(start, bounds), find_range_index(end, bounds))
        ),
    )
    prefix_events = replicated.select(
        "range", "prefix", F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1))
    )
    events = point_events.unionByName(
        prefix_events.toDF("range", "prefix", "key", "step"), allowMissingColumns=True
    )

    running_window = Window.orderBy("key", F.desc("step")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partitioned = events.repartitionById(len(bounds) + 1, "range")
    partitioned = partitioned.withColumn(
        "height", F.sum("step").over(running_window.partitionBy("range"))
    )
    # A push writes to the top slot of the stack. A point reads the latest prefix written to each slot.
    min_slot = F.when((F.col("step") == 0) & F.lit(not longest_only), 1).otherwise(
        F.col("height")
    )
    slots = partitioned.filter("step >= 0 AND height > 0").withColumn(
        "slot", F.explode(F.sequence(min_slot, "height"))
    )
    active_prefix = F.last("prefix", ignorenulls=True).over(
        running_window.partitionBy("range", "slot")
    )
    return (
        slots.withColumn("prefix", active_prefix)
        .filter("step = 0")
        .select("point", "prefix")
    )
