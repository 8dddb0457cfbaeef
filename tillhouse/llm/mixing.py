"""Resample data sources to target mixture weights using entropy balancing.

Each document gets a sampling rate: its expected number of copies in the mix. Rates stay as close to one,
in relative entropy, as the per-source word targets and the copy limit allow (Hainmueller,
"Entropy Balancing for Causal Effects", 2012). They have the form `min(limit, exp(tilt * size))`, with
one exponential tilt per source, solved by Newton's method on the dual. As a result, an upsampled source
repeats its long documents first, and a downsampled source drops them first.

All per-source state is kept in DataFrames, so there is no limit on the number of sources.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import collection_literal
from tillhouse.llm.carrying import ColumnPacker
from tillhouse.llm.key_ranges import (
    MAX_KEY_SENTINEL,
    compute_range_bounds,
    find_range_index,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sequences import BlockedWindow
from tillhouse.storage.scratch import Materializer, materialize, working_tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Relative tolerance between a source's expected word count and its target. Rounding absorbs the remaining error.
TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100

# Decimal sums do not depend on summation order, so reruns give identical results.
_EXACT_DECIMAL_TYPE = "decimal(38, 9)"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `budget` times the corpus word count, with at most `max_copies` copies per document."""

    budget: float = 1.5
    max_copies: int = 2
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self):
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "budget must not be negative, and max_copies must be at least 1"
            )


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return (source, weight), assigning `weights` round-robin to sources in code point order, nulls last.

    Sources are numbered within key ranges to avoid sorting them all in a single task.
    """
    sources = (
        ColumnPacker(documents, source=source_column).rows.select("source").distinct()
    )
    sort_key = F.coalesce(
        F.col("source").cast("string").cast("binary"), F.lit(MAX_KEY_SENTINEL)
    )
    sources = materialize(sources.withColumn("key", sort_key), "sources")
    window = BlockedWindow(
        [],
        "key",
        find_range_index(F.col("key"), compute_range_bounds(sources.select("key"))),
    )
    weight = collection_literal(list(weights), "array<double>")[
        (F.col("place") - 1) % len(weights)
    ]
    return window.numbered(sources, "place").select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Adds `size` (word count), the per-source `source_size` and `target`, `rate`, `copies`, and `taken`
    (words contributed to the mix).

    `weights` has `source` and `weight` columns, and the budget is allocated in proportion to weight. Each
    target is capped at `max_copies` times the source size, and the excess is redistributed to other sources.
    `copies` is `rate` randomly rounded, such that a source misses its target by at most half of one of
    its documents.

    A null source is treated like any other. Sources without a positive weight get no copies, and multiple
    weights for a source are summed. Null texts and texts with no words have size 0 and no copies; long
    texts are not truncated. Rows with the same id and text are rounded together, so reruns are
    deterministic. Every row is returned, and empty input yields empty output. Other columns are
    preserved unless an output column has the same name.
    """
    packer, plan_df = _build_mix_plan(documents, weights, config)
    plan_df = plan_df.withColumn("taken", F.col("copies") * F.col("size"))
    return packer.restore(
        plan_df, "size", "source_size", "target", "rate", "copies", "taken"
    )


def mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row unchanged, repeated according to the `copies` computed by `plan_mix`."""
    packer, plan_df = _build_mix_plan(documents, weights, config)
    return packer.restore(
        plan_df.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
    )


def _build_mix_plan(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[ColumnPacker, DataFrame]:
    packer = ColumnPacker(
        documents,
        id=config.id_column,
        text=config.text_column,
        source=config.source_column,
    )
    join_key = F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    )
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("bigint")
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "id", "text"), 12) + 0.5
    ) / 2**52
    prepared_df = packer.rows.withColumns(
        {"key": join_key, "size": word_count, "draw": uniform_draw}
    )
    weights = weights.groupBy(join_key.alias("key")).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )

    with working_tables(documents.sparkSession, "mix") as store:
        doc_sizes = store(prepared_df.select("key", "size", "draw"))
        histogram = store(
            doc_sizes.groupBy("key", "size").agg(F.count("*").alias("documents"))
        )
        sources = histogram.groupBy("key").agg(
            F.expr("sum(size * documents) AS source_size"),
            F.expr("ceil(sqrt(sum(documents))) AS slots"),
        )
        sources = _with_targets(
            store(sources.join(weights, "key", "left").fillna({"weight": 0.0})), config
        )
        sources = _with_tilts(sources, histogram, config.max_copies, store)
        sources = materialize(
            _with_cutoffs(sources, doc_sizes, config.max_copies, store)
        )

    rates_df = _with_sampling_rates(
        lookup_join(prepared_df, sources, "key", "left", scatter_by=["id"]),
        config.max_copies,
    )
    within_cutoff = (F.col("slot") < F.col("last_slot")) | (
        F.col("priority") <= F.col("cutoff")
    )
    extra_copy = F.when((F.col("rate") > F.col("whole")) & within_cutoff, 1).otherwise(
        0
    )
    return packer, rates_df.withColumn("copies", F.col("whole") + extra_copy)


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` word count by water-filling.

    Increases the words per unit of weight until the budget is allocated or every source reaches its cap.
    """
    weight = F.greatest("weight", F.lit(0.0))
    max_words = F.col("source_size") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= max_words)
        remaining_budget = config.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        (next_estimate,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words.cast("double"))
            ).drop("weight")
        words_per_weight = next_estimate


def _with_tilts(
    sources: DataFrame, histogram: DataFrame, max_copies: int, store: Materializer
) -> DataFrame:
    """Solve for each source's `tilt` using Newton's method on the dual.

    The gradient is the expected word count minus the target, and the Hessian is diagonal. Each iteration
    is one aggregation over the document counts per source and size. Falls back to bisection when a
    Newton step would leave the bracketing interval.
    """
    target = F.col("target")
    source_size = F.col("source_size")
    tilt = F.col("tilt")
    residual = F.col("gap")
    is_excluded = target <= 0
    is_capped = target >= source_size * max_copies
    state = sources.withColumns(
        {
            "tilt": F.when(is_excluded, -math.inf)
            .when(is_capped, math.inf)
            .otherwise(0.0),
            "low": F.least(F.log(F.try_divide(target, source_size)), F.lit(0.0)),
            "high": F.lit(math.log(max_copies)),
            "settled": is_excluded | is_capped,
        }
    )
    expected_words = F.col("documents") * F.col("size") * _sampling_rate(max_copies)
    hessian_term = F.when(
        _sampling_rate(max_copies) < max_copies, expected_words * F.col("size")
    )
    expected_total, hessian = (
        F.sum(term.cast(_EXACT_DECIMAL_TYPE)).cast("double")
        for term in (expected_words, hessian_term)
    )
    newton_tilt = tilt - F.try_divide(residual, "hessian")
    for _ in range(MAX_NEWTON_STEPS):
        grouped = histogram.join(state, "key").groupBy(*state.columns)
        bracketed_df = grouped.agg(
            (expected_total - target).alias("gap"), hessian.alias("hessian")
        ).withColumns(
            {
                "low": F.when(residual < 0, tilt).otherwise(F.col("low")),
                "high": F.when(residual > 0, tilt).otherwise(F.col("high")),
                "settled": F.col("settled")
                | (F.abs(residual) <= TOLERANCE * F.greatest(target, F.lit(1000.0))),
            }
        )
        next_tilt = F.when(F.col("settled"), tilt).when(
            newton_tilt.between(F.col("low"), F.col("high")), newton_tilt
        )
        state = store(
            bracketed_df.withColumn(
                "tilt", next_tilt.otherwise(F.expr("(low + high) / 2"))
            ).select(*state.columns)
        )
        if state.filter("NOT settled").isEmpty():
            return state.drop("low", "high", "settled")
    raise ArithmeticError(f"the tilts did not settle in {MAX_NEWTON_STEPS} steps")


def _with_cutoffs(
    sources: DataFrame, doc_sizes: DataFrame, max_copies: int, store: Materializer
) -> DataFrame:
    """Add the priority cutoff for rounding rates up that brings each source's word count closest to its target.

    To avoid fully sorting a source of n documents, word counts are aggregated into about sqrt(n) priority
    buckets (`slot`), and only the bucket that contains the target is sorted.
    """
    source_window = Window.partitionBy("key")
    eligible_words = F.col("offered")
    eligible_words_agg = F.sum(
        F.when(F.col("rate") > F.col("whole"), F.col("size")).otherwise(0)
    ).alias("offered")

    buckets = _with_sampling_rates(
        lookup_join(doc_sizes, sources, "key"), max_copies
    ).groupBy("key", "target", "slot")
    buckets = buckets.agg(eligible_words_agg, F.expr("sum(whole * size) AS certain"))
    preceding_words = (
        F.sum(eligible_words).over(source_window.orderBy("slot")) - eligible_words
    )
    buckets = buckets.withColumn(
        "lacking",
        F.col("target") - F.sum("certain").over(source_window) - preceding_words,
    )
    boundary_buckets = buckets.filter("lacking >= 0 AND offered > 0").groupBy("key")
    boundary_buckets = boundary_buckets.agg(
        F.max("slot").alias("last_slot"), F.min("lacking").alias("lacking")
    )
    sources = store(sources.join(boundary_buckets, "key", "left"))

    candidates = _with_sampling_rates(
        lookup_join(doc_sizes, sources, "key"), max_copies
    ).filter("slot = last_slot AND rate > whole")
    candidates = candidates.groupBy("key", "lacking", "priority").agg(
        eligible_words_agg
    )
    candidates = candidates.withColumn(
        "midpoint",
        F.sum(eligible_words).over(source_window.orderBy("priority"))
        - eligible_words / 2,
    )
    cutoffs = (
        candidates.filter("midpoint <= lacking")
        .groupBy("key")
        .agg(F.max("priority").alias("cutoff"))
    )
    return sources.join(cutoffs, "key", "left").drop("lacking")


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


def _with_sampling_rates(df: DataFrame, max_copies: int) -> DataFrame:
    """Add `rate`, its integer part `whole`, the `priority` for an extra copy, and the priority bucket `slot`.

    Priorities follow Pareto sampling: the probability of a priority below 0.5 equals the rate's fractional part.
    """
    rates_df = df.withColumn("rate", _sampling_rate(max_copies)).withColumn(
        "whole", F.floor("rate")
    )
    fraction = F.col("rate") - F.col("whole")
    uniform_draw = F.col("draw")
    round_down_weight = uniform_draw * (1 - fraction)
    round_up_weight = fraction * (1 - uniform_draw)
    rates_df = rates_df.withColumn(
        "priority", round_down_weight / (round_down_weight + round_up_weight)
    )
    return rates_df.withColumn("slot", F.floor(F.col("priority") * F.col("slots")))
