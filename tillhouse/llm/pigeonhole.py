"""Query planning for an all-pairs Hamming distance search over 64-bit codes.

The bits are split into partitions, each with a threshold of at least -1. If the sum of (threshold + 1)
over all partitions exceeds the maximum distance, any two codes within that distance are within the
threshold of at least one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018).
Every such plan finds all pairs, so cost estimates affect only performance, not correctness.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 64


@dataclass(frozen=True)
class BitPartition:
    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return _bit_mask(self.bits)

    def flips(self) -> list[int]:
        """Return every XOR mask that flips at most `threshold` of the partition's bits."""
        return [
            _bit_mask(bits)
            for count in range(self.threshold + 1)
            for bits in combinations(self.bits, count)
        ]


def bit_products(codes: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of the bits in a single column of codes, with bits encoded as -1 and 1.

    A constant 1 bit is appended, so the last row holds the per-bit sums followed by the row count.
    """

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1), np.int64)
        for batch in batches:
            signs = np.ones((len(batch), BITS + 1))
            signs[:, :BITS] = (
                (batch.column(0).to_numpy()[:, None] >> np.arange(BITS)) & 1
            ) * 2 - 1
            total += (signs.T @ signs).astype(np.int64)
        yield pa.record_batch(
            {"bit": np.arange(BITS + 1), "sums": pa.array(list(total))}
        )

    sums = F.array(*(F.expr(f"sum(sums[{bit}])") for bit in range(BITS + 1)))
    products = np.zeros((BITS + 1, BITS + 1))
    for bit, row in (
        codes.mapInArrow(compute_partial_sums, "bit bigint, sums array<bigint>")
        .groupBy("bit")
        .agg(sums)
        .collect()
    ):
        products[bit] = row
    return products


def plan_partitions(products: np.ndarray, max_distance: int) -> list[BitPartition]:
    """Return the plan with the lowest estimated cost. Larger inputs get fewer, wider partitions."""
    num_codes = max(products[BITS, BITS], 1)
    moments = products / num_codes
    plans = []
    for num_partitions in range(2, max(2, max_distance) + 1):
        groups = _group_correlated_bits(moments, num_partitions)
        costs = [
            _estimate_costs(bits, moments, num_codes, max_distance) for bits in groups
        ]
        cost, thresholds = allocate_thresholds(costs, max_distance)
        plans.append(
            (
                cost,
                [
                    BitPartition(bits, threshold)
                    for bits, threshold in zip(groups, thresholds)
                ],
            )
        )
    return min(plans, key=lambda plan: plan[0])[1]


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, tuple[int, ...]]:
    """Find minimum-cost thresholds by dynamic programming. `costs[p][t]` is the cost of partition p at threshold t."""
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
    for cost_by_threshold in costs:
        cost_by_allocation = [0.0, *cost_by_threshold]
        best = {
            budget: min(
                (
                    cost + cost_by_allocation[budget - prev_budget],
                    (*thresholds, budget - prev_budget - 1),
                )
                for prev_budget, (cost, thresholds) in best.items()
                if prev_budget <= budget
            )
            for budget in range(max_distance + 2)
        }
    return best[max_distance + 1]


def _group_correlated_bits(
    moments: np.ndarray, num_groups: int
) -> list[tuple[int, ...]]:
    """Split the bits into evenly sized groups.

    Each group is seeded from the most correlated unassigned pair and greedily adds the bit most correlated with it.
    """
    means = moments[BITS, :BITS]
    std_devs = np.sqrt(np.maximum(1 - means**2, 1e-12))
    correlations = np.abs(moments[:BITS, :BITS] - np.outer(means, means)) / np.outer(
        std_devs, std_devs
    )
    np.fill_diagonal(correlations, 0)
    unassigned, groups = list(range(BITS)), []
    for remaining_groups in range(num_groups, 0, -1):
        size = len(unassigned) // remaining_groups
        group = [
            unassigned.pop(
                correlations[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    correlations[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(tuple(group))
    return groups


def _estimate_costs(
    bits: Sequence[int], moments: np.ndarray, num_codes: float, max_distance: int
) -> np.ndarray:
    """Estimate the cost per code at each threshold. Terms are halved because each pair is probed from one side only."""
    num_probes = np.cumsum(
        [
            float(math.comb(len(bits), num_flips))
            for num_flips in range(max_distance + 1)
        ]
    )
    return PROBE_COST * (num_probes + 1) / 2 + num_codes / 2 * _hamming_distance_cdf(
        bits, moments, max_distance
    )


def _hamming_distance_cdf(
    bits: Sequence[int], moments: np.ndarray, max_distance: int
) -> np.ndarray:
    """Estimate the CDF of the Hamming distance between two codes over `bits`, modelling the bits as a Markov chain."""
    agreement = moments**2
    sign = np.array([[1], [-1]])
    # Indexed by whether the previous bit differed, then by the distance so far.
    probabilities = np.zeros((2, max_distance + 1))
    probabilities[0, 0] = 1
    for prev, bit in zip((BITS, *bits), bits):
        joint = (
            1
            + sign * agreement[prev, BITS]
            + sign.T * agreement[bit, BITS]
            + sign * sign.T * agreement[prev, bit]
        )
        same, different = (
            joint / np.maximum(joint.sum(axis=1, keepdims=True), 1e-12)
        ).T @ probabilities
        probabilities = np.array([same, [0, *different[:-1]]])
    return np.cumsum(probabilities.sum(axis=0))


def _bit_mask(bits: Iterable[int]) -> int:
    """Build a mask of `bits` as a signed 64-bit integer, matching Spark's bigint."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)
