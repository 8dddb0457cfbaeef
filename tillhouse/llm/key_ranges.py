"""Range partitioning of binary keys for parallel processing."""

from __future__ import annotations

import base64

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import collection_literal
from tillhouse.session import get_shuffle_partitions

SAMPLES_PER_RANGE = 32
BOUND_BYTES = 256

# This byte never occurs in UTF-8, so it sorts after every string and after every continuation of a prefix.
MAX_KEY_SENTINEL = b"\xff"


def compute_range_bounds(keys: DataFrame) -> list[bytes]:
    """Sample bounds that give one key range per shuffle partition. They affect load balancing, not results."""
    num_ranges = get_shuffle_partitions(keys)
    sample_interval = max(keys.count() // (num_ranges * SAMPLES_PER_RANGE), 1)
    sample = keys.filter(F.pmod(F.xxhash64("key"), F.lit(sample_interval)) == 0).select(
        F.substring("key", 1, BOUND_BYTES)
    )
    sorted_keys = sorted(bytes(key) for (key,) in sample.collect())
    return sorted(
        {
            sorted_keys[len(sorted_keys) * i // num_ranges]
            for i in range(1, num_ranges)
            if sorted_keys
        }
    )


def find_range_index(key: Column, bounds: list[bytes]) -> Column:
    """Return the number of bounds less than or equal to `key`, using binary search."""
    bounds_array = collection_literal(
        [base64.b64encode(bound).decode() for bound in bounds], "array<binary>"
    )
    strides = collection_literal(
        [1 << power for power in reversed(range(len(bounds).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
