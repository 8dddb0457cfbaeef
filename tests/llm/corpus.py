"""Synthetic text generators and pure-Python reference implementations shared across tests."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

# Column names that collide with the operators' internal columns or need escaping.
CONFLICTING_COLUMNS = [
    "id",
    "carried",
    "c0",
    "node",
    "key",
    "places",
    "variant",
    "seniority",
    "content",
    "a.b",
    "x `y`",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def read_sample_rows(source_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def random_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(num_words: int, seed: object) -> str:
    return " ".join(random_words(num_words, seed))


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for word in random_words(num_replacements, seed):
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def shingles(text: str | None, length: int) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    num_shingles = max(len(words) - length + 1, 1) if words else 0
    return [" ".join(words[start : start + length]) for start in range(num_shingles)]


def brute_force_components[Item](
    items: Mapping[int, Item], has_edge: Callable[[Item, Item], bool]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using all-pairs comparison."""
    labels = {node: node for node in items}
    for left, right in combinations(items, 2):
        if labels[left] != labels[right] and has_edge(items[left], items[right]):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
