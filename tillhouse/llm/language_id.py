"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. The training
examples for each language are clustered with spherical k-means, so that different scripts and styles
get their own centroids.

A short text has too few n-grams to be highly similar to any centroid. For rejection, its cosine
similarity is therefore calibrated against the maximum attainable with that many n-grams, scaled by the
fraction of that maximum that the language's training examples typically reach.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import as_strings, with_arrow_columns
from tillhouse.llm.carrying import ColumnPacker
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import Materializer, working_tables

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS
# Every task holds a copy of the model, which takes 128 MB at this limit.
MAX_CENTROIDS = 1024
KMEANS_ITERATIONS = 8

_OTHER, _MARK, _LETTER = range(3)
# Fibonacci hashing: an odd multiplier near 2^32 divided by the golden ratio mixes low bits into high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# The n-gram counts at which each centroid's maximum attainable cosine similarity is recorded.
_CALIBRATION_LENGTHS = 1 << np.arange(FEATURE_BITS + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    For each entry in `languages`, `centroids` has one column and `usual` has one row. That row holds the
    expected cosine similarity of the training examples at each of `_CALIBRATION_LENGTHS`.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    usual: np.ndarray


def fit_language_model(
    examples: DataFrame,
    max_examples: int = 1000,
    centroids_per_language: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a sample of at most `max_examples` distinct, untruncated texts per language.

    The id is used only for sampling and may be null or duplicated. Rows with no language or no letters
    are ignored; if no rows remain, the model has no languages. Raises ValueError if the number of
    languages times `centroids_per_language` exceeds `MAX_CENTROIDS`.
    """
    char_classes = _character_classes()

    def extract_features(batch: pa.RecordBatch) -> list[pa.Array]:
        features, frequencies = zip(
            *(
                _extract_ngram_features(text, char_classes)
                for text in as_strings(batch["text"])
            )
        )
        return [
            pa.array(features, pa.list_(pa.int32())),
            pa.array(frequencies, pa.list_(pa.float32())),
        ]

    df = ColumnPacker(
        examples, id=id_column, text=text_column, language=language_column
    ).rows
    df = df.select("id", "text", F.col("language").cast("string")).dropna(
        subset="language"
    )
    with working_tables(examples.sparkSession, "languages") as store:
        valid_df = df.filter(F.col("text").rlike(r"\p{L}"))
        sample_df = _sample_per_language(
            valid_df, max_examples, MAX_CENTROIDS // centroids_per_language, store
        )
        features_df = with_arrow_columns(
            sample_df,
            extract_features,
            "features array<int>, frequencies array<float>",
            ["text"],
        )
        vectors = store(features_df.filter(F.size("features") > 0))
        idf = _compute_idf(vectors)
        centroid_rows = vectors.groupBy("language").applyInArrow(
            lambda group: _fit_spherical_kmeans(group, idf, centroids_per_language),
            "language string, number int, centroid binary, usual binary",
        )
        centroid_rows = sorted(centroid_rows.collect(), key=lambda row: row[:2])

    def to_matrix(column: str, width: int) -> np.ndarray:
        return np.frombuffer(
            b"".join(row[column] for row in centroid_rows), np.float32
        ).reshape(-1, width)

    languages = [row["language"] for row in centroid_rows]
    return LanguageModel(
        languages,
        idf,
        to_matrix("centroid", NUM_FEATURES).T.copy(),
        to_matrix("usual", len(_CALIBRATION_LENGTHS)),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    max_distance: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Predict each document's language, adding `lang_pred`, `score`, `distance` and `rejected`.

    `score` is the cosine similarity to the nearest centroid. `distance` ranges from 0, for a text that
    scores as well as training examples of the same length, to 1, for one that shares no features with
    them. A text beyond `max_distance` is marked as rejected but keeps its predicted language.

    Null texts and texts with no letters are labeled `und`, with score 0 and distance 1, and are rejected.
    A model with no languages labels all other texts `und` too, with a null distance, but does not reject
    them. Ties go to the language that sorts first. Texts are not truncated and every row is returned, so
    empty input yields empty output. Other columns are preserved unless an output column has the same name.
    """
    char_classes = _character_classes()

    def classify(batch: pa.RecordBatch) -> list[pa.Array]:
        predictions = zip(
            *(
                _nearest(model, *_extract_ngram_features(text, char_classes))
                for text in as_strings(batch["text"])
            )
        )
        return [
            pa.array(column, dtype)
            for column, dtype in zip(
                predictions, (pa.string(), pa.float64(), pa.float64())
            )
        ]

    packer = ColumnPacker(documents, text=text_column)
    classified_df = with_arrow_columns(
        packer.rows, classify, "lang_pred string, score double, distance double"
    )
    is_rejected = F.coalesce(
        (F.col("distance") > max_distance) | (F.col("distance") == 1), F.lit(False)
    )
    return packer.restore(
        classified_df.withColumn("rejected", is_rejected),
        "lang_pred",
        "score",
        "distance",
        "rejected",
    )


def _sample_per_language(
    df: DataFrame, sample_size: int, max_languages: int, store: Materializer
) -> DataFrame:
    """Sample up to `sample_size` distinct texts per language, returning (language, text, order).

    An approximate, rate-based sample is taken first so that the exact limit does not shuffle the whole corpus.
    """
    language_counts = store(df.groupBy("language").agg(F.count("*").alias("total")))
    if language_counts.count() > max_languages:
        raise ValueError(
            f"a model with so many centroids per language holds at most {max_languages} languages"
        )
    row_hash = F.xxhash64("id", "text")
    sample_df = lookup_join(df, language_counts, "language", scatter_by=["id"]).filter(
        F.pmod(row_hash, "total") < 2 * sample_size
    )
    distinct_df = (
        sample_df.select("language", "text")
        .distinct()
        .withColumn("order", F.xxhash64("text"))
    )
    row_number = F.row_number().over(Window.partitionBy("language").orderBy("order"))
    return (
        distinct_df.withColumn("place", row_number)
        .filter(F.col("place") <= sample_size)
        .drop("place")
    )


def _compute_idf(vectors: DataFrame) -> np.ndarray:
    doc_frequencies = np.zeros(NUM_FEATURES)
    counts = (
        vectors.select(F.explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
    )
    doc_frequencies[counts["feature"].to_numpy()] = counts["count"].to_numpy()
    return (1 + np.log((1 + vectors.count()) / (1 + doc_frequencies))).astype(
        np.float32
    )


def _fit_spherical_kmeans(
    examples: pa.Table, idf: np.ndarray, num_clusters: int
) -> pa.Table:
    """Fit spherical k-means to one language's examples, initializing clusters round-robin in hash order."""
    examples = examples.sort_by("order")
    features = [row.values.to_numpy() for row in examples["features"]]
    weights = [
        _l2_normalize(row.values.to_numpy() * idf[indices])
        for row, indices in zip(examples["frequencies"], features)
    ]
    assignments = np.arange(len(features)) % num_clusters
    for _ in range(KMEANS_ITERATIONS):
        cluster_sums = np.zeros((num_clusters, NUM_FEATURES), np.float32)
        for cluster, indices, weight in zip(assignments, features, weights):
            cluster_sums[cluster, indices] += weight
        centroids = np.array(
            [_l2_normalize(total) for total in cluster_sums if total.any()]
        )
        similarities = np.array(
            [
                centroids[:, indices] @ weight
                for indices, weight in zip(features, weights)
            ]
        )
        assignments = similarities.argmax(axis=1)

    max_scores = np.sqrt(np.cumsum(np.sort(centroids**2, axis=1)[:, ::-1], axis=1))[
        :, _CALIBRATION_LENGTHS - 1
    ]
    upper_bounds = [
        np.interp(len(indices), _CALIBRATION_LENGTHS, max_scores[cluster])
        for cluster, indices in zip(assignments, features)
    ]
    # Leave-one-out: exclude each example from its own centroid so that it is scored like an unseen text.
    sum_norms = np.linalg.norm(cluster_sums[cluster_sums.any(axis=1)], axis=1)[
        assignments
    ]
    dot_products = similarities.max(axis=1) * sum_norms
    leave_one_out_scores = np.maximum(dot_products - 1, 0) / np.sqrt(
        np.maximum(sum_norms**2 - 2 * dot_products + 1, 1)
    )
    expected_scores = (
        max_scores * np.median(leave_one_out_scores / upper_bounds)
    ).astype(np.float32)
    return pa.table(
        {
            "language": examples["language"][: len(centroids)],
            "number": np.arange(len(centroids), dtype=np.int32),
            "centroid": [centroid.tobytes() for centroid in centroids],
            "usual": [row.tobytes() for row in expected_scores],
        }
    )


def _nearest(
    model: LanguageModel, features: np.ndarray, frequencies: np.ndarray
) -> tuple[str, float, float | None]:
    if not len(features):
        return UNDETERMINED, 0.0, 1.0
    if not model.languages:
        return UNDETERMINED, 0.0, None
    similarities = (
        _l2_normalize(frequencies * model.idf[features]) @ model.centroids[features]
    )
    best = similarities.argmax()
    score = min(float(similarities[best]), 1.0)
    expected_score = float(
        np.interp(len(features), _CALIBRATION_LENGTHS, model.usual[best])
    )
    return model.languages[best], score, 1 - score / max(expected_score, score, 1e-9)


def _extract_ngram_features(
    text: str, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's hashed n-gram indices and their sublinear term frequencies.

    Each run of non-word characters is collapsed to a single space.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    classes = char_classes[code_points]
    if classes.max() < _LETTER:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    in_word = classes > _OTHER
    code_points = np.where(in_word, code_points, ord(" "))[
        in_word | np.concatenate([[True], in_word[:-1]])
    ]
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER)
    features, counts = np.unique(
        np.concatenate(hashes) >> (32 - FEATURE_BITS), return_counts=True
    )
    return features.astype(np.int32), 1 + np.log(counts, dtype=np.float32)


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.sqrt(vector @ vector)


def _character_classes() -> np.ndarray:
    """Build a lookup table that classifies every code point as a letter, a combining mark or other."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in ((_MARK, r"\p{M}+"), (_LETTER, r"\p{L}+")):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
