"""Tests for language identification, evaluated on held-out documents. The toy languages are synthetic."""

import random
import zlib

import numpy as np
import pytest

from tests.builders import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.queries import document_languages

EXAMPLES_SCHEMA = "doc_id bigint, text string, lang string"
SOFT = ["la", "mi", "no", "ule", "ia"]
HARD = ["krz", "tst", "ach", "gro"]
HARD_IN_GREEK = ["κρζ", "τστ", "αχ", "γρο"]


def make_synthetic_text(syllables: list[str], num_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    variants = [(SOFT, "soft"), (HARD, "hard"), (HARD_IN_GREEK, "hard")]
    rows = [
        (None, make_synthetic_text(syllables, 60, seed), lang)
        for seed, (syllables, lang) in enumerate(variants * 30)
    ]
    invalid_rows = [(1, None, "silent"), (1, "123", "silent"), (2, "qqq www", None)]
    return fit_language_model(
        with_conflicting_columns(
            table(spark, EXAMPLES_SCHEMA, rows + rows[:5] + invalid_rows)
        ),
        max_examples=40,
    )


def test_held_out_documents_are_classified_correctly_and_accepted(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    predictions = document_languages(spark, sample_dir).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in labels],
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
    assert np.mean([row.rejected for row in predictions]) <= 0.005
    assert all(0 <= row.score <= 1 for row in predictions)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def make_example(doc_id: int) -> tuple:
        syllables, label = (
            (SOFT, "soft") if zlib.crc32(str(doc_id).encode()) % 5 else (HARD, "secret")
        )
        return doc_id, make_synthetic_text(syllables, 20, doc_id), label

    rows = map(make_example, range(50))
    table(spark, EXAMPLES_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = document_languages(spark, str(tmp_path)).collect()
    assert {row.lang_pred for row in predictions} == {"soft"} and all(
        row.rejected == row.held_out for row in predictions
    )


def test_each_script_of_a_language_has_a_centroid(spark, model):
    assert set(model.languages) == {"hard", "soft"}
    df = documents(
        spark,
        enumerate(
            make_synthetic_text(syllables, 500, "new")
            for syllables in (HARD, HARD_IN_GREEK)
        ),
    )
    assert all(
        row.lang_pred == "hard" and row.score > 0.95
        for row in identify_languages(df, model).collect()
    )


def test_handles_edge_case_rows(spark, model):
    mostly_hard = (
        f"{make_synthetic_text(SOFT, 20, 0)} {make_synthetic_text(HARD, 200_000, 0)}"
    )
    expected = {
        None: ("und", True),
        "": ("und", True),
        "12 !\u0301": ("und", True),
        mostly_hard: ("hard", False),
    }
    expected |= {"MINO, lala!": ("soft", False), "la": ("soft", False)}
    texts = [*expected, "la"]
    df = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    predictions = identify_languages(df, model).collect()
    assert_same_rows(
        [(row.text, row.lang_pred, row.rejected) for row in predictions],
        [(t, *expected[t]) for t in texts],
    )
    assert all(row.score == 0 for row in predictions if row.lang_pred == "und")
    assert_conflicting_columns_preserved(predictions)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_unknown_language_is_rejected_but_still_gets_prediction(spark, model):
    texts = [
        "Совсем другой язык",
        make_synthetic_text(["pfy", "wew", "bjd", "vx"], 300, 0),
    ]
    predictions = identify_languages(
        documents(spark, enumerate(texts)), model
    ).collect()
    assert all(row.rejected and row.lang_pred in model.languages for row in predictions)


def test_empty_model_rejects_only_texts_without_letters(spark):
    predictions_df = identify_languages(
        documents(spark, [(1, "words"), (2, "1")]),
        fit_language_model(table(spark, EXAMPLES_SCHEMA, [])),
    )
    assert_same_rows(
        predictions_df.drop("text"),
        [(1, "und", 0.0, None, False), (2, "und", 0.0, 1.0, True)],
    )


def test_breaks_ties_by_language_sort_order(spark):
    tied_model = fit_language_model(
        table(spark, EXAMPLES_SCHEMA, [(1, "same words", "b"), (2, "same words", "a")])
    )
    assert (
        identify_languages(documents(spark, [(1, "same words")]), tied_model)
        .first()
        .lang_pred
        == "a"
    )
