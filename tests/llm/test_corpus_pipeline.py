"""Tests that check each pipeline stage against the previous stage's output. The added documents are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.builders import table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    read_sample_rows,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOREIGN, WORDLESS, MISSING, ONE_LINE, SHOUTED, LONG, COPY = range(10_000, 10_007)


@pytest.fixture(scope="module")
def stages(spark, sample_dir, tmp_path_factory) -> list[list]:
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    rows = [tuple(row.values()) for row in read_sample_rows(sample_dir)[:300]]
    _, text, lang, *_ = max(rows, key=lambda row: len(set(row[1].split("\n"))))
    line = " ".join(reversed(text.split()))
    rows += [
        (FOREIGN, "Совсем другой язык " * 20, None, "src0", None),
        (WORDLESS, "", lang, None, 0),
        (MISSING, None, None, None, None),
        *[(ONE_LINE, line, None, None, None)] * 2,
        (None, line, lang, "src0", 0),
        (SHOUTED, line.replace("e", "E"), lang, "src0", 0),
        (LONG, " ".join(sorted(text.split()) * 100), lang, None, 0),
        (COPY, text, lang, "src0", 0),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    corpus_pipeline.run(spark, str(corpus_dir), str(corpus_dir))
    names = ["documents.parquet", *(name for name, _ in corpus_pipeline.STAGES)]
    return [spark.read.parquet(f"{corpus_dir}/{name}").collect() for name in names]


def ids(rows: list) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_stages_before_tokenization_preserve_columns(stages):
    assert all(rows[0].__fields__ == stages[0][0].__fields__ for rows in stages[:-1])
    assert all(row[name] == name for row in stages[-2] for name in CONFLICTING_COLUMNS)


def test_language_filter_drops_only_documents_without_known_language(stages):
    assert set(ids(stages[0]) - ids(stages[1])) == {FOREIGN, WORDLESS, MISSING}
    assert all(row.lang for row in stages[1])


def test_removes_repeated_lines(stages):
    assert COPY not in ids(stages[2]) and ids(stages[2])[ONE_LINE] == 2
    assert all(row.n_chars == len(row.text) for row in stages[2])


def test_keeps_one_document_per_near_duplicate_cluster(stages):
    assert [ids(stages[3])[doc_id] for doc_id in (ONE_LINE, None, SHOUTED, LONG)] == [
        1,
        0,
        0,
        1,
    ]
    assert set(stages[3]) <= set(stages[2]) and len(stages[3]) > 0.9 * len(stages[2])


def test_mixing_upsamples_to_at_most_two_copies_per_document(stages):
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in stages[3:5]
    )
    max_doc_words = max(len(row.text.split()) for row in stages[3])
    assert (
        abs(words_after - 1.5 * words_before) <= max_doc_words
        and words_after > words_before
    )
    assert set(stages[4]) <= set(stages[3]) and max(ids(stages[4]).values()) == 2


def test_tokenizes_every_mixed_row(stages):
    assert ids(stages[5]) == ids(stages[4])
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in stages[5])


def test_empty_input_produces_empty_output(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
