"""Test span deduplication against a Python reference. All texts are synthetic."""

import random

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm.queries import without_repeated_passages
from tillhouse.llm.span_dedup import SpanConfig, remove_repeated_spans


def sentences(count: int, seed: object, words_per_sentence: int = 10) -> str:
    return " ".join(
        f"{random_text(words_per_sentence, (seed, i))}." for i in range(count)
    )


def test_removes_all_sentences_covered_by_repeated_spans(spark):
    rng = random.Random(2)
    sentence_pool = [
        f"{random_text(length, length)}{rng.choice('.!?')}"
        for length in (1, 2, 4, 9, 12, 31)
    ]
    corpus = [rng.choices(sentence_pool, k=rng.randint(1, 12)) for _ in range(80)]

    seen_spans, expected = set(), []
    for doc_id, doc_sentences in enumerate(corpus):
        removed_indices = set()
        for start in range(len(doc_sentences)):
            for end in range(start + 1, len(doc_sentences) + 1):
                span = " ".join(doc_sentences[start:end])
                if len(span.split()) >= (20 if end - start >= 3 else 30):
                    removed_indices |= (
                        set(range(start, end)) if span in seen_spans else set()
                    )
                    seen_spans.add(span)
                    break
        expected.append(
            (
                doc_id,
                " ".join(
                    sentence
                    for i, sentence in enumerate(doc_sentences)
                    if i not in removed_indices
                ),
                len(removed_indices),
            )
        )

    actual = remove_repeated_spans(
        documents(spark, enumerate(map(" ".join, corpus)))
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text.strip(), row.removed_sentences) for row in actual],
        expected,
    )


def test_removes_repeated_passage_and_preserves_surrounding_text(spark):
    passage = sentences(6, "passage")
    prefix = sentences(2, "before")
    suffix = sentences(2, "after")
    tabbed_passage = passage.replace(" ", " \t")
    rows = [
        (1, passage),
        (2, f"{prefix} {passage} {suffix}"),
        (3, f"Zoë. {tabbed_passage}\nNext line"),
    ]
    rows.append((4, "Yes. No. So. " * 2))
    assert_same_rows(
        remove_repeated_spans(documents(spark, rows)),
        [
            (1, passage, 0, []),
            (
                2,
                f"{prefix} {suffix}",
                6,
                [(len(prefix) + 1, len(prefix) + len(passage) + 2)],
            ),
            (3, "Zoë. \nNext line", 6, [(5, 5 + len(tabbed_passage))]),
            (4, rows[3][1], 0, []),
        ],
    )


def test_detects_repeated_passage_at_any_offset_in_unpunctuated_text(spark):
    passages = [random_text(43, ("passage", i)) for i in range(60)]
    rows = [
        (
            -1,
            " ".join(
                f"{random_text(5, i)} {passage}" for i, passage in enumerate(passages)
            ),
        )
    ]
    contexts = [
        (
            random_text(offset, ("before", offset)),
            random_text(offset % 11, ("after", offset)),
        )
        for offset in range(60)
    ]
    rows += [
        (offset, f"{prefix} {passages[offset]} {suffix}")
        for offset, (prefix, suffix) in enumerate(contexts)
    ]
    rows.append((60, random_text(500, "unrepeated")))

    first_row, *deduplicated_rows, unique_row = (
        remove_repeated_spans(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert (first_row.text, unique_row.text) == (rows[0][1], rows[-1][1])
    for row, (prefix, suffix) in zip(deduplicated_rows, contexts, strict=True):
        assert row.text.startswith(prefix) and row.text.endswith(suffix)
        assert (
            len(row.text.split()) - len(f"{prefix} {suffix}".split())
            <= 2 * SpanConfig().clause_words
        )


def test_spans_can_be_defined_by_sentence_count_only(spark):
    config = SpanConfig(sentences=2, min_words=1, ample_words=10**9)
    deduplicated_df = remove_repeated_spans(
        documents(spark, [(1, "A. B. C."), (2, 'X? B. C. "Y." A. C.')]), config
    )
    assert_same_rows(
        deduplicated_df.select("text"), [("A. B. C.",), ('X? "Y." A. C.',)]
    )


def test_span_dedup_handles_edge_cases(spark):
    passage = sentences(4, "passage")
    long_text = sentences(30_000, "long", 7)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, passage),
        (4, passage),
        (None, passage),
        (5, long_text),
        (6, long_text),
    ]
    same_id_rows = [(7, f"{sentences(3, 'tie')}{suffix}") for suffix in ("", " ")]
    actual = remove_repeated_spans(
        with_conflicting_columns(documents(spark, rows + same_id_rows))
    ).collect()
    expected = [
        (None, "", 4),
        (6, "", 30_000),
        *((*row, 0) for row in rows if row[0] not in (None, 6)),
    ]
    assert_same_rows(
        [
            (row.doc_id, row.text, row.removed_sentences)
            for row in actual
            if row.doc_id != 7
        ],
        expected,
    )
    assert sorted(row.removed_sentences for row in actual if row.doc_id == 7) == [0, 3]
    assert_conflicting_columns_preserved(actual)
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_removed_ranges_reproduce_output_on_sample_data(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    actual = without_repeated_passages(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        text = texts[row.doc_id]
        assert (
            row.removed_sentences
            or first_id_by_text[text] == row.doc_id
            or len(text.split()) < 30
        )
        for start, end in reversed(row.removed_ranges):
            text = text[:start] + text[end:]
        assert text == row.text
