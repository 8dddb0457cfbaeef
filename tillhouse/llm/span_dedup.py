"""Corpus-wide passage deduplication using sliding windows of sentences (spans)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import as_strings, lengths_to_offsets, with_arrow_columns
from tillhouse.llm.carrying import (
    ColumnPacker,
    join_on_document_key,
    find_first_occurrences,
    document_key,
)

# A sentence ends at a newline, a full-width terminator, or a terminator followed by whitespace.
# Closing quotes and brackets before that whitespace are part of the sentence.
_SENTENCE_END = re.compile(r"""[.!?…\n。！？](?:(?<=[\n。！？])|["'”’»)\]]*\s)\s*""")
_WORD = re.compile(r"\S+")
_RANGES_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class SpanConfig:
    """Length settings for the span that starts at each sentence.

    A span normally has `sentences` sentences. Very short spans repeat by chance, so a span is extended
    until it has `min_words` words. Very long spans would miss duplicate passages, so a span ends early
    once it has `ample_words` words.

    Transcripts and lists often lack punctuation, so a sentence longer than `run_on_words` is split into
    clauses of at most `clause_words`, each counted as a sentence. With the defaults, any 43 consecutive
    words shared by such sentences contain a span.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 30
    run_on_words: int = 32
    clause_words: int = 8


def remove_repeated_spans(
    documents: DataFrame,
    config: SpanConfig = SpanConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sentence covered by a span that occurs earlier in the corpus.

    Adds `removed_sentences` and `removed_ranges`, the removed (start, end) code point offsets in the
    original text. Spans are compared by a 128-bit hash of their words, so whitespace differences are ignored.

    Every row is returned. Occurrences are ordered by id (nulls last, ties broken by row hash), then by
    position in the text. Exact duplicate rows count as one document and get the same result. Texts that
    are null, empty or too short for a span are unchanged, and long texts are never truncated. Other
    columns pass through unless an output column has the same name.
    """

    def hash_spans(batch: pa.RecordBatch) -> list[pa.Array]:
        hashes = [
            _SentenceSpans(text, config).hashes() for text in as_strings(batch["text"])
        ]
        return [pa.array(hashes, pa.list_(pa.binary()))]

    def deduplicate_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        first_spans = (indices or [] for indices in batch["places"].to_pylist())
        results = (
            _SentenceSpans(text, config).keep_only(indices)
            for text, indices in zip(as_strings(batch["text"]), first_spans)
        )
        texts, counts, ranges = zip(*results)
        null_mask = batch["text"].is_null().to_numpy(zero_copy_only=False)
        return [
            pa.array(texts, pa.string(), mask=null_mask),
            pa.array(counts, pa.int64()),
            pa.array(ranges, _RANGES_TYPE),
        ]

    packer = ColumnPacker(documents, id=id_column, text=text_column)
    hashed = with_arrow_columns(
        packer.rows.select(*document_key(), "text"),
        hash_spans,
        "spans array<binary>",
        ["text"],
    )
    spans = hashed.select(
        "seniority", "variant", F.posexplode("spans").alias("place", "span")
    )
    joined = join_on_document_key(packer.rows, find_first_occurrences(spans, "span"))
    output_schema = "kept string, removed_sentences bigint, removed_ranges array<struct<start: int, end: int>>"
    deduped = with_arrow_columns(
        joined, deduplicate_batch, output_schema, ["text", "places"]
    ).withColumnRenamed("kept", "text")
    return packer.restore(deduped, "removed_sentences", "removed_ranges")


def _split_sentences(text: str, config: SpanConfig) -> Iterator[tuple[int, list[str]]]:
    """Yield the start offset and words of each sentence. An empty text yields one empty sentence."""
    indent = len(text) - len(text.lstrip())
    boundaries = [
        end
        for match in _SENTENCE_END.finditer(text, indent)
        if (end := match.end()) < len(text)
    ]
    for start, end in pairwise([0, *boundaries, len(text)]):
        words = text[start:end].split()
        if len(words) <= max(config.run_on_words, config.clause_words):
            yield start, words
            continue
        word_offsets = [match.start() for match in _WORD.finditer(text, start, end)]
        for clause_start, clause_end in pairwise(
            [0, *_find_clause_starts(words, config.clause_words), len(words)]
        ):
            yield word_offsets[clause_start] if clause_start else start, words[
                clause_start:clause_end
            ]


def _find_clause_starts(words: list[str], window_size: int) -> list[int]:
    """Return the index of the minimum-hash word in each window, so a passage splits the same way wherever it appears.

    This is winnowing (Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003).
    """
    hashes = np.fromiter(
        (xxhash.xxh32_intdigest(word.encode()) for word in words[1:]), np.uint32
    )
    min_offsets = sliding_window_view(hashes, window_size).argmin(axis=1)
    return np.unique(min_offsets + np.arange(1, len(min_offsets) + 1)).tolist()


class _SentenceSpans:
    """A text split into sentences, with a span starting at each sentence that has enough text after it."""

    def __init__(self, text: str, config: SpanConfig):
        self._text = text
        starts, self._words = zip(*_split_sentences(text, config))
        self._bounds = [*starts, len(text)]

        offsets = lengths_to_offsets([len(words) for words in self._words])
        min_ends, max_ends = (
            np.searchsorted(offsets, offsets[:-1] + count)
            for count in (config.min_words, config.ample_words)
        )
        ends = np.maximum(
            min_ends,
            np.minimum(np.arange(len(self._words)) + config.sentences, max_ends),
        )
        self._ends = ends[ends <= len(self._words)].tolist()

    def hashes(self) -> list[bytes]:
        sentences = [" ".join(words).encode() for words in self._words]
        return [
            xxhash.xxh3_128_digest(b" ".join(sentences[start:end]))
            for start, end in enumerate(self._ends)
        ]

    def keep_only(
        self, first_spans: list[int]
    ) -> tuple[str, int, list[tuple[int, int]]]:
        """Remove the sentences covered by any span not in `first_spans`.

        Returns the remaining text, the number of removed sentences and the removed ranges.
        """
        if len(first_spans) == len(self._ends):
            return self._text, 0, []
        is_duplicate = np.zeros(len(self._words), bool)
        for start in set(range(len(self._ends))).difference(first_spans):
            is_duplicate[start : self._ends[start]] = True

        edges = [
            self._bounds[edge]
            for edge in np.flatnonzero(
                np.diff(is_duplicate, prepend=False, append=False)
            )
        ]
        removed_ranges = [
            self._sparing_line_break(start, end)
            for start, end in zip(edges[::2], edges[1::2])
        ]
        offsets = [
            0,
            *(offset for removed_range in removed_ranges for offset in removed_range),
            len(self._text),
        ]
        deduped_text = "".join(
            self._text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        return deduped_text, int(is_duplicate.sum()), removed_ranges

    def _sparing_line_break(self, start: int, end: int) -> tuple[int, int]:
        """Exclude the trailing newline from a removal range that starts mid-line, so lines are not merged."""
        joins_lines = (
            start > 0 and self._text[start - 1] != "\n" and self._text[end - 1] == "\n"
        )
        return start, end - joins_lines
