"""Tests for BPE encoding and decoding against the `tokenizers` library. Edge-case texts are synthetic."""

import hashlib
import os
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm import bpe
from tillhouse.llm.bpe_codec import Codec
from tillhouse.llm.queries import token_checksums

TEXT_FRAGMENTS = [
    *"al es'=-0²\n\t\x00\x1c\x85\xa0",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|",
    "日本",
    "😀",
    "é",
    "the",
    "ing",
]


@pytest.fixture(scope="module")
def codec() -> Codec:
    return bpe.load_codec()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
    )


def expected_ids(library: Tokenizer, texts: list) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in library.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=8
    )
)
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected_ids(library, texts)
    assert codec.decode(ids).to_pylist() == texts


def test_encoding_matches_reference_across_unicode_planes(codec, library):
    texts = [
        f"{chr(codepoint)}'s  {chr(codepoint)}"
        for codepoint in range(0, 0x34000, 7)
        if not 0xD800 <= codepoint < 0xE000
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected_ids(library, texts)


def test_splitting_long_words_does_not_change_tokens(codec, library):
    texts = [
        random_text(100_000, 2).replace(" ", ""),
        "b" + "a" * 9999,
        " " + "=" * 5001,
        "1" + "0" * 3002,
        "日本語" * 2000,
    ]
    texts += [texts[0][:length] for length in range(100, 1100, 7)]
    assert codec.encode(pa.array(texts)).to_pylist() == expected_ids(library, texts)


def test_falls_back_to_merging_only_when_candidate_tokenization_fails(
    codec, library, monkeypatch
):
    merge_inputs, original_merge = [], Codec._merge

    def spy_merge(self, word_indices, tokens):
        merge_inputs.append(library.decode(tokens.tolist()))
        return original_merge(self, word_indices, tokens)

    monkeypatch.setattr(Codec, "_merge", spy_merge)
    texts = ["the tokenizer thinshsh"]
    assert codec.encode(pa.array(texts)).to_pylist() == expected_ids(library, texts)
    assert merge_inputs == [" thinshsh"]


def test_handles_overlapping_merges_and_unreachable_tokens():
    tokens = {byte: bytes([byte]) for byte in range(256)}
    vocab = {token_bytes: token_id for token_id, token_bytes in tokens.items()}
    merges = []
    for left, right in [
        (b"b", b"c"),
        (b"a", b"b"),
        (b"ab", b"c"),
        (b"a", b"a"),
        (b"aa", b"a"),
        (b"bc", b"aa"),
    ]:
        vocab[left + right] = len(vocab)
        merges.append((vocab[left], vocab[right], vocab[left + right]))

    def reference_encode(word: str) -> list[int]:
        token_ids = list(word.encode())
        for left, right, merged_id in merges:
            for i in range(len(word)):
                if token_ids[i : i + 2] == [left, right]:
                    token_ids[i : i + 2] = [merged_id]
        return token_ids

    texts = [
        "".join(letters)
        for length in range(8)
        for letters in product("abc", repeat=length)
    ]
    small_codec = Codec(
        {token_id: token_bytes for token_bytes, token_id in vocab.items()}, merges, {}
    )
    assert small_codec.encode(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_rows_round_trip(spark, codec, library):
    long_text = random_text(200_000, 0)
    long_word = random_text(3000, 1).replace(" ", "")
    rows = [
        (None, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, long_text),
        (4, long_word),
        (5, "a" * 99_999),
    ]
    actual = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(spark, rows)), codec), codec
    ).collect()
    assert_same_rows([row[:2] for row in actual], rows)
    assert [row.token_ids for row in actual] == expected_ids(
        library, [row.text for row in actual]
    )
    assert all(row.decoded == (row.text or "") for row in actual)
    assert_conflicting_columns_preserved(actual)
    assert bpe.round_trip(documents(spark, []), codec).collect() == []


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(spark, codec, library):
    sequences = [[], [50256, 15496], [47249], [127, 220, 160, 121], [15496, 60_000]]
    df = table(
        spark,
        "token_ids array<int>, decoded int",
        [(ids, 0) for ids in [*sequences, None, [None, -1, 0]]],
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert [row.decoded for row in bpe.decode(df, codec).collect()] == [
        *expected,
        "",
        "!",
    ]


def test_sample_checksums_match_reference(spark, sample_dir, library):
    rows = read_sample_rows(sample_dir)
    expected = [
        (
            row["doc_id"],
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for row, ids in zip(rows, expected_ids(library, [row["text"] for row in rows]))
    ]
    assert_same_rows(token_checksums(spark, sample_dir), expected)
