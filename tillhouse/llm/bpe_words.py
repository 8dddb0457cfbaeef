r"""Pre-tokenization: split a batch of texts into the words that byte-level BPE encodes independently.

This is a vectorised equivalent of the following regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import lengths_to_offsets

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


class PreTokenizer:
    """Split texts into words. A special token is always one word, and the text on each side is split independently."""

    def __init__(self, special_tokens: Iterable[str]):
        self._special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        all_unicode = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "replace")
        )
        characters = _split_at_offsets(all_unicode, np.arange(len(all_unicode) + 1))
        class_masks = {
            _LETTER: pc.utf8_is_alpha(characters),
            _NUMBER: pc.utf8_is_numeric(characters),
            _SPACE: pc.match_substring_regex(characters, r"[\t-\r\x85\p{Z}]"),
        }
        self._kinds = np.select(
            [np.asarray(mask) for mask in class_masks.values()],
            list(class_masks),
            _OTHER,
        ).astype(np.uint8)

    def cut(self, texts: Sequence[str]) -> tuple[pa.StringArray, np.ndarray]:
        """Return a flat array of all words, and each text's offsets into that array."""
        joined_text = "".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        # Pad the end so that lookaheads stay in bounds.
        code_points = np.frombuffer(f"{joined_text}\0\0\0".encode("utf-32-le"), "<u4")
        char_classes = self._kinds[code_points]
        special_spans = [
            (offset + match.start(), offset + match.end())
            for text, offset in zip(texts, text_offsets)
            for match in self._special.finditer(text)
        ]
        is_hard_boundary = np.zeros(len(code_points), bool)
        is_hard_boundary[
            [*text_offsets, *(boundary for span in special_spans for boundary in span)]
        ] = True

        is_word_start = is_hard_boundary.copy()
        is_word_start[1:] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace character before a word. If it is a plain space, it becomes that word's prefix.
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE) & is_word_start[1:] & ~is_hard_boundary[1:]
        )
        is_word_start[last_spaces] = True
        is_word_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for lookahead, letter in enumerate(suffix, start=1):
                matches = matches[
                    (code_points[matches + lookahead] == ord(letter))
                    & ~is_hard_boundary[matches + lookahead]
                ]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False

        word_offsets = np.flatnonzero(is_word_start[: len(joined_text) + 1])
        return _split_at_offsets(joined_text, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )


def _split_at_offsets(text: str, char_offsets: np.ndarray) -> pa.StringArray:
    """Return the substrings between consecutive character offsets."""
    data = text.encode()
    character_starts = np.append(
        np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data)
    )
    byte_offsets = character_starts[char_offsets].astype(np.int32)
    return pa.StringArray.from_buffers(
        len(char_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
