"""Vectorised byte-level BPE, using greedy matching followed by verification.

A token sequence is the BPE encoding of its bytes if and only if each token encodes to itself and no
higher-priority merge crosses the boundary between adjacent tokens. The encoder proposes the longest
match at each position, verifies all adjacent pairs at once, and runs full BPE only on words that fail.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import as_strings, lengths_to_offsets
from tillhouse.llm.bpe_words import PreTokenizer

# Long words are split into segments that are processed together. Pairs at segment boundaries are verified as usual.
SEGMENT_BYTES = 256

_NO_MERGE_RANK = np.iinfo(np.int32).max


class Codec:
    """Encoder and decoder for one vocabulary. `merges` holds (left, right, merged) ids in rank order."""

    def __init__(
        self,
        tokens: Mapping[int, bytes],
        merges: Sequence[tuple[int, int, int]],
        special_tokens: Mapping[int, str],
    ):
        token_bytes = {
            **tokens,
            **{token: text.encode() for token, text in special_tokens.items()},
        }
        self._size = max(token_bytes) + 1
        self._spellings = pa.array(
            [token_bytes.get(token, b"") for token in range(self._size + 1)],
            pa.binary(),
        )
        byte_to_token = {
            value[0]: token for token, value in tokens.items() if len(value) == 1
        }
        self._byte_tokens = np.array([byte_to_token[byte] for byte in range(256)])

        self._left, self._right, self._merged = (
            np.array(merges, np.int64).reshape(-1, 3).T.copy()
        )
        ranks = np.arange(len(merges))
        self._pairs = pd.Index(self._left * self._size + self._right)
        self._born = np.full(self._size, -1)
        self._born[self._merged] = ranks
        max_part_ranks = np.maximum(self._born[self._left], self._born[self._right])
        if (self._born[self._merged] != ranks).any() or (max_part_ranks >= ranks).any():
            raise ValueError(
                "each token must come from one merge, which follows those of its parts"
            )

        reachable = set(byte_to_token.values())
        for (left, right, merged), is_valid in zip(
            merges, self._stay_apart(self._left, self._right, ranks)
        ):
            if is_valid and left in reachable and right in reachable:
                reachable.add(merged)
        self._edges, self._node_tokens = _build_trie(
            {token: token_bytes[token] for token in reachable | special_tokens.keys()}
        )
        self._cutter = PreTokenizer(special_tokens.values())

    @classmethod
    def from_file(cls, path: str) -> Codec:
        """Load a plain byte-level BPE tokenizer from JSON. Raise `ValueError` for any other kind."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        unsupported_options = [
            config.get("normalizer"),
            pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token.get(option)
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        special_tokens = {token["id"]: token["content"] for token in added_tokens}
        byte_map = _unprintable_byte_map()
        tokens = {
            i: text.translate(byte_map).encode("latin-1")
            for text, i in vocab.items()
            if i not in special_tokens
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            tokens,
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            special_tokens,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word only once per batch."""
        words, offsets = self._cutter.cut(as_strings(texts))
        indexed_words = words.dictionary_encode()
        ids_by_word = self._encode_words(indexed_words.dictionary).take(
            indexed_words.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(offsets), ids_by_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < self._size), flat_ids, self._size)
        )
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(lengths), token_bytes), b""
        )
        return pa.array(as_strings(joined), pa.string())

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1])
        word_ids = np.repeat(np.arange(len(words)), lengths)

        token_at = self._propose(data, offsets)
        unverified = np.ones(len(words), bool)
        segment_size = SEGMENT_BYTES
        while (
            unverified.any()
            and (failed := self._failing(token_at, word_ids, unverified)).any()
        ):
            positions = np.flatnonzero(failed[word_ids])
            # Split long words at current token boundaries. Each pass uses larger segments and avoids the previous splits.
            offset_in_word = (
                np.maximum.accumulate(np.where(token_at[positions] >= 0, positions, 0))
                - offsets[word_ids[positions]]
            )
            segment_ids = (
                offsets[word_ids[positions]]
                + (offset_in_word + segment_size // 2) // segment_size
            )
            token_at[positions] = self._merge(
                segment_ids, self._byte_tokens[data[positions]]
            )
            unverified = failed & (lengths > segment_size // 2)
            segment_size = 2 * segment_size

        positions = np.flatnonzero(token_at >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets), token_at[positions].astype(np.int32)
        )

    def _propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize each word by greedy longest match. Return the token that starts at each byte, or -1 if none does."""
        long_words = np.flatnonzero(np.diff(offsets) > SEGMENT_BYTES)
        split_offsets = [
            np.arange(offsets[word] + SEGMENT_BYTES, offsets[word + 1], SEGMENT_BYTES)
            for word in long_words
        ]
        offsets = np.sort(np.concatenate([offsets, *split_offsets]))
        starts, ends = offsets[:-1], offsets[1:]
        token_at = np.full(len(data), -1)
        token_lengths = pc.binary_length(self._spellings).to_numpy()
        while len(starts):
            active = np.arange(len(starts))
            nodes = np.full(len(starts), -1)
            depth = 0
            while len(active):
                nodes = self._edges.get_indexer(
                    nodes * 256 + data[starts[active] + depth]
                )
                active = active[nodes >= 0]
                nodes = nodes[nodes >= 0]
                depth = depth + 1
                token_at[starts[active]] = self._node_tokens[nodes]
                has_more = starts[active] + depth < ends[active]
                active, nodes = active[has_more], nodes[has_more]
            starts = starts + token_lengths[token_at[starts]]
            starts, ends = starts[starts < ends], ends[starts < ends]
        return token_at

    def _failing(
        self, token_at: np.ndarray, word_ids: np.ndarray, word_mask: np.ndarray
    ) -> np.ndarray:
        """Flag the words in `word_mask` that contain an adjacent token pair BPE would not produce."""
        positions = np.flatnonzero((token_at >= 0) & word_mask[word_ids])
        pairs = np.flatnonzero(word_ids[positions[1:]] == word_ids[positions[:-1]])
        left = positions[pairs]
        right = positions[pairs + 1]
        compatible = self._stay_apart(
            token_at[left], token_at[right], np.full(len(pairs), _NO_MERGE_RANK)
        )
        return np.bincount(word_ids[left[~compatible]], minlength=len(word_mask)) > 0

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below `rank_limit` crosses its boundary.

        Merges are undone in reverse order: the later-merged token is replaced by its part next to the
        boundary, and its merge rank sets the limit for the new pair. Equal-rank merges apply left to right.
        """
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crossed = self._ranks(left, right) < rank_limit
            compatible[pending[crossed]] = False
            last_rank = np.maximum(self._born[left], self._born[right])
            undecided = ~crossed & (last_rank >= 0)
            pending = pending[undecided]
            left = left[undecided]
            right = right[undecided]
            last_rank = last_rank[undecided]
            splits_right = self._born[right] == last_rank
            left = np.where(splits_right, left, self._right[last_rank])
            right = np.where(splits_right, self._left[last_rank], right)
            rank_limit = last_rank + splits_right
        return compatible

    def _merge(self, segment_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Run exact BPE on many word segments, taking one token per byte and returning the same format as `_propose`.

        Each iteration applies the lowest-ranked merge in every segment.
        """
        token_at = np.full(len(tokens), -1)
        positions = np.arange(len(tokens))
        ranks = np.full(len(tokens), _NO_MERGE_RANK)
        stale = np.ones(len(tokens), bool)
        while len(tokens):
            same_segment = segment_ids[1:] == segment_ids[:-1]
            pairs = np.flatnonzero(same_segment & (stale[1:] | stale[:-1]))
            ranks[pairs] = self._ranks(tokens[pairs], tokens[pairs + 1])
            starts = np.flatnonzero(np.concatenate([[True], ~same_segment]))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(tokens))
            )
            active = min_ranks < _NO_MERGE_RANK
            token_at[positions[~active]] = tokens[~active]

            to_merge = _select_non_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            tokens[to_merge], ranks[to_merge], active[to_merge + 1] = (
                self._merged[ranks[to_merge]],
                _NO_MERGE_RANK,
                False,
            )
            stale = np.zeros(len(tokens), bool)
            stale[to_merge] = True
            remaining = np.flatnonzero(active)
            positions = positions[remaining]
            segment_ids = segment_ids[remaining]
            tokens = tokens[remaining]
            ranks = ranks[remaining]
            stale = stale[remaining]
        return token_at

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Select every other pair in a run of overlapping pairs (as in 'aaaa'), starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _build_trie(token_bytes: Mapping[int, bytes]) -> tuple[pd.Index, np.ndarray]:
    """Build a byte trie, returning its edges and the longest token on the path to each node.

    Edges are encoded as `node * 256 + byte`. An edge's position is the id of its child node, and the root is -1.
    """
    edges: dict[int, int] = {}
    longest_match: list[int] = []
    for token, value in sorted(token_bytes.items(), key=lambda entry: len(entry[1])):
        node = -1
        for byte in value:
            parent = node
            node = edges.setdefault(node * 256 + byte, len(edges))
            if node == len(longest_match):
                longest_match.append(longest_match[parent] if parent >= 0 else token)
        longest_match[node] = token
    return pd.Index(np.fromiter(edges, np.int64)), np.array(longest_match)


def _unprintable_byte_map() -> dict[int, int]:
    """Map a vocabulary file's placeholder characters (U+0100 onwards) back to space and unprintable Latin-1 bytes."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=0x100))
