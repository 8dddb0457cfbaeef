"""Word shingle hashing for MinHash and SimHash fingerprints.

Text is split on ASCII whitespace, and only A-Z are lowercased. A shingle is a word n-gram, and a
text with fewer than n words forms a single shingle. Shingles are not deduplicated.
"""

from __future__ import annotations

from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.batches import as_bytes

SEED = 42

# An odd constant close to 2^64 divided by the golden ratio, which mixes low bits into high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_shingle_strings(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each space-joined shingle. A text with no words has no shingles."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    return np.frombuffer(b"".join(digests), ">u8").astype(np.uint64)


def hash_shingles_from_word_hashes(
    texts: pa.Array, shingle_words: int
) -> list[np.ndarray]:
    """Hash each text's shingles by combining word hashes, which is several times faster than hashing joined strings.

    A text that is null or has no words gets a single shingle that never occurs in a text with words.
    """
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    )
    encoded_words = words.flatten().dictionary_encode()
    digests = map(xxhash.xxh64_digest, as_bytes(encoded_words.dictionary))
    ngram_hashes = [
        np.frombuffer(b"".join(digests), "<u8")[encoded_words.indices.to_numpy()]
    ]
    for shift in range(1, shingle_words):
        mixed = ngram_hashes[-1][:-1] * _HASH_MULTIPLIER
        ngram_hashes.append(
            (mixed ^ (mixed >> np.uint64(32))) + ngram_hashes[0][shift:]
        )
    spans = (
        (start, end, min(end - start, shingle_words) - 1)
        for start, end in pairwise(words.offsets.to_pylist())
    )
    return [
        ngram_hashes[max_shift][start : end - max_shift]
        for start, end, max_shift in spans
    ]
