"""Byte-level BPE encoding and decoding of DataFrame columns.

Rows are processed independently with no shuffle, so duplicates are preserved and empty input gives
empty output. Texts are never truncated. A null text is treated as an empty string and produces no
tokens. Other columns pass through, unless an output column has the same name.
"""

from __future__ import annotations

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import with_arrow_columns
from tillhouse.llm.bpe_codec import Codec
from tillhouse.llm.carrying import ColumnPacker

DEFAULT_VOCABULARY = "byte_bpe_50k.json"


def load_codec(path: str | None = None) -> Codec:
    """Load a tokenizer file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`.

    Executors do not need access to the file, because its lookup tables are serialised with the tasks.
    """
    return Codec.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


def encode(documents: DataFrame, codec: Codec, text_column: str = "text") -> DataFrame:
    """Add `token_ids`. Special tokens are never inserted, but any that appear in the text map to their ids."""
    packer = ColumnPacker(documents, text=text_column)
    encoded = with_arrow_columns(
        packer.rows, lambda batch: [codec.encode(batch["text"])], "token_ids array<int>"
    )
    return packer.restore(encoded, "token_ids")


def decode(df: DataFrame, codec: Codec, ids_column: str = "token_ids") -> DataFrame:
    """Add `decoded`, keeping special tokens. Null lists and null or unknown ids decode to an empty string."""
    packer = ColumnPacker(df, ids=ids_column)
    decoded = with_arrow_columns(
        packer.rows, lambda batch: [codec.decode(batch["ids"])], "decoded string"
    )
    return packer.restore(decoded, "decoded")


def round_trip(
    documents: DataFrame, codec: Codec, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, also adding `ids_sha256`: the checksum of the ids as little-endian uint32."""

    def encode_and_decode(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = codec.encode(batch["text"])
        flat_ids = ids.values.to_numpy().astype("<u4")
        checksums = [
            hashlib.sha256(flat_ids[start:end]).hexdigest()
            for start, end in pairwise(ids.offsets.to_pylist())
        ]
        return [ids, pa.array(checksums, pa.string()), codec.decode(ids)]

    packer = ColumnPacker(documents, text=text_column)
    result = with_arrow_columns(
        packer.rows,
        encode_and_decode,
        "token_ids array<int>, ids_sha256 string, decoded string",
    )
    return packer.restore(result, "token_ids", "ids_sha256", "decoded")
