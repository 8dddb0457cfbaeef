"""Tests for Arrow batching. Per-task memory usage must not grow with partition size."""

import pyarrow as pa

from tillhouse.llm.batches import MAX_SLICE_BYTES, slice_batches
from tillhouse.llm.linking import _align_batches_to_tiles


def test_slices_batches_by_text_size():
    texts = ["a", None, "b" * MAX_SLICE_BYTES, "c" * 3 * MAX_SLICE_BYTES, "", "d"]
    slices = list(
        slice_batches(
            [
                pa.record_batch({"text": texts}),
                pa.record_batch({"text": pa.array([], pa.string())}),
            ]
        )
    )
    assert [len(batch) for batch in slices] == [2, 1, 3]
    assert pa.concat_batches(slices)["text"].to_pylist() == texts


def test_emits_tiles_unsplit_as_soon_as_complete():
    batches = (
        pa.record_batch({"tile": tiles})
        for tiles in ([1], [1], [2], [3], [3, 4, 5], [5])
    )
    assert [
        batch["tile"].to_pylist() for batch in _align_batches_to_tiles(batches)
    ] == [[1, 1], [2], [3, 3, 4], [5, 5]]
