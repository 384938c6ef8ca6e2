"""Messages between blocks, and slices of batches."""

import numpy as np
import pyarrow as pa

from blendkit.llm.blocks import pack, unpack
from blendkit.llm.words import text_slices


def test_packed_arrays_come_back():
    arrays = [np.array([3, 3, 2**63, 2**64 - 1], np.uint64), np.array([5, 1], np.uint64), np.array([-1, 70000]), np.zeros(0, np.uint64), np.array([0.5, np.inf])]
    for sent, got in zip(arrays, unpack(pa.py_buffer(pack(*arrays))), strict=True):
        assert np.array_equal(sent, got)


def test_slices_hold_every_row_once():
    texts = ["ab", None, "", "x" * 50, "abc", "d", None]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    parts = [b["text"].to_pylist() for b in text_slices(batch, 4)]
    assert sum(parts, []) == texts and ["x" * 50] in parts
    assert not list(text_slices(batch.slice(0, 0), 4))
