"""Arrow batches cut to a bounded amount of text, for the operators that run inside Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the offsets of its rows; a null row is empty."""
    text = text.cast(pa.large_string())
    if text.null_count:
        text = text.fill_null("")
    at = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1] \
        if len(text) else np.zeros(1, np.int64)
    data = text.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most size bytes of text, or one row if that alone is longer."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


class Numbered(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = n = len(self)
        return n
