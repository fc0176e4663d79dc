"""Words of whole texts as arrays of codes, for functions that run on Arrow batches.

A word is a run of bytes other than blank, tab and line breaks (0x20, 0x09-0x0D), so texts are
handled as UTF-8 bytes: ``bytes.split()`` cuts at exactly those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# Texts are gathered up to this many bytes before they are handled together.
BLOCK_BYTES = 8_000_000


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches where their texts pass ``size`` bytes, so that memory follows bytes, not rows."""
    for batch in batches:
        sizes = np.cumsum(np.fromiter((len(x) if (x := v.as_buffer()) else 0 for v in batch[text]), np.int64, len(batch)))
        start = 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + size)))
            yield batch.slice(start, stop - start)
            start = stop


def word_codes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words end to end, and where each text ends among them. Null has no words."""
    words: list[bytes] = []
    ends = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        if text:
            words += text.split()
        ends[i] = len(words)
    if not words:
        return np.zeros(0, np.uint64), ends
    array = np.empty(len(words), object)
    array[:] = words
    return pd.util.hash_array(array, categorize=False), ends


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` codes; runs equal in all codes have equal hashes."""
    n = max(0, len(codes) - size + 1)
    out = np.zeros(n, np.uint64)
    for step in range(size):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[step : step + n]
    out ^= out >> np.uint64(32)
    return out * np.uint64(0xD6E8FEB86659FD93)
