"""The strings behind byte spans of a text block, as one Arrow column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start in turn, as many numbers as its size."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def lowered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The UTF-8 text of each [start, end) of ``data``, with A-Z in lower case."""
    sizes = ends - starts
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    text = _LOWER[data[ranges(starts, sizes)]]
    return pa.Array.from_buffers(pa.large_string(), len(sizes),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(text)]).cast(pa.string())
