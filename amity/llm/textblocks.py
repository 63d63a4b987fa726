"""Words, lines and their 64-bit hashes for whole Arrow text columns, without a Python loop per word.

A column is walked in blocks of whole texts. Every text in a block is followed
by one newline byte, so that no word or line runs into the next text. A block
holds about ``BLOCK_BYTES``, or a single text if that is longer, which bounds the memory of a
task by the longest text and not by the size of an Arrow batch.

Hashes are polynomial sums over random 64-bit byte values, scrambled at the end;
two different strings share one with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
"""A task holds several arrays of eight bytes for each byte of a block, and workers keep the memory they once had."""
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
"""Bytes that end a word of running text: the space and the ASCII control white space."""
NON_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
"""Bytes that end a word when only ASCII letters, digits and all non-ASCII characters count."""

_rng = np.random.default_rng(20250101)
_RAW = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _RAW.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _RAW[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least n of each."""
    if len(_powers[0]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


@dataclass
class Block:
    """Some whole texts of a column: their UTF-8 bytes, each text followed by a newline."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def _sums(self, table: np.ndarray) -> np.ndarray:
        values = table[self.data]
        values *= _power_tables(len(values))[0][:len(values)]
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=out[1:])
        return out

    def spans(self, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
        """Hash of the bytes in each [start, end); ``fold`` reads A-Z as a-z."""
        sums = self._sums(_FOLDED if fold else _RAW)
        return scramble((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])

    def words(self, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word, and for each text the number of its first word."""
        inside = ~separators[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if len(inside) and inside[0]:
            edges = np.concatenate(([0], edges))
        starts, ends = edges[0::2], edges[1::2]
        return starts, ends, np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each line (newline excluded), and each text's first line."""
        ends = np.flatnonzero(self.data == 10)
        starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
        return starts, ends, np.searchsorted(starts, self.offsets)


def blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = 0) -> Iterator[Block]:
    """Walk a text column in blocks of whole texts; a null text reads as empty."""
    block_bytes = block_bytes or BLOCK_BYTES
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        sizes = pc.fill_null(pc.binary_length(chunk), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64) + 1)
        at = 0
        while at < len(chunk):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + block_bytes, side="right")))
            part = pc.fill_null(chunk.slice(at, to - at).cast(pa.large_string()), "")
            joined = pc.binary_join_element_wise(part, pa.scalar("", pa.large_string()),
                                                 pa.scalar("\n", pa.large_string()))
            offsets = np.frombuffer(joined.buffers()[1], np.int64)[
                joined.offset:joined.offset + len(joined) + 1]
            data = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
            yield Block(at, data, offsets - offsets[0])
            at = to


def runs(hashes: np.ndarray, size: int, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` consecutive words of one text, and whether such a run starts there.

    ``hashes`` are word hashes and ``firsts`` each text's first word, with the
    total at the end. Positions whose run would leave the text are marked false.
    """
    n = len(hashes)
    out = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        out[:n - k] = out[:n - k] * np.uint64(_BASE) + hashes[k:]
    last = np.repeat(firsts[1:], np.diff(firsts))
    return scramble(out), np.arange(n) + size <= last
