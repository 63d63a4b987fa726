"""Counts over whole texts that quality rules and the quality classifier read."""

from __future__ import annotations

import numpy as np

from amity.llm.textblocks import SPACES, Block, runs, scramble

REPEAT_WINDOW = 8
"""Consecutive words that count as repeated when a text holds them twice."""

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LEAD = (np.arange(256) & 0xC0) != 0x80
_WORD_CHARACTER = _LEAD & ~SPACES


def per_text(block: Block, values: np.ndarray) -> np.ndarray:
    """Sum of one value per byte over each text of the block."""
    return np.add.reduceat(values, block.offsets[:-1], dtype=np.int64)


def _in_text(block: Block, numbers: np.ndarray, items: np.ndarray) -> np.ndarray:
    """How many of the marked ``items`` lie in each text; ``numbers`` is each item's text."""
    return np.bincount(numbers[items], minlength=len(block))


def _text_of(firsts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def _equal_neighbours(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions (earlier, later) that follow each other among equal keys."""
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    return order[same], order[same + 1]


def text_counts(block: Block) -> dict[str, np.ndarray]:
    """One int64 array per count, with an entry for each text of the block.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_lines``, lines with a word; ``n_dup_lines``,
    those equal to an earlier line; ``n_repeat_words``, words inside windows of
    ``REPEAT_WINDOW`` words that the text holds twice or more.
    """
    starts, ends, firsts = block.words()
    text_of = _text_of(firsts)
    windows, whole = runs(block.spans(starts, ends), REPEAT_WINDOW, firsts)
    at = np.flatnonzero(whole)
    earlier, later = _equal_neighbours(windows[at] ^ scramble(text_of[at].astype(np.uint64)))
    repeated = np.zeros(len(starts), bool)
    repeated[at[earlier]] = repeated[at[later]] = True
    edges = np.zeros(len(starts) + REPEAT_WINDOW + 1, np.int64)
    begins = np.flatnonzero(repeated)
    np.add.at(edges, begins, 1)
    np.add.at(edges, begins + REPEAT_WINDOW, -1)
    covered = np.cumsum(edges)[:len(starts)] > 0

    line_starts, line_ends, first_lines = block.lines()
    words_before = np.searchsorted(starts, np.append(line_starts, len(block.data)))
    with_word = np.flatnonzero(np.diff(words_before))
    line_text = _text_of(first_lines)[with_word]
    hashes = block.spans(line_starts[with_word], line_ends[with_word])
    _, repeats = _equal_neighbours(hashes ^ scramble(line_text.astype(np.uint64)))
    return {
        "n_words": np.diff(firsts).astype(np.int64),
        "word_chars": per_text(block, _WORD_CHARACTER[block.data]),
        "n_symbols": per_text(block, _SYMBOL[block.data]),
        "n_lines": np.bincount(line_text, minlength=len(block)),
        "n_dup_lines": _in_text(block, line_text, repeats),
        "n_repeat_words": _in_text(block, text_of, np.flatnonzero(covered)),
    }
