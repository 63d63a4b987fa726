"""Spelling variants: words one edit apart, found with k-d trees over letter counts.

Replacing, adding or removing one letter raises at most one letter count by one and lowers at most
one by one. So the words near a given word lie in a small box around its letter counts, once per
length that an edit can lead to. A k-d tree over lengths and letter counts names the few cells that such a
box touches. One tree, fitted on a bounded sample of the words, deals all words to tasks, and each task
searches its cell with a finer tree of its own. The sample decides only how evenly words are dealt. Every
pair that shares a cell is then compared letter by letter.

Letters are the code points of Latin-1, so a word is one byte per letter here.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.spans import lowered, ranges
from amity.llm.textblocks import Block, blocks
from amity.session import checkpointed

MIN_LENGTH = 5
MIN_COUNT = 3
SAMPLE_WORDS = 100_000
"""Most words that the tree for dealing out is fitted on; only these reach the driver."""
CELL_WORDS = 50_000
"""Words that a task's cell holds, about."""
LEAF_WORDS = 24
PAIRS_AT_ONCE = 1 << 18
WORDS_AT_ONCE = 8192
NO_EDIT = 2
LONG_WORD = 64
"""Longer words are compared one pair at a time, so that they don't widen the table of letters."""

_LETTER = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
_LEAD = 0xC3  # the first UTF-8 byte of U+00C0 to U+00FF
_COUNTERS = 32
_LENGTH = _COUNTERS
_LEAF = -1


def word_runs(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte (exclusive) of each maximal run of A-Z, a-z and U+00C0 to U+00FF."""
    inside = _LETTER[block.data] | (block.data == _LEAD)
    inside[1:] |= block.data[:-1] == _LEAD
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    return edges[0::2], edges[1::2]


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n``: words of at least ``MIN_LENGTH`` letters that all texts hold ``MIN_COUNT`` times or more.

    A word is a whole run of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                starts, ends = word_runs(block)
                accents = np.concatenate(([0], np.cumsum(block.data == _LEAD)))
                long_enough = ends - starts - (accents[ends] - accents[starts]) >= MIN_LENGTH
                starts, ends = starts[long_enough], ends[long_enough]
                _, first, n = np.unique(block.spans(starts, ends, fold=True), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([lowered(block.data, starts[first], ends[first]), pa.array(n)],
                                                 ["word", "n"])

    return (documents.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT))


@dataclass
class Words:
    """Words as Latin-1 bytes: their letters in one array, and where each word starts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Words:
        column = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        return cls(data[offsets[0]:offsets[-1]], offsets - offsets[0])

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def positions(self) -> np.ndarray:
        """Each word's place in the tree: ``_COUNTERS`` letter counts and its length.

        Letters whose codes agree modulo ``_COUNTERS`` share a count, and 255 stands for all higher numbers.
        Both only bring words closer together.
        """
        places = np.empty((len(self.sizes), _COUNTERS + 1), np.uint8)
        for begin in range(0, len(places), WORDS_AT_ONCE):
            sizes = self.sizes[begin:begin + WORDS_AT_ONCE]
            letters = self.data[self.offsets[begin]:self.offsets[begin + len(sizes)]]
            counts = np.bincount(np.repeat(np.arange(len(sizes)), sizes) * _COUNTERS + letters % _COUNTERS,
                                 minlength=len(sizes) * _COUNTERS)
            places[begin:begin + len(sizes)] = np.minimum(
                np.column_stack([counts.reshape(-1, _COUNTERS), sizes]), 255)
        return places

    def parities(self) -> np.ndarray:
        """Bits that tell which letters a word holds an odd number of times; one edit flips at most two."""
        bits = np.concatenate((np.left_shift(np.uint64(1), (self.data % 64).astype(np.uint64)), [np.uint64(0)]))
        return np.bitwise_xor.reduceat(bits, self.offsets[:-1]) * (self.sizes > 0).astype(np.uint64)

    def text(self, k: int) -> bytes:
        return self.data[self.offsets[k]:self.offsets[k + 1]].tobytes()


@dataclass
class Tree:
    """A k-d tree: what each node splits on and at which count, its two children, and its number if it's a leaf."""

    column: np.ndarray
    split: np.ndarray
    children: np.ndarray
    leaf: np.ndarray

    @classmethod
    def fit(cls, positions: np.ndarray, leaf_size: float) -> tuple[Tree, np.ndarray]:
        """A tree with about ``leaf_size`` positions a leaf, and the leaf of each position.

        Words with equal letter counts stay together whatever their number.
        """
        column, split, children, leaf = [_LEAF], [0], [[0, 0]], [0]
        leaf_of = np.zeros(len(positions), np.int64)
        todo, leaves = [(0, np.arange(len(positions)))], 0
        while todo:
            node, members = todo.pop()
            best = None
            if len(members) > leaf_size:
                here = positions[members]
                values = np.unique(here[:, _LENGTH])
                options = [(_LENGTH, int(values[len(values) // 2]))] if len(values) > 1 else []
                for at in (1, 2, 3):
                    share = (here[:, :_COUNTERS] >= at).mean(axis=0)
                    options.append((int(np.abs(share - 0.5).argmin()), at))
                balance = [min(s := (here[:, c] >= at).mean(), 1 - s) for c, at in options]
                if max(balance) == 0:  # only higher counts can still differ
                    options = [(c, int(here[:, c].max())) for c in range(_COUNTERS)]
                    balance = [min(s := (here[:, c] >= at).mean(), 1 - s) for c, at in options]
                best = options[int(np.argmax(balance))] if max(balance) > 0 else None
            if best is None:
                leaf_of[members], leaf[node] = leaves, leaves
                leaves += 1
                continue
            column[node], split[node] = best
            right = here[:, best[0]] >= best[1]
            for side, part in enumerate((members[~right], members[right])):
                children[node][side] = len(column)
                todo.append((len(column), part))
                column.append(_LEAF), split.append(0), children.append([0, 0]), leaf.append(0)
        return cls(*map(np.array, (column, split, children, leaf))), leaf_of

    def touched(self, positions: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position, leaf) where the leaf can hold words that one edit makes of that position's word.

        ``change`` is the edit's effect on the length, -1, 0 or 1; ``NO_EDIT`` asks for the word's own leaf.
        """
        item, node = np.arange(len(positions)), np.zeros(len(positions), np.int64)
        aim = np.minimum(positions[:, _LENGTH] + np.where(change == NO_EDIT, 0, change), 255)
        up, down = (change == 0) | (change == 1), (change == 0) | (change == -1)
        found = []
        while len(item):
            column = self.column[node]
            done = column == _LEAF
            found.append((item[done], self.leaf[node[done]]))
            item, node, column, up, down = (x[~done] for x in (item, node, column, up, down))
            by_length, split = column == _LENGTH, self.split[node]
            value = np.where(by_length, aim[item], positions[item, column])
            right = value >= split
            cross = ~by_length & np.where(right, down & (value == split), up & (value == split - 1))
            near, far = self.children[node, right.astype(int)], self.children[node, 1 - right.astype(int)]
            item, node = np.concatenate((item, item[cross])), np.concatenate((near, far[cross]))
            up, down = np.concatenate((up, (up & right)[cross])), np.concatenate((down, (down & ~right)[cross]))
        return tuple(np.concatenate([part[k] for part in found] or [item]) for k in (0, 1))


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether replacing, adding or removing one letter turns ``a`` into ``b``."""
    same_start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest_a, rest_b = a[same_start:], b[same_start:]
    if len(a) == len(b):
        return a != b and rest_a[1:] == rest_b[1:]
    return abs(len(a) - len(b)) == 1 and (rest_a[1:] == rest_b if len(a) > len(b) else rest_a == rest_b[1:])


def _verify(asked: Words, known: Words, q: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Which of the pairs (asked word ``q``, known word ``p``) are one edit apart."""
    q_size, p_size = asked.sizes[q], known.sizes[p]
    most = np.maximum(q_size, p_size)
    short = most <= LONG_WORD
    out = np.zeros(len(q), bool)
    for k in np.flatnonzero(~short):
        out[k] = one_edit_apart(asked.text(q[k]), known.text(p[k]))
    q, p, q_size, p_size, most = (x[short] for x in (q, p, q_size, p_size, most))
    same_start, same_end = np.zeros(len(q), np.int64), np.zeros(len(q), np.int64)
    for same, at_q, at_p, step in ((same_start, asked.offsets[q], known.offsets[p], 1),
                                   (same_end, asked.offsets[q + 1] - 1, known.offsets[p + 1] - 1, -1)):
        going = np.arange(len(q))
        for k in range(LONG_WORD):
            going = going[np.minimum(q_size, p_size)[going] > k]
            going = going[asked.data[at_q[going] + step * k] == known.data[at_p[going] + step * k]]
            if not len(going):
                break
            same[going] += 1
    out[short] = (same_start + same_end >= most - 1) & ~((same_start == q_size) & (q_size == p_size))
    return out


def search(known: Words, asked: Words, change: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (asked word, known word) that are one edit apart, where the edit changes the length by ``change``."""
    if not len(known.sizes):
        return
    tree, leaf_of = Tree.fit(known.positions(), LEAF_WORDS)
    members = np.argsort(leaf_of, kind="stable")
    firsts = np.searchsorted(leaf_of[members], np.arange(leaf_of.max() + 2))
    known_parity, asked_parity, aim = known.parities(), asked.parities(), asked.sizes + change
    positions = asked.positions()
    for begin in range(0, len(aim), WORDS_AT_ONCE):
        part = slice(begin, begin + WORDS_AT_ONCE)
        item, leaf = tree.touched(positions[part], change[part])
        item += begin
        sizes = firsts[leaf + 1] - firsts[leaf]
        to = np.cumsum(sizes)
        at = 0
        while at < len(item):
            upto = max(at + 1, int(np.searchsorted(to, (to[at - 1] if at else 0) + PAIRS_AT_ONCE, side="right")))
            q = np.repeat(item[at:upto], sizes[at:upto])
            p = members[ranges(firsts[leaf[at:upto]], sizes[at:upto])]
            likely = np.bitwise_count(asked_parity[q] ^ known_parity[p]) <= 2
            q, p = q[likely], p[likely]
            fits = known.sizes[p] == aim[q]
            q, p = q[fits], p[fits]
            near = _verify(asked, known, q, p)
            yield q[near], p[near]
            at = upto


def _near_in_cell(cell: pa.Table) -> pa.Table:
    """Of one cell: for each word that asks, how many words near it the cell holds, and the commonest of them."""
    change = cell.column("change").to_numpy()
    own = cell.filter(pa.array(change == NO_EDIT))
    asking = cell.filter(pa.array(change != NO_EDIT))
    known, asked = Words.of(own.column("letters")), Words.of(asking.column("letters"))
    counts = own.column("n").to_numpy()
    by_word = own.column("letters").combine_chunks().to_numpy(zero_copy_only=False)
    order = np.array(sorted(range(len(counts)), key=lambda k: (-counts[k], by_word[k])), np.int64)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    n_near, best = np.zeros(len(asking), np.int64), np.full(len(asking), len(order), np.int64)
    for q, p in search(known, asked, change[change != NO_EDIT]):
        n_near += np.bincount(q, minlength=len(asking))
        np.minimum.at(best, q, rank[p])
    hit = np.flatnonzero(n_near)
    form = pa.array(order[best[hit]])
    return pa.table({"letters": asking.column("letters").take(hit), "n_near": n_near[hit],
                     "form_n": own.column("n").take(form), "form": own.column("letters").take(form)})


def near_words(words: DataFrame) -> DataFrame:
    """``letters, n_near, form, form_n`` of each word of ``words`` (``letters`` in Latin-1, ``n``) with a near word.

    ``form`` is the commonest near word, the first in code-point order among equally common ones.
    """
    total = words.count()
    share = SAMPLE_WORDS / max(total, 1)
    sample = (words if share >= 1 else words.where(F.pmod(F.xxhash64("letters"), F.lit(1 << 20)) < share * (1 << 20)))
    fitted = Words.of(sample.select("letters").limit(2 * SAMPLE_WORDS).toArrow().column(0))
    tree, _ = Tree.fit(fitted.positions(), CELL_WORDS * min(share, 1.0))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = Words.of(batch.column("letters")).positions()
            for change in (-1, 0, 1, NO_EDIT):
                item, leaf = tree.touched(positions, np.full(len(positions), change))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf, pa.int64()), pa.array(np.full(len(item), change), pa.int32()),
                     *(batch.column(c).take(pa.array(item)) for c in ("letters", "n"))],
                    ["cell", "change", "letters", "n"])

    return (words.select("letters", "n").mapInArrow(deal, "cell long, change int, letters binary, n long")
            .groupBy("cell").applyInArrow(_near_in_cell, "letters binary, n_near long, form_n long, form binary")
            .groupBy("letters").agg(F.sum("n_near").alias("n_near"),
                                    F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
            .select("letters", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that the texts hold often enough (see ``word_counts``).

    ``n_near`` counts the words one edit away. ``form`` is the commonest of them if it occurs at least twice as
    often as the word, else null, and ``root`` is where the forms of forms end. Null and empty texts hold no words;
    without words the result is empty. Repeated rows count again. Other columns are ignored.
    """
    words = checkpointed(word_counts(documents)
                         .withColumn("letters", F.encode("word", "ISO-8859-1")))
    known = checkpointed(words.join(near_words(words), "letters", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *(F.when(F.col("form_n") >= 2 * F.col("n"), c).alias(name)
          for name, c in (("form", F.decode("form", "ISO-8859-1")), ("form_n", F.col("form_n"))))))
    roots = checkpointed(known.where("form is not null").select("word", F.col("form").alias("root")))
    while True:  # each pass doubles how many forms a word has followed; counts double with each, so the way is short
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = checkpointed(roots.join(ahead, "root", "left")
                               .select("word", F.coalesce("next", "root").alias("root"), F.col("next").alias("moved")))
        roots = further.select("word", "root")
        if further.where("moved is not null").isEmpty():
            break
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
