"""Token ids of whole texts, where text that occurs again is not encoded again.

``PieceEncoder`` cuts texts before white space, where no token of its vocabularies may cross, and asks the tokenizer once for each distinct piece.

``ChunkEncoder`` adds content-defined chunks: a rolling hash over ``ROLL`` bytes chooses the pieces that
start a chunk, so a passage that several documents share is cut alike in all of them and its chunks are encoded
once. Then every join is repaired: the text around it is encoded again, and where that differs from what the two
sides give alone, they become one chunk and are encoded anew, until all joins agree. A list of BPE tokens is the
encoding of its text exactly when each two neighbours are that of theirs, so agreement at the joins settles the
whole text. This also holds for vocabularies whose tokens cross white space; their chunks are encoded whole.

What a worker process has encoded it keeps for its later tasks, up to a fixed number of ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from amity.llm.textblocks import SPACES, Block, blocks

if TYPE_CHECKING:
    from tokenizers import Tokenizer

ENCODING_BLOCK = 1 << 20
ROLL = 32
CHUNK_BYTES = 1024
"""Mean distance of the content-defined cuts."""
REACH = 2
"""Pieces on each side of a join that are encoded again."""
KEPT_IDS = 2_000_000
"""Ids that a worker keeps for pieces, and as many for chunks, before it starts afresh."""


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices flat[start:start + size], one after the other."""
    shift = starts - np.concatenate(([0], np.cumsum(sizes)[:-1])) if len(sizes) else starts
    return flat[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


class Memory:
    """Id sequences by 64-bit key, in flat arrays."""

    def __init__(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Which of the sorted ``keys`` are not kept; first forgets everything once that is too much."""
        if len(self.flat) > KEPT_IDS:
            self.__init__()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        return ~known

    def add(self, keys: np.ndarray, sizes: np.ndarray, flat: np.ndarray) -> None:
        at = np.searchsorted(self.keys, keys)
        starts = len(self.flat) + np.cumsum(sizes) - sizes
        self.keys = np.insert(self.keys, at, keys)
        self.starts = np.insert(self.starts, at, starts)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.flat = np.concatenate((self.flat, flat.astype(np.int32)))

    def rows(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, keys)


def pieces(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each piece: a run of white space and the text up to the next run.

    Only ASCII white space starts a piece, and not right after a wider Unicode space,
    since vocabularies may join the two.
    """
    data, space = block.data, SPACES[block.data]
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & ~space[:-1]
    at = np.flatnonzero(cut & np.concatenate(([False], data[:-1] >= 0x80)))
    second, third = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    wide = (((second == 0xC2) & np.isin(data[at - 1], (0x85, 0xA0)))
            | (np.isin(third, (0xE1, 0xE2, 0xE3)) & np.isin(second, (0x80, 0x81, 0x9A))))
    cut[at[wide]] = False
    cut[block.offsets[:-1]] = True
    stops = block.offsets[1:] - 1
    cut[stops] = False
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    return starts, np.minimum(ends, stops[np.searchsorted(block.offsets, starts, side="right") - 1])


class PieceEncoder:
    """Encodes blocks of texts through their distinct pieces."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.memory = Memory()

    def encode_pieces(self, block: Block, starts: np.ndarray, ends: np.ndarray
                      ) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the given pieces in order, and how many each has."""
        keys, first, number = np.unique(block.spans(starts, ends), return_index=True, return_inverse=True)
        new = np.flatnonzero(self.memory.missing(keys))
        raw = block.data.tobytes()
        texts = [raw[a:z].decode() for a, z in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self.memory.add(keys[new], np.array([len(x) for x in found], np.int64),
                        np.array([i for x in found for i in x], np.int32))
        rows = self.memory.rows(keys)[number]
        sizes = self.memory.sizes[rows]
        return gather(self.memory.flat, self.memory.starts[rows], sizes), sizes

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block's texts in order, and where each text's ids start, with the total at the end."""
        starts, ends = pieces(block)
        ids, sizes = self.encode_pieces(block, starts, ends)
        return ids, _text_offsets(block, starts, sizes)


def _text_offsets(block: Block, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(starts, block.offsets)]


class ChunkEncoder(PieceEncoder):
    """Encodes blocks of texts through content-defined chunks; see the module for the method."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self.chunks = Memory()
        self.crossing = tokens_cross_spaces(tokenizer)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = pieces(block)
        text = np.searchsorted(block.offsets, starts, side="right")
        fixed = np.ones(len(starts), bool)
        fixed[1:] = text[1:] != text[:-1]
        heads = np.flatnonzero(fixed | _chosen_pieces(block, starts))
        while True:
            rows = self._encode_chunks(block, starts, ends, heads)
            joins = np.flatnonzero(~fixed[heads])
            apart = joins[~self._joins_agree(block, starts, ends, heads, rows, joins)]
            if not len(apart):
                break
            heads = np.delete(heads, apart)
        sizes = self.chunks.sizes[rows]
        return (gather(self.chunks.flat, self.chunks.starts[rows], sizes),
                _text_offsets(block, starts[heads], sizes))

    def _encode_chunks(self, block: Block, starts: np.ndarray, ends: np.ndarray, heads: np.ndarray) -> np.ndarray:
        """Where ``chunks`` keeps the ids of each chunk; ``heads`` are the chunks' first pieces."""
        tails = np.append(heads[1:], len(starts)) - 1
        keys, one, number = np.unique(block.spans(starts[heads], ends[tails]),
                                      return_index=True, return_inverse=True)
        new = np.flatnonzero(self.chunks.missing(keys))
        own = one[new]
        if self.crossing:
            ids, totals = self.encode_pieces(block, starts[heads[own]], ends[tails[own]])
        else:
            counts = tails[own] - heads[own] + 1
            members = gather(np.arange(len(starts)), heads[own], counts)
            ids, sizes = self.encode_pieces(block, starts[members], ends[members])
            totals = np.add.reduceat(sizes, np.cumsum(counts) - counts) if len(own) else counts
        self.chunks.add(keys[new], totals, ids)
        return self.chunks.rows(keys)[number]

    def _joins_agree(self, block: Block, starts: np.ndarray, ends: np.ndarray, heads: np.ndarray,
                     rows: np.ndarray, joins: np.ndarray) -> np.ndarray:
        """Whether the text around the start of each chunk in ``joins`` has the ids that both sides give alone."""
        if not len(joins):
            return np.zeros(0, bool)
        n, cut = len(joins), heads[joins]
        left = starts[np.maximum(cut - REACH, heads[joins - 1])]
        right = ends[np.minimum(cut + REACH, np.append(heads, len(starts))[joins + 1]) - 1]
        sides = np.column_stack((left, starts[cut])).ravel(), np.column_stack((ends[cut - 1], right)).ravel()
        ids, sizes = self.encode_pieces(block, np.concatenate((sides[0], left)), np.concatenate((sides[1], right)))
        at = np.cumsum(sizes) - sizes
        one, two, whole = sizes[0:2 * n:2], sizes[1:2 * n:2], sizes[2 * n:]
        agree = (one > 0) & (two > 0) & (one + two == whole)
        same = np.flatnonzero(agree)
        differs = gather(ids, at[0:2 * n:2][same], whole[same]) != gather(ids, at[2 * n:][same], whole[same])
        agree[np.repeat(same, whole[same])[differs]] = False
        # The tokens next to the join must also be those that the chunks have there.
        same = np.flatnonzero(agree)
        before, after = rows[joins[same] - 1], rows[joins[same]]
        second, kept = at[1:2 * n:2][same], self.chunks
        agree[same] = ((kept.flat[kept.starts[before] + kept.sizes[before] - 1] == ids[second - 1])
                       & (kept.flat[kept.starts[after]] == ids[second]))
        return agree


def tokens_cross_spaces(tokenizer: Tokenizer) -> bool:
    """Whether a token holds white space after other text, in any of the usual spellings of white space."""
    spaces = r"\s\u0109-\u010D\u0120\u2581"
    added = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    return any(re.search(f"[^{spaces}][{spaces}]", token)
               for token in [*tokenizer.get_vocab(with_added_tokens=False), *added])


def _chosen_pieces(block: Block, starts: np.ndarray) -> np.ndarray:
    """Which pieces start a chunk: the first after each place where the rolling hash is 0 modulo ``CHUNK_BYTES``."""
    chosen = np.zeros(len(starts) + 1, bool)
    if len(block.data) > ROLL:
        begins = np.arange(len(block.data) - ROLL)
        rolled = block.spans(begins, begins + ROLL)
        chosen[np.searchsorted(starts, np.flatnonzero(rolled % np.uint64(CHUNK_BYTES) == 0) + ROLL)] = True
    return chosen[:-1]


@lru_cache(maxsize=4)
def encoder(kind: type[PieceEncoder], vocabulary: str) -> PieceEncoder:
    """This worker process's encoder for a tokenizer's JSON text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return kind(tokenizer)


def read_vocabulary(path: str) -> str:
    """A tokenizer file's text, read on the driver; tasks get the text and need no file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_and_decode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``documents``: its text's token ids and what they decode to.

    Ids are those of the tokenizer's ``encode`` of the whole text without added special
    tokens; ``decoded`` keeps special tokens. A null or empty text has no ids and
    decodes to ''. Repeated rows are encoded alike. Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ChunkEncoder, vocabulary)
        for batch in batches:
            for block in blocks(batch.column("text"), ENCODING_BLOCK):
                ids, offsets = own.encode(block)
                decoded = [own.tokenizer.decode(ids[a:z].tolist(), skip_special_tokens=False)
                           for a, z in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(block)).cast(pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
                     pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string")
