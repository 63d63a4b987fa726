"""Benchmark passages inside documents: an exact containment join with a rarity-ordered prefix filter.

A benchmark item is cut into windows of ``WINDOW`` consecutive words. A document
can only contain a window if it contains every shingle of it, so one shingle per window is
a sufficient prefix to join on, and the rarest one in the corpus gives the fewest candidates:

1. ``item_windows`` lists the windows and their shingles.
2. ``shingle_counts`` counts those shingles over all documents. A window with a
   shingle that no document has is out.
3. Each document lists the places where the rarest shingle of some window may occur. Joined on that
   shingle, a place and the shingle's offset tell where the window would start; it must lie inside
   the document, and its words must be equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.tables import small_side
from amity.llm.textblocks import NON_ALPHANUMERIC, Block, blocks, runs, scramble
from amity.session import checkpointed

WINDOW = 10
SHINGLE = 3
FILTER_SLOTS = 1 << 22
"""Slots (a power of two) of the filter on shingles that tasks apply before the join.

Its size is fixed on any benchmark, and no match is lost: a full filter only lets more places through to the join.
"""


def _hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, ASCII letters read in lower case, and each text's first word."""
    starts, ends, firsts = block.words(NON_ALPHANUMERIC)
    return block.spans(starts, ends, fold=True), firsts


def _keys(words: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Key of the shingle at each word for windows of ``length`` words, and whether it is whole."""
    shingles, whole = runs(words, min(SHINGLE, length), firsts)
    return scramble(shingles + np.uint64(length)), whole


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, length, window, keys``: each distinct window of each item, with its shingles' keys in order.

    An item with fewer words than ``window`` is one window; one without words has none.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                words, firsts = _hashes(block)
                rows = {"item_id": [], "length": [], "window": [], "keys": []}
                for k, (a, z) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
                    if z == a:
                        continue
                    own, length = np.array([0, z - a]), min(window, z - a)
                    whole, _ = runs(words[a:z], length, own)
                    keys, _ = _keys(words[a:z], own, length)
                    for at in range(z - a - length + 1):
                        rows["item_id"].append(batch.column("item_id")[block.first + k].as_py())
                        rows["length"].append(length)
                        rows["window"].append(int(whole[at:at + 1].view(np.int64)[0]))
                        rows["keys"].append(keys[at:at + length - min(SHINGLE, length) + 1].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["item_id"], pa.int64()), pa.array(rows["length"], pa.int32()),
                     pa.array(rows["window"], pa.int64()), pa.array(rows["keys"], pa.list_(pa.int64()))],
                    list(rows))

    return (items.select("item_id", "text")
            .mapInArrow(cut, "item_id long, length int, window long, keys array<long>")
            .dropDuplicates(["item_id", "length", "window"]))


def _filter_of(keys: DataFrame) -> np.ndarray:
    """Which slots the keys occupy; the driver gets at most ``FILTER_SLOTS`` numbers, on any benchmark."""
    slots = (keys.select(F.col("key").bitwiseAND(F.lit(FILTER_SLOTS - 1)).cast("int").alias("slot"))
             .distinct().toPandas()["slot"].to_numpy())
    taken = np.zeros(FILTER_SLOTS, bool)
    taken[slots] = True
    return taken


def shingle_counts(documents: DataFrame, taken: np.ndarray, lengths: list[int]) -> DataFrame:
    """``key, n``: occurrences over all documents of the shingles that pass the filter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for block in blocks(batch.column("text")):
                words, firsts = _hashes(block)
                for length in lengths:
                    keys, whole = _keys(words, firsts, length)
                    found.append(keys[whole & taken[_slots(keys)]])
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return (documents.select("text").mapInArrow(count, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")))


def _places(taken: np.ndarray, lengths: list[int]) -> Callable:
    """Per document its words and the places of possible prefix shingles.

    A place has the shingle's key and first word, and the hashes of all windows around it,
    from the one that ends with the shingle to the one that starts with it.
    """
    place = pa.struct([("key", pa.int64()), ("at", pa.int32()), ("around", pa.list_(pa.int64()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                words, firsts = _hashes(block)
                text_of = np.repeat(np.arange(len(block)), np.diff(firsts))
                owner, key, at, around, width = [], [], [], [], []
                for length in lengths:
                    keys, whole = _keys(words, firsts, length)
                    hits = np.flatnonzero(whole & taken[_slots(keys)])
                    spread = np.arange(min(SHINGLE, length) - length, 1)
                    windows, _ = runs(words, length, firsts)
                    owner.append(text_of[hits])
                    key.append(keys[hits])
                    at.append(hits - firsts[text_of[hits]])
                    around.append(windows[np.maximum(hits[:, None] + spread, 0)].ravel())
                    width.append(np.full(len(hits), len(spread)))
                owner, width = np.concatenate(owner), np.concatenate(width)
                order = np.argsort(owner, kind="stable")
                places = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(key).view(np.int64)), pa.array(np.concatenate(at), pa.int32()),
                     pa.ListArray.from_arrays(pa.array(np.cumsum([0, *width]), pa.int32()),
                                              pa.array(np.concatenate(around).view(np.int64)))],
                    fields=list(place)).take(pa.array(order))
                bounds = np.searchsorted(owner[order], np.arange(len(block) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(block)).cast(pa.int64()),
                     pa.array(np.diff(firsts), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), places)],
                    ["doc_id", "n_words", "places"])
    return find


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every row of ``documents`` (``doc_id, text``).

    ``n_hit`` counts the words inside any occurrence of a window of ``items`` (``item_id, text``);
    ``items`` lists the distinct item_ids with such a window, in ascending order. Words are runs of ASCII letters,
    digits and non-ASCII characters, A-Z read as a-z.

    Null and wordless texts have no words and no hits, on either side. Repeated documents
    are judged alike; repeated items count once, and an item without an item_id hits but isn't
    listed. Other columns are ignored. Without items nothing is hit.
    """
    windows = checkpointed(item_windows(items, window))
    lengths = [r[0] for r in windows.select("length").distinct().collect()]
    counts = shingle_counts(documents, _filter_of(windows.select(F.explode("keys").alias("key"))), lengths)
    ranked = (windows.select("item_id", "length", "window", F.posexplode("keys").alias("offset", "key"))
              .join(small_side(checkpointed(counts)), "key", "left")
              .groupBy("item_id", "length", "window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "offset")).alias("rarest")))
    prefixes = checkpointed(ranked.where("rarest.n > 0").select(
        "item_id", "length", "window", "rarest.key", "rarest.offset"))

    found = documents.select("doc_id", "text").mapInArrow(
        _places(_filter_of(prefixes), lengths),
        "doc_id long, n_words long, places array<struct<key: long, at: int, around: array<long>>>")
    found = checkpointed(found.withColumn("row", F.monotonically_increasing_id()))
    start = F.col("at") - F.col("offset")
    hits = (found.select("row", "n_words", F.explode("places").alias("p")).select("row", "n_words", "p.*")
            .join(small_side(prefixes), "key")
            .where((start >= 0) & (start + F.col("length") <= F.col("n_words"))
                   & (F.element_at("around", F.size("around") - F.col("offset")) == F.col("window")))
            .select("row", start.alias("start"), (start + F.col("length")).alias("end"), "item_id"))
    hits = checkpointed(hits)
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end")
                               .rowsBetween(Window.unboundedPreceding, -1))
    covered = (hits.select("row", "start", "end").distinct()
               .withColumn("from", F.greatest("start", F.coalesce(before, F.lit(0))))
               .groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit")))
    listed = hits.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    return (found.select("row", "doc_id", "n_words").join(covered, "row", "left").join(listed, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<long>")).alias("items")))
