"""Near-duplicate documents: MinHash bands, Bayesian pruning of candidates, exact verification.

1. ``fingerprints`` turns every text into its set of word shingles, a set id
   and one key per MinHash band. Texts with equal sets form one class from here on.
2. Classes that share a band key are candidates. Each is paired with the hub of its
   bucket (the class with the most copies), never with every other member. All
   classes paired with one hub form a group; two classes of one bucket always meet in such a group.
3. Inside a group, ``links_in_group`` compares signatures batch by batch. A
   candidate is dropped once the posterior probability that it is similar enough
   falls below ``MISS``; the rest is verified on the full shingle sets. Classes
   that are already connected are not compared again, so a large group of
   copies costs one comparison per member and yields one link per member.
   Groups above ``GROUP_SHINGLES`` are split into parts, and every two parts meet in a task.
4. Connected components over the links give each document its component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.tables import small_side
from amity.llm.textblocks import blocks, runs, scramble
from amity.operators.graph_iterative import connected_components
from amity.session import checkpointed

SIGNATURE = 256
"""MinHash values per text."""
BATCH = 32
"""Signature values compared before each look at the posterior."""
MISS = 1e-4
"""Accepted chance of losing a similar pair, once in banding and once in pruning."""
GROUP_SHINGLES = 2_000_000
"""Shingles that one task holds at a time when it compares a group."""

_rng = np.random.default_rng(31)
_FACTORS = _rng.integers(0, 2**31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, SIGNATURE, dtype=np.uint32)


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles, A-Z read as a-z.

    A text of fewer words has its whole word sequence as its one shingle; a null
    or wordless text has none.
    """
    for block in blocks(column):
        starts, ends, firsts = block.words()
        words = block.spans(starts, ends, fold=True)
        hashes, whole = runs(words, size, firsts)
        for a, z in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if z - a >= size:
                yield np.unique(hashes[a:z - size + 1])
            elif z > a:
                yield runs(words[a:z], z - a, np.array([0, z - a]))[0][:1]
            else:
                yield hashes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The ``SIGNATURE`` MinHash values of a non-empty set."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SIGNATURE, 2**32 - 1, np.uint32)
    for at in range(0, len(folded), 1024):
        values = folded[at:at + 1024, None] * _FACTORS + _SHIFTS
        values ^= values >> np.uint32(15)
        np.minimum(least, values.min(axis=0), out=least)
    return least


def band_rows(similarity: float, miss: float = MISS) -> int:
    """The most rows per band with which a pair at ``similarity`` shares no band in at most ``miss`` of cases."""
    return max(r for r in range(1, 33)
               if r == 1 or (1 - similarity ** r) ** (SIGNATURE // r) <= miss)


@cache
def least_matches(similarity: float, miss: float = MISS) -> np.ndarray:
    """After each batch, the fewest equal values that keep P(similar enough | matches) at ``miss`` or more.

    The prior on the similarity is uniform, so the posterior after m of n equal
    values is proportional to s^m (1-s)^(n-m).
    """
    s = (np.arange(4000) + 0.5) / 4000
    out = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log_density = m * np.log(s) + (n - m) * np.log1p(-s)
        density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
        tail = density[:, s >= similarity].sum(axis=1) / density.sum(axis=1)
        out.append(int(np.argmax(tail >= miss)))
    return np.array(out)


def fingerprints(documents: DataFrame, size: int, similarity: float) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands``: set size, a 128-bit id of the set, one key per band."""
    rows = band_rows(similarity)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(0, SIGNATURE // rows * rows + 1, rows)
        tags = np.arange(SIGNATURE // rows, dtype=np.uint64)
        for batch in batches:
            counts, ids, keys = [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                counts.append(len(shingles))
                ids.append(np.array([shingles.sum(), scramble(shingles).sum()], np.uint64).tobytes())
                if len(shingles):
                    values = signature(shingles)[:edges[-1]].astype(np.uint64)
                    hashes = runs(values, rows, edges)[0][::rows]
                    keys.append(scramble(hashes + tags).view(np.int64))
                else:
                    keys.append(np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, keys)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(ids, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                          pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])))],
                ["doc_id", "n_shingles", "set_id", "bands"])

    return documents.select("doc_id", "text").mapInArrow(
        of_batches, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def links_in_group(ids: list[int], sets: list[np.ndarray], similarity_percent: int
                   ) -> list[tuple[int, int]]:
    """Links that connect all members of a group that are connected through similar pairs.

    Every pair that is not already connected is compared; the first member is
    compared first, and only members that it does not reach are then compared with the others.
    """
    needed = least_matches(similarity_percent / 100)
    signatures = np.stack([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    part, done = np.arange(len(ids)), np.zeros(len(ids), bool)
    links = []
    for x in range(len(ids)):
        if x and part[x] == part[0]:
            continue
        done[x] = True
        near = np.flatnonzero(~done & (part != part[x])
                              & (100 * np.minimum(sizes, sizes[x])
                                 >= similarity_percent * np.maximum(sizes, sizes[x])))
        matches = np.zeros(len(near), np.int64)
        for k, least in enumerate(needed):
            batch = slice(k * BATCH, (k + 1) * BATCH)
            matches += (signatures[near, batch] == signatures[x, batch]).sum(axis=1)
            near, matches = near[matches >= least], matches[matches >= least]
        if not len(near):
            continue
        flat = np.concatenate([sets[y] for y in near])
        at = np.minimum(np.searchsorted(sets[x], flat), sizes[x] - 1)
        shared = np.add.reduceat((sets[x][at] == flat).astype(np.int64),
                                 np.concatenate(([0], np.cumsum(sizes[near])[:-1])))
        near = near[100 * shared >= similarity_percent * (sizes[near] + sizes[x] - shared)]
        for label, first in zip(*np.unique(part[near], return_index=True)):
            links.append((ids[x], ids[near[first]]))
            part[part == label] = part[x]
    return links


def _group_task(size: int, similarity_percent: int) -> Callable[[pa.Table], pa.Table]:
    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("is_hub", "descending"), ("member", "ascending")])
        links = links_in_group(group["member"].to_pylist(),
                               list(shingle_sets(group["text"], size)), similarity_percent)
        return pa.table({"user_a": pa.array([min(p) for p in links], pa.int64()),
                         "user_b": pa.array([max(p) for p in links], pa.int64())})
    return compare


def candidate_groups(classes: DataFrame) -> DataFrame:
    """``hub, part_a, part_b, member, is_hub``: which classes are compared in which task.

    ``classes`` has ``member, n_shingles, copies, bands``.
    """
    buckets = classes.select("member", "n_shingles", "copies", F.explode("bands").alias("key"))
    # Stored aggregates let adaptive execution split a bucket or group that holds much of the data.
    hubs = checkpointed(
        buckets.groupBy("key")
        .agg(F.min(F.struct(-F.col("copies"), "member")).alias("top"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("key", F.col("top.member").alias("hub")))
    pairs = checkpointed(buckets.join(hubs, "key").groupBy("hub", "member")
                         .agg(F.max("n_shingles").alias("n_shingles")))
    parts = checkpointed(pairs.groupBy("hub")
                         .agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("parts")))
    own = F.pmod(F.xxhash64("member"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                      lambda p: (p != F.col("own")) | (F.col("parts") == 1))
    return (pairs.join(parts, "hub").withColumn("own", own)
            .select("hub", "member", (F.col("hub") == F.col("member")).alias("is_hub"), "own",
                    F.explode(others).alias("other"))
            .select("hub", "member", "is_hub", F.least("own", "other").alias("part_a"),
                    F.greatest("own", "other").alias("part_b")))


def near_duplicates(documents: DataFrame, size: int = 5, similarity_percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (``doc_id, text``).

    Two documents are linked if 100 * |A ∩ B| >= ``similarity_percent`` * |A ∪ B| for
    their sets of ``size``-word shingles. ``component_id`` is the smallest doc_id that
    links reach, and ``kept`` marks that document.

    Texts that are null or have no word are linked with nothing and kept. Rows
    that repeat a doc_id are each judged by their own text. A row without a
    doc_id takes the component of its copies and is kept only if it has none.
    Other columns are ignored; an empty table gives an empty result.
    """
    prints = checkpointed(fingerprints(documents, size, similarity_percent / 100))
    classes = (prints.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id")
               .agg(F.min("doc_id").alias("member"), F.count(F.lit(1)).alias("copies"),
                    F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    classes = checkpointed(classes)
    groups = checkpointed(candidate_groups(classes))
    texts = documents.select(F.col("doc_id").alias("member"), "text")
    links = checkpointed(
        texts.join(small_side(groups), "member").groupBy("hub", "part_a", "part_b")
        .applyInArrow(_group_task(size, similarity_percent), "user_a long, user_b long")
        .where("user_a < user_b").distinct())
    linked = links.select(F.col("user_a").alias("user_id")).union(links.select("user_b")).distinct()
    components = connected_components(linked, links).select(
        F.col("user_id").alias("member"), F.col("component_id").alias("reached"))
    labels = (classes.select("set_id", "member").join(components, "member", "left")
              .select("set_id", F.coalesce("reached", "member").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return (prints.select("doc_id", "n_shingles", "set_id")
            .join(labels, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    (component.isNull() | F.col("doc_id").eqNullSafe(component)).alias("kept")))
