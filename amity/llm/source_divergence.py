"""How far the sources of a language differ in the words they use.

Each task reads its texts once and gathers postings in memory: how often a source uses a term, and in how many
documents. Whenever the postings fill their share of memory they leave as a run sorted by term. Spark deals the
runs to hash shards and merges them there in sorted order, and one pass over each shard adds up equal postings.

Two sources differ by the sum, over all terms, of the difference of their shares. As |x - y| = x + y - 2 min(x, y),
only the smaller shares have to be summed per pair. A term that a source lacks has the same smoothed share there
as every other such term, so most of that sum follows from each source's own shares. What remains are corrections for the
terms that both sources use, summed per shard of terms. All of it is whole-number arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.spans import lowered, ranges
from amity.llm.tables import small_side
from amity.llm.textblocks import Block, blocks, scramble
from amity.session import checkpointed

MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
POSTINGS_IN_MEMORY = 1_500_000
SHARD_ROWS = 200_000
PAIRS_AT_ONCE = 1 << 20

NOT_A_LETTER = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])
"""Bytes that end a term: all of ASCII but its letters."""
_KEY = ["term", "lang", "source"]
_POSTINGS = "term string, lang string, source string, n long, documents long"


def _equal_runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _block_postings(block: Block, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Rows (term hash, group, occurrences, documents), and the block's distinct hashes with their terms."""
    starts, ends, firsts = block.words(NOT_A_LETTER)
    hashes = block.spans(starts, ends, fold=True)
    order = np.argsort(hashes, kind="stable")  # texts stay in order among equal terms
    hashes, doc = hashes[order], np.repeat(np.arange(len(block)), np.diff(firsts))[order]
    if not len(hashes):
        return np.zeros((4, 0), np.uint64), hashes, pa.array([], pa.string())
    per_doc = _equal_runs(hashes, doc)
    n = np.diff(per_doc, append=len(hashes))
    group = groups[doc[per_doc]]
    by_group = np.argsort(hashes[per_doc] ^ scramble(group.astype(np.uint64)), kind="stable")
    sorted_hash, sorted_group = hashes[per_doc][by_group], group[by_group]
    begins = _equal_runs(sorted_hash, sorted_group)
    first = order[_equal_runs(hashes)]
    return (np.stack([sorted_hash[begins], sorted_group[begins].astype(np.uint64),
                      np.add.reduceat(n[by_group], begins).astype(np.uint64),
                      np.diff(begins, append=len(by_group)).astype(np.uint64)]),
            hashes[_equal_runs(hashes)], lowered(block.data, starts[first], ends[first]))


def _sorted_run(postings: list[np.ndarray], hashes: list[np.ndarray], terms: list[pa.Array],
                groups: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    """The postings gathered so far, added up and sorted by term."""
    found, first = np.unique(np.concatenate(hashes), return_index=True)
    texts = pa.concat_arrays(terms).take(pa.array(first))
    order = pc.sort_indices(texts).to_numpy()
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order), dtype=order.dtype)
    rows = np.concatenate(postings, axis=1)
    term, group = rank[np.searchsorted(found, rows[0])].astype(np.int64), rows[1].astype(np.int64)
    by_term = np.argsort(term * len(groups) + group, kind="stable")
    term, group = term[by_term], group[by_term]
    begins = _equal_runs(term, group)
    sums = [pa.array(np.add.reduceat(rows[k][by_term].astype(np.int64), begins)) if len(begins)
            else pa.array([], pa.int64()) for k in (2, 3)]
    names = [pa.array([g[k] for g in groups], pa.string()).take(pa.array(group[begins])) for k in (0, 1)]
    run = pa.table([texts.take(pa.array(order[term[begins]])), *names, *sums], [*_KEY, "n", "documents"])
    yield from run.to_batches(max_chunksize=1 << 16)


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs of postings; the empty term counts each group's documents, with or without terms."""
    numbers: dict[tuple[str, str], int] = {}
    postings, hashes, terms, held = [], [], [], 0
    for batch in batches:
        pairs = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True))
        groups = np.array([numbers.setdefault(pair, len(numbers)) for pair in pairs], np.int64)
        for block in blocks(batch.column("text")):
            rows, found, texts = _block_postings(block, groups[block.first:block.first + len(block)])
            postings.append(rows), hashes.append(found), terms.append(texts)
            held += rows.shape[1]
            if held >= POSTINGS_IN_MEMORY:
                yield from _sorted_run(postings, hashes, terms, list(numbers))
                postings, hashes, terms, held = [], [], [], 0
    if held:
        yield from _sorted_run(postings, hashes, terms, list(numbers))
    if numbers:
        nothing = pa.array(np.zeros(len(numbers), np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array([""] * len(numbers)), *(pa.array([pair[k] for pair in numbers], pa.string()) for k in (0, 1)),
             nothing, nothing], [*_KEY, "n", "documents"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up equal postings of one shard, which arrive next to each other."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not len(table):
            continue
        new = np.ones(len(table), bool)
        new[1:] = np.any([pc.not_equal(table.column(c).slice(1), table.column(c).slice(0, len(table) - 1))
                          .to_numpy() for c in _KEY], axis=0)
        begins = np.flatnonzero(new)
        sums = [np.add.reduceat(table.column(c).to_numpy(), begins) for c in ("n", "documents")]
        whole = pa.RecordBatch.from_arrays(
            [*(table.column(c).take(pa.array(begins)).combine_chunks() for c in _KEY), *map(pa.array, sums)],
            [*_KEY, "n", "documents"])
        yield whole.slice(0, len(whole) - 1)
        held = whole.slice(len(whole) - 1)  # the next batch may go on with it
    if held is not None:
        yield held


def term_frequencies(documents: DataFrame) -> DataFrame:
    """``term, lang, source, n, documents`` for every term of every group, and one row with an empty term per group.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z in lower case.
    """
    texts = documents.select("text", *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")))
    return (texts.mapInArrow(_postings, _POSTINGS)
            .repartition(*_KEY).sortWithinPartitions(*_KEY).mapInArrow(_merged, _POSTINGS))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + SMOOTHING) / (total + SMOOTHING * terms)), exact for any counts."""
    part = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = (total + SMOOTHING * terms).cast("decimal(20,0)")
    return F.when(terms > 0, 1 + F.call_function("div", part, whole)).otherwise(0)


def _shared_term_corrections(shard: pa.Table) -> pa.Table:
    """Sum over the shard's terms, for each two sources that use a term, of what ``pair_differences`` lacks."""
    keys = {c: shard.column(c).combine_chunks().dictionary_encode() for c in ("lang", "term", "source")}
    lang, term, source = (keys[c].indices.to_numpy().astype(np.int64) for c in keys)
    order = np.lexsort((term, lang))
    lang, term, source = lang[order], term[order], source[order]
    share, rest = (shard.column(c).to_numpy()[order] for c in ("share", "rest"))
    begins = _equal_runs(lang, term)
    sizes = np.diff(begins, append=len(term))
    others_first, others = np.repeat(begins, sizes), np.repeat(sizes, sizes)
    n_sources = len(keys["source"].dictionary)
    ends, at, found = np.cumsum(others), 0, []
    while at < len(term):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, side="right")))
        a = np.repeat(np.arange(at, to), others[at:to])
        b = ranges(others_first[at:to], others[at:to])
        value = (np.minimum(share[a], share[b]) - np.minimum(share[a], rest[b])
                 - np.minimum(rest[a], share[b]) + np.minimum(rest[a], rest[b]))
        pair = (lang[a] * n_sources + source[a]) * n_sources + source[b]
        pair[a == b] = -1
        unique, inverse = np.unique(pair, return_inverse=True)
        sums = np.zeros(len(unique), np.int64)
        np.add.at(sums, inverse, value)
        found.append(np.stack([unique, sums])[:, unique >= 0])
        at = to
    pair, value = np.concatenate(found, axis=1)
    return pa.table({"lang": keys["lang"].dictionary.take(pa.array(pair // n_sources ** 2)),
                     "source": keys["source"].dictionary.take(pa.array(pair // n_sources % n_sources)),
                     "other": keys["source"].dictionary.take(pa.array(pair % n_sources)), "smaller": value})


def pair_differences(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language; ``item`` is the other source.

    ``shares`` has ``lang, source, term, share`` for the terms that a source uses, and ``groups`` has ``rest``, the
    share of a term that it doesn't use, besides ``terms``, how many its language keeps.
    """
    own = groups.select("lang", "source", "terms", "rest")
    others = own.select("lang", F.col("source").alias("other"), F.col("rest").alias("level"))
    # A source's shares below another one's ``rest`` count as they are, and those above count as that ``rest``.
    levels = (own.join(others, "lang").where(F.col("source") != F.col("other"))
              .select("lang", "source", "other", "level", F.lit(0).cast("long").alias("n")))
    counted = (shares.groupBy("lang", "source", F.col("share").alias("level")).agg(F.count("*").alias("n"))
               .select("lang", "source", F.lit(None).cast("string").alias("other"), "level", "n"))
    group, upto = Window.partitionBy("lang", "source"), Window.partitionBy("lang", "source").orderBy("level")
    capped = (levels.unionByName(counted)
              .withColumn("below", F.sum(F.col("n") * F.col("level")).over(upto))
              .withColumn("above", F.sum("n").over(group) - F.sum("n").over(upto))
              .withColumn("used", F.sum("n").over(group)).withColumn("total", F.sum(F.col("n") * F.col("level")).over(group))
              .where("other is not null")
              .join(small_side(own), ["lang", "source"])
              .select("lang", "source", "other",
                      (F.col("below") + F.col("above") * F.col("level")
                       - F.col("used") * F.least("rest", "level")).alias("smaller"),
                      (F.col("total") + (F.col("terms") - F.col("used")) * F.col("rest")).alias("all"),
                      (F.col("terms") * F.least("rest", "level")).alias("unused")))
    shards = max(1, shares.count() // SHARD_ROWS)
    corrections = (shares.join(small_side(own.drop("terms")), ["lang", "source"])
                   .withColumn("shard", F.pmod(F.xxhash64("lang", "term"), F.lit(shards)))
                   .groupBy("shard").applyInArrow(_shared_term_corrections,
                                                  "lang string, source string, other string, smaller long"))
    zero = F.lit(0).cast("long")
    back = [F.col("lang"), F.col("other").alias("source"), F.col("source").alias("other")]
    parts = (capped.select("lang", "source", "other", (F.col("all") - 2 * (F.col("smaller") + F.col("unused"))).alias("value"))
             .unionByName(capped.select(*back, (F.col("all") - 2 * F.col("smaller")).alias("value")))
             .unionByName(corrections.select("lang", "source", "other", (-2 * F.col("smaller")).alias("value"))))
    return (parts.groupBy("lang", "source", F.col("other").alias("item"))
            .agg(F.sum("value").cast("long").alias("value")))


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from the others of its language.

    A language keeps the terms of at least ``min_documents`` of its documents. A term's share is its smoothed
    part of all kept terms, in billionths. ``part`` ``pair`` lists every other source, and ``value`` is the sum of the
    differences over all kept terms. ``part`` ``term`` lists the ``top_terms`` terms that the source uses more than
    its language does, and ``value`` is that difference. Ranks start at 1 with the largest value; ``item`` decides ties.

    A null text, language or source reads as empty. A source without kept terms still takes part in pairs, and a
    language without kept terms has pairs that differ by 0. Repeated rows count again. Other columns are ignored.
    """
    found = checkpointed(term_frequencies(documents))
    in_language = (found.where("term != ''").groupBy("lang", "term")
                   .agg(F.sum("documents").alias("documents"), F.sum("n").alias("n_lang"))
                   .where(F.col("documents") >= min_documents).drop("documents"))
    kept = checkpointed(in_language)
    used = checkpointed(found.select("lang", "source", "term", "n").join(small_side(kept), ["lang", "term"]))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang"))
    groups = (found.where("term = ''").select("lang", "source")
              .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(languages, "lang", "left").na.fill(0, ["total", "terms", "total_lang"]))
    groups = checkpointed(groups.withColumn("rest", _share(F.lit(0), F.col("total"), F.col("terms"))))
    shares = checkpointed(used.join(small_side(groups), ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("n_lang"), F.col("total_lang"), F.col("terms")).alias("share_lang")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = (pair_differences(shares.drop("share_lang"), groups)
             .withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(by_value)))
    terms = (shares.where("share > share_lang")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     (F.col("share") - F.col("share_lang")).alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms))
    return pairs.select(columns).unionByName(terms.select(columns))
