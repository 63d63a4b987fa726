"""Boilerplate lines: lines that a large share of a site's pages repeat.

Each line is counted once per page, the counts are summed per site, and a line
goes when its share of the site's pages exceeds a ratio. Menus, banners and
footers repeat around different content, whereas the lines of a copied page repeat with all of it. So
copies of a page count as one page of their site, and are left for near-duplicate detection to decide.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amity.llm.tables import is_small
from amity.llm.textblocks import Block, blocks, scramble
from amity.operators.skew import salted_join
from amity.session import checkpointed

RATIO = 0.05
PRIOR_PAGES = 10
"""Pages without the line that are added to each site. So two equal lines among a few pages say little."""


def _lines_with_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text number and hash of each line with a word; the hash ignores outer white space."""
    starts, ends, _ = block.words()
    line_starts, line_ends, first_lines = block.lines()
    before = np.searchsorted(starts, np.append(line_starts, len(block.data)))
    worded = np.flatnonzero(np.diff(before))
    text_of = np.repeat(np.arange(len(block)), np.diff(first_lines))[worded]
    hashes = block.spans(starts[before[worded]], ends[before[worded + 1] - 1])
    return line_starts[worded], line_ends[worded], text_of, hashes


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages per host and line within each batch, so that a shared line is shuffled once per batch.

    Each of n copies of a page counts as 1 / n pages.
    """
    for batch in batches:
        hosts = batch.column("host").dictionary_encode()
        codes = hosts.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
        copies = batch.column("copies").to_numpy(zero_copy_only=False)
        lines, owners, parts = [], [], []
        for block in blocks(batch.column("text")):
            _, _, text_of, hashes = _lines_with_words(block)
            _, once = np.unique(hashes ^ scramble(text_of.astype(np.uint64)), return_index=True)
            lines.append(hashes[once])
            owners.append(codes[block.first + text_of[once]])
            parts.append(1 / copies[block.first + text_of[once]])
        if not lines:
            continue
        line, owner = np.concatenate(lines), np.concatenate(owners)
        _, first, group = np.unique(line ^ scramble(owner), return_index=True, return_inverse=True)
        pages = np.bincount(group, np.concatenate(parts), minlength=len(first))
        yield pa.RecordBatch.from_arrays(
            [hosts.dictionary.take(pa.array(owner[first].astype(np.int64))),
             pa.array(line[first].view(np.int64)), pa.array(pages)], ["host", "line", "pages"])


def boilerplate_lines(pages: DataFrame, ratio: float = RATIO) -> DataFrame:
    """``host, line, pages, share`` of each line that over ``ratio`` of a host's pages repeat.

    The first page with a line repeats nothing, so ``share`` is ``(pages - 1) / (total + PRIOR_PAGES)``. Pages of a host
    with the same text count as one. ``pages`` has ``host, text``; ``line`` is a hash. Since a page's lines are
    counted once, a host has at most 1 / ratio times as many such lines as its pages have on average.
    """
    known = pages.where("host IS NOT NULL").select("host", "text", F.xxhash64("host", "text").alias("page"))
    per_page = checkpointed(known.groupBy("host", "page").agg(F.count(F.lit(1)).alias("copies")))
    totals = per_page.groupBy("host").agg(F.count(F.lit(1)).alias("total"))
    copied = per_page.where("copies > 1").select("page", "copies")
    counted = (known.join(F.broadcast(copied), "page", "left") if is_small(copied)
               else salted_join(known, copied, "page", "left"))
    counts = (counted.select("host", "text", F.coalesce("copies", F.lit(1)).alias("copies"))
              .mapInArrow(_count_lines, "host string, line long, pages double")
              .groupBy("host", "line").agg(F.round(F.sum("pages")).cast("long").alias("pages")).where("pages > 1"))
    return (counts.join(totals, "host").withColumn("share", (F.col("pages") - 1) / (F.col("total") + PRIOR_PAGES))
            .where(F.col("share") > ratio).select("host", "line", "pages", "share"))


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        listed = batch.column("boilerplate")
        for block in blocks(batch.column("text")):
            own = listed.slice(block.first, len(block))
            sizes = own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(block), dtype=np.uint64), sizes)
            drop = own.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ scramble(row)
            starts, ends, text_of, hashes = _lines_with_words(block)
            out = np.isin(hashes ^ scramble(text_of.astype(np.uint64)), drop)
            edges = np.zeros(len(block.data) + 1, np.int64)
            edges[starts[out]] += 1
            edges[ends[out] + 1] -= 1
            keep = np.cumsum(edges)[:-1] == 0
            offsets = np.concatenate(([0], np.cumsum(keep)))[block.offsets]
            data = np.delete(block.data[keep], offsets[1:] - 1)  # the newline that ends each text
            offsets -= np.arange(len(offsets))
            text = pa.LargeStringArray.from_buffers(
                len(block), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(block.first, len(block)) for c in batch.schema.names[:-2]),
                 text.cast(pa.string()), pa.array(np.bincount(text_of[out], minlength=len(block)))],
                [*batch.schema.names[:-2], "text", "n_dropped"])


def drop_boilerplate(documents: DataFrame, host: str = "source", ratio: float = RATIO,
                     keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep``, ``text, n_dropped`` for every row, its boilerplate lines removed.

    ``host`` names the column that tells a page's site. See ``boilerplate_lines`` for the rule. Lines without a
    word always stay. Texts without a host stay whole and count for no site; a null
    text becomes empty. Repeated rows count as one page. Other columns are ignored.
    """
    pages = documents.select("doc_id", *(F.col(c).alias(f"kept_{c}") for c in keep),
                             F.col(host).cast("string").alias("host"), "text")
    lines = checkpointed(boilerplate_lines(pages, ratio))
    per_host = lines.groupBy("host").agg(F.collect_list("line").alias("boilerplate"))
    listed = (pages.join(F.broadcast(per_host), "host", "left") if is_small(lines)
              else salted_join(pages, per_host, "host", "left"))
    listed = listed.drop("host").select("doc_id", *(f"kept_{c}" for c in keep), "text", "boilerplate")
    schema = T.StructType([*listed.schema.fields[:-1], T.StructField("n_dropped", T.LongType())])
    return listed.mapInArrow(_drop_lines, schema).withColumnsRenamed({f"kept_{c}": c for c in keep})
