"""Quality rules: simple counts, then a comparison with trusted text.

The comparison models trusted texts and the whole corpus as two multinomials
over hashed character n-grams (three UTF-8 bytes each). A text's score is the
mean of log P(n-gram | trusted) - log P(n-gram | corpus) over its n-grams,
so it does not depend on the length. Both models are counted over all texts, and every text
is held against the same fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.tables import small_side
from amity.llm.text_counts import text_counts
from amity.llm.textblocks import Block, blocks, scramble

NGRAM = 3
BUCKETS = 1 << 16
"""Hash buckets of the two models; their counts have this fixed size on any corpus."""
THRESHOLD = -0.25
"""Lowest mean log ratio that is kept: 0 reads like the corpus as a whole, trusted text lies above."""
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _ngrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at each byte, and the first and last byte of each text's n-grams in turn."""
    data = block.data.astype(np.uint64)
    code = np.zeros(len(data), np.uint64)
    for k in range(NGRAM):
        code[:len(data) - k] = (code[:len(data) - k] << np.uint64(8)) | data[k:]
    buckets = (scramble(code) % np.uint64(BUCKETS)).astype(np.int64)
    begins = block.offsets[:-1]
    return buckets, np.stack([begins, np.maximum(begins, block.offsets[1:] - NGRAM)])


def ngram_counts(documents: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """Counts per bucket over all texts (row 0) and over the trusted ones (row 1)."""
    flagged = (documents.select("doc_id", "text")
               .join(small_side(trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True))),
                     "doc_id", "left"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            trusted = batch.column("trusted").fill_null(False).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                buckets, (begins, ends) = _ngrams(block)
                edges = np.zeros(len(buckets) + 1, np.int64)
                np.add.at(edges, begins, 1)
                np.add.at(edges, ends, -1)
                inside = np.cumsum(edges)[:-1] > 0
                own = np.repeat(trusted[block.first:block.first + len(block)], np.diff(block.offsets))
                totals[0] += np.bincount(buckets[inside], minlength=BUCKETS)
                totals[1] += np.bincount(buckets[inside & own], minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, totals[:, seen])],
                                         ["bucket", "corpus", "trusted"])

    rows = (flagged.select("text", "trusted")
            .mapInArrow(count, "bucket long, corpus long, trusted long")
            .groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted")).toPandas().to_numpy(np.int64))
    counts = np.zeros((2, BUCKETS), np.int64)
    counts[:, rows[:, 0]] = rows[:, 1:].T
    return counts


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """log P(bucket | trusted) - log P(bucket | corpus).

    The trusted count is held against the count to expect in as much corpus text, with one added to both, so
    a small trusted sample or a rare n-gram says little. All zero if there is no trusted text.
    """
    corpus, trusted = counts
    expected = corpus * (trusted.sum() / max(corpus.sum(), 1))
    return np.log(trusted + 1.0) - np.log(expected + 1.0)


def quality_rules(documents: DataFrame, trusted_ids: DataFrame, threshold: float = THRESHOLD
                  ) -> DataFrame:
    """``doc_id``, the counts, ``base_failed, score, kept`` for every row of ``documents``.

    ``base_failed``: under ``MIN_WORDS`` words, or over ``MAX_REPEATED_PERCENT``
    percent of them in repeated windows. ``kept``: not failed, and ``score`` (see the
    module) reaches ``threshold``. ``trusted_ids`` names the trusted texts by ``doc_id``.

    A null text counts as empty and fails; texts too short for an n-gram score
    0. Repeated rows are judged alike. Without trusted texts every score is 0 and
    only the base rules decide. Other columns are ignored.
    """
    weights = log_ratios(ngram_counts(documents, trusted_ids))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                counts = text_counts(block)
                buckets, (begins, ends) = _ngrams(block)
                sums = np.concatenate(([0.0], np.cumsum(weights[buckets])))
                score = (sums[ends] - sums[begins]) / np.maximum(ends - begins, 1)
                failed = ((counts["n_words"] < MIN_WORDS)
                          | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]))
                ids = batch.column("doc_id").slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays(
                    [ids.cast(pa.int64()), *(pa.array(counts[c]) for c in COUNTS), pa.array(failed),
                     pa.array(score), pa.array(~failed & (score >= threshold))],
                    ["doc_id", *COUNTS, "base_failed", "score", "kept"])

    return documents.select("doc_id", "text").mapInArrow(
        judge, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
        + ", base_failed boolean, score double, kept boolean")
