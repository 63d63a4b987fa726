"""Text quality learned from labels: a regularised quadratic discriminant over document statistics.

Each class is a Gaussian over ``FEATURES`` transformed statistics of the text. Its covariance is
shrunk towards the pooled variances, so that a statistic which hardly varies within one
class can't decide alone. The Cholesky factors are computed once per model; a score then costs two small
triangular products per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.tables import small_side
from amity.llm.text_counts import per_text, text_counts
from amity.llm.textblocks import Block, blocks

SHRINKAGE = 0.1
FEATURES = ["words", "word length", "line length", "symbols", "capitals", "digits", "punctuation", "bare words",
            "repeated passages", "repeated lines", "repeated neighbours", "different words"]

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_PUNCTUATION = (_BYTES > 32) & (_BYTES < 127) & ~_UPPER & ~_LOWER & ~_DIGIT
_LETTER = _UPPER | _LOWER | (_BYTES >= 128)


def document_statistics(block: Block) -> np.ndarray:
    """One row of ``FEATURES`` per text: sizes as logarithms, shares as square roots. An empty text has zeros."""
    counts = text_counts(block)
    starts, ends, firsts = block.words()
    words, chars = counts["n_words"], counts["word_chars"]
    hashes = block.spans(starts, ends, fold=True)
    text_of = np.repeat(np.arange(len(block)), np.diff(firsts))
    of_text = lambda marked: np.bincount(text_of[marked], minlength=len(block))
    letters = np.concatenate(([0], np.cumsum(_LETTER[block.data])))
    echo = np.zeros(len(starts), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    _, different = np.unique(hashes + text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
                             return_index=True)
    upper, lower = per_text(block, _UPPER[block.data]), per_text(block, _LOWER[block.data])
    share = lambda part, whole: np.sqrt(part / np.maximum(whole, 1))
    return np.stack([
        np.log1p(words), np.log1p(chars / np.maximum(words, 1)),
        np.log1p(words / np.maximum(counts["n_lines"], 1)),
        share(counts["n_symbols"], chars), share(upper, upper + lower),
        share(per_text(block, _DIGIT[block.data]), chars), share(per_text(block, _PUNCTUATION[block.data]), chars),
        share(of_text(letters[ends] == letters[starts]), words), share(counts["n_repeat_words"], words),
        share(counts["n_dup_lines"], counts["n_lines"]), share(of_text(echo), words),
        share(of_text(different), words)], axis=1)


@dataclass
class QuadraticDiscriminant:
    """Two Gaussians with their class shares; ``whiten`` holds the inverse Cholesky factors."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_moments(cls, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray,
                   shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
        """From each class's number of rows, sum of features and sum of their outer products.

        With fewer than two rows of a class nothing can be learned: the model finds both classes equally likely.
        """
        if (counts < 2).any():
            return cls(np.zeros_like(sums), np.zeros_like(squares), np.zeros(2))
        means = sums / counts[:, None]
        scatter = squares - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        pooled = np.diag(np.diag(scatter.sum(axis=0)) / counts.sum() + 1e-6)
        covariances = (1 - shrinkage) * scatter / counts[:, None, None] + shrinkage * pooled
        factors = np.linalg.cholesky(covariances)
        log_volume = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        return cls(means, np.linalg.inv(factors), np.log(counts / counts.sum()) - log_volume)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """log P(class 1 | features) - log P(class 0 | features)."""
        density = [offset - 0.5 * np.square((features - mean) @ whiten.T).sum(axis=1)
                   for mean, whiten, offset in zip(self.means, self.whiten, self.offsets)]
        return density[1] - density[0]


def fit_quality(documents: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
    """Learn from all ``documents`` that ``labels`` (``doc_id, label`` with 0 or 1) names.

    Tasks add up class moments, so the driver gets a fixed number of sums. Null labels and ids are ignored. Without two
    labelled texts of each class, as in an empty table, the model scores every text 0.5.
    """
    size = 1 + len(FEATURES) + len(FEATURES) ** 2
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label IN (0, 1)")
    rows = documents.select("doc_id", "text").join(small_side(known), "doc_id").select("text", "label")

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, size))
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                x = document_statistics(block)
                own = label[block.first:block.first + len(block)]
                for k in (0, 1):
                    of_class = x[own == k]
                    totals[k] += np.concatenate(([len(of_class)], of_class.sum(axis=0),
                                                 (of_class.T @ of_class).ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(2 * size)), pa.array(totals.ravel())], ["at", "value"])

    totals = np.zeros(2 * size)
    for at, value in rows.mapInArrow(moments, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
        totals[at] = value
    totals = totals.reshape(2, size)
    d = len(FEATURES)
    return QuadraticDiscriminant.of_moments(totals[:, 0], totals[:, 1:1 + d],
                                            totals[:, 1 + d:].reshape(2, d, d), shrinkage)


def score_quality(documents: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """``doc_id, score`` for every row of ``documents``; scores above 0.5 mean class 1.

    Only the text counts. The log odds of a quadratic discriminant run into the thousands, where a
    logistic curve would make all scores equal; their inverse hyperbolic sine keeps the
    order. Null texts score as empty ones; repeated rows score alike. Other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                odds = np.arcsinh(model.log_odds(document_statistics(block)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(block)).cast(pa.int64()),
                     pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
