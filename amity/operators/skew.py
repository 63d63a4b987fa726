"""Joins that stay balanced when one key holds a large share of the rows.

Review data is heavily skewed: one business can carry a tenth of all reviews and
a few power reviewers appear everywhere. A plain sort-merge join on such a key
sends all of its rows to one task. ``salted_join`` finds the hot keys with one
map-side-combined count, spreads the fact rows of those keys over ``buckets``
sub-keys, and replicates the matching dimension rows once per sub-key; all other
keys join as usual. The hot-key table is bounded by construction (a key is hot
only if it holds more than ``hot_share`` of the rows, so there are at most
``1 / hot_share`` of them) and is therefore safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.002
BUCKETS = 32


def hot_keys(fact: DataFrame, keys: Sequence[str], hot_share: float = HOT_SHARE) -> DataFrame:
    """Keys holding more than ``hot_share`` of the rows of ``fact`` (at most 1/hot_share rows).

    One map-side-combined count per key; the total is a scalar subquery over the
    same counts, so the input is scanned once. Pass a narrow projection of the
    raw table (only the key columns) to keep that scan cheap.
    """
    counts = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.where(F.col("_n") > total * hot_share).select(*keys)


def salted_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str] | str, how: str = "inner",
                buckets: int = BUCKETS, hot: DataFrame | None = None,
                hot_share: float = HOT_SHARE) -> DataFrame:
    """Equi-join ``fact`` (large, possibly skewed) with ``dim`` on ``keys``.

    ``how`` is ``inner`` or ``left`` (fact rows kept). ``hot`` lists the hot keys
    when the caller already knows them (see ``hot_keys``); otherwise they are
    counted from ``fact``. The result has the columns of a plain
    ``fact.join(dim, keys, how)``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    hot = hot_keys(fact.select(*keys), keys, hot_share) if hot is None else hot
    flagged = F.broadcast(hot.select(*keys).withColumn("_hot", F.lit(True)))
    salt_source = F.xxhash64(*[F.col(c) for c in fact.columns])
    fact_s = (fact.join(flagged, keys, "left")
              .withColumn("_salt", F.when(F.col("_hot"), F.pmod(salt_source, F.lit(buckets)))
                          .otherwise(F.lit(0)).cast("int"))
              .drop("_hot"))
    dim_s = (dim.join(flagged, keys, "left")
             .withColumn("_salt", F.explode(
                 F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                 .otherwise(F.array(F.lit(0)))))
             .drop("_hot"))
    return fact_s.join(dim_s, [*keys, "_salt"], how).drop("_salt")
