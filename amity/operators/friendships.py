"""Friendship-list analyses that follow the adjacency lists literally.

The stored lists are raw: a friendship can be listed by one side only, tokens
can be empty, padded or repeated, an owner can have several lines, and a user
can list itself. The *literal* mutual-friend count keeps all of that:

    every row of owner ``u`` and every non-empty token ``t`` of it is one
    occurrence of the pair ``(min(u, int(t)), max(u, int(t)))``; the pair's
    count is the number of distinct raw token strings present in *every* row
    that produced an occurrence of it.

Lists of at most ``SHORT_LIST`` tokens travel whole with each of their occurrences, so a pair
listed by two short rows is resolved where they meet, after one shuffle. Longer
lists would cost the square of their length that way. Pairs with a long row, or with more than
two rows, are resolved by probing instead: the tokens of the pair's smallest row are looked
up in the other rows through an equi-join on ``(row, token)``, a key that is
unique per row. Work per pair is the size of its smallest row, the classic
bound of degree-ordered triangle counting. A hub's row can still be probed for
one popular token by every pair it forms (at most its own length). The probed
tokens go into that semi join straight from a shuffle, not from an aggregate, which
lets adaptive execution split such a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.session import stored

PAIR = ["user_a", "user_b"]
SHORT_LIST = 200


def _row_key(df: DataFrame) -> DataFrame:
    """Identify a list row by its owner and a 64-bit hash of its token list.

    Exact copies of a line share a key, which is harmless: intersecting a list
    with itself changes nothing.
    """
    return df.select(F.col("user_id").alias("owner"),
                     F.xxhash64("friends").alias("row_hash"),
                     "friends")


def token_id(token: Column) -> Column:
    """A non-empty friend token read as an integer, surrounding spaces ignored."""
    return token.cast("long")


def friend_pair_occurrences(friend_lists: DataFrame) -> DataFrame:
    """One row per (list row, non-empty token): canonical pair, owner and raw list."""
    occ = (friend_lists
           .select(F.col("user_id").alias("owner_id"), "friends",
                   F.explode(F.filter("friends", lambda t: t != "")).alias("token"))
           .withColumn("friend_id", token_id(F.col("token"))))
    return occ.select(
        "owner_id", "friend_id",
        F.least("owner_id", "friend_id").alias("user_a"),
        F.greatest("owner_id", "friend_id").alias("user_b"),
        "friends")


def literal_mutual_counts(friend_lists: DataFrame) -> DataFrame:
    """Mutual-friend count per listed pair, by the literal list rules.

    Returns ``user_a, user_b, mutual_count`` with one row per distinct pair and
    zero counts kept.
    """
    lines = _row_key(friend_lists)
    row_id = ["owner", "row_hash"]
    rows = lines.dropDuplicates(row_id).select(*row_id, "friends", F.array_distinct("friends").alias("tokens"))

    # Rows contributing to each pair, each row once per pair. The row's distinct
    # token count is computed before the explode: an expression placed beside a
    # generator is evaluated once per generated row, which for a hub's list
    # would cost the square of its length.
    named = F.array_distinct(F.transform(F.filter("friends", lambda t: t != ""), token_id))
    contrib = (rows.select(*row_id, F.size("tokens").alias("n_distinct"), named.alias("named"),
                           F.when(F.size("tokens") <= SHORT_LIST, F.array_compact("tokens")).alias("tokens"))
               .select(*row_id, "n_distinct", "tokens", F.explode("named").alias("friend"))
               .select(F.least("owner", "friend").alias("user_a"),
                       F.greatest("owner", "friend").alias("user_b"),
                       *row_id, "n_distinct", "tokens"))
    row = F.struct("n_distinct", *row_id, "tokens")
    # A pair produced by a single row shares exactly that row's distinct tokens.
    # The result is stored, so that the lists travel once.
    met = (contrib.repartition(*PAIR).groupBy(*PAIR)
           .agg(F.count(F.lit(1)).alias("n_rows"), F.min(row).alias("low"), F.max(row).alias("high")))
    per_pair = stored(met.select(
        *PAIR, "n_rows", F.col("low.owner").alias("p_owner"), F.col("low.row_hash").alias("p_hash"),
        F.when(F.col("n_rows") == 1, F.col("low.n_distinct"))
        .when(F.col("n_rows") == 2, F.size(F.array_intersect("low.tokens", "high.tokens")))
        .cast("long").alias("mutual_count")))
    resolved = per_pair.where("mutual_count IS NOT NULL").select(*PAIR, "mutual_count")

    multi = per_pair.where("mutual_count IS NULL").drop("mutual_count")
    # Candidate tokens: the distinct tokens of the pair's smallest row.
    candidates = (multi.join(rows.select(F.col("owner").alias("p_owner"), F.col("row_hash").alias("p_hash"), "tokens"),
                             ["p_owner", "p_hash"])
                  .select(*PAIR, "n_rows", F.explode("tokens").alias("token")))
    # The pair's other rows, each probed for every candidate token.
    others = (contrib.select(*PAIR, *row_id).join(multi.select(*PAIR, "p_owner", "p_hash"), PAIR)
              .where((F.col("owner") != F.col("p_owner")) | (F.col("row_hash") != F.col("p_hash")))
              .select(*PAIR, F.col("owner").alias("o_owner"), F.col("row_hash").alias("o_hash")))
    # Copies of a row repeat its tokens; a semi join doesn't mind.
    listed = lines.select(F.col("owner").alias("o_owner"), F.col("row_hash").alias("o_hash"),
                          F.explode(F.array_distinct("friends")).alias("token"))
    hits = candidates.join(others, PAIR).join(listed, ["o_owner", "o_hash", "token"], "left_semi")
    common = (hits.groupBy(*PAIR, "token").agg(F.count(F.lit(1)).alias("n_hits"),
                                               F.first("n_rows").alias("n_rows"))
              .where(F.col("n_hits") == F.col("n_rows") - 1)
              .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("mutual_count")))
    multi_counts = (multi.select(*PAIR).join(common, PAIR, "left")
                    .select(*PAIR, F.coalesce("mutual_count", F.lit(0)).cast("long")
                            .alias("mutual_count")))
    return resolved.unionByName(multi_counts)


def median_count(pair_counts: DataFrame) -> DataFrame:
    """One row: ``pair_count`` and the exact (interpolated) median of ``mutual_count``.

    Counts are small integers bounded by the longest list, so the exact
    percentile aggregates a compact value histogram per task; the median is null
    when there are no pairs.
    """
    return pair_counts.agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.percentile(F.col("mutual_count").cast("double"), F.lit(0.5)).alias("median_count"))


def pairs_below_median(pair_counts: DataFrame) -> DataFrame:
    """Pairs whose count is strictly below the exact median of all pair counts.

    ``pair_counts`` is read twice, so pass a stored table.
    """
    median = pair_counts.select(
        F.percentile(F.col("mutual_count").cast("double"), F.lit(0.5))).scalar()
    return pair_counts.where(F.col("mutual_count") < median)


def count_histogram(pair_counts: DataFrame) -> DataFrame:
    """Pairs per mutual-count value, with the cumulative share of all pairs.

    The histogram has one row per distinct count (bounded by the longest list),
    so the running sum over it is a small single-partition window.
    """
    hist = stored(pair_counts.groupBy("mutual_count").agg(F.count(F.lit(1)).alias("pair_count")))
    total = hist.select(F.sum("pair_count")).scalar()
    running = F.sum("pair_count").over(
        _window_by("mutual_count"))
    return hist.select("mutual_count", "pair_count",
                       (running / total).alias("cumulative_share"))


def _window_by(col: str):
    from pyspark.sql import Window
    return Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def friend_list_anomalies(friend_lists: DataFrame) -> DataFrame:
    """Per owner, counts of the irregularities that change literal mutual counts."""
    per_row = friend_lists.select(
        "user_id",
        F.size(F.filter("friends", lambda t: t == "")).alias("empty"),
        F.size(F.filter("friends", lambda t: (t != "") & (t != F.trim(t)))).alias("padded"),
        (F.size("friends") - F.size(F.array_distinct("friends"))).alias("repeated"),
        F.size(F.filter("friends", lambda t: (t != "") & (t.try_cast("long") == F.col("user_id"))))
        .alias("self"))
    agg = per_row.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("empty").cast("long").alias("empty_tokens"),
        F.sum("padded").cast("long").alias("padded_tokens"),
        F.sum("repeated").cast("long").alias("repeated_tokens"),
        F.sum("self").cast("long").alias("self_listings"))
    return agg.where((F.col("line_count") > 1) | (F.col("empty_tokens") > 0)
                     | (F.col("padded_tokens") > 0) | (F.col("repeated_tokens") > 0)
                     | (F.col("self_listings") > 0))


def pair_line() -> Column:
    """A pair count as ``a,b<TAB>count``."""
    return F.format_string("%d,%d\t%d", "user_a", "user_b", "mutual_count")


def pair_lines(pair_counts: DataFrame) -> DataFrame:
    """Render pair counts as ``a,b<TAB>count`` lines."""
    return pair_counts.select(pair_line().alias("line"))
