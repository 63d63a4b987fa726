"""The undirected friendship graph and the analyses built on its triangles.

Friendship is read as undirected: ``u`` and ``v`` are friends when either lists
the other (tokens parsed as integers, empty tokens and self-listings dropped).

Triangles are enumerated once each with the degree-ordered method: every edge
is oriented from the lower to the higher ``(degree, id)`` end, so out-degrees
stay below ``sqrt(2m)`` even for hubs. For an oriented edge ``u -> v`` the
third corner ``w`` is found by taking the *smaller* of the two out-lists and
probing the other through an equi-join on the edge ``(x, w)``; no list is
paired with itself, so a hub never produces the square of its degree.
(Suri & Vassilvitskii, "Counting Triangles and the Curse of the Last Reducer",
WWW 2011; Schank & Wagner, "Finding, Counting and Listing All Triangles in
Large Graphs", 2005.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.friendships import token_id
from amity.session import checkpointed, stored

PAIR = ["user_a", "user_b"]


def directed_listings(friend_lists: DataFrame) -> DataFrame:
    """``(src, dst)``: ``src`` lists ``dst``, distinct, self-listings dropped."""
    return (friend_lists
            .select(F.col("user_id").alias("src"),
                    F.explode(F.filter("friends", lambda t: t != "")).alias("token"))
            .select("src", token_id(F.col("token")).alias("dst"))
            .where(F.col("src") != F.col("dst"))
            .distinct())


def friendship_edges(friend_lists: DataFrame) -> DataFrame:
    """Undirected friendships, one row per pair ``user_a < user_b``."""
    listed = (friend_lists
              .select(F.col("user_id").alias("src"),
                      F.explode(F.filter("friends", lambda t: t != "")).alias("token"))
              .select("src", token_id(F.col("token")).alias("dst"))
              .where(F.col("src") != F.col("dst")))
    return listed.select(F.least("src", "dst").alias("user_a"),
                         F.greatest("src", "dst").alias("user_b")).distinct()


def both_directions(edges: DataFrame) -> DataFrame:
    """``(src, dst)`` for each undirected edge in both directions."""
    return (edges.select(F.col("user_a").alias("src"), F.col("user_b").alias("dst"))
            .unionByName(edges.select(F.col("user_b").alias("src"), F.col("user_a").alias("dst"))))


def graph_nodes(friend_lists: DataFrame) -> DataFrame:
    """Every id the lists mention: owners (even friendless ones) and listed ids."""
    owners = friend_lists.select("user_id")
    named = (friend_lists.select(F.explode(F.filter("friends", lambda t: t != "")).alias("t"))
             .select(token_id(F.col("t")).alias("user_id")))
    return owners.unionByName(named).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """``user_id, degree`` for ids with at least one friend."""
    return (both_directions(edges).groupBy(F.col("src").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("degree")))


def symmetric_adjacency(friend_lists: DataFrame) -> DataFrame:
    """One row per id with its sorted distinct friend ids and degree.

    The per-id list is what the job must emit; building it is the only place a
    neighbourhood is gathered into one value, and its size is the id's degree.
    """
    edges = friendship_edges(friend_lists)
    lists = (both_directions(edges).groupBy(F.col("src").alias("user_id"))
             .agg(F.array_sort(F.collect_list("dst")).alias("friends")))
    return (graph_nodes(friend_lists).join(lists, "user_id", "left")
            .select("user_id",
                    F.coalesce("friends", F.array().cast("array<bigint>")).alias("friends"),
                    F.coalesce(F.size("friends"), F.lit(0)).cast("long").alias("degree")))


def degree_distribution(friend_lists: DataFrame) -> DataFrame:
    """Ids per degree over every listed id (friendless owners have degree 0)."""
    deg = (graph_nodes(friend_lists).join(degrees(friendship_edges(friend_lists)), "user_id", "left")
           .select(F.coalesce("degree", F.lit(0)).cast("long").alias("degree")))
    return deg.groupBy("degree").agg(F.count(F.lit(1)).alias("user_count"))


def one_sided_friendships(friend_lists: DataFrame) -> DataFrame:
    """Ordered listings ``listed_by -> listed_id`` that the listed id does not return."""
    listed = directed_listings(friend_lists)
    back = listed.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    owners = friend_lists.select(F.col("user_id").alias("dst")).distinct() \
        .withColumn("owner_has_row", F.lit(True))
    return (listed.join(back, ["src", "dst"], "left_anti")
            .join(owners, "dst", "left")
            .select(F.col("src").alias("listed_by"), F.col("dst").alias("listed_id"),
                    F.coalesce("owner_has_row", F.lit(False)).alias("owner_has_row")))


def oriented_edges(edges: DataFrame) -> DataFrame:
    """Each edge once, from the lower to the higher ``(degree, id)`` end, with out-degrees.

    Returns ``src, dst, src_out, dst_out``. The degrees are stored before the joins, so that
    adaptive execution can split a hub's edges.
    """
    deg = checkpointed(degrees(edges))
    d_a = deg.select(F.col("user_id").alias("user_a"), F.col("degree").alias("deg_a"))
    d_b = deg.select(F.col("user_id").alias("user_b"), F.col("degree").alias("deg_b"))
    e = edges.join(d_a, "user_a").join(d_b, "user_b")
    a_low = (F.col("deg_a") < F.col("deg_b")) | (
        (F.col("deg_a") == F.col("deg_b")) & (F.col("user_a") < F.col("user_b")))
    oriented = e.select(F.when(a_low, F.col("user_a")).otherwise(F.col("user_b")).alias("src"),
                        F.when(a_low, F.col("user_b")).otherwise(F.col("user_a")).alias("dst"))
    out = checkpointed(oriented.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree")))
    return (oriented
            .join(out.select(F.col("src"), F.col("out_degree").alias("src_out")), "src")
            .join(out.select(F.col("src").alias("dst"), F.col("out_degree").alias("dst_out")),
                  "dst", "left")
            .select("src", "dst", "src_out", F.coalesce("dst_out", F.lit(0)).alias("dst_out")))


def triangles(edges: DataFrame) -> DataFrame:
    """Every triangle once, as ``x, y, z`` (the corners in orientation order)."""
    # An edge with an end that has no out-neighbour closes no triangle.
    all_edges = stored(oriented_edges(edges))
    oriented = all_edges.where("dst_out > 0")
    arcs = all_edges.select("src", "dst")
    # For u -> v, the apex w is an out-neighbour of both; scan the shorter out-list.
    probe = oriented.select(
        F.col("src").alias("x"), F.col("dst").alias("y"),
        F.when(F.col("src_out") <= F.col("dst_out"), F.col("src")).otherwise(F.col("dst")).alias("p"),
        F.when(F.col("src_out") <= F.col("dst_out"), F.col("dst")).otherwise(F.col("src")).alias("q"))
    wedges = probe.join(arcs.select(F.col("src").alias("p"), F.col("dst").alias("z")), "p")
    closed = wedges.join(arcs.select(F.col("src").alias("q"), F.col("dst").alias("z")),
                         ["q", "z"], "left_semi")
    return closed.select("x", "y", "z")


def _triangle_edges(tri: DataFrame) -> DataFrame:
    """Each triangle's three edges, canonical ``user_a < user_b``, with the third corner."""
    return tri.select(F.explode(F.array(
        F.struct(F.least("x", "y").alias("user_a"), F.greatest("x", "y").alias("user_b"),
                 F.col("z").alias("w")),
        F.struct(F.least("x", "z").alias("user_a"), F.greatest("x", "z").alias("user_b"),
                 F.col("y").alias("w")),
        F.struct(F.least("y", "z").alias("user_a"), F.greatest("y", "z").alias("user_b"),
                 F.col("x").alias("w")))).alias("e")).select("e.*")


def symmetric_mutual_counts(edges: DataFrame) -> DataFrame:
    """Common friends per undirected friendship (= triangles through the edge), zeros kept."""
    per_edge = _triangle_edges(triangles(edges)).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n"))
    return (edges.join(per_edge, PAIR, "left")
            .select(*PAIR, F.coalesce("n", F.lit(0)).cast("long").alias("mutual_count")))


def mutual_friend_lists(edges: DataFrame) -> DataFrame:
    """Per friendship, the sorted ids of the common friends and their number.

    A list is at most the smaller endpoint's degree long.
    """
    per_edge = _triangle_edges(triangles(edges)).groupBy(*PAIR).agg(
        F.array_sort(F.collect_list("w")).alias("ids"))
    ids = F.coalesce("ids", F.array().cast("array<bigint>"))
    return (edges.join(per_edge, PAIR, "left")
            .select(*PAIR, ids.alias("mutual_ids"), F.size(ids).cast("long").alias("mutual_count")))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through every id with at least one friend."""
    tri = triangles(edges)
    corners = tri.select(F.explode(F.array("x", "y", "z")).alias("user_id"))
    per_node = corners.groupBy("user_id").agg(F.count(F.lit(1)).alias("t"))
    return (degrees(edges).join(per_node, "user_id", "left")
            .select("user_id", F.coalesce("t", F.lit(0)).cast("long").alias("triangles")))


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Local clustering coefficient: closed share of the pairs of an id's friends."""
    tri = triangles(edges)
    corners = tri.select(F.explode(F.array("x", "y", "z")).alias("user_id"))
    per_node = corners.groupBy("user_id").agg(F.count(F.lit(1)).alias("t"))
    d = F.col("degree")
    t = F.coalesce("t", F.lit(0)).cast("long")
    return (degrees(edges).join(per_node, "user_id", "left")
            .select("user_id", d.cast("long").alias("degree"), t.alias("triangles"),
                    F.when(d >= 2, 2.0 * t / (d * (d - 1))).alias("coefficient")))
