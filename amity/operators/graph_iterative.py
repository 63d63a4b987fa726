"""Iterative algorithms on the undirected friendship graph.

Each algorithm is a loop of joins and aggregations over the edge table. The
loop state (labels, ranks, distances, core values) is a one-row-per-node table
that is written with a reliable ``checkpoint()`` into the shared
``spark.checkpoint.dir`` every few rounds, so lineage stays short and a lost
executor only costs the current round. Convergence tests are single aggregate
actions; no node table is ever collected to the driver.

Inputs: ``nodes`` (``user_id``) and ``edges`` (``user_a < user_b``) as built by
``amity.operators.graph``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.graph import both_directions, triangles
from amity.operators.skew import BUCKETS, hot_keys
from amity.session import checkpointed as _checkpointed


# ---------------------------------------------------------------------------
# Connected components: alternating large-star / small-star
# (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014).
# Rounds are O(log^2 n); per-node work is a min aggregate, so hubs need no lists.
# Each round gathers arcs at the centres of components. What is joined to them is stored
# first, which lets adaptive execution split a centre that holds a large share of the arcs.
# ---------------------------------------------------------------------------

def _undirected(pairs: DataFrame) -> DataFrame:
    """Distinct directed arcs for a set of undirected pairs ``(x, y)``, self-loops dropped."""
    arcs = (pairs.select(F.col("x").alias("src"), F.col("y").alias("dst"))
            .unionByName(pairs.select(F.col("y").alias("src"), F.col("x").alias("dst"))))
    return arcs.where(F.col("src") != F.col("dst")).distinct()


def _large_star(arcs: DataFrame) -> DataFrame:
    m = _checkpointed(arcs.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m")))
    pairs = (arcs.where(F.col("dst") > F.col("src")).join(m, "src")
             .select(F.col("dst").alias("x"), F.col("m").alias("y")))
    return _undirected(pairs)


def _small_star(arcs: DataFrame) -> DataFrame:
    lower = arcs.where(F.col("dst") < F.col("src"))
    m = _checkpointed(lower.groupBy("src").agg(F.min("dst").alias("m")))
    to_min = lower.join(m, "src").select(F.col("dst").alias("x"), F.col("m").alias("y"))
    self_to_min = m.select(F.col("src").alias("x"), F.col("m").alias("y"))
    return _undirected(to_min.unionByName(self_to_min))


def _is_star_forest(arcs: DataFrame) -> bool:
    """True when every edge joins a node with no smaller neighbour to a leaf."""
    stats = _checkpointed(arcs.groupBy("src").agg(F.count(F.lit(1)).alias("deg"), F.min("dst").alias("lo")))
    lo = stats.select(F.col("src").alias("a"), F.col("lo").alias("a_lo"))
    deg = stats.select(F.col("src").alias("b"), F.col("deg").alias("b_deg"))
    bad = (arcs.where(F.col("src") < F.col("dst"))
           .join(lo, F.col("src") == F.col("a")).join(deg, F.col("dst") == F.col("b"))
           .where((F.col("a_lo") < F.col("src")) | (F.col("b_deg") > 1)))
    return bad.isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``user_id, component_id, component_size``; the component id is its smallest id."""
    arcs = _checkpointed(both_directions(edges).where("src <> dst").distinct())
    while not _is_star_forest(arcs):
        arcs = _checkpointed(_small_star(_large_star(arcs)))
    center = arcs.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("component_id"))
    labelled = (nodes.join(center.withColumnRenamed("src", "user_id"), "user_id", "left")
                .select("user_id", F.coalesce("component_id", "user_id").alias("component_id")))
    sizes = _checkpointed(labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size")))
    return labelled.join(sizes, "component_id").select("user_id", "component_id", "component_size")


# ---------------------------------------------------------------------------
# PageRank by Chebyshev semi-iteration (Golub & Varga 1961): in an undirected graph a round of the
# usual power iteration has real eigenvalues within the damping, so combining the last two vectors
# with the right weights gains as much in one round as three to four plain ones.
# ---------------------------------------------------------------------------

def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-8) -> DataFrame:
    """``user_id, rank``: the PageRank vector (ranks sum to 1) of the undirected graph.

    Isolated ids spread their rank uniformly (the usual dangling-node rule).
    They all share one value, which has a closed form, and each round is a single join and
    aggregation over the friend lists, with the hubs' lists spread over several tasks. Iteration stops when no
    rank above ``1 / N`` changes by more than ``tol`` of itself, and no other by more than
    ``min(tol / N, 1e-10)``.
    """
    spark = nodes.sparkSession
    arcs = _checkpointed(both_directions(edges).withColumnRenamed("src", "user_id"))
    deg = _checkpointed(arcs.groupBy("user_id").agg(F.count(F.lit(1)).alias("deg")))
    hubs = F.broadcast(_checkpointed(hot_keys(arcs, ["user_id"]))
                       .withColumn("salts", F.sequence(F.lit(0), F.lit(BUCKETS - 1))))
    counts = nodes.join(deg, "user_id", "left").agg(
        F.count(F.lit(1)).alias("n"), F.count("deg").alias("linked"), F.sum("deg").alias("arcs")).first()
    n, linked = counts["n"], counts["linked"]
    if n == 0:
        return spark.createDataFrame([], "user_id long, rank double")
    iso = (1.0 - damping) / (n - damping * (n - linked))
    # A hub's friends are dealt over several lists, and its rank is repeated for each of them.
    lists = _checkpointed(
        arcs.join(hubs, "user_id", "left")
        .groupBy(F.col("user_id").alias("src"),
                 F.when(F.col("salts").isNull(), 0).otherwise(F.pmod(F.hash("dst"), F.lit(BUCKETS))).alias("salt"))
        .agg(F.collect_list("dst").alias("friends")))
    # The first ranks follow the degrees and have the right sum, which every round keeps.
    rest = (1.0 - n * iso) / (counts["arcs"] or 1)
    first = iso + rest * F.col("deg")
    ranks = _checkpointed(deg.select("user_id", "deg", first.alias("rank"), first.alias("old")))
    weight, rounds, settled = 1.0, 0, not linked
    while not settled:
        shares = ranks.join(hubs, "user_id", "left").select(
            F.col("user_id").alias("src"), (F.col("rank") / F.col("deg")).alias("share"),
            F.explode(F.coalesce("salts", F.array(F.lit(0)))).alias("salt"))
        inflow = (lists.join(shares, ["src", "salt"]).select("share", F.explode("friends").alias("user_id"))
                  .groupBy("user_id").agg(F.sum("share").alias("inflow")))
        plain = iso + damping * F.col("inflow")
        ranks = _checkpointed(ranks.join(inflow, "user_id").select(
            "user_id", "deg", (weight * (plain - F.col("old")) + F.col("old")).alias("rank"),
            F.col("rank").alias("old")))
        rounds += 1
        weight = 1.0 / (1.0 - damping ** 2 * (weight / 4 if rounds > 1 else 0.5))
        accepted = F.when(F.col("rank") > 1.0 / n, tol * F.col("rank")).otherwise(min(tol / n, 1e-10))
        settled = ranks.where(F.abs(F.col("rank") - F.col("old")) > accepted).isEmpty()
    return (nodes.join(ranks, "user_id", "left")
            .select("user_id", F.coalesce("rank", F.lit(iso)).alias("rank")))


# ---------------------------------------------------------------------------
# Label propagation communities (Raghavan, Albert & Kumara 2007), synchronous.
# ---------------------------------------------------------------------------

def label_propagation(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``user_id, community_id, community_size`` once no label changes any more.

    Each id takes the label most frequent among its friends (ties: the smaller
    label), counted with a grouped count per (id, label) so hubs are never
    gathered. Friends that update at the same time can swap labels for ever, so a
    changing half of the ids (by hash) updates in each round, and a label only gives
    way to one with more votes or, at equal votes, a smaller one. The loop ends when no
    id of either half would change. Isolated ids keep their own id.
    """
    arcs = _checkpointed(both_directions(edges))
    labels = _checkpointed(nodes.select("user_id", F.col("user_id").alias("label")))
    turn, settled = 0, False
    while not settled:
        # An id's own label stands among the votes, with none of its own, so that both can be compared there.
        cast = (arcs.join(labels.withColumnRenamed("user_id", "src"), "src")
                .select(F.col("dst").alias("user_id"), "label", F.lit(1).alias("vote"))
                .unionByName(labels.select("user_id", "label", F.lit(0).alias("vote"))))
        votes = cast.groupBy("user_id", "label").agg(
            F.sum("vote").alias("votes"), (F.min("vote") == 0).alias("own"))
        best = votes.groupBy("user_id").agg(
            F.max(F.struct(F.col("votes"), (-F.col("label")).alias("neg"))).alias("b"),
            F.max(F.when(F.col("own"), F.col("label"))).alias("label"))
        wishes = _checkpointed(best.select(
            "user_id", "label", F.when(-F.col("b.neg") != F.col("label"), -F.col("b.neg")).alias("new")))
        settled = wishes.where("new IS NOT NULL").isEmpty()
        updates = F.pmod(F.xxhash64("user_id", F.lit(turn)), F.lit(2)) == 0
        labels = wishes.select("user_id", F.coalesce(F.when(updates, F.col("new")), "label").alias("label"))
        turn += 1
    sizes = _checkpointed(labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size")))
    return labels.join(sizes, "label").select(
        "user_id", F.col("label").alias("community_id"), "community_size")


# ---------------------------------------------------------------------------
# Breadth-first hops from one id.
# ---------------------------------------------------------------------------

def hops_from(nodes: DataFrame, edges: DataFrame, source: int) -> DataFrame:
    """``user_id, hops``: shortest friendship distance from ``source`` to every reachable id.

    Each round stores only the ids it reaches. In an undirected graph their friends
    are one hop nearer, as far, or one hop further, so two rounds back is all a round must exclude.
    """
    arcs = _checkpointed(both_directions(edges))
    start = nodes.where(F.col("user_id") == source).select("user_id", F.lit(0).alias("hops")).distinct()
    rounds = [_checkpointed(start)]
    while not rounds[-1].isEmpty():
        reached = (arcs.join(rounds[-1].select(F.col("user_id").alias("src")), "src")
                   .select(F.col("dst").alias("user_id")).distinct())
        for known in rounds[-2:]:
            reached = reached.join(known, "user_id", "left_anti")
        rounds.append(_checkpointed(reached.select("user_id", F.lit(len(rounds)).alias("hops"))))
    return reduce(DataFrame.unionByName, rounds)


# ---------------------------------------------------------------------------
# k-core decomposition by h-index iteration
# (Montresor, De Pellegrini & Miorandi, "Distributed k-Core Decomposition", 2013).
# ---------------------------------------------------------------------------

def core_numbers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``user_id, core_number`` for every id (0 for ids without friends).

    Starting from the degrees, every id repeatedly lowers its value to the
    h-index of its friends' values until nothing changes; the fixed point is the
    core number. Values never rise, so the rounds end when their sum stays the same,
    and a round is a single join and aggregation over the friend lists.
    """
    lists = _checkpointed(both_directions(edges).groupBy("src").agg(F.collect_list("dst").alias("friends")))
    core = lists.select(F.col("src").alias("user_id"), F.size("friends").alias("core"))
    total, before = core.agg(F.sum("core")).first()[0], None
    while total != before:
        told = (lists.join(core.withColumnRenamed("user_id", "src"), "src")
                .select("core", F.explode("friends").alias("user_id")))
        highest_first = F.sort_array(F.collect_list("core"), asc=False)
        h = F.size(F.filter(highest_first, lambda value, place: value > place))
        core = _checkpointed(told.groupBy("user_id").agg(h.alias("core")))
        total, before = core.agg(F.sum("core")).first()[0], total
    return (nodes.join(core, "user_id", "left")
            .select("user_id", F.coalesce("core", F.lit(0)).cast("long").alias("core_number")))


# ---------------------------------------------------------------------------
# Close-knit groups: the k-truss
# (Cohen, "Trusses: Cohesive Subgraphs for Social Network Analysis", 2008).
# ---------------------------------------------------------------------------

def close_friend_groups(edges: DataFrame, min_mutual: int = 2) -> DataFrame:
    """``user_id, group_id, group_size, close_friends`` of the groups whose friendships back each other.

    Kept are the most friendships such that each has ``min_mutual`` (at least 1) common friends over kept
    friendships. Triangles are listed once; each round drops those with a friendship in too few of them,
    until none has. A group is named by its smallest id; ids without a kept friendship give no row.
    """
    whole = _checkpointed(triangles(edges).select(F.array_sort(F.array("x", "y", "z")).alias("t")))
    while True:
        sides = whole.select("t", F.explode(F.array(
            *[F.struct(F.col("t")[i].alias("user_a"), F.col("t")[j].alias("user_b"))
              for i, j in ((0, 1), (0, 2), (1, 2))])).alias("e")).select("t", "e.*")
        support = _checkpointed(sides.groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("n")))
        weak = support.where(F.col("n") < min_mutual).select("user_a", "user_b")
        if weak.isEmpty():
            break
        broken = sides.join(weak, ["user_a", "user_b"], "left_semi").select("t").distinct()
        whole = _checkpointed(whole.join(broken, "t", "left_anti"))
    kept = support.select("user_a", "user_b")
    friends = both_directions(kept).groupBy(F.col("src").alias("user_id")).agg(
        F.count(F.lit(1)).alias("close_friends"))
    return connected_components(friends.select("user_id"), kept).join(friends, "user_id").select(
        "user_id", F.col("component_id").alias("group_id"), F.col("component_size").alias("group_size"),
        "close_friends")
