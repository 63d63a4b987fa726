"""Runnable friendship-graph jobs: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.operators import friendships as fr
from amity.operators import graph as g
from amity.session import stored
from amity.sources.tables import Tables


def _lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).friend_lists


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The undirected friendships, stored for jobs that read them several times."""
    return stored(g.friendship_edges(_lists(spark, tables_dir)))


def mutual_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual-friend count of every listed pair, by the literal list rules."""
    return fr.literal_mutual_counts(_lists(spark, tables_dir))


def pairs_below_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed pairs whose literal mutual count is strictly below the exact median."""
    return fr.pairs_below_median(stored(fr.literal_mutual_counts(_lists(spark, tables_dir))))


def median_mutual_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: number of pairs and exact median of their literal mutual counts."""
    return fr.median_count(fr.literal_mutual_counts(_lists(spark, tables_dir)))


def mutual_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs per literal mutual count with the cumulative share."""
    return fr.count_histogram(fr.literal_mutual_counts(_lists(spark, tables_dir)))


def top_mutual_pairs(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` pairs with the most literal mutual friends (ties by ids)."""
    return (fr.literal_mutual_counts(_lists(spark, tables_dir))
            .orderBy(F.desc("mutual_count"), "user_a", "user_b").limit(k))


def pair_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal pair counts rendered as ``a,b<TAB>count`` lines."""
    return fr.pair_lines(fr.literal_mutual_counts(_lists(spark, tables_dir)))


def friend_pair_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One canonical pair per listed token, with the listing owner and its raw list."""
    return fr.friend_pair_occurrences(_lists(spark, tables_dir))


def friend_list_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner, counts of list irregularities that change literal counts."""
    return fr.friend_list_anomalies(_lists(spark, tables_dir))


def mutual_friend_counts_symmetric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common friends per undirected friendship (triangles through the edge)."""
    return g.symmetric_mutual_counts(_edges(spark, tables_dir))


def mutual_friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per undirected friendship, the ids of the common friends."""
    return g.mutual_friend_lists(_edges(spark, tables_dir))


def symmetric_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean undirected adjacency: sorted distinct friend ids and degree per id."""
    return g.symmetric_adjacency(_lists(spark, tables_dir))


def one_sided_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that the listed id does not return."""
    return g.one_sided_friendships(_lists(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ids per undirected degree."""
    return g.degree_distribution(_lists(spark, tables_dir))


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles through each id with at least one friend."""
    return g.triangle_counts(_edges(spark, tables_dir))


def clustering_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local clustering coefficient per id with at least one friend."""
    return g.clustering_coefficients(_edges(spark, tables_dir))


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    lists = _lists(spark, tables_dir)
    return g.graph_nodes(lists), g.friendship_edges(lists)


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every id, labelled by its smallest id, with the component size."""
    from amity.operators.graph_iterative import connected_components as cc
    return cc(*_graph(spark, tables_dir))


def friend_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of every id in the undirected friendship graph."""
    from amity.operators.graph_iterative import pagerank
    return pagerank(*_graph(spark, tables_dir))


def friend_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities found by label propagation."""
    from amity.operators.graph_iterative import label_propagation
    return label_propagation(*_graph(spark, tables_dir))


def friend_hops(spark: SparkSession, tables_dir: str, source: int = 1) -> DataFrame:
    """Friendship distance from ``source`` to every id it reaches."""
    from amity.operators.graph_iterative import hops_from
    return hops_from(*_graph(spark, tables_dir), source=source)


def friend_k_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core number of every id."""
    from amity.operators.graph_iterative import core_numbers
    return core_numbers(*_graph(spark, tables_dir))


def approx_median_mutual_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of literal pair counts and the pairs below it."""
    from amity.operators.approx import approx_median_mutual_count as approx_median
    return approx_median(stored(fr.literal_mutual_counts(_lists(spark, tables_dir))))


def friend_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each id, the ``k`` non-friends sharing the most friends with it."""
    from amity.operators.neighbors import friend_recommendations as recommend
    return recommend(g.friendship_edges(_lists(spark, tables_dir)), k)


def friend_link_prediction(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each id's top shared-friend candidates scored by a model trained on held-out friendships."""
    from amity.operators.learning import friend_link_prediction as predict
    return predict(_edges(spark, tables_dir), k)


def close_friend_groups(spark: SparkSession, tables_dir: str, min_mutual: int = 2) -> DataFrame:
    """Groups of friends in which every friendship has ``min_mutual`` common friends of the group."""
    from amity.operators.graph_iterative import close_friend_groups as close
    return close(g.friendship_edges(_lists(spark, tables_dir)), min_mutual)


def friend_bridges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the shortest chains between others runs through each person."""
    from amity.operators.graph_bridges import friend_bridges as bridges
    return bridges(g.graph_nodes(_lists(spark, tables_dir)), _edges(spark, tables_dir))


def friend_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pairs of people are joined within each number of friendships."""
    from amity.operators.graph_distances import friend_distances as distances
    return distances(_edges(spark, tables_dir))
