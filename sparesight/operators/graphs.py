"""Connected components of a link table, as rounds of joins.

Rounds alternate large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Both keep every node connected to
the same nodes and shrink links toward smaller nodes, until the links form
stars around the smallest node of each component. The number of rounds is
bounded by the square of the logarithm of the number of nodes, whatever their
order; label propagation instead needs as many rounds as the graph is wide.
Each round is checkpointed to the shared folder, so lineage stays short and a
lost executor recomputes only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparesight.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Components of the undirected graph with a link between columns ``a`` and ``b`` of each row.

    Output ``node, component``: every node of a link between two different
    nodes, with the smallest node it can reach. Self links, repeated links
    and links with a null end add nothing.
    """
    ends = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"),
                        (F.col(a) != F.col(b)).alias("real"))
    edges = materialize(ends.where("real").select("hi", "lo").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    centres = edges.select(F.col("lo").alias("node")).distinct()
    return (edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(centres.withColumn("component", F.col("node"))))


def _smallest_lower(edges: DataFrame) -> DataFrame:
    """Per node with a smaller neighbour, its smallest neighbour ``m``."""
    return edges.groupBy("hi").agg(F.min("lo").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node and its neighbours."""
    m = _smallest_lower(edges).withColumnRenamed("hi", "lo")
    return (edges.join(m, "lo", "left")
            .select("hi", F.coalesce("m", "lo").alias("lo"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    m = _smallest_lower(edges)
    neighbours = (edges.join(m, "hi")
                  .where(F.col("lo") != F.col("m"))
                  .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    return neighbours.unionByName(m.select("hi", F.col("m").alias("lo"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every ``hi`` has a single ``lo`` and no ``lo`` is itself a ``hi``."""
    shared = edges.groupBy("hi").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hi")
    chained = edges.join(edges.select(F.col("hi").alias("lo")).distinct(), "lo", "left_semi").select("hi")
    return shared.unionByName(chained).isEmpty()
