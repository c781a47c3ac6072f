"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixledger.session import checkpointed


def _to_roots(moves: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Follow each move (``from, to``) to where its chain of moves ends, doubling the reach each time."""
    while True:
        further = moves.toDF("to", "beyond")
        if moves.join(further, "to", "left_semi").isEmpty():
            return moves
        moves = save(moves.join(further, "to", "left").select("from", F.coalesce("beyond", "to").alias("to")))


def components(nodes: DataFrame, edges: DataFrame, save: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """``node, component``: the smallest node that each of ``nodes`` can reach over ``edges`` (``a, b``).

    In each round every component joins its smallest neighbour if that is smaller, and takes on
    what that one joined in turn. This at least halves the components that have neighbours, so
    long chains need few rounds. ``save`` stores what a round has found and cuts its lineage.
    """
    labels = nodes.select("node", F.col("node").alias("component")).distinct()
    both = edges.select("a", "b").union(edges.select("b", "a"))
    while True:
        left, right = labels.toDF("a", "from"), labels.toDF("b", "to")
        moves = save(both.join(left, "a").join(right, "b").where(F.col("to") < F.col("from"))
                     .groupBy("from").agg(F.min("to").alias("to")))
        if moves.isEmpty():
            return labels
        moves = _to_roots(moves, save).withColumnRenamed("from", "component")
        labels = save(labels.join(moves, "component", "left").select("node", F.coalesce("to", "component").alias("component")))
