"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. Path lengths halve with
each iteration, the edge count never grows, and no node's adjacency list is collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Roots and isolated nodes are omitted.
    """
    graph = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    graph = materialize(graph.filter(F.col("high") != F.col("low")).distinct(), "links")
    while not is_star_forest(graph):
        graph = materialize(
            _small_star(materialize(_large_star(graph), "links")), "links"
        )
    return graph.toDF("node", "root")


def is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has degree one."""
    by_node = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    nodes = by_node.agg(
        F.count("*").alias("n_links"),
        F.bool_or(F.col("end") == "high").alias("has_lower"),
    )
    return nodes.filter(F.col("has_lower") & (F.col("n_links") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if it has one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    with_min_neighbour = join_lookup(edges, _min_neighbours(edges), ["high"])
    return with_min_neighbour.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()
