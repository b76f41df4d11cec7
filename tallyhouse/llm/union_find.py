"""Distributed union-find over integer nodes.

Each task runs union-find on its own edges and keeps one edge per node, pointing to the smallest locally
reachable node. Between passes, pointer jumping redirects edges to grandparents, and repartitioning by
node lets trees from different tasks merge. Edges are never grouped by root, which avoids skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.workers import ship_package
from tallyhouse.operators.components import is_star_forest
from tallyhouse.operators.joins import join_salted
from tallyhouse.workspace import materialize

EDGE_SCHEMA = "high long, low long"


def find_roots(edges: DataFrame, links_at_once: int = 2**20) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its connected component.

    Roots have no output row, and edges with a null endpoint are ignored. Each task buffers about
    ``links_at_once`` edges at a time.
    """
    ship_package(edges.sparkSession)

    def union_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty((0, 2), np.int64)]
        for batch in batches:
            buffer.append(np.column_stack(batch.columns))
            if sum(map(len, buffer)) >= links_at_once:
                forest = union_edges(np.concatenate(buffer))
                # In sorted input, only the largest node can have more edges in the next batch.
                buffer = [forest[-1:]]
                yield edges_to_batch(forest[:-1])
        yield edges_to_batch(union_edges(np.concatenate(buffer)))

    def union_by_node(forest: DataFrame) -> DataFrame:
        partitioned = forest.repartition("high").sortWithinPartitions("high")
        return materialize(partitioned.mapInArrow(union_batches, EDGE_SCHEMA), "forest")

    endpoints = [F.col(name).cast("long") for name in edges.columns]
    oriented_edges = edges.dropna().select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    # Materialize first: if the edges come from a Python UDF, sharing its task would start a second worker per core.
    forest = union_by_node(
        materialize(oriented_edges, "links").mapInArrow(union_batches, EDGE_SCHEMA)
    )
    while not is_star_forest(forest):
        parents = forest.groupBy("high").agg(F.min("low")).toDF("low", "onward")
        with_grandparents = join_salted(forest, parents, ["low"], "left")
        forest = union_by_node(
            with_grandparents.select("high", F.coalesce("onward", "low").alias("low"))
        )
    return forest.toDF("node", "root")


def union_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce edges to one ``(node, smallest reachable node)`` pair per non-root node, sorted by node."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    left, right = endpoints[0::2], endpoints[1::2]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return np.column_stack([nodes[children], nodes[parent[children]]])


def edges_to_batch(edges: np.ndarray) -> pa.RecordBatch:
    """Convert node pairs to a record batch matching ``EDGE_SCHEMA``."""
    return pa.record_batch({"high": edges[:, 0], "low": edges[:, 1]})
