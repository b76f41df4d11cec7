"""Isolation forests on Spark, based on Liu, Ting and Zhou, "Isolation Forest", ICDM 2008.

Spark aggregates the candidate rows into distinct weighted points and assigns each tree its own sample.
Trees are built on the executors, and scoring needs no shuffle. All random draws derive from the feature
values and the seed, so the forest does not depend on row order, partitioning or task retries.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.draws import exponential_draw, uniform_draw
from tallyhouse.models import isolation_trees
from tallyhouse.models.isolation_trees import (
    LeafIndex,
    average_path_length,
    draw_sample,
    grow_tree,
)
from tallyhouse.operators.sampling import prefilter_sample_candidates
from tallyhouse.session import get_parallelism

cloudpickle.register_pickle_by_value(isolation_trees)

NODE_COLUMNS = ("tree_no", "node_no", "depth", "feature", "threshold", "n_rows")
_NODE_SCHEMA = (
    "tree_no int, node_no int, depth int, feature string, threshold double, n_rows int"
)


def weighted_points(
    df: DataFrame, features: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the distinct feature combinations as doubles, with their row counts in ``weight``."""
    counts_df = (
        df.dropna(subset=list(features))
        .groupBy(*features)
        .agg(F.count("*").alias("weight"), *aggregates)
    )
    return counts_df.withColumns(
        {name: F.col(name).cast("double") for name in features}
    )


def total_weight(points_df: DataFrame) -> int:
    """Return the number of source rows represented by the output of ``weighted_points``."""
    return points_df.agg(F.sum("weight")).first()[0] or 0


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest with fewer than ``2 * n_trees * sample_size`` nodes, regardless of input size."""

    features: tuple[str, ...]
    nodes: pa.Table

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        n_trees: int = 100,
        sample_size: int = 256,
        seed: int = 42,
    ) -> "IsolationForest":
        """Fit on rows with no missing features. Only sample candidates are shuffled."""
        complete_df = df.dropna(subset=list(features)).select(
            *(F.col(name).cast("double") for name in features)
        )
        n_rows = complete_df.count()
        threshold = F.lit(n_trees * _oversampling_rate(sample_size, n_rows))
        candidates_df = prefilter_sample_candidates(
            complete_df,
            n_rows,
            F.xxhash64(*features),
            exponential_draw(seed, *features),
            threshold,
        )
        return cls._grown(
            weighted_points(candidates_df, features),
            n_rows,
            tuple(features),
            n_trees,
            sample_size,
            seed,
        )

    @classmethod
    def fit_points(
        cls,
        points_df: DataFrame,
        features: Sequence[str],
        n_trees: int = 100,
        sample_size: int = 256,
        seed: int = 42,
    ) -> "IsolationForest":
        """Fit on the output of ``weighted_points``. Equivalent to calling ``fit`` on the source rows."""
        return cls._grown(
            points_df,
            total_weight(points_df),
            tuple(features),
            n_trees,
            sample_size,
            seed,
        )

    @classmethod
    def _grown(
        cls,
        points_df: DataFrame,
        n_rows: int,
        features: tuple[str, ...],
        n_trees: int,
        sample_size: int,
        seed: int,
    ) -> "IsolationForest":
        """Build each tree on its own uniform sample of the ``n_rows`` rows. ``points_df`` must hold every candidate."""
        size = min(sample_size, n_rows)
        rate = _oversampling_rate(sample_size, n_rows)

        def fit_tree(candidates_pdf: pd.DataFrame) -> pd.DataFrame:
            tree_no = int(candidates_pdf["tree_no"].iloc[0])
            rng = np.random.default_rng([seed, tree_no])
            candidates_pdf = candidates_pdf.sort_values(list(features))
            sample = candidates_pdf[list(features)].to_numpy()[
                draw_sample(candidates_pdf["weight"].to_numpy(), rate, size, rng)
            ]
            return pd.DataFrame(
                [(tree_no, *node) for node in grow_tree(sample, features, rng)],
                columns=NODE_COLUMNS,
            )

        n_partitions = min(n_trees, get_parallelism(points_df.sparkSession))
        candidates_df = _sample_candidates(
            points_df, features, n_trees, rate, seed
        ).repartition(n_partitions, "tree_no")
        return cls(
            features,
            candidates_df.groupBy("tree_no")
            .applyInPandas(fit_tree, _NODE_SCHEMA)
            .toArrow(),
        )

    def score(self) -> Column:
        """Return a score in (0, 1], higher for more anomalous rows; null for missing features or an empty forest."""
        roots = [node for node in self._ordered_nodes if node["node_no"] == 1]
        if not roots:
            return F.lit(None).cast("double")
        is_complete = F.least(F.lit(True), *map(F.isnotnull, self.features))
        expected_total = len(roots) * average_path_length(roots[0]["n_rows"])
        if not expected_total:
            return F.when(is_complete, 0.5)
        leaves = self._leaves

        @F.pandas_udf("double")
        def total_path_length(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            index = LeafIndex(*leaves)
            for batch in batches:
                yield pd.Series(index.total_path_lengths(batch.to_numpy()))

        feature_struct = F.struct(
            *(F.col(name).cast("double").alias(name) for name in self.features)
        )
        # The UDF is deterministic; asNondeterministic only stops the optimizer from duplicating it in score filters.
        return F.when(
            is_complete,
            F.pow(
                2.0,
                -total_path_length.asNondeterministic()(feature_struct)
                / expected_total,
            ),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the forest to a DataFrame with one row per node."""
        return spark.createDataFrame(self.nodes).withColumn(
            "features", F.lit(list(self.features))
        )

    @classmethod
    def from_frame(cls, nodes_df: DataFrame) -> "IsolationForest":
        table = nodes_df.toArrow()
        return cls(
            tuple(table["features"][0].as_py()) if table.num_rows else (),
            table.select(NODE_COLUMNS),
        )

    @cached_property
    def _ordered_nodes(self) -> list[dict]:
        return self.nodes.sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        ).to_pylist()

    @cached_property
    def _leaves(self) -> list[np.ndarray]:
        """Arrays of the tree number, lower bounds, upper bounds and path length of every leaf."""
        root_bounds = (
            [-math.inf] * len(self.features),
            [math.inf] * len(self.features),
        )
        bounds_by_node, leaves = {}, []
        for node in self._ordered_nodes:
            lower, upper = bounds_by_node.pop(node["node_no"], root_bounds)
            if node["feature"] is None:
                leaves.append(
                    (
                        node["tree_no"],
                        lower,
                        upper,
                        node["depth"] + average_path_length(node["n_rows"]),
                    )
                )
                continue
            feature_idx = self.features.index(node["feature"])
            right_lower, left_upper = list(lower), list(upper)
            right_lower[feature_idx] = left_upper[feature_idx] = node["threshold"]
            (
                bounds_by_node[2 * node["node_no"]],
                bounds_by_node[2 * node["node_no"] + 1],
            ) = (lower, left_upper), (right_lower, upper)
        return [np.array(column) for column in zip(*leaves)]


def _oversampling_rate(sample_size: int, n_rows: int) -> float:
    """Return the rate at which a tree's expected candidate count is twelve standard deviations above ``sample_size``."""
    n_candidates = (math.sqrt(sample_size + 36) + 6) ** 2
    return -math.log1p(-n_candidates / n_rows) if n_candidates < n_rows else math.inf


def _sample_candidates(
    points_df: DataFrame, features: Sequence[str], n_trees: int, rate: float, seed: int
) -> DataFrame:
    """Pair each tree with the points that contribute at least one candidate row to it.

    A point is selected with probability ``1 - exp(-rate * weight)``, independently for each tree. A single
    draw determines the first tree that selects it, which filters out most of a large table before the explode.
    """
    weighted_rate = rate * F.col("weight")
    first_tree = F.col("first_tree")
    draws_df = points_df.withColumns(
        {
            "first_tree": F.floor(exponential_draw(seed, *features) / weighted_rate)
            + 1,
            "chance": -F.expm1(-weighted_rate),
            "point": F.xxhash64(*features),
        }
    )
    tree_nos = F.filter(
        F.sequence(first_tree, F.lit(n_trees)),
        lambda tree_no: (tree_no == first_tree)
        | (uniform_draw(seed, "point", tree_no) < F.col("chance")),
    )
    return draws_df.where(first_tree <= n_trees).select(
        F.explode(tree_nos).alias("tree_no"), *features, "weight"
    )
