"""Weighted mixing of data sources, with a cap on the number of epochs per source.

Targets are computed by capped water-filling: the word budget is allocated by weight, sources that would
exceed the epoch limit are capped, and the excess is redistributed until none is over the limit. A source
with 1.4 epochs contributes every document once, plus a seeded random sample covering 40% of its words.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.draws import uniform_draw
from tallyhouse.llm.documents import WORD_PATTERN, pack_columns, unpack_columns
from tallyhouse.operators.joins import join_lookup, join_null_safe
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.sources.datasets import create_small_dataframe
from tallyhouse.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 42,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target`` (words per source), ``taken`` and ``n_copies``.

    ``weights`` maps each ``source`` to its weight, defaulting to 0. A list of weights is instead assigned
    round-robin to the sources, sorted by code point. Null is a separate source and sorts last. The mix
    targets ``budget`` times the word count of ``docs``, or less if all sources reach ``max_epochs`` first.

    Each source's sampled word count is within half a document of its target. Null and empty texts have
    size 0, and a source without words contributes nothing. The random value used for sampling depends only
    on the seed, ``doc_id`` and text, so reruns are deterministic and rows with the same id and text are
    sampled together. Every row is returned.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        0 <= value < math.inf for value in (*weight_values, budget, max_epochs)
    ):
        raise ValueError(
            "Weights, budget and max_epochs must be given, finite and not negative"
        )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    packed = pack_columns(
        docs,
        source=F.col("source").cast("string"),
        size=word_count,
        draw=uniform_draw(seed, "doc_id", "text"),
    )
    doc_sizes = materialize(packed.drop("row"), "sizes")

    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = materialize(_with_weights(sources, weights), "sources")
    target = _water_filled_target(sources, budget, max_epochs)
    whole_epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    sources = sources.withColumns({"target": target, "whole_epochs": whole_epochs})
    plan = materialize(
        join_null_safe(
            sources, _sampling_thresholds(doc_sizes, sources), ["source"], "left"
        ),
        "mix",
    )

    n_copies = F.col("whole_epochs") + F.when(
        F.col("draw") <= F.col("last_draw"), 1
    ).otherwise(0)
    output_cols = {name: F.col(name) for name in ("size", "source_size", "target")}
    planned = join_lookup(packed, plan, ["source"])
    return unpack_columns(
        planned,
        {**output_cols, "taken": n_copies * F.col("size"), "n_copies": n_copies},
    )


def mix_sources(docs: DataFrame, weights: Weights, **options: float) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated ``n_copies`` times as computed by ``plan_mix`` with ``options``."""
    packed = pack_columns(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
    )
    planned = plan_mix(packed, weights, **options)
    return unpack_columns(
        planned.select(
            "row", F.explode(F.array_repeat(F.lit(True), F.col("n_copies").cast("int")))
        ),
        {},
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [
            {"source": source, "weight": float(weight)}
            for source, weight in weights.items()
        ]
        weight_lookup = create_small_dataframe(
            sources.sparkSession, weight_rows, "source string, weight double"
        )
        return join_null_safe(sources, weight_lookup, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("place") - 1) % len(weights)).cast("int"),
    )
    return (
        with_row_number(sources, [F.asc_nulls_last("source")])
        .withColumn("weight", weight)
        .drop("place")
    )


def _water_filled_target(
    sources: DataFrame, budget: float, max_epochs: float
) -> Column:
    """Compute each source's target word count by iteratively raising the level (words per unit of weight)."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = float(max_epochs) * size
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = level * weight >= cap
        # Sum weights as decimals so that the level does not depend on row order.
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return F.least(level * weight, cap)
        level = max(
            level,
            (budget * total_words - max_epochs * capped_words) / float(uncapped_weight),
        )
        prev_n_capped = n_capped


def _sampling_thresholds(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source with a partial epoch, find the ``draw`` threshold whose sample is closest to its target.

    A source's n random draws are split into about sqrt(n) bins. Cumulative sums run over the bins, and then
    over the documents in the bin that crosses the target, which avoids a full sort of a large source.
    """
    remaining_words = F.round(F.col("target")).cast("long") - F.col(
        "whole_epochs"
    ) * F.col("source_size")
    partial_epochs = sources.select(
        "source",
        remaining_words.alias("wanted"),
        F.ceil(F.sqrt("n_docs")).alias("n_bins"),
    )
    binned = join_lookup(
        doc_sizes, partial_epochs.filter(F.col("wanted") > 0), ["source"]
    )
    binned = binned.withColumn("bin", F.floor(F.col("draw") * F.col("n_bins")))

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        """Return the ``order_col`` value at which cumulative size reaches ``wanted``, and the shortfall before it."""
        totals = df.groupBy("source", "wanted", order_col).agg(
            F.sum("size").alias("size")
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("size")
        remaining = totals.withColumn("wanted", F.col("wanted") - preceding_size)
        return remaining.filter(F.col("wanted").between(1, F.col("size")))

    cutoff_bins = materialize(find_cutoff(binned, "bin").drop("size"), "bins")
    cutoffs = find_cutoff(
        join_lookup(binned.drop("wanted"), cutoff_bins, ["source", "bin"]), "draw"
    )
    # Draws are at least 2 ** -52 apart, so subtracting 2 ** -53 excludes only the document at the cutoff.
    overshoots = 2 * F.col("wanted") < F.col("size")
    return cutoffs.select(
        "source",
        (F.col("draw") - F.when(overshoots, 2.0**-53).otherwise(0.0)).alias(
            "last_draw"
        ),
    )
