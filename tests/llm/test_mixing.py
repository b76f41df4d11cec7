import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.documents import WORD_PATTERN, read_documents
from tallyhouse.llm.mixing import mix_sources, plan_mix
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import documents


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_sampled_sizes_approximate_water_filling_targets(spark, corpus_dir):
    docs = read_documents(spark, corpus_dir)
    plan_df = plan_mix(docs, **queries.TRAINING_MIX)
    rows = to_tuples(
        plan_df.select("source", "text", "size", "source_size", "target", "taken")
    )
    sizes, sampled_sizes = Counter(), Counter()
    for source, text, size, _, _, sampled_size in rows:
        assert size == len(re.findall(WORD_PATTERN, text or "")) and sampled_size in (
            0,
            size,
            2 * size,
        )
        sizes[source] += size
        sampled_sizes[source] += sampled_size
    targets = reference_targets(sizes)
    for source, _, _, source_size, target, _ in rows:
        assert source_size == sizes[source] and target == pytest.approx(
            float(targets[source])
        )
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row[2] for row in rows if row[0] == source) / 2 + 0.5
        )
    assert len(rows) == docs.count()
    mix_df = queries.source_mix(spark, corpus_dir)
    assert_same_rows(mix_df, plan_df.select(*mix_df.columns))


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = {"tiny": 10, "small": 100, "large": 890, None: 1000, "unlisted": 1000}
    docs = documents(
        spark, ["w " * size for size in sizes.values()], source=list(sizes)
    )
    plan_df = plan_mix(
        docs, {"tiny": 10, "small": 1, "large": 3, None: 2}, budget=0.5, max_epochs=2
    )
    expected = {
        "tiny": 20.0,
        "small": 200.0,
        "large": 768.0,
        None: 512.0,
        "unlisted": 0.0,
    }
    assert_same_rows(plan_df.select("source", "target"), expected.items())
    assert_same_rows(
        plan_mix(docs, [1], budget=9, max_epochs=3).select("n_copies"), [(3,)] * 5
    )


def test_partial_epoch_sampling_is_seeded_and_independent_of_partitioning(spark):
    text = F.repeat(F.lit("w "), (1 + F.col("id") % 7).cast("int"))
    docs = spark.range(9000).select(
        F.col("id").alias("doc_id"), text.alias("text"), F.lit("hot").alias("source")
    )
    mix_df = mix_sources(docs, [1], budget=1.4)
    copy_counts = Counter(doc_id for doc_id, _, _ in to_tuples(mix_df))
    assert len(copy_counts) == 9000 and set(copy_counts.values()) == {1, 2}
    assert sum(
        (1 + doc_id % 7) * (n - 1.4) for doc_id, n in copy_counts.items()
    ) == pytest.approx(0, abs=4)
    assert sum(copy_counts[doc_id] for doc_id in range(3000)) == pytest.approx(
        4200, abs=120
    )
    assert_same_rows(mix_sources(docs.repartition(5), [1], budget=1.4), mix_df)
    assert Counter(to_tuples(mix_sources(docs, [1], budget=1.4, seed=7))) != Counter(
        to_tuples(mix_df)
    )


@pytest.mark.parametrize("weights", [[], [-1], {"web": float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        plan_mix(documents(spark, []), weights)
