"""Test SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.documents import read_documents
from tallyhouse.llm.simhash import find_near_duplicate_edges, drop_near_duplicates
from tallyhouse.llm.union_find import union_edges
from tallyhouse.llm.vantage_tree import VantageTree
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import reference_connected_components


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(docs):
    """Return (doc_id, fingerprint, group) for each document."""
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text in to_tuples(docs.select("doc_id", "text"))
    ]
    fingerprints = {fingerprint for _, fingerprint in rows}
    groups = reference_connected_components(
        fingerprints,
        [(a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 3],
    )
    return [(doc_id, fingerprint, groups[fingerprint]) for doc_id, fingerprint in rows]


def min_doc_id(rows, group):
    return min(
        (
            doc_id
            for doc_id, _, row_group in rows
            if row_group == group and doc_id is not None
        ),
        default=None,
    )


def test_simhash_groups(spark, corpus_dir):
    rows = reference_groups(read_documents(spark, corpus_dir))
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id(rows, group))
        for doc_id, fingerprint, group in rows
    ]
    assert_same_rows(queries.simhash_groups(spark, corpus_dir), expected)


def test_keeps_only_first_row_per_group(spark, corpus_dir):
    docs = read_documents(spark, corpus_dir)
    rows = reference_groups(docs)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(to_tuples(deduped_df)) <= set(
        to_tuples(docs)
    )
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(min_doc_id(rows, group),) for group in {row[2] for row in rows}],
    )


def clustered_points(n_points):
    """Generate random points, chains of near neighbours, and one dense cluster with a third of the points."""
    rng = np.random.default_rng(0)

    def flip_bits(points, n_flips, n_bits=64):
        return points ^ np.bitwise_xor.reduce(
            1 << rng.integers(0, n_bits, (n_flips, len(points)), np.uint64)
        )

    random_points = rng.integers(0, 2**64, n_points // 3, np.uint64)
    neighbours = flip_bits(random_points[: n_points // 6], 3)
    return np.unique(
        np.concatenate(
            [
                random_points,
                neighbours,
                flip_bits(neighbours, 4),
                flip_bits(np.full(n_points // 3, random_points[0]), 6, 32),
            ]
        )
    )


@pytest.mark.parametrize(
    ("radius", "shard_points"), [(3, 100), (3, 10**6), (6, 700), (0, 700)]
)
def test_sharded_search_matches_brute_force(spark, radius, shard_points):
    points = clustered_points(4500)
    expected_pairs = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= radius)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": points.view(np.int64)})
    ).repartition(3)
    edges = np.array(
        to_tuples(find_near_duplicate_edges(fingerprints_df, radius, shard_points)),
        np.int64,
    ).reshape(-1, 2)
    np.testing.assert_array_equal(
        union_edges(edges), union_edges(points.view(np.int64)[expected_pairs])
    )


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64)
    leaves = list(VantageTree.fit(points, 64).route(points, points[:0], 3))
    assert (
        sum(len(members) for _, members, _ in leaves) == len(points)
        and max(len(members) for _, members, _ in leaves) <= 64
    )
    assert (
        sum(len(members) * len(probes) for _, members, probes in leaves)
        < 0.1 * len(points) ** 2 / 2
    )
