"""Test line deduplication against a brute-force pairwise reference implementation."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.documents import WHITE_SPACE, document_key, read_documents
from tallyhouse.llm.line_dedup import dedupe_lines, count_shared_shingles
from tallyhouse.llm.minhash import MinHash
from tallyhouse.llm.union_find import find_roots
from tests.builders import column
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    documents,
    reference_connected_components,
    generate_prose,
    with_conflicting_columns,
)


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard(left, right):
    n_shared = len(left & right)
    return n_shared / (len(left) + len(right) - n_shared)


def reference_dedup(docs):
    """Yield the ``doc_id``, deduplicated text and removed line indices of each document."""
    rows = to_tuples(docs.orderBy(document_key()).select("doc_id", "text"))
    first_positions = {}
    for rank, (_, text) in enumerate(rows):
        for line_no, line in enumerate((text or "").split("\n")):
            first_positions.setdefault(line.strip(WHITE_SPACE), (rank, line_no))
    shingle_sets = sorted(
        ((shingles(line), position) for line, position in first_positions.items()),
        key=lambda item: len(item[0]),
    )
    edges = [
        (a, b)
        for (x, a), (y, b) in combinations(shingle_sets, 2)
        if len(x) >= 0.8 * len(y) and jaccard(x, y) >= 0.8
    ]
    retained_positions = set(
        reference_connected_components(first_positions.values(), edges).values()
    )
    for doc_id, text in rows:
        lines, rank = (text or "").split("\n"), rows.index((doc_id, text))
        removed_indices = [
            i
            for i, line in enumerate(lines)
            if line.strip(WHITE_SPACE) and (rank, i) not in retained_positions
        ]
        yield doc_id, text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), removed_indices


def with_changed_words(line, n_changes, rng):
    words = line.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_deduplicated_lines(spark, corpus_dir):
    actual_df = queries.deduplicated_lines(spark, corpus_dir).select(
        "doc_id", "text", "removed_lines"
    )
    assert_same_rows(actual_df, reference_dedup(read_documents(spark, corpus_dir)))


def test_keeps_first_near_duplicate_line_and_preserves_other_columns(spark):
    notice = "All rights reserved by the publisher of this site, now and in all the years after 2024"
    texts = [
        f"own line\n\n{notice}\n\n own line\r",
        f"{notice[:-1]}5\nanother",
        notice,
        None,
    ]
    deduped_df = dedupe_lines(with_conflicting_columns(documents(spark, texts)))
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "removed_lines", "kept"),
        [
            (0, f"own line\n\n{notice}\n", 5, [4], "mine"),
            (1, "another", 2, [0], "mine"),
            (2, "", 1, [0], "mine"),
            (3, None, 0, [], "mine"),
        ],
    )


def test_finds_all_edges_in_groups_spanning_multiple_tiles(spark, many_tasks):
    """Most pairwise similarities are near the threshold, so many variants are connected by a single edge."""
    rng = random.Random(3)
    variants = [
        with_changed_words(generate_prose(1, 60, words_per_line=99), 4, rng)
        for _ in range(100)
    ]
    variants += [with_changed_words(line, 1, rng) for line in variants[:60]]
    docs = documents(
        spark, [*variants, *(generate_prose(seed, 30) for seed in range(2, 200))]
    ).repartition(3)
    deduped_df = dedupe_lines(docs, minhash=MinHash(bands=6, rows=1), tile_lines=8)
    assert_same_rows(
        deduped_df.select("doc_id", "text", "removed_lines"), reference_dedup(docs)
    )


def test_keeps_candidates_below_similarity_threshold(spark):
    original = generate_prose(1, 30)
    variant = with_changed_words(original, 2, random.Random(1))
    similarity = jaccard(shingles(original), shingles(variant))
    docs = documents(spark, [original, variant])
    for threshold, expected_text in ((similarity, ""), (similarity + 1e-9, variant)):
        assert set(
            column(dedupe_lines(docs, threshold, MinHash(bands=32, rows=1)), "text")
        ) == {original, expected_text}


@pytest.mark.parametrize("n_words", [6, 60])
def test_lsh_banding_has_high_recall_at_threshold_and_few_false_positives(n_words):
    lines = [generate_prose(seed, n_words, words_per_line=99) for seed in range(2000)]
    truncated_lines = [line[: len(line) - len(shingles(line)) // 5] for line in lines]
    keys = MinHash().band_keys(lines)
    truncated_keys = MinHash().band_keys(truncated_lines)
    assert (keys == truncated_keys).any(axis=1).mean() > 0.998
    assert (keys == np.roll(keys, 1, axis=0)).any(axis=1).mean() < 0.002


@pytest.mark.parametrize(
    ("alphabet", "length"), [("a\U0010ffff", 200), ("abcd", 30_000), ("ab", 8)]
)
def test_shared_shingles_are_counted_exactly(alphabet, length):
    rng = random.Random(4)
    lines = ["".join(rng.choices(alphabet, k=length)) for _ in range(3)]
    assert count_shared_shingles(lines, 8).tolist() == [
        [len(shingles(a) & shingles(b)) for a in lines] for b in lines
    ]


def test_union_find_merges_chains_stars_and_cycles_across_tasks(spark, many_tasks):
    rng = random.Random(5)
    nodes = rng.sample(range(-5000, 5000), 900)
    chain = nodes[:150]
    star = nodes[150:500]
    other_nodes = nodes[500:]
    edges = [
        *zip(chain, chain[1:]),
        *((node, max(star)) for node in star),
        *(rng.sample(other_nodes, 2) for _ in range(300)),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, (None, 1))), ["a", "b"])
    ).repartition(4)
    expected = [
        (node, root)
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    ]
    assert_same_rows(find_roots(edges_df, links_at_once=2), expected)
