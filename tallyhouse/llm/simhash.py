"""Near-duplicate document detection using SimHash (Charikar, STOC 2002) and exact vantage-point tree search.

Fingerprints are deduplicated first. The top of the tree is fitted on a small sample and partitions the
distinct fingerprints into shards; those near a boundary also query the neighboring shards. Each task
builds the rest of the tree over its shard. The sample affects only shard balance, never which pairs
are found. For n fingerprints with no clusters, the work grows roughly as n ** 1.6.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.documents import (
    document_key,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from tallyhouse.llm.union_find import (
    EDGE_SCHEMA,
    find_roots,
    edges_to_batch,
    union_edges,
)
from tallyhouse.llm.vantage_tree import VantageTree
from tallyhouse.llm.workers import ship_package
from tallyhouse.operators.joins import join_salted
from tallyhouse.operators.ranking import top_k_per_group
from tallyhouse.session import get_parallelism
from tallyhouse.workspace import materialize

HASH_SEED = 42

_SAMPLE_PER_SHARD = 32
_MIN_SHARD_POINTS = 1024
_LEAF_POINTS = 256
_POINTS_PER_BATCH = 2**18
_CACHE_BATCH_QUERIES = 512
_EMPTY_POINTS = np.empty(0, np.uint64)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and words are joined by single spaces. A text with fewer than
    ``shingle_words`` words is a single shingle; a null text, or one without words, has fingerprint 0.
    """
    ship_package(SparkSession.active())

    def compute_fingerprint(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_fingerprint(content.as_py()) for content in texts),
                "<i8",
            )
        )

    return fingerprints(sanitize_text(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, **sharding: int
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents match if the Hamming distance between their fingerprints is at most ``max_distance``, so all
    texts without words match each other. ``component_id`` is the minimum id in the connected component.
    Documents with a null id match like any other; ``component_id`` is null only if every id in the
    component is null. See ``find_near_duplicate_edges`` for the ``sharding`` options.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    distinct = materialize(
        _fingerprint_components(fingerprints, max_distance, sharding), "components"
    )
    component_ids = distinct.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    components = join_salted(
        distinct.select("fingerprint", "root"), component_ids, ["root"]
    ).drop("root")
    labelled = join_salted(
        fingerprints.select("document.doc_id", "fingerprint"),
        components,
        ["fingerprint"],
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, **sharding: int
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, preserving all columns.

    The row with the minimum ``doc_id`` (nulls last) is kept. Ties are broken by row hash.
    """
    distinct = _fingerprint_components(
        _compute_fingerprints(docs, shingle_words), max_distance, sharding
    )
    representatives = distinct.groupBy("root").agg(F.min("first").alias("document"))
    packed = pack_columns(docs, document=document_key()).withColumn(
        "tie", F.xxhash64(F.col("row").cast("string"))
    )
    deduped = top_k_per_group(packed, ["tie"], 1, by=["document"])
    return unpack_columns(deduped.join(representatives.hint("merge"), "document"), {})


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints = docs.select(
        document_key().alias("document"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    return materialize(fingerprints, "simhashes")


def _fingerprint_components(
    fingerprints: DataFrame, max_distance: int, sharding: dict[str, int]
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and the ``root`` of its component."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first")),
        "distinct-simhashes",
    )
    roots = find_roots(
        find_near_duplicate_edges(
            distinct.select("fingerprint"), max_distance, **sharding
        )
    )
    with_roots = distinct.join(
        roots.toDF("fingerprint", "root").hint("merge"), "fingerprint", "left"
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicate_edges(
    points: DataFrame, radius: int, shard_points: int = 2**20, max_sample: int = 2**21
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values with the same connectivity as all pairs within ``radius`` bits.

    The target shard size is at most ``shard_points`` fingerprints. The partitioning tree is fitted on a
    sample of 32 fingerprints per shard, capped at ``max_sample``, which also bounds its broadcast size.
    """
    spark = points.sparkSession
    ship_package(spark)
    n_points = points.count()
    n_shards = max(
        math.ceil(n_points / shard_points),
        min(get_parallelism(spark), n_points // _MIN_SHARD_POINTS),
        1,
    )
    n_sampled = min(_SAMPLE_PER_SHARD * (n_shards - 1), max_sample)
    is_sampled = F.pmod(F.xxhash64("fingerprint"), F.lit(max(n_points, 1))) < n_sampled
    sample = (
        points.filter(is_sampled)
        .limit(max_sample)
        .toArrow()["fingerprint"]
        .to_numpy()
        .view(np.uint64)
    )
    broadcast_tree = spark.sparkContext.broadcast(
        VantageTree.fit(sample, _SAMPLE_PER_SHARD)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints in _coalesce_arrays(
            batch["fingerprint"].to_numpy().view(np.uint64) for batch in batches
        ):
            for shard, local_points, cross_shard_queries in broadcast_tree.value.route(
                fingerprints, _EMPTY_POINTS, radius
            ):
                payloads = [local_points.tobytes(), cross_shard_queries.tobytes()]
                yield pa.record_batch(
                    {
                        "shard": [shard, shard],
                        "visits": [False, True],
                        "points": payloads,
                    }
                )

    assigned = points.mapInArrow(
        assign_shards, "shard long, visits boolean, points binary"
    )
    # Sort into a total order so that task retries emit the same edges.
    shards = assigned.repartitionById(
        n_shards, F.col("shard").cast("int")
    ).sortWithinPartitions(*assigned.columns)
    return shards.mapInArrow(partial(_search_shards, radius=radius), EDGE_SCHEMA)


def _coalesce_arrays(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays of points into fewer, larger batches."""
    buffer, n_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        n_buffered += len(array)
        if n_buffered >= _POINTS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _search_shards(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Build a tree over each shard's own points, which must arrive first, then stream cross-shard queries through it."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (_, is_cross_shard), shard_rows in groupby(
        rows, lambda row: (row["shard"], row["visits"])
    ):
        arrays = (np.frombuffer(row["points"], np.uint64) for row in shard_rows)
        if not is_cross_shard:
            points = np.concatenate(list(arrays))
            tree = VantageTree.fit(points, _LEAF_POINTS)
            points_by_leaf = [
                leaf_points
                for _, leaf_points, _ in tree.route(points, _EMPTY_POINTS, 0)
            ] or [_EMPTY_POINTS]
            leaves = tree.route(points, _EMPTY_POINTS, radius)
            yield _spanning_forest_edges(
                (
                    (leaf_points, np.concatenate([leaf_points, queries]))
                    for _, leaf_points, queries in leaves
                ),
                radius,
            )
        else:
            for cross_shard_queries in _coalesce_arrays(arrays):
                leaves = tree.route(_EMPTY_POINTS, cross_shard_queries, radius)
                yield _spanning_forest_edges(
                    ((points_by_leaf[leaf], queries) for leaf, _, queries in leaves),
                    radius,
                )


def _spanning_forest_edges(
    leaves: Iterator[tuple[np.ndarray, np.ndarray]], radius: int
) -> pa.RecordBatch:
    """Return a spanning forest of the (query, leaf point) pairs within Hamming distance ``radius``."""
    edges = [np.empty((0, 2), np.int64)]
    n_new_edges = 0
    for leaf_points, queries in leaves:
        for start in range(0, len(queries), _CACHE_BATCH_QUERIES):
            block = queries[start : start + _CACHE_BATCH_QUERIES]
            matches = np.flatnonzero(
                np.bitwise_count(block[:, None] ^ leaf_points) <= radius
            )
            if len(matches):
                query_indices, point_indices = np.divmod(matches, len(leaf_points))
                edges.append(
                    np.column_stack(
                        [block[query_indices], leaf_points[point_indices]]
                    ).view(np.int64)
                )
                n_new_edges += len(matches)
            if n_new_edges >= _POINTS_PER_BATCH:
                edges = [union_edges(np.concatenate(edges))]
                n_new_edges = 0
    return edges_to_batch(union_edges(np.concatenate(edges)))
