"""Corpus-wide deduplication of exact and near-duplicate lines.

Exact duplicates are collapsed first. MinHash banding then produces candidate groups, candidates are
verified by exact Jaccard similarity, and union-find merges the verified edges into connected
components. The earliest line of each component is kept.

Lines are compared in bounded-size *tiles*, which emit only a spanning forest of their edges. A large
group is first split into slightly overlapping tiles, which connects near duplicates in linear time.
Only the lines left outside its largest component are then compared with the whole group, tile by tile.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import code_points, run_offsets, iter_sorted_groups
from tallyhouse.llm.documents import (
    WHITE_SPACE,
    document_key,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from tallyhouse.llm.minhash import MinHash, candidate_groups
from tallyhouse.llm.union_find import (
    EDGE_SCHEMA,
    find_roots,
    edges_to_batch,
    union_edges,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import materialize

# Longer lines occupy multiple slots, so tile size is also bounded in characters.
_CHARS_PER_TILE_SLOT = 8192
# One in this many lines of a large group is also assigned to a second tile, so that tiles overlap.
_LINES_PER_BRIDGE = 8
_SHINGLES_PER_BATCH = 4096
_EDGES_PER_BATCH = 2**16


def dedupe_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    tile_lines: int = 256,
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` and ``removed_lines`` (zero-based indices).

    Lines are split on line feeds and trimmed before comparison. Two lines match if their character
    shingle sets have a Jaccard similarity of at least ``threshold``; ``minhash.recall(threshold)`` is
    a lower bound on the probability of finding a match. Each connected component of matching lines,
    within or across documents, keeps its first line by ``doc_id`` (nulls last) and line number.

    Every row is returned. Blank lines are always kept, null text stays null, and a text with all its
    lines removed becomes empty. Different texts with the same id are ordered by hash. Rows with the
    same id and text are treated as one document and get the same result.
    """
    lines = _explode_lines(docs)
    groups = materialize(candidate_groups(lines, minhash), "line-groups")
    groups_by_line = groups.groupBy("line_id").agg(
        F.collect_list("group").alias("groups")
    )
    exact_deduped = lines.groupBy("line_id").agg(
        F.min("place").alias("place"), F.any_value("line").alias("line")
    )
    candidate_text = F.when(F.col("groups").isNotNull(), F.col("line"))
    distinct = materialize(
        exact_deduped.join(groups_by_line, "line_id", "left").withColumn(
            "line", candidate_text
        ),
        "lines",
    )

    candidates = distinct.filter(F.col("groups").isNotNull())
    roots = _find_verified_components(
        candidates, _Verifier(minhash, threshold), tile_lines
    )
    earliest = (
        _with_component(candidates, roots)
        .groupBy("node")
        .agg(F.min("place").alias("place"))
    )
    retained_lines = (
        distinct.filter(F.col("groups").isNull())
        .select("place.*")
        .union(earliest.select("place.*"))
    )
    return _keep_lines(docs, retained_lines)


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE)) == ""


def _explode_lines(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        document_key().alias("document"), F.split(sanitize_text(), "\n").alias("lines")
    )
    exploded = texts.select(
        "document", F.posexplode_outer("lines").alias("line_no", "line")
    )
    trimmed = exploded.filter(~_is_blank(F.col("line"))).withColumn(
        "line", F.btrim("line", F.lit(WHITE_SPACE))
    )
    return trimmed.select(
        F.xxhash64("line").alias("line_id"),
        "line",
        F.struct("document", "line_no").alias("place"),
    )


def _keep_lines(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    # Materialize this side so Spark can split join partitions skewed by heavily duplicated rows.
    line_numbers = materialize(
        retained_lines.groupBy("document").agg(F.collect_list("line_no").alias("kept")),
        "kept-lines",
    )
    joined = pack_columns(docs, document=document_key()).join(
        line_numbers.hint("merge"), "document", "left"
    )
    empty_array = F.array().cast("array<int>")
    with_lines = joined.withColumn("lines", F.split("row.text", "\n"))
    non_blank = F.array_compact(
        F.transform("lines", lambda line, line_no: F.when(~_is_blank(line), line_no))
    )
    with_removed = with_lines.withColumn(
        "removed",
        F.coalesce(
            F.array_except(non_blank, F.coalesce("kept", empty_array)), empty_array
        ),
    )
    retained_indices = F.array_except(
        F.transform("lines", lambda _, line_no: line_no), "removed"
    )
    text = F.array_join(
        F.transform(retained_indices, lambda line_no: F.get("lines", line_no)), "\n"
    )
    n_lines = F.coalesce(F.array_size("lines"), F.lit(0)).cast("long")
    return unpack_columns(
        with_removed,
        {"text": text, "n_lines": n_lines, "removed_lines": F.col("removed")},
    )


def _with_component(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each line's connected component id as ``node``."""
    with_roots = lines.join(
        roots.toDF("line_id", "root").hint("merge"), "line_id", "left"
    )
    return with_roots.withColumn("node", F.coalesce("root", "line_id")).drop("root")


def _block(n_blocks_col: str, draw: int = 0) -> Column:
    return F.pmod(F.xxhash64("group", "line_id", F.lit(draw)), F.col(n_blocks_col))


def _block_indices(n_blocks_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_blocks_col) - 1)


def _find_verified_components(
    candidates: DataFrame, verifier: "_Verifier", tile_lines: int
) -> DataFrame:
    """Verify the candidates within each group and return the roots of the resulting connected components."""
    tile_fraction = F.ceil(F.length("line") / _CHARS_PER_TILE_SLOT) / tile_lines
    members = candidates.select(
        "line_id",
        "line",
        tile_fraction.alias("share"),
        F.explode("groups").alias("group"),
    )
    group_sizes = members.groupBy("group").agg(F.ceil(F.sum("share")).alias("n_blocks"))
    large_groups = materialize(
        group_sizes.filter(F.col("n_blocks") > 1), "large-groups"
    )
    members = join_lookup(members, large_groups, ["group"], "left").fillna(
        {"n_blocks": 1}
    )

    primary_block = _block("n_blocks")
    overlap_block = F.when(
        F.col("line_id") % _LINES_PER_BRIDGE == 0, _block("n_blocks", draw=1)
    ).otherwise(primary_block)
    blocks = F.array_distinct(F.array(primary_block, overlap_block))
    tiles = members.withColumn("block", F.explode(blocks)).withColumn(
        "node", F.col("line_id")
    )
    roots = find_roots(
        verifier.links(_tile_rows(tiles, F.lit(0), F.col("block"), probes=True))
    )
    if large_groups.isEmpty():
        return roots

    large_group_lines = materialize(
        _with_component(members.filter(F.col("n_blocks") > 1), roots), "crowds"
    )
    second_pass_edges = materialize(
        verifier.links(_unmatched_line_tiles(large_group_lines)), "links"
    )
    return (
        roots
        if second_pass_edges.isEmpty()
        else find_roots(roots.union(second_pass_edges))
    )


def _unmatched_line_tiles(large_group_lines: DataFrame) -> DataFrame:
    """Build tiles that pair each line outside its group's largest component with every line in the group."""
    components = large_group_lines.groupBy("group", "node").agg(
        F.sum("share").alias("share")
    )
    largest_components = components.groupBy("group").agg(
        F.max(F.struct("share", "node"))["node"].alias("main"),
        F.ceil(F.sum("share") - F.max("share")).alias("n_stray_blocks"),
    )
    members = join_lookup(
        large_group_lines,
        materialize(
            largest_components.filter(F.col("n_stray_blocks") > 0), "open-groups"
        ),
        ["group"],
    )
    unmatched = members.filter(F.col("node") != F.col("main")).withColumn(
        "block", F.explode(_block_indices("n_blocks"))
    )
    targets = members.withColumn("block", F.explode(_block_indices("n_stray_blocks")))
    return _tile_rows(
        unmatched, _block("n_stray_blocks"), F.col("block"), probes=True
    ).union(_tile_rows(targets, F.col("block"), _block("n_blocks"), probes=False))


def _tile_rows(
    members: DataFrame, row: Column, column: Column, probes: bool
) -> DataFrame:
    return members.select(
        F.xxhash64("group", row, column).alias("tile"),
        F.lit(probes).alias("probes"),
        "node",
        "line",
    )


class _Verifier:
    """Compares each probe line with the other lines in its tile by exact Jaccard similarity."""

    def __init__(self, minhash: MinHash, threshold: float):
        self._minhash = minhash
        self._threshold = threshold

    def links(self, tiles: DataFrame) -> DataFrame:
        # Sort into a total order so that task retries emit the same edges.
        partitioned = tiles.repartition("tile").sortWithinPartitions(
            "tile", F.desc("probes"), "node", "line"
        )
        return partitioned.mapInArrow(self._link_batches, EDGE_SCHEMA)

    def _link_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        edges, n_edges = [], 0
        for tile in iter_sorted_groups(batches, "tile"):
            edges.append(self._similar_nodes(tile))
            n_edges += len(edges[-1]) + 1
            if n_edges >= _EDGES_PER_BATCH:
                yield edges_to_batch(union_edges(np.concatenate(edges)))
                edges, n_edges = [], 0
        if edges:
            yield edges_to_batch(union_edges(np.concatenate(edges)))

    def _similar_nodes(self, tile: pa.RecordBatch) -> np.ndarray:
        shared_counts = count_shared_shingles(
            self._minhash.padded(tile["line"].to_pylist()), self._minhash.shingle_chars
        )
        sizes = shared_counts.diagonal()
        probes = slice(tile["probes"].true_count)
        is_similar = (
            shared_counts[probes]
            / (sizes[probes, None] + sizes - shared_counts[probes])
            >= self._threshold
        )
        pairs = np.argwhere(is_similar)
        return tile["node"].to_numpy()[pairs[pairs[:, 0] < pairs[:, 1]]]


def count_shared_shingles(lines: Sequence[str], width: int) -> np.ndarray:
    """Return the exact pairwise intersection sizes of the lines' shingle sets, with set sizes on the diagonal."""
    points, offsets = code_points(lines)
    line_indices = np.repeat(np.arange(len(lines)), np.diff(offsets))
    starts = np.flatnonzero(
        line_indices[: len(line_indices) - width + 1] == line_indices[width - 1 :]
    )
    shingle_ids = _shingle_ids(points, width)[starts]
    order = shingle_ids.argsort()
    line_indices = line_indices[starts[order]]
    counts = np.diff(run_offsets(shingle_ids[order]))

    is_singleton = np.repeat(counts == 1, counts)
    shared_counts = np.diag(
        np.bincount(line_indices[is_singleton], minlength=len(lines))
    ).astype(float)
    line_indices = line_indices[~is_singleton]
    counts = counts[counts > 1]
    for batch_start in range(0, len(counts), _SHINGLES_PER_BATCH):
        batch_counts = counts[batch_start : batch_start + _SHINGLES_PER_BATCH]
        shingle_indices = np.repeat(np.arange(len(batch_counts)), batch_counts)
        incidence = np.zeros((len(lines), len(batch_counts)), np.float32)
        incidence[line_indices[: len(shingle_indices)], shingle_indices] = 1
        shared_counts += incidence @ incidence.T
        line_indices = line_indices[len(shingle_indices) :]
    return shared_counts


def _shingle_ids(points: np.ndarray, width: int) -> np.ndarray:
    """Return a collision-free integer id for each window of ``width`` consecutive characters.

    Each code point is encoded as one digit of the id. When the next digit would overflow 64 bits, the
    prefixes encoded so far are replaced by their dense ranks.
    """
    n_shingles = len(points) - width + 1
    base = int(points.max()) + 1
    ids = points[:n_shingles].astype(np.uint64)
    n_possible_ids = base
    for offset in range(1, width):
        if n_possible_ids * base > 2**64:
            prefixes, ranks = np.unique(ids, return_inverse=True)
            ids = ranks.astype(np.uint64)
            n_possible_ids = len(prefixes)
        ids *= base
        ids += points[offset : offset + n_shingles]
        n_possible_ids *= base
    return ids
