"""Candidate generation for near-duplicate lines, using MinHash LSH over character shingles.

Signatures use one hash per shingle (Li, Owen and Zhang, "One Permutation Hashing", NIPS 2012), with
empty bins filled as in Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", ICML 2017.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    binary_ranges,
    code_points,
    mix,
    odd_multipliers,
    slice_by_size,
    run_offsets,
    iter_sorted_groups,
    window_hashes,
)
from tallyhouse.llm.workers import ship_package

# A line's entry in one bucket. Each line has many entries, so they are packed by shard before the shuffle.
_ENTRY_DTYPE = np.dtype([("key", "<u4"), ("line_id", "<i8")])
_ENTRIES_PER_BATCH = 2**20
_SHARDS_PER_PARTITION = 32

# A bucket with more lines than this in one task is routed separately; its shard receives only a marker.
_HOT_BUCKET_SIZE = 16
_HOT_BUCKET_MARKER = np.iinfo(np.int64).min

_CACHE_BATCH_CHARS = 2**15
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters. Two lines are candidates if their signatures match in all rows of any band."""

    shingle_chars: int = 8
    bands: int = 16
    rows: int = 4

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines of this Jaccard similarity are candidates (by default 99.98% at 0.8)."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def padded(self, lines: Sequence[str]) -> list[str]:
        """Right-pad short lines with line feeds to the length of one shingle."""
        return [line.ljust(self.shingle_chars, "\n") for line in lines]

    def band_keys(self, lines: Sequence[str]) -> np.ndarray:
        """Return one bucket key per line and band."""
        lines = self.padded(lines)
        blocks = slice_by_size([len(line) for line in lines], _CACHE_BATCH_CHARS)
        signatures = _fill_empty_bins(
            np.concatenate([self._least_hashes(lines[block]) for block in blocks])
        )
        weighted = signatures * odd_multipliers(self.bands * self.rows)
        return mix(weighted.reshape(-1, self.rows, self.bands).sum(axis=1))

    def _least_hashes(self, lines: Sequence[str]) -> np.ndarray:
        n_bins = self.bands * self.rows
        points, offsets = code_points(lines)
        hashes = window_hashes(points, self.shingle_chars)
        cross_line_windows = offsets[1:-1, None] - np.arange(1, self.shingle_chars)
        hashes[cross_line_windows] = _EMPTY_BIN
        bins = np.repeat(np.arange(len(lines)) * n_bins, np.diff(offsets))[
            : len(hashes)
        ]
        bins += ((hashes >> 32) * n_bins >> 32).view(np.int64)
        min_hashes = np.full(len(lines) * n_bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(min_hashes, bins, hashes)
        return min_hashes.reshape(-1, n_bins)


def _fill_empty_bins(signatures: np.ndarray) -> np.ndarray:
    """Densify signatures: fill each empty bin from the first non-empty one in its fixed random probe sequence."""
    n_bins = signatures.shape[1]
    probe_order = np.argsort(odd_multipliers(n_bins**2).reshape(n_bins, n_bins), axis=0)
    densified = signatures.copy()
    lines, bins = np.nonzero(signatures == _EMPTY_BIN)
    for probe_bins in probe_order:
        densified[lines, bins] = probed_hashes = signatures[lines, probe_bins[bins]]
        still_empty = probed_hashes == _EMPTY_BIN
        lines = lines[still_empty]
        bins = bins[still_empty]
    return densified


def candidate_groups(lines: DataFrame, minhash: MinHash) -> DataFrame:
    """Return distinct ``(group, line_id)`` rows such that any two different lines in a bucket share a group.

    ``lines`` must have ``line`` and ``line_id`` columns, with the same id for identical lines. The group
    id is the bucket's minimum line id, so buckets that contain the same lines collapse into one group.
    """
    spark = lines.sparkSession
    ship_package(spark)
    n_shards = _SHARDS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys = [], []
        for batch in batches:
            ids.append(batch["line_id"].to_numpy().copy())
            keys.append(minhash.band_keys(batch["line"].to_pylist()))
            if sum(batch_keys.size for batch_keys in keys) >= _ENTRIES_PER_BATCH:
                yield from _pack_entries(
                    np.concatenate(ids), np.concatenate(keys), n_shards
                )
                ids, keys = [], []
        if ids:
            yield from _pack_entries(
                np.concatenate(ids), np.concatenate(keys), n_shards
            )

    packed = lines.select("line_id", "line").mapInArrow(
        pack_entries, "route long, shard long, entries binary"
    )
    partitioned = packed.repartition("route").sortWithinPartitions("route")
    return partitioned.mapInArrow(
        _find_bucket_collisions, "group long, line_id long"
    ).distinct()


def _pack_entries(
    line_ids: np.ndarray, band_keys: np.ndarray, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Pack the entries of distinct lines by shard. Each hot bucket gets its own negative ``route`` (partition key)."""
    line_ids, first_indices = np.unique(line_ids, return_index=True)
    keys = band_keys[first_indices].ravel()
    order = np.argsort(keys)
    keys = keys[order]
    shards = ((keys >> 32) * n_shards >> 32).view(np.int64)
    entries = np.empty(len(keys), _ENTRY_DTYPE)
    entries["key"], entries["line_id"] = keys, line_ids[order // band_keys.shape[1]]

    bucket_offsets = run_offsets(keys)
    send_to_shard = np.ones(len(keys), bool)
    hot_buckets = []
    for bucket in np.flatnonzero(np.diff(bucket_offsets) > _HOT_BUCKET_SIZE):
        start, stop = bucket_offsets[bucket : bucket + 2]
        member_bytes = entries[start:stop].tobytes()
        partition_key = (
            keys.view(np.int64)[start] ^ entries["line_id"][start:stop].sum()
        ) | _HOT_BUCKET_MARKER
        entries["line_id"][start], send_to_shard[start + 1 : stop] = (
            _HOT_BUCKET_MARKER,
            False,
        )
        hot_buckets.append(
            {
                "route": partition_key,
                "shard": shards[start],
                "entries": entries[start].tobytes() + member_bytes,
            }
        )
    if hot_buckets:
        yield pa.RecordBatch.from_pylist(hot_buckets)

    shards = shards[send_to_shard]
    entries = entries[send_to_shard]
    shard_offsets = run_offsets(shards)
    shard_ids = shards[shard_offsets[:-1]]
    yield pa.record_batch(
        {
            "route": shard_ids,
            "shard": shard_ids,
            "entries": binary_ranges(entries, shard_offsets),
        }
    )


def _find_bucket_collisions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the members of buckets with multiple lines. A hot bucket's group id is its key, so all tasks agree."""
    for packed in iter_sorted_groups(batches, "route"):
        entries = np.frombuffer(b"".join(packed["entries"].to_pylist()), _ENTRY_DTYPE)
        order = np.argsort(entries["key"])
        keys = entries["key"][order].astype(np.int64)
        line_ids = entries["line_id"][order]
        bucket_offsets = run_offsets(keys)
        min_ids = np.repeat(
            np.minimum.reduceat(line_ids, bucket_offsets[:-1]), np.diff(bucket_offsets)
        )
        max_ids = np.repeat(
            np.maximum.reduceat(line_ids, bucket_offsets[:-1]), np.diff(bucket_offsets)
        )
        groups = np.where(
            min_ids == _HOT_BUCKET_MARKER,
            keys | packed["shard"][0].as_py() << 32,
            min_ids,
        )
        is_member = (min_ids != max_ids) & (line_ids != _HOT_BUCKET_MARKER)
        yield pa.record_batch(
            {"group": groups[is_member], "line_id": line_ids[is_member]}
        )
