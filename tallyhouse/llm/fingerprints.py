"""Document fingerprints based on locally consistent parsing.

A text is parsed level by level. Runs of identical symbols are collapsed, deterministic coin tossing (Cole
and Vishkin, STOC 1986) reduces the symbols to six labels, and a phrase starts at each local maximum of the
labels. The phrases' content hashes become the next level's symbols. A boundary depends on only a
few neighbouring symbols, so equal substrings get the same interior phrases regardless of position (Sahinalp
and Vishkin, FOCS 1996).

A fingerprint is the root hash of the whole text followed by a MinHash sketch of its phrase hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    code_points,
    mix,
    odd_multipliers,
    lengths_to_offsets,
    iter_text_batches,
)
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.workers import ship_package

SKETCH_BINS = 128

_ROOT_DIGITS, _BIN_DIGITS = 16, 4
_EMPTY_BIN = np.iinfo(np.uint64).max
_BYTES_PER_BATCH = 2**17

# Four rounds reduce 64-bit hashes to 128, 14, 8 and then 6 labels, so maxima are at most ten symbols apart.
_COIN_TOSS_ROUNDS = 4
_POSITION_WEIGHTS = odd_multipliers(16)


def fingerprint(text: Column | str, min_phrase_chars: int = 6) -> Column:
    """Compute a text's fingerprint as 528 hexadecimal digits. Null is treated as empty.

    The result depends only on the text, and its first 16 digits hash the whole text. Phrases shorter than
    ``min_phrase_chars`` are common in unrelated texts, so the sketch excludes them unless they are the whole text.
    """
    ship_package(SparkSession.active())

    @F.arrow_udf("string")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        batches = (
            batch.to_pylist() for batch in iter_text_batches(texts, _BYTES_PER_BATCH)
        )
        return pa.array(
            [
                fp
                for batch in batches
                for fp in _compute_sketches(batch, min_phrase_chars)
            ],
            pa.string(),
        )

    return compute_fingerprints(sanitize_text(text))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints. Equal texts score 1."""
    bins = (
        F.regexp_extract_all(
            F.substr(side, F.lit(_ROOT_DIGITS + 1)), F.lit("." * _BIN_DIGITS), 0
        )
        for side in (left, right)
    )
    # Ignore bins that are empty in both sketches, since they carry no information.
    bin_matches = F.zip_with(
        *bins, lambda a, b: F.when(F.greatest(a, b) != "0" * _BIN_DIGITS, a == b)
    )
    similarity = F.aggregate(
        F.array_compact(bin_matches),
        F.lit([0, 0]),
        lambda counts, is_match: F.array(
            counts[0] + is_match.cast("int"), counts[1] + 1
        ),
        lambda counts: F.try_divide(counts[0], counts[1]),
    )
    return F.when(left == right, 1.0).otherwise(similarity)


def extract_phrases(docs: DataFrame, min_phrase_chars: int = 64) -> DataFrame:
    """Return ``doc_id``, ``level``, ``start``, ``length`` and ``name`` for phrases of at least ``min_phrase_chars``.

    Positions are zero-based character offsets. ``name`` is a content hash, so grouping by it finds shared
    passages. Null and empty texts have no phrases, and duplicate rows produce duplicate phrases.
    """
    ship_package(docs.sparkSession)
    fields = ("level", "start", "length", "name")

    @F.arrow_udf(f"array<struct<{', '.join(f'{field}: long' for field in fields)}>>")
    def parse_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            sub_batch
            for batch in batches
            for sub_batch in iter_text_batches(batch, _BYTES_PER_BATCH)
        ):
            parts = [np.empty((0, 5), np.int64)]
            for level_no, level in enumerate(parse(texts.to_pylist()), 1):
                columns = [
                    level.texts,
                    np.full_like(level.texts, level_no),
                    level.starts(),
                    level.lengths,
                ]
                parts.append(
                    np.column_stack([*columns, level.names.view(np.int64)])[
                        level.lengths >= min_phrase_chars
                    ]
                )
            rows = np.concatenate(parts)
            text_indices, *columns = rows[np.argsort(rows[:, 0], kind="stable")].T
            offsets = lengths_to_offsets(
                np.bincount(text_indices, minlength=len(texts))
            )
            yield pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(columns, fields)
            )

    return docs.select("doc_id", F.inline(parse_texts(sanitize_text())))


@dataclass(frozen=True)
class Level:
    """One parse level of a batch of texts: each symbol's hash (``names``), length in characters and text index."""

    names: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray

    def edges(self) -> np.ndarray:
        """Return a mask of the symbol boundaries that are also text boundaries, including both ends."""
        is_boundary = np.ones(len(self.texts) + 1, bool)
        is_boundary[1:-1] = self.texts[1:] != self.texts[:-1]
        return is_boundary

    def is_whole_text(self) -> np.ndarray:
        edges = self.edges()
        return edges[:-1] & edges[1:]

    def starts(self) -> np.ndarray:
        """Return each symbol's start offset within its text."""
        batch_offsets = lengths_to_offsets(self.lengths)[:-1]
        return batch_offsets - np.maximum.accumulate(
            np.where(self.edges()[:-1], batch_offsets, 0)
        )


def parse(texts: Sequence[str]) -> Iterator[Level]:
    """Yield successive parse levels until each text is reduced to a single phrase."""
    chars, offsets = code_points(texts)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    level = Level(chars.astype(np.uint64), np.ones(len(chars), np.int32), text_indices)
    while len(level.names):
        level = _merge_phrases(_collapse_runs(level))
        yield level
        if not (is_active := ~level.is_whole_text()).all():
            level = Level(
                level.names[is_active], level.lengths[is_active], level.texts[is_active]
            )


def _range_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(
        values.cumsum(dtype=values.dtype).take(offsets[1:] - 1),
        prepend=values.dtype.type(0),
    )


def _collapse_runs(level: Level) -> Level:
    """Collapse each run of identical symbols into one, since coin tossing requires adjacent symbols to differ."""
    is_boundary = level.edges()
    is_boundary[1:-1] |= level.names[1:] != level.names[:-1]
    offsets = np.flatnonzero(is_boundary)
    hashes = mix(
        level.names.take(offsets[:-1])
        + np.diff(offsets).view(np.uint64) * GOLDEN_RATIO_64
    )
    return Level(
        hashes, _range_sums(level.lengths, offsets), level.texts.take(offsets[:-1])
    )


def _toss_coins(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel each symbol with the index and value of the lowest bit that differs from its predecessor."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)


def _merge_phrases(level: Level) -> Level:
    edges, labels = level.edges(), level.names
    text_starts = np.flatnonzero(edges[:-1])
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _toss_coins(labels, text_starts)
    # No phrase starts at a text's second or last symbol, so every level at least halves the symbol count.
    is_boundary = edges.copy()
    is_boundary[1:-2] |= (
        (labels[1:-1] > labels[:-2])
        & (labels[1:-1] > labels[2:])
        & ~edges[:-3]
        & ~edges[2:-1]
    )
    offsets = np.flatnonzero(is_boundary)
    positions = np.arange(len(labels)) - np.repeat(offsets[:-1], np.diff(offsets))
    hashes = mix(
        _range_sums(
            level.names * _POSITION_WEIGHTS.take(positions, mode="clip"), offsets
        )
    )
    return Level(
        hashes, _range_sums(level.lengths, offsets), level.texts.take(offsets[:-1])
    )


def _compute_sketches(texts: Sequence[str], min_phrase_chars: int) -> list[str]:
    root_hashes = np.zeros(len(texts), np.uint64)
    min_hashes = np.full(len(texts) * SKETCH_BINS, _EMPTY_BIN, np.uint64)
    for level in parse(texts):
        is_root = level.is_whole_text()
        root_hashes[level.texts[is_root]] = level.names[is_root]
        eligible = np.flatnonzero(is_root | (level.lengths >= min_phrase_chars))
        hashes = level.names[eligible]
        np.minimum.at(
            min_hashes,
            level.texts[eligible] * SKETCH_BINS + (hashes % SKETCH_BINS).view(np.int64),
            hashes,
        )
    bins = (
        np.where(min_hashes == _EMPTY_BIN, 0, min_hashes % 0xFFFF + 1)
        .astype(">u2")
        .reshape(-1, SKETCH_BINS)
    )
    return [
        f"{root:016x}{sketch.tobytes().hex()}"
        for root, sketch in zip(root_hashes.tolist(), bins)
    ]
