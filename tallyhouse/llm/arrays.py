"""NumPy and Arrow utilities shared by the executor-side code of several operators."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Return the first ``count`` values of a fixed pseudorandom sequence of odd 64-bit integers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` symbols to 64 bits by span doubling. The high bits are the best mixed."""
    multipliers = odd_multipliers(width)
    hashes, span = symbols.astype(np.uint64), 1
    while span < width:
        step = min(span, width - span)
        hashes = hashes[:-step] * multipliers[span] + hashes[step:]
        span += step
    return (hashes ^ (hashes >> 32)) * multipliers[0]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous ranges to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets that delimit each text."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        [len(text) for text in texts]
    )


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes and the offsets that delimit each string."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_ranges(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with one element per range of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_by_size(
    sizes: Sequence[int] | np.ndarray | pa.Array, limit: int
) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(np.asarray(sizes))
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_batches(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield batches of about ``max_bytes`` to bound a task's memory use. Individual texts are never split."""
    return (
        texts[row_slice]
        for row_slice in slice_by_size(pc.binary_length(texts), max_bytes)
    )


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the key value and rows of each run of equal integer ``key`` values within each batch."""
    for batch in batches:
        keys = batch[key].to_numpy()
        offsets = run_offsets(keys).tolist()
        for start, stop in zip(offsets, offsets[1:]):
            yield int(keys[start]), batch.slice(start, stop - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from input sorted by ``key``. Each group must fit in memory."""
    for _, runs in groupby(iter_key_runs(batches, key), itemgetter(0)):
        parts = [rows for _, rows in runs]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)
