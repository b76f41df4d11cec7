"""Read and write the token store's two binary file formats from Spark tasks.

A *shard* is a flat array of little-endian token ids, so a training job can memory-map it.
An *index partition* is a NumPy ``.npz`` archive with a minimal perfect hash and, for each slot, the
key's fingerprint and the location of its token ids.
"""

import io
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem

from tallyhouse.llm.perfect_hash import PerfectHash

LOCATION_FIELDS = ("shard", "offset", "n_tokens")

# Matches Spark's xxhash64 seed, so Spark and standalone readers map a key to the same index partition.
_PARTITION_SEED = 42
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")]
)


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard:06d}.ids"


def index_path(folder: str, partition: int) -> str:
    return f"{folder}/index/{partition:06d}.npz"


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename on success, so failed or duplicate tasks leave no partial file at ``uri``."""
    filesystem, path = FileSystem.from_uri(uri)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


def partition_for_key(key: str, n_partitions: int) -> int:
    """Return the key's index partition, matching Spark's ``pmod(xxhash64(key), n_partitions)``."""
    return (
        int.from_bytes(xxhash.xxh64_digest(key.encode(), _PARTITION_SEED), signed=True)
        % n_partitions
    )


def _hash_keys(keys: Sequence[str]) -> np.ndarray:
    return np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(key.encode()) for key in keys), "<u8"
    ).reshape(-1, 2)


@dataclass(frozen=True)
class IndexPart:
    """Maps keys to locations without storing the keys. A 64-bit fingerprint per slot rejects unknown keys."""

    function: PerfectHash
    slots: np.ndarray

    @classmethod
    def build(cls, entries: pa.Table) -> "IndexPart":
        """Build an index partition from rows with a unique ``key`` and the ``LOCATION_FIELDS``."""
        hashes = _hash_keys(entries["key"].to_pylist())
        perfect_hash = PerfectHash.build(hashes)
        slots = np.empty(len(hashes), _SLOT_DTYPE)
        slot_indices = perfect_hash.slots(hashes)
        slots["fingerprint"][slot_indices] = hashes[:, 1]
        for field in LOCATION_FIELDS:
            slots[field][slot_indices] = entries[field].to_numpy()
        return cls(perfect_hash, slots)

    def find(self, keys: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``keys`` that match the index, and their slot records."""
        hashes = _hash_keys(keys)
        slot_indices = self.function.slots(hashes)
        candidates = np.flatnonzero(slot_indices >= 0)
        matches = candidates[
            self.slots["fingerprint"][slot_indices[candidates]] == hashes[candidates, 1]
        ]
        return matches, self.slots[slot_indices[matches]]

    def save(self, uri: str) -> None:
        archive = io.BytesIO()
        np.savez(archive, slots=self.slots, **vars(self.function))
        with create_file(uri) as stream:
            stream.write(archive.getvalue())

    @classmethod
    def load(cls, uri: str) -> "IndexPart":
        with open_file(uri) as stream, np.load(io.BytesIO(stream.read())) as arrays:
            return cls(
                PerfectHash(arrays["words"], arrays["levels"], arrays["ranks"]),
                arrays["slots"],
            )
