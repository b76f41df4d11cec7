"""Binary storage of token ids for training, with constant-time lookup by document id.

A store is a folder on any file system accessible to both Spark and PyArrow:

    shards/000000.ids   raw token ids in ascending ``doc_id`` order, 16-bit if the vocabulary fits, else 32-bit
    index/000000.npz    minimal perfect hash index, hash-partitioned by key
    catalog/            Parquet table of document ids and locations, for scans
    manifest.json       token dtype and each shard's global start offset; written last
"""

import json
import math
import os
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import accumulate
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    binary_ranges,
    iter_key_runs,
    lengths_to_offsets,
    slice_by_size,
    run_offsets,
)
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.pretokens import (
    TEXT_BATCH_BYTES,
    ChunkCache,
    Chunks,
    uses_split_pattern,
)
from tallyhouse.llm.token_files import (
    LOCATION_FIELDS,
    IndexPart,
    create_file,
    index_path,
    open_file,
    partition_for_key,
    shard_path,
)
from tallyhouse.llm.workers import WorkerResource, read_vocabulary, ship_package
from tallyhouse.sources.filesystem import to_qualified_uri, glob_paths

_LOCATION_SCHEMA = "shard long, offset long, n_tokens long"
_IDS_PER_BATCH = 2**20

_load_cached_index_part = lru_cache(64)(IndexPart.load)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    n_shards: int | None = None,
    keys_per_part: int = 2**16,
) -> "TokenStore":
    """Tokenize each full ``text`` with a ``.json`` tokenizer, append ``end_id``, and write a store to a new folder.

    All rows are stored, sorted by ascending ``doc_id`` with nulls last and ties broken by text hash.
    Null or empty text is stored as ``end_id`` alone. Only the first row of each non-null ``doc_id`` is
    indexed. Writes at most ``n_shards`` shards (default: the shuffle partition count) and at least one
    index partition per non-empty shard, each with roughly ``keys_per_part`` keys or fewer.
    """
    spark = docs.sparkSession
    if glob_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    folder = to_qualified_uri(spark, folder)
    tokenizer_json = read_vocabulary(tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_buffer(tokenizer_json).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 2**16 else "<u4"
    n_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    sort_keys = [F.asc_nulls_last("doc_id"), F.col("tie")]
    texts = docs.select(
        "doc_id", sanitize_text().alias("text"), F.xxhash64("text").alias("tie")
    )
    sorted_texts = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    locations = _write_shards(
        sorted_texts,
        folder,
        WorkerResource(spark, _Encoder, tokenizer_json),
        end_id,
        id_type,
    )
    locations.write.parquet(_catalog_path(folder))

    catalog = spark.read.parquet(_catalog_path(folder))
    shard_stats = (
        catalog.groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_rows"))
        .collect()
    )
    tokens_by_shard = {row.shard: row.n_tokens for row in shard_stats}
    n_partitions = max(
        math.ceil(sum(row.n_rows for row in shard_stats) / keys_per_part),
        len(shard_stats),
        1,
    )
    _write_index(catalog, folder, n_partitions)

    shard_starts = tuple(
        accumulate(
            (
                tokens_by_shard.get(shard, 0)
                for shard in range(max(tokens_by_shard, default=-1) + 1)
            ),
            initial=0,
        )
    )
    store = TokenStore(folder, id_type, n_partitions, shard_starts)
    with create_file(f"{folder}/manifest.json") as stream:
        stream.write(
            json.dumps(
                {
                    name: value
                    for name, value in asdict(store).items()
                    if name != "folder"
                }
            ).encode()
        )
    return store


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written store. Its DataFrames have ``doc_id``, ``start``, ``n_tokens`` and ``payload``.

    ``start`` is the document's global token offset. ``payload`` holds its token ids as unsigned
    little-endian 32-bit integers, regardless of their width on disk.
    """

    folder: str
    id_type: str
    n_parts: int
    shard_starts: tuple[int, ...]

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open a store by absolute path or URI. Fails for a partially written store, which has no manifest."""
        with open_file(f"{folder}/manifest.json") as stream:
            manifest = json.loads(stream.read())
        return cls(
            folder,
            manifest["id_type"],
            manifest["n_parts"],
            tuple(manifest["shard_starts"]),
        )

    def get(self, doc_id: int | str) -> np.ndarray | None:
        """Return a document's token ids, or None. For data loaders: one index lookup and one read, without Spark."""
        key = str(doc_id)
        _, slots = _load_cached_index_part(
            index_path(self.folder, partition_for_key(key, self.n_parts))
        ).find([key])
        if not len(slots):
            return None
        shard, offset, n_tokens = (int(slots[field][0]) for field in LOCATION_FIELDS)
        with open_file(shard_path(self.folder, shard)) as stream:
            return self._read_ids(stream, offset, n_tokens)

    def fetch(self, doc_ids: DataFrame) -> DataFrame:
        """Return the first stored document for each distinct ``doc_id``, skipping null and unknown ids."""
        return self._read(self._locate(doc_ids))

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Read all stored rows. Locations come from the index, or from the catalog for null and duplicate ids."""
        catalog = spark.read.parquet(_catalog_path(self.folder))
        unindexed = catalog.join(
            _first_locations(catalog).hint("merge"), ["shard", "offset"], "anti"
        )
        return self._read(self._locate(catalog).unionByName(unindexed))

    def _locate(self, doc_ids: DataFrame) -> DataFrame:
        ship_package(doc_ids.sparkSession)
        folder = self.folder

        def look_up_locations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            load_index = lru_cache(1)(
                lambda partition: IndexPart.load(index_path(folder, partition))
            )
            for partition, batch in iter_key_runs(batches, "part"):
                matches, slots = load_index(partition).find(batch["key"].to_pylist())
                locations = {
                    field: slots[field].astype(np.int64) for field in LOCATION_FIELDS
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].take(matches), **locations}
                )

        keys = (
            doc_ids.select("doc_id")
            .dropna()
            .distinct()
            .withColumns(_key_and_partition(self.n_parts))
        )
        partitioned = keys.repartition("part").sortWithinPartitions("part")
        return partitioned.mapInArrow(
            look_up_locations, f"{_id_field(doc_ids)}, {_LOCATION_SCHEMA}"
        )

    def _read(self, locations: DataFrame) -> DataFrame:
        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, batch in iter_key_runs(batches, "shard"):
                with open_file(shard_path(self.folder, shard)) as stream:
                    for row_slice in slice_by_size(batch["n_tokens"], _IDS_PER_BATCH):
                        yield self._read_documents(stream, shard, batch[row_slice])

        n_tasks = max(len(self.shard_starts) - 1, 1)
        partitioned = locations.repartitionById(
            n_tasks, F.col("shard").cast("int")
        ).sortWithinPartitions("shard", "offset")
        return partitioned.mapInArrow(
            read_shards,
            f"{_id_field(locations)}, start long, n_tokens long, payload binary",
        )

    def _read_documents(
        self, stream: pa.NativeFile, shard: int, locations: pa.RecordBatch
    ) -> pa.RecordBatch:
        offsets = locations["offset"].to_numpy()
        lengths = locations["n_tokens"].to_numpy()
        bounds = lengths_to_offsets(lengths)
        # Coalesce documents that are contiguous in the file into a single read.
        runs = run_offsets(offsets - bounds[:-1])
        read_ranges = zip(offsets[runs[:-1]].tolist(), np.diff(bounds[runs]).tolist())
        token_ids = np.concatenate(
            [self._read_ids(stream, *read_range) for read_range in read_ranges]
        ).astype("<u4")
        columns = [
            locations["doc_id"],
            self.shard_starts[shard] + offsets,
            lengths,
            binary_ranges(token_ids, bounds),
        ]
        return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "payload"])

    def _read_ids(
        self, stream: pa.NativeFile, offset: int, n_tokens: int
    ) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        return np.frombuffer(
            stream.read_at(itemsize * n_tokens, itemsize * offset),
            self.id_type,
            n_tokens,
        )


def _catalog_path(folder: str) -> str:
    """Return the catalog path for Spark, which expects URIs without the percent-encoding PyArrow requires."""
    return f"{folder if folder.startswith('/') else unquote(folder)}/catalog"


def _id_field(df: DataFrame) -> str:
    return f"doc_id {df.select('doc_id').dtypes[0][1]}"


def _key_and_partition(n_partitions: int) -> dict[str, Column]:
    key = F.col("doc_id").cast("string")
    return {"key": key, "part": F.pmod(F.xxhash64(key), n_partitions)}


def _first_locations(catalog: DataFrame) -> DataFrame:
    first_per_doc = (
        catalog.filter(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.min(F.struct(*LOCATION_FIELDS)).alias("place"))
    )
    return first_per_doc.select("doc_id", "place.*")


class _Encoder:
    """Wraps the tokenizers library, caching results per distinct word when that cannot change the token ids."""

    def __init__(self, tokenizer_json: bytes):
        # Disable tokenizer threading because each Spark task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_chunk = uses_split_pattern(json.loads(tokenizer_json))
        self._memo = ChunkCache(self._ids, pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_chunk:
            return pa.array(self._ids(texts.to_pylist()), pa.list_(pa.int32()))
        chunks = Chunks.of(texts)
        return chunks.joined(self._memo.results(chunks.distinct))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _write_shards(
    texts: DataFrame,
    folder: str,
    encoder_resource: WorkerResource[_Encoder],
    end_id: int,
    id_type: str,
) -> DataFrame:
    """Write each partition as a shard and return the document locations. Task retries are idempotent."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_resource.get()
        shard = TaskContext.get().partitionId()
        n_written = 0
        with create_file(shard_path(folder, shard)) as stream:
            for batch in batches:
                for row_slice in slice_by_size(
                    pc.binary_length(batch["text"]), TEXT_BATCH_BYTES
                ):
                    token_ids = encoder.encode(batch["text"][row_slice])
                    bounds = token_ids.offsets.to_numpy()
                    stream.write(
                        np.insert(
                            token_ids.values.to_numpy().astype(id_type),
                            bounds[1:],
                            end_id,
                        )
                    )
                    lengths = np.diff(bounds).astype(np.int64) + 1
                    offsets = n_written + lengths_to_offsets(lengths)
                    n_written = offsets[-1]
                    columns = [
                        batch["doc_id"][row_slice],
                        np.full_like(lengths, shard),
                        offsets[:-1],
                        lengths,
                    ]
                    yield pa.record_batch(columns, ["doc_id", *LOCATION_FIELDS])

    return texts.mapInArrow(write_shard, f"{_id_field(texts)}, {_LOCATION_SCHEMA}")


def _write_index(catalog: DataFrame, folder: str, n_partitions: int) -> None:
    def write_partition(partition: pa.Table, entries: pa.Table) -> pa.Table:
        IndexPart.build(entries).save(index_path(folder, partition["part"][0].as_py()))
        return partition

    partitions = catalog.sparkSession.range(n_partitions).toDF("part").groupBy("part")
    entries = (
        _first_locations(catalog)
        .withColumns(_key_and_partition(n_partitions))
        .groupBy("part")
    )
    partitions.cogroup(entries).applyInArrow(write_partition, "part long").write.save(
        format="noop", mode="append"
    )
