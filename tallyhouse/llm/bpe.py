"""Byte-level BPE encoding and decoding using the ranks in a ``.tiktoken`` file.

Each partition is processed locally by the recursive queries in ``bpe_tables``, without a shuffle.
Rows are processed independently, so duplicate rows produce duplicate results.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import slice_by_size, iter_text_batches
from tallyhouse.llm.bpe_tables import BpeTables
from tallyhouse.llm.documents import pack_columns, unpack_columns, sanitize_text
from tallyhouse.llm.pretokens import TEXT_BATCH_BYTES, ChunkCache, Chunks, pieces
from tallyhouse.llm.workers import WorkerResource, read_vocabulary


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add each full text's token ``ids``, empty for null or empty text. Special tokens are encoded as plain text."""
    encoder_resource = WorkerResource(
        docs.sparkSession, _Encoder, read_vocabulary(ranks_path)
    )

    @F.arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encoder_resource.get().encode(batches)

    return docs.withColumn("ids", encode_texts(sanitize_text()))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, which is null if ``ids`` is null or contains a null or unknown id.

    The result is binary because a partial token sequence may end in the middle of a character.
    """
    tables_resource = WorkerResource(
        encoded.sparkSession, BpeTables, read_vocabulary(ranks_path)
    )

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = tables_resource.get()
        for ids in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(ids).fill_null(0), TEXT_BATCH_BYTES // 4
            ):
                yield tables.decode(ids[row_slice])

    return encoded.withColumn("decoded", decode_ids("ids"))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add both ``ids`` and ``decoded``, like ``encode`` followed by ``decode`` but in a single pass."""
    encoder_resource = WorkerResource(
        docs.sparkSession, _Encoder, read_vocabulary(ranks_path)
    )

    @F.arrow_udf("ids array<int>, decoded binary")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_resource.get()
        for ids in encoder.encode(batches):
            yield pa.StructArray.from_arrays(
                [ids, encoder.tables.decode(ids)], ["ids", "decoded"]
            )

    packed = pack_columns(docs, coded=encode_and_decode(sanitize_text()))
    return unpack_columns(
        packed, {"ids": F.col("coded.ids"), "decoded": F.col("coded.decoded")}
    )


class _Encoder:
    def __init__(self, rank_file: bytes):
        self.tables = BpeTables(rank_file)
        self._memo = ChunkCache(self._encode_chunks, pa.list_(pa.int32()))

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for texts in batches:
            for chunks in map(Chunks.of, iter_text_batches(texts, TEXT_BATCH_BYTES)):
                yield chunks.joined(self._memo.results(chunks.distinct))
            pa.default_memory_pool().release_unused()

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        chunk_words = list(map(pieces, chunks))
        ids_by_word = self.tables.encode(
            {word for words in chunk_words for word in words}
        )
        return [
            [token_id for word in words for token_id in ids_by_word[word]]
            for words in chunk_words
        ]
