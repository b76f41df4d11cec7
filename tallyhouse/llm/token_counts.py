"""Count byte-level BPE tokens without materializing token ids.

Each pre-token's symbols are stored in a linked list, with a min-heap of adjacent pairs keyed by merge
rank. Every merge removes one symbol, so the token count is the byte length minus the number of merges.
"""

import json
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets, iter_text_batches
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.pretokens import (
    TEXT_BATCH_BYTES,
    ChunkCache,
    Chunks,
    pieces,
    uses_split_pattern,
)
from tallyhouse.llm.workers import WorkerResource, read_vocabulary

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under a byte-level BPE tokenizer (a ``.json`` file).

    Null and empty texts have 0 tokens. No BOS or EOS token is added, and a special token that appears
    in the text counts as one token. Rows are processed independently, without a shuffle.
    """
    tokenizer_json = read_vocabulary(tokenizer_path)
    config = json.loads(tokenizer_json)
    model = config["model"]
    if (
        model["type"] != "BPE"
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
        or not uses_split_pattern(config)
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    counter_resource = WorkerResource(docs.sparkSession, _TokenCounter, tokenizer_json)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_resource.get()
        for texts in batches:
            yield from map(counter.count, iter_text_batches(texts, TEXT_BATCH_BYTES))

    return docs.withColumn("n_tokens", count_tokens(sanitize_text()))


def count_merges(pretoken: bytes, ranks: Mapping[tuple[bytes, bytes], int]) -> int:
    """Count a pre-token's BPE merges in O(n log n). The lowest-ranked pair merges first, leftmost on ties."""
    # Empty symbols act as sentinels at both ends and as tombstones for merged symbols.
    symbols = [b"", *map(_SINGLE_BYTES.__getitem__, pretoken), b""]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    get_rank = ranks.get
    heap = [
        (rank, pos)
        for pos, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
        if rank is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_pos[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        symbols[left], symbols[right] = symbols[left] + symbols[right], b""
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        n_merges += 1
        for pos in (prev_pos[left], left):
            if (rank := get_rank((symbols[pos], symbols[next_pos[pos]]))) is not None:
                heappush(heap, (rank, pos))
    return n_merges


def _parse_merge_ranks(merges: list) -> dict[tuple[bytes, bytes], int]:
    """Map each merge pair to its rank. Tokenizer files encode unprintable bytes as code points from U+0100 up."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable, 256))
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    return {
        tuple(symbol.translate(byte_decoder).encode("latin-1") for symbol in pair): rank
        for rank, pair in enumerate(pairs)
    }


class _TokenCounter:
    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        self._ranks = _parse_merge_ranks(config["model"]["merges"])
        special_tokens = sorted(
            (token["content"] for token in config.get("added_tokens", ())),
            key=len,
            reverse=True,
        )
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self._memo = ChunkCache(
            lambda chunks: list(map(self._count_chunk, chunks)), pa.int32()
        )

    def count(self, texts: pa.Array) -> pa.Array:
        chunks = Chunks.of(texts)
        counts = self._memo.results(chunks.distinct).to_numpy()[chunks.numbers]
        return pa.array(np.diff(lengths_to_offsets(counts)[chunks.offsets]))

    def _count_chunk(self, chunk: str) -> int:
        segments = self._special.split(chunk)
        n_tokens = len(segments) - 1
        for segment in segments:
            for pretoken in pieces(segment):
                n_tokens += len(pretoken) - count_merges(pretoken, self._ranks)
        return n_tokens
