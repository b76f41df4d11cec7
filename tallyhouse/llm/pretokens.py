"""Pre-tokenization for byte-level BPE, so that the expensive merge step runs once per distinct word.

A *piece* is a match of the split pattern; merges never cross piece boundaries. A *chunk* is a sequence of
whole pieces, usually one word with its leading space, whose boundaries can be found from the raw bytes.
"""

import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tallyhouse.llm.arrays import raw_bytes

TEXT_BATCH_BYTES = 4 * 2**20

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The regex module recognizes them; tokenizer libraries treat them as symbols.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_CHARS = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16
)

_PIECE = regex.compile(SPLIT_PATTERN)
_PIECE_IN_UNICODE_16 = regex.compile(
    regex.sub(
        r"\\p\{[LN]\}",
        lambda match: f"[{match[0]}--[{_POST_UNICODE_16_CHARS}]]",
        SPLIT_PATTERN,
    ),
    regex.VERSION1,
)

_CHUNKS_PER_CALL = 2**15


def pieces(chunk: str) -> list[bytes]:
    """Return the matches of the split pattern in ``chunk``, encoded as UTF-8."""
    pattern = (
        _PIECE
        if chunk.isascii() or max(chunk) < _POST_UNICODE_16_CHARS[0]
        else _PIECE_IN_UNICODE_16
    )
    return [piece.encode() for piece in pattern.findall(chunk)]


def uses_split_pattern(tokenizer: Mapping) -> bool:
    """Return whether a tokenizer config splits unmodified text by ``SPLIT_PATTERN`` and no added token spans chunks."""
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    return (
        not tokenizer.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            regex.fullmatch(r"<[^\s,.]+>", token["content"])
            and not any(
                token.get(option) for option in ("lstrip", "rstrip", "single_word")
            )
            for token in tokenizer.get("added_tokens", ())
        )
    )


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_VISIBLE = _byte_set(bytes(range(0x21, 0x7F)))
_ALPHANUMERIC = _byte_set((string.ascii_letters + string.digits).encode())
# Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3, so those are excluded.
_STARTS_WORD = _ALPHANUMERIC | _byte_set(
    bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


@dataclass(frozen=True)
class Chunks:
    """Texts as dictionary-encoded chunks: text ``i`` consists of ``distinct[numbers[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        """Split texts only at guaranteed piece boundaries: a space next to a word, or a comma or period after one."""
        data, text_offsets = raw_bytes(texts)
        interior = data[1:-1]
        spaces = np.flatnonzero(interior == ord(" ")) + 1
        punctuation = (
            np.flatnonzero((interior == ord(",")) | (interior == ord("."))) + 1
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = (
            _VISIBLE[data[spaces - 1]] | _STARTS_WORD[data[spaces + 1]]
        )
        is_boundary[punctuation] = _ALPHANUMERIC[data[punctuation - 1]]
        # Never split at a text's last byte, since the lookahead byte belongs to the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = chunks.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    def joined(self, chunk_lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct chunk, concatenate the lists of each text's chunks in order."""
        ordered_lists = chunk_lists.take(self.numbers)
        return pa.ListArray.from_arrays(
            ordered_lists.offsets.take(self.offsets), ordered_lists.values
        )


class ChunkCache:
    """Caches the result of ``compute`` for each chunk. The cache is cleared when it exceeds ``max_bytes``."""

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        result_type: pa.DataType,
        max_bytes: int = 64 * 2**20,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"chunk": pa.large_string(), "result": result_type}
        ).empty_table()

    def results(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return the result for each of ``distinct_chunks``, computing only the cache misses."""
        if self._known.nbytes > self._max_bytes:
            self._known = self._known.schema.empty_table()
        tables = [self._known.filter(pc.is_in(self._known["chunk"], distinct_chunks))]
        misses = distinct_chunks.filter(
            pc.invert(pc.is_in(distinct_chunks, tables[0]["chunk"]))
        )
        for start in range(0, len(misses), _CHUNKS_PER_CALL):
            chunks = misses[start : start + _CHUNKS_PER_CALL]
            tables.append(
                pa.table(
                    [chunks, self._compute(chunks.to_pylist())],
                    schema=self._known.schema,
                )
            )
        self._known = pa.concat_tables([self._known, *tables[1:]])
        lookup = pa.concat_tables(tables)
        return (
            lookup["result"]
            .combine_chunks()
            .take(pc.index_in(distinct_chunks, lookup["chunk"]))
        )
