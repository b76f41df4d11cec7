"""BPE merging and decoding implemented as queries on a worker's in-process DuckDB database."""

import base64
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import lengths_to_offsets, slice_by_size, raw_bytes

# Tokens may not be valid UTF-8, so they are stored hex-encoded. A token's id is also its rank.
_CREATE_TABLES_SQL = """
CREATE TABLE vocabulary AS SELECT id, hex(token) AS hex FROM ranks;
CREATE TABLE merges AS
SELECT l.id AS left_id, r.id AS right_id, whole.id AS rank
FROM (SELECT id, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) whole
JOIN vocabulary l ON l.hex = whole.hex[:cut]
JOIN vocabulary r ON r.hex = whole.hex[cut + 1:];
"""

# A token spans the byte range [pos, stop). Each iteration merges one pair in every word that has a mergeable pair.
_ENCODE_SQL = """
WITH RECURSIVE tokens(word, pos, stop, id, done) AS (
    SELECT word, pos, pos + 1, id, false FROM symbols
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT t.word, t.pos, t.stop, t.id, n.stop AS pair_stop, rank, (rank::BIGINT << 32) | t.pos AS turn
            FROM tokens t
            LEFT JOIN tokens n ON n.word = t.word AND n.pos = t.stop
            LEFT JOIN merges ON left_id = t.id AND right_id = n.id
            WHERE NOT t.done
        ), best AS (
            SELECT word, arg_min(pos, turn) AS left_pos, arg_min(stop, turn) AS right_pos
            FROM pairs WHERE rank IS NOT NULL GROUP BY word
        )
        SELECT word, pos, if(pos = left_pos, pair_stop, stop), if(pos = left_pos, rank, id), left_pos IS NULL
        FROM pairs LEFT JOIN best USING (word)
        WHERE pos IS DISTINCT FROM right_pos
    )
)
SELECT word, id FROM tokens WHERE done ORDER BY pos
"""

_DECODE_SQL = """
SELECT doc, count(*) AS n_known, unhex(string_agg(hex, '' ORDER BY pos)) AS decoded
FROM token_rows JOIN vocabulary USING (id) GROUP BY doc
"""

_ROWS_PER_QUERY = 2**18

# Each merge scans all of a word's rows, so long words are encoded in overlapping windows.
_WINDOW_BYTES, _WINDOW_STEP = 256, 192


class BpeTables:
    """Vocabulary and merge tables loaded from a ``.tiktoken`` file (one Base64 token and its rank per line)."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._lengths = {rank: len(token) for token, rank in self._ranks.items()}
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        ids = pa.array(self._ranks.values(), pa.int32())
        self._database.register(
            "ranks", pa.table({"id": ids, "token": list(self._ranks)})
        ).execute(_CREATE_TABLES_SQL)

    def encode(self, words: set[bytes]) -> dict[bytes, list[int]]:
        """Map each word to its token ids. Words already in the vocabulary skip merging."""
        ids = {word: [self._ranks[word]] for word in words if word in self._ranks}
        short_words = [
            word for word in words if word not in ids and len(word) <= _WINDOW_BYTES
        ]
        ids.update(zip(short_words, self._merge(short_words)))
        return ids | self._merge_long([word for word in words if word not in ids])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        lengths = pc.list_value_length(ids)
        decoded = [b"" if length == 0 else None for length in lengths.to_pylist()]
        lengths = lengths.fill_null(0).to_numpy()
        for rows in slice_by_size(lengths, _ROWS_PER_QUERY):
            docs = np.repeat(
                np.arange(rows.start, rows.stop, dtype=np.int32), lengths[rows]
            )
            tokens = pa.table(
                {
                    "doc": docs,
                    "pos": np.arange(len(docs), dtype=np.int32),
                    "id": ids[rows].flatten(),
                }
            )
            for doc, n_known, text in (
                self._database.register("token_rows", tokens)
                .sql(_DECODE_SQL)
                .fetchall()
            ):
                decoded[doc] = text if n_known == lengths[doc] else None
        return pa.array(decoded, pa.binary())

    def _merge(self, words: Sequence[bytes]) -> list[list[int]]:
        merged = []
        for rows in slice_by_size([len(word) for word in words], _ROWS_PER_QUERY):
            data, offsets = raw_bytes(pa.array(words[rows], pa.binary()))
            word_indices = np.repeat(
                np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
            )
            symbols = {
                "word": word_indices,
                "pos": np.arange(len(data), dtype=np.int32),
                "id": self._byte_ids[data],
            }
            tokens = (
                self._database.register("symbols", pa.table(symbols))
                .sql(_ENCODE_SQL)
                .fetchnumpy()
            )
            ids, starts = (
                tokens["id"].tolist(),
                lengths_to_offsets(np.bincount(tokens["word"])).tolist(),
            )
            merged += (ids[start:stop] for start, stop in zip(starts, starts[1:]))
        return merged

    def _merge_long(self, words: Sequence[bytes]) -> dict[bytes, list[int]]:
        """Encode long words by splicing overlapping windows. The result is identical to encoding each word whole.

        A token sequence is the BPE encoding of its text if every adjacent pair is the encoding of its own
        bytes. Two encodings can therefore be spliced at any token they share at the same offset.
        """
        windows = list(
            {
                word[i : i + _WINDOW_BYTES]
                for word in words
                for i in range(0, len(word), _WINDOW_STEP)
            }
        )
        ids_by_window = dict(zip(windows, self._merge(windows)))
        encode_window = lru_cache(256)(
            lambda window: ids_by_window.get(window) or self._merge([window])[0]
        )

        def encode_with_offsets(
            word: bytes, start: int, stop: int
        ) -> list[tuple[int, int]]:
            ids = encode_window(word[start:stop])
            return list(
                zip(accumulate(map(self._lengths.get, ids), initial=start), ids)
            )

        def splice_windows(word: bytes) -> list[int]:
            tokens = encode_with_offsets(word, 0, _WINDOW_BYTES)
            for start in range(_WINDOW_STEP, len(word), _WINDOW_STEP):
                stop, lookback = start + _WINDOW_BYTES, 4
                window = encode_with_offsets(word, start, stop)
                # In a run such as "aaaa" the window may be misaligned; if so, restart it at an earlier token.
                while start and not (
                    shared_tokens := set(window).intersection(tokens[start - stop :])
                ):
                    start = tokens[-lookback:][0][0]
                    lookback = 2 * lookback
                    window = encode_with_offsets(word, start, stop)
                splice_offset = min(shared_tokens)[0] if start else 0
                while tokens and tokens[-1][0] >= splice_offset:
                    tokens.pop()
                tokens += (token for token in window if token[0] >= splice_offset)
            return [token_id for _, token_id in tokens]

        return {word: splice_windows(word) for word in words}
