"""Test token counting, encoding and decoding against the reference tokenizer libraries."""

import random
import sys
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.bpe import decode, encode
from tallyhouse.llm.bpe_tables import BpeTables
from tallyhouse.llm.documents import read_documents
from tallyhouse.llm.pretokens import ChunkCache, Chunks, pieces
from tallyhouse.llm.token_counts import count_merges, with_token_counts
from tallyhouse.llm.workers import read_vocabulary, resolve_tokenizer_path
from tests.builders import column
from tests.compare import assert_same_rows, physical_plan, to_tuples
from tests.llm.corpus import documents

FRAGMENTS = [
    *" \n\t,.'-1aés字\u00a0\u3000\x1c",
    "  ",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
]


def random_texts(count):
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(count)]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@example(["  ", "0", "a", ".."])
def test_chunking_preserves_pretoken_boundaries(texts):
    chunks = Chunks.of(pa.array(["skipped", *texts])[1:])
    ordered_chunks = chunks.distinct.take(chunks.numbers).to_pylist()
    for text, start, stop in zip(texts, chunks.offsets, chunks.offsets[1:]):
        assert [
            piece for chunk in ordered_chunks[start:stop] for piece in pieces(chunk)
        ] == pieces(text)


@pytest.mark.parametrize(("members", "known"), [(r"\p{L}", "a"), (r"\p{N}", "1")])
def test_unicode_character_classes_match_tiktoken(members, known):
    all_chars = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if not 0xD800 <= codepoint < 0xE000
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "class", pat_str=members, mergeable_ranks=byte_ranks, special_tokens={}
    )
    pretokens = (
        piece.decode()
        for piece in pieces("".join(f"{known}{character}\n" for character in all_chars))
    )
    matched_chars = [
        piece[1] for piece in pretokens if len(piece) == 2 and piece[0] == known
    ]
    assert "".join(matched_chars) == reference.decode(
        reference.encode_ordinary("".join(all_chars))
    )


def test_chunk_cache_recomputes_only_after_eviction():
    for max_bytes, n_computed in ((10**6, 3), (20, 4)):
        computed = []
        cache = ChunkCache(
            lambda chunks: computed.extend(chunks) or list(map(len, chunks)),
            pa.int32(),
            max_bytes,
        )
        assert cache.results(pa.array(["a", "bb"], pa.large_string())).to_pylist() == [
            1,
            2,
        ]
        assert cache.results(pa.array(["ccc", "a"], pa.large_string())).to_pylist() == [
            3,
            1,
        ]
        assert len(computed) == n_computed


def test_merges_lowest_rank_first_with_leftmost_tiebreak():
    assert (
        count_merges(b"abc", {(b"b", b"c"): 0, (b"a", b"b"): 1, (b"ab", b"c"): 2}) == 1
    )
    assert count_merges(b"aaa", {(b"a", b"a"): 0, (b"aa", b"a"): 1}) == 2
    assert count_merges(b"", {}) == 0


def test_token_counts(spark, corpus_dir, tokenizer):
    expected = []
    for doc_id, text in to_tuples(
        read_documents(spark, corpus_dir).select("doc_id", "text")
    ):
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), n_tokens, n_tokens > 1024))
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected)


def test_token_counts_for_random_texts_and_long_word(spark, tokenizer):
    texts = [*random_texts(2000), "ab" * 100_000]
    counts_df = with_token_counts(
        documents(spark, texts), resolve_tokenizer_path(queries.TOKENIZER)
    )
    assert "Exchange" not in physical_plan(counts_df)
    assert column(counts_df, "n_tokens") == list(
        map(len, tokenizer.encode_batch(texts, add_special_tokens=False))
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(
            documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_round_trip(spark, corpus_dir, encoding):
    expected = []
    for doc_id, text in to_tuples(
        read_documents(spark, corpus_dir).select("doc_id", "text")
    ):
        ids = encoding.encode_ordinary(text or "")
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir), expected)


def test_random_texts_encode_and_decode_in_separate_steps(spark, encoding):
    texts = random_texts(2000)
    ranks_path = resolve_tokenizer_path(queries.MULTILINGUAL_RANKS)
    decoded_df = decode(encode(documents(spark, texts), ranks_path), ranks_path)
    assert to_tuples(decoded_df.select("ids", "decoded")) == [
        (encoding.encode_ordinary(text), text.encode()) for text in texts
    ]


def test_spliced_long_words_match_whole_word_encoding(encoding):
    rng = random.Random(2)
    words = [
        "a" * 50_001,
        "x" + "ha" * 999,
        "-" * 3001,
        "!" + "=" * 700 + "-" * 333,
        " " * 257,
        "7" * 385,
    ]
    words += [
        "".join(rng.choices(alphabet, k=3000))
        for alphabet in ("ACGT", "etaoinshr", "日本語の", "0123456789")
    ]
    tables = BpeTables(
        read_vocabulary(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))
    )
    expected = {word.encode(): encoding.encode_ordinary(word) for word in words}
    assert tables.encode(set(expected)) == expected


def test_decode_preserves_partial_utf8_and_returns_null_for_unknown_ids(
    spark, encoding
):
    lead_byte_id = encoding.encode_single_token(b"\xe6")
    ids_df = spark.createDataFrame(
        pa.table(
            {
                "ids": [
                    [lead_byte_id],
                    [],
                    None,
                    [lead_byte_id, 10**6],
                    [None],
                    [lead_byte_id, lead_byte_id],
                ]
            }
        )
    )
    decoded_df = decode(ids_df, resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))
    assert column(decoded_df, "decoded") == [
        b"\xe6",
        b"",
        None,
        None,
        None,
        b"\xe6\xe6",
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, encoding):
    # Synthetic input: the 0xFF byte is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    encoded_df = encode(invalid_df, resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))
    assert column(encoded_df, "ids") == [encoding.encode_ordinary("a\ufffdb")]
