import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.documents import read_documents
from tallyhouse.llm.perfect_hash import PerfectHash
from tallyhouse.llm.token_files import create_file
from tallyhouse.llm.token_store import TokenStore, write_token_store
from tallyhouse.llm.workers import resolve_tokenizer_path
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import documents, generate_prose


@pytest.mark.parametrize("n_keys", [0, 1, 63, 50_000])
def test_hash_is_perfect_and_minimal(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 64 * len(perfect_hash.words) <= 4 * n_keys + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_token_ids_round_trip_in_order(spark, corpus_dir, tokenizer):
    expected = Counter()
    for doc_id, text in to_tuples(
        read_documents(spark, corpus_dir).select("doc_id", "text")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))] += 1
    actual = sorted(
        to_tuples(queries.stored_token_ids(spark, corpus_dir)), key=lambda row: row[1]
    )
    assert (
        Counter(
            (doc_id, n_tokens, checksum) for doc_id, _, n_tokens, checksum in actual
        )
        == expected
    )
    assert [row[1] for row in actual] == list(
        accumulate((row[2] for row in actual), initial=0)
    )[:-1]
    assert actual == sorted(actual, key=lambda row: (row[0] is None, row[0]))


def test_store_supports_key_lookup_and_shards_contain_raw_ids(
    spark, tmp_path, tokenizer
):
    texts = [generate_prose(seed, 5 + seed) for seed in range(60)]
    store_dir = tmp_path / "token store"
    docs = documents(spark, texts, doc_id=range(-60, 60, 2))
    write_token_store(
        docs,
        str(store_dir),
        resolve_tokenizer_path(queries.TOKENIZER),
        50256,
        n_shards=4,
        keys_per_part=2,
    )
    expected = [[*encoded.ids, 50256] for encoded in tokenizer.encode_batch(texts)]

    shards = sorted((store_dir / "shards").iterdir())
    assert len(shards) == 4
    assert np.concatenate(
        [np.fromfile(shard, "<u2") for shard in shards]
    ).tolist() == sum(expected, [])
    store = TokenStore.open(str(store_dir))
    assert [store.get(doc_id).tolist() for doc_id in range(-60, 60, 2)] == expected
    assert all(store.get(doc_id) is None for doc_id in range(-61, 400, 2))
    lookup_df = documents(spark, [""] * 6, doc_id=[-60, -56, -56, 58, 7, None])
    payloads = [
        (doc_id, np.array(expected[doc_id // 2 + 30], "<u4").tobytes())
        for doc_id in (-60, -56, 58)
    ]
    assert_same_rows(store.fetch(lookup_df).select("doc_id", "payload"), payloads)
    with pytest.raises(FileExistsError):
        write_token_store(
            docs, str(store_dir), resolve_tokenizer_path(queries.TOKENIZER), 0
        )


def test_supports_other_tokenizers_and_ids_above_uint16(spark, tmp_path):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Some  WORDS, here."
    store = write_token_store(
        documents(spark, [text]), str(tmp_path), path, end_id=70_000
    )
    assert store.get(0).tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        70_000,
    ]


def test_distributes_duplicate_doc_ids_across_shards(spark, tmp_path):
    docs = spark.range(400).select(
        F.lit(7).alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    store = write_token_store(
        docs, str(tmp_path), resolve_tokenizer_path(queries.TOKENIZER), 0, n_shards=4
    )
    assert len(store.shard_starts) == 5 and store.read_all(spark).count() == 400


def test_file_writes_are_atomic_and_safe_to_retry(tmp_path):
    path = tmp_path / "000000.ids"
    with pytest.raises(OSError, match="lost"), create_file(str(path)) as stream:
        stream.write(b"half")
        raise OSError("executor lost")
    assert not path.exists()
    for _ in range(2):
        with create_file(str(path)) as stream:
            stream.write(b"whole")
    assert path.read_bytes() == b"whole"
    with pytest.raises(FileNotFoundError):
        TokenStore.open(str(tmp_path))
