from collections import Counter
from itertools import count

import pyarrow as pa
import pytest

from tallyhouse.llm.cli import main
from tallyhouse.llm.queries import MULTILINGUAL_RANKS, TOKENIZER
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.llm.workers import resolve_tokenizer_path
from tests.builders import column
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_prose

TEXTS = [
    generate_prose(1, 200),
    generate_prose(2, 200, "fr"),
    generate_prose(1, 200),
    None,
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("commands") / "documents")
    docs = documents(
        spark,
        TEXTS,
        lang=["en", "fr", None, None],
        source=["web", "books", "web", "web"],
    )
    docs.coalesce(1).write.parquet(path)
    return path


@pytest.fixture
def run(spark, tmp_path):
    """Return a command runner that writes to a new numbered directory and reads it back sorted by the first column."""
    run_ids = count()

    def run_command(name, input_path, *options):
        output_path = str(tmp_path / str(next(run_ids)))
        assert main([name, input_path, output_path, *options]) == 0
        return spark.read.parquet(output_path).orderBy(1)

    return run_command


def test_cleaning_commands(run, corpus):
    assert column(run("quality", corpus), "doc_id") == [0, 1, 2]
    assert column(run("dedupe-lines", corpus), "text") == [*TEXTS[:2], "", None]
    assert column(run("dedupe-documents", corpus), "doc_id") == [0, 1, 3]


def test_annotation_commands(run, corpus, tokenizer):
    original, different, duplicate, _ = column(
        run("fingerprint", corpus), "fingerprint"
    )
    assert original == duplicate != different
    assert column(run("identify-language", corpus), "lang_pred") == [
        "en",
        "fr",
        "en",
        "und",
    ]
    token_counts_df = run("count-tokens", corpus, resolve_tokenizer_path(TOKENIZER))
    assert column(token_counts_df, "n_tokens") == [
        len(tokenizer.encode(text or "").ids) for text in TEXTS
    ]


def test_mix_excludes_sources_without_a_weight(run, corpus):
    assert Counter(
        column(run("mix", corpus, "books=1", "--max-epochs", "2"), "doc_id")
    ) == {1: 2}


def test_url_rule_without_path_matches_entire_host(spark, run, tmp_path):
    verdicts = {
        "http://a.example": "block",
        "http://a.example/open/1": "allow",
        "http://b.example/listed": "block",
        "http://b.example/other": "allow",
    }
    pages_path = str(tmp_path / "pages")
    blocklist_path = str(tmp_path / "listed")
    spark.createDataFrame(pa.table({"url": list(verdicts)})).write.parquet(pages_path)
    spark.createDataFrame(
        pa.table({"url": ["https://www.b.example/listed/"]})
    ).write.parquet(blocklist_path)
    result_df = run(
        "judge-urls",
        pages_path,
        blocklist_path,
        "--block",
        "A.example",
        "--allow",
        "a.example/open/",
    )
    assert_same_rows(result_df.select("url", "verdict"), list(verdicts.items()))


def test_token_commands(run, corpus, tmp_path, tokenizer):
    ranks_path = resolve_tokenizer_path(MULTILINGUAL_RANKS)
    run("encode", corpus, ranks_path)
    assert column(run("decode", str(tmp_path / "0"), ranks_path), "decoded") == [
        (text or "").encode() for text in TEXTS
    ]
    store_path = str(tmp_path / "store")
    assert (
        main(
            [
                "store-tokens",
                corpus,
                store_path,
                resolve_tokenizer_path(TOKENIZER),
                "50256",
                "--shards",
                "1",
            ]
        )
        == 0
    )
    assert TokenStore.open(store_path).get(1).tolist() == [
        *tokenizer.encode(TEXTS[1]).ids,
        50256,
    ]


def test_rejects_existing_output_path(corpus):
    with pytest.raises(FileExistsError):
        main(["fingerprint", corpus, corpus])
