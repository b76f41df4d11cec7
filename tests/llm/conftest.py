import base64
from collections.abc import Iterator
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.pretokens import SPLIT_PATTERN
from tallyhouse.llm.queries import MULTILINGUAL_RANKS, TOKENIZER
from tallyhouse.llm.workers import resolve_tokenizer_path
from tallyhouse.session import session_settings
from tests.llm.corpus import documents, create_edge_case_documents


def _write_data_folder(docs: DataFrame, folder: Path) -> str:
    docs.write.parquet(str(folder / "documents.parquet"))
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write_data_folder(
        create_edge_case_documents(spark), tmp_path_factory.mktemp("odd-corpus")
    )


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write_data_folder(
        documents(spark, []), tmp_path_factory.mktemp("empty-corpus")
    )


@pytest.fixture(scope="session")
def sample_corpus(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles span multiple tasks, as large ones would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="session")
def encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(MULTILINGUAL_RANKS)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "multilingual", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
