"""Predefined queries over the corpus in a data directory, each a function of ``(spark, data_dir)``.

Each query applies one operator to the whole table and returns one row per document. Vocabularies are
loaded from ``tokenizer_dir``, which defaults to the directory given by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import round_trip
from tallyhouse.llm.documents import read_documents, sanitize_text
from tallyhouse.llm.language_id import LanguageFilters
from tallyhouse.llm.line_dedup import dedupe_lines
from tallyhouse.llm.mixing import plan_mix
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.token_counts import with_token_counts
from tallyhouse.llm.token_store import write_token_store
from tallyhouse.llm.workers import resolve_tokenizer_path
from tallyhouse.workspace import create_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024
EOS_TOKEN_ID = 0

# Weights 5, 2 and 1 are assigned round-robin. The budget is 1.5 times the corpus, with at most 2 epochs per source.
TRAINING_MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2.0}


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each text, and report which lines were removed."""
    deduped = dedupe_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    return deduped.withColumn("n_removed", F.array_size("removed_lines").cast("long"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    with_counts = with_token_counts(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
    )
    return with_counts.select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def round_trip_digests() -> list[Column]:
    """Return columns for comparing runs: the token count and SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and the decoded bytes."""
    round_tripped = round_trip(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir),
    )
    return round_tripped.select("doc_id", *round_trip_digests())


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of all. Rows with a null id are never held out."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    filters = LanguageFilters.fit(docs.filter(~F.col("held_out")))
    return filters.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, read it back, and return each document's offset, token count and checksum."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    store = write_token_store(
        docs, create_scratch_folder(spark, "tokens"), tokenizer_path, EOS_TOKEN_ID
    )
    return store.read_all(spark).select(
        "doc_id", "start", "n_tokens", F.crc32("payload").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, along with its source's target."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return plan_mix(docs, **TRAINING_MIX).select(
        "doc_id", "size", "source_size", "target", "taken", "n_copies"
    )
