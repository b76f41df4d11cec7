"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve their input columns. No stage reads another table from the data directory.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import round_trip
from tallyhouse.llm.documents import (
    WORD_PATTERN,
    pack_columns,
    read_documents,
    unpack_columns,
)
from tallyhouse.llm.line_dedup import dedupe_lines
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quality import judge_quality
from tallyhouse.llm.queries import MULTILINGUAL_RANKS, TRAINING_MIX, round_trip_digests
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.workers import resolve_tokenizer_path
from tallyhouse.session import build_session
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text."""
    return unpack_columns(
        judge_quality(
            pack_columns(docs, text=F.col("text"), lang=F.col("lang"))
        ).filter("kept"),
        {},
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and update ``n_chars``. Documents that lose all their words are dropped."""
    packed = pack_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    # Blank the text inside the row struct to avoid shuffling it twice.
    deduped = dedupe_lines(
        packed.withColumn("row", F.col("row").withField("text", F.lit("")))
    )
    filtered = deduped.filter(
        (F.array_size("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return unpack_columns(
        filtered, {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (three-word shingles, linked at Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the training mix weights, so that each document appears zero, one or two times."""
    return mix_sources(docs, **TRAINING_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and of the decoded text."""
    return round_trip(docs, resolve_tokenizer_path(MULTILINGUAL_RANKS)).select(
        "doc_id", *round_trip_digests(), "ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage.

    Results are temporary unless ``output_dir`` is given. In that case they persist and a later run resumes
    after the last completed stage, so use a new directory for different documents or settings.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        run_stage = partial(stage, spark, docs, sf_dir)
        if output_dir is None:
            docs = materialize(run_stage(), name)
        else:
            docs = VersionedTable(spark, f"{output_dir}/{name}").stored_once(run_stage)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir",
        help="where each stage's result is kept; a stopped run resumes there",
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    n_rows = run(spark, args.data_dir, args.output_dir).count()
    output_path = VersionedTable(spark, f"{args.output_dir}/{STAGES[-1][0]}").folder(0)
    print(f"{n_rows:,} encoded documents are in {output_path}")


if __name__ == "__main__":
    main()
