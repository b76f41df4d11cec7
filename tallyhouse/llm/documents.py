"""Document conventions shared by all operators: word splitting, sort order and pass-through columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages, with columns ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    # Splitting on a single literal character bypasses the regex engine.
    for separator in WHITE_SPACE.strip(" "):
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def document_key() -> Column:
    """Build a key that identifies a document even if its id is null or duplicated. Sorts by ``doc_id``, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``temp_columns`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unpack_columns(packed: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the packed input columns. Each of ``results`` replaces the column of the same name or is appended."""
    names = packed.schema["row"].dataType.names
    columns = {
        name.lower() if name.lower() in results else name: F.col("row")[name]
        for name in names
    } | dict(results)
    return packed.select(*(value.alias(name) for name, value in columns.items()))
