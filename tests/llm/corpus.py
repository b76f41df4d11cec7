"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r\n",
    "a",
    "Two words",
    "It's they're  I'll 'S 'tis don't,'ve.'d x.5, 1,000.25",
    "ends in spaces   ",
    "one\r\ntwo\r\n\r\none\r\n \n  indented",
    "a<|endoftext|>b  <|endoftext|> <|endoftext|>\n\n <|endoftext",
    "no-break\u00a0 space \u00a0x\u2003 em \u3000 wide\x85 next\x1c sep\u2028 line",
    "ÉCOLE İstanbul ΣΊΣΥΦΟΣ Straße e\u0301 \u212a é è",
    "日本語のテキスト、空白なし。" * 3,
    "nul\x00 emoji 👩‍👩‍👧 🙂 ½ ٣ new\U000323b0letter",
    "=" * 700,
    "the same " * 40,
]

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion".split(),
    "fr": "é eau oi ment que ai è ç eux elle ou".split(),
    "de": "sch ung ein keit ü ch ver lich ß ge".split(),
}
_COMMON_WORDS = {
    "en": "the the the of of and to a is that".split(),
    "fr": "de de de la la le et les des un".split(),
    "de": "der der der die die und den von zu das".split(),
}

# Names that the operators use for output or intermediate columns.
_CONFLICTING_COLUMN_NAMES = (
    "row size draw target taken n_copies kept words lines line n_words n_tokens ids decoded score lang_pred "
    "fingerprint component_id document place tie group node host path rule verdict block hash listed canonical "
    "n_lines removed_lines _salt key col"
).split()


def generate_prose(
    seed: int, n_words: int, lang: str = "en", words_per_line: int = 30
) -> str:
    """Generate sentences and lines that mix synthetic words with the language's common words."""
    rng = random.Random(seed)

    def generate_word(index: int) -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        word = rng.choice(_COMMON_WORDS[lang]) if rng.random() < 0.3 else synthetic_word
        separator = (
            ".\n"
            if (index + 1) % words_per_line == 0
            else ". " if index % 10 == 9 else " "
        )
        return (word.capitalize() if index % 10 == 0 else word) + separator

    return "".join(map(generate_word, range(n_words))).strip()


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Create a documents DataFrame with ``doc_id`` starting at 0. ``columns`` overrides the defaults."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
    }
    lengths = [None if text is None else len(text) for text in texts]
    return spark.createDataFrame(
        pa.table(defaults | {"n_chars": lengths} | columns, SCHEMA)
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a corpus with unusual and long texts, nulls, duplicate rows and IDs, and conflicting column names."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        *(generate_prose(seed, 120) for seed in range(1, 13)),
    ]
    duplicate_text = generate_prose(20, 90)
    other_text = generate_prose(21, 90)
    dirty_docs = documents(
        spark,
        [
            duplicate_text,
            duplicate_text,
            other_text,
            duplicate_text,
            generate_prose(22, 90),
            None,
            None,
        ],
        doc_id=[100, 100, 100, None, None, None, -5],
        lang=["en", "en", None, None, "en", None, None],
        source=["web", "web", None, None, "", None, "empty"],
    )
    return with_conflicting_columns(
        documents(spark, texts).union(dirty_docs)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*_CONFLICTING_COLUMN_NAMES, "dotted.name")}
    )


def reference_connected_components(nodes: Sequence, edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
