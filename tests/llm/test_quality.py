import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tallyhouse.llm.documents import WORD_PATTERN
from tallyhouse.llm.documents import words as split_words
from tests.builders import column
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

LANGUAGES = ["en", "fr", "de"] * 20


def reference_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def reference_distance(left, right):
    terms = [
        p * math.log2(2 * p / sum(pair)) for pair in zip(left, right) for p in pair if p
    ]
    return math.sqrt(sum(terms) / 2)


@pytest.fixture(scope="module")
def clean(spark):
    return documents(
        spark,
        [generate_prose(seed, 300, lang) for seed, lang in enumerate(LANGUAGES)],
        lang=LANGUAGES,
    )


def test_splits_words_on_ascii_whitespace_only(spark):
    texts = [*EDGE_CASE_TEXTS, " a\tb\nc\x0bd\x0ce\rf  g "]
    words_df = documents(spark, texts).select(split_words(F.col("text")).alias("words"))
    assert column(words_df, "words") == [
        None if text is None else re.findall(WORD_PATTERN, text) for text in texts
    ]
