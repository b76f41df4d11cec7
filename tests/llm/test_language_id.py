import random
import zlib

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.documents import read_documents
from tallyhouse.llm.language_id import LanguageFilters
from tests.builders import column
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import documents, generate_prose

LANGUAGES = ["en", "fr", "de"] * 20


@pytest.fixture(scope="module")
def training(spark):
    return documents(
        spark,
        [generate_prose(seed, 200, lang) for seed, lang in enumerate(LANGUAGES)],
        lang=LANGUAGES,
    )


def test_predicts_every_row_and_returns_und_for_text_without_letters(spark, corpus_dir):
    predictions_df = queries.predicted_languages(spark, corpus_dir)
    expected = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 3 == 1,
            not regex.search(r"\p{L}", text or ""),
        )
        for doc_id, text in to_tuples(
            read_documents(spark, corpus_dir).select("doc_id", "text")
        )
    ]
    assert_same_rows(
        predictions_df.select("doc_id", "held_out", F.col("lang_pred") == "und"),
        expected,
    )
    assert all(0 <= score <= 1 for score in column(predictions_df, "score"))


def test_held_out_accuracy(spark, data_dir):
    predictions_df = queries.predicted_languages(spark, data_dir)
    held_out_df = predictions_df.filter("held_out").join(
        read_documents(spark, data_dir), "doc_id"
    )
    assert np.mean(column(held_out_df, F.col("lang") == F.col("lang_pred"))) > 0.99


def test_prediction_uses_full_text_and_tolerates_label_noise(spark, training):
    mislabelled_docs = documents(
        spark, [generate_prose(seed, 200, "fr") for seed in range(100, 102)]
    )
    texts = [
        f"{generate_prose(200, 100)} {generate_prose(201, 900, 'fr')}",
        generate_prose(202, 8, "de").upper(),
        "12 - 34 \u0301",
        None,
    ]
    predictions_df = LanguageFilters.fit(training.union(mislabelled_docs)).predict(
        documents(spark, texts)
    )
    assert column(predictions_df, "lang_pred") == ["fr", "de", "und", "und"]
    assert column(predictions_df, "score")[2:] == [0, 0]


def test_scores_correct_for_false_positives_in_saturated_filters(spark, training):
    saturated_filters = LanguageFilters.fit(training, slot_bits=12)
    unknown_text = " ".join(
        "".join(random.Random(seed).choices("абвгдежзиклмнопрстуфхцчшщ", k=9))
        for seed in range(2000)
    )
    hits, n_grams = saturated_filters.count_hits([unknown_text])
    assert saturated_filters.false_positive_rates().max() > 0.3
    np.testing.assert_allclose(
        hits[0] / n_grams, saturated_filters.false_positive_rates(), atol=0.1
    )
    (_, unknown_score), (lang, known_score) = to_tuples(
        saturated_filters.predict(
            documents(spark, [unknown_text, generate_prose(300, 100, "de")])
        ).select("lang_pred", "score")
    )
    assert unknown_score < 0.15 and lang == "de" and known_score > 0.8


def test_supports_multi_byte_language_masks(spark):
    alphabets = {
        f"l{index}": [chr(0x4E00 + 10 * index + offset) for offset in range(10)]
        for index in range(70)
    }
    texts = [
        "".join(random.Random(1).choices(letters, k=200))
        for letters in alphabets.values()
    ]
    filters = LanguageFilters.fit(
        documents(spark, texts, lang=list(alphabets)), slot_bits=14
    )
    assert column(
        filters.predict(documents(spark, [text[::-1] for text in texts])), "lang_pred"
    ) == list(alphabets)


def test_predicts_und_without_training_labels(spark):
    docs = documents(spark, ["some text"], lang=[None])
    assert to_tuples(
        LanguageFilters.fit(docs).predict(docs).select("lang_pred", "score")
    ) == [("und", 0)]
