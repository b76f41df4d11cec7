from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.documents import read_documents
from tallyhouse.llm.fingerprints import (
    fingerprint,
    estimate_jaccard,
    parse,
    extract_phrases,
)
from tests.builders import column
from tests.compare import to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose


def get_phrase_spans(texts, text_index=0):
    """Parse ``texts`` as a batch and return (level, start, length, hash) for each phrase of the selected text."""
    return {
        (level_no, *phrase[1:])
        for level_no, level in enumerate(parse(texts), 1)
        for phrase in zip(
            level.texts,
            level.starts().tolist(),
            level.lengths.tolist(),
            level.names.tolist(),
        )
        if phrase[0] == text_index
    }


def test_parse_is_independent_of_other_texts_in_batch():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a",
        "a",
        "aa",
        "ab",
        "ba",
        generate_prose(1, 200),
        "abc" * 300,
    ]
    assert all(
        get_phrase_spans(texts, index) == get_phrase_spans([text])
        for index, text in enumerate(texts)
    )


@pytest.mark.parametrize(
    "text",
    [generate_prose(2, 2000), "".join(map(chr, range(1, 5000))), "ab" * 999 + "c"],
    ids=len,
)
def test_each_level_covers_text_with_at_most_half_as_many_phrases(text):
    n_symbols = len(text)
    for level in parse([text]):
        assert level.lengths.sum() == len(text) and len(level.names) <= max(
            n_symbols // 2, 1
        )
        n_symbols = len(level.names)
    assert n_symbols == 1


def test_phrase_length_is_bounded_without_repeated_characters():
    assert next(parse(["".join(map(chr, range(1, 50_000)))])).lengths.max() <= 12


@pytest.mark.parametrize("offset", [1, 2, 37, 1001])
def test_interior_phrases_are_shift_invariant(offset):
    passage = generate_prose(3, 3000)
    shifted_spans = get_phrase_spans(
        [generate_prose(4, 400)[:offset] + passage + generate_prose(5, 50)]
    )
    interior_spans = {
        span
        for span in get_phrase_spans([passage])
        if 12 * 3 ** span[0] < span[1] < len(passage) - 12 * 3 ** span[0]
    }
    assert max(interior_spans)[0] >= 5
    assert {
        (level, start + offset, length, phrase_hash)
        for level, start, length, phrase_hash in interior_spans
    } <= shifted_spans


def test_fingerprints_match_iff_texts_match(spark, corpus_dir):
    fingerprints_df = read_documents(spark, corpus_dir).select(
        "text", fingerprint("text").alias("print")
    )
    rows = {(text or "", digest) for text, digest in to_tuples(fingerprints_df)}
    assert (
        len(rows)
        == len({text for text, _ in rows})
        == len({digest[:16] for _, digest in rows})
    )
    assert set(
        column(fingerprints_df, estimate_jaccard(F.col("print"), F.col("print")))
    ) <= {1.0}


def test_estimate_jaccard_approximates_exact_phrase_similarity(spark):
    text = generate_prose(6, 1500)
    unrelated_text = generate_prose(7, 1500, "de")
    variants = [
        unrelated_text[: len(text) * tenths // 10] + text[len(text) * tenths // 10 :]
        for tenths in range(11)
    ]
    variants += [f"{text[:-1]}?", text[5000:] + text[:5000], "", None]
    estimates = column(
        documents(spark, variants),
        estimate_jaccard(fingerprint("text"), fingerprint(F.lit(text))),
    )
    base_hashes, *variant_hashes = (
        {
            phrase_hash
            for _, _, length, phrase_hash in get_phrase_spans([doc or ""])
            if length >= 6
        }
        for doc in (text, *variants)
    )
    np.testing.assert_allclose(
        estimates,
        [
            len(base_hashes & hashes) / len(base_hashes | hashes)
            for hashes in variant_hashes
        ],
        atol=0.13,
    )
    assert (
        estimates[0] == 1
        and min(estimates[11:13]) > 0.9
        and max(estimates[10], *estimates[13:]) < 0.02
    )


def test_phrases_with_same_hash_have_same_text(spark):
    passage = generate_prose(8, 300)
    texts = [
        generate_prose(9, 100) + passage,
        None,
        passage + generate_prose(10, 100),
        "",
        generate_prose(11, 400),
    ]
    occurrences_by_hash = defaultdict(set)
    for doc_id, _, start, length, phrase_hash in to_tuples(
        extract_phrases(documents(spark, texts))
    ):
        occurrences_by_hash[phrase_hash].add(
            (doc_id, texts[doc_id][start : start + length])
        )
    shared = [
        sorted(occurrences)
        for occurrences in occurrences_by_hash.values()
        if len(occurrences) > 1
    ]
    assert shared and all(
        (id_a, id_b) == (0, 2) and text_a == text_b
        for (id_a, text_a), (id_b, text_b) in shared
    )
