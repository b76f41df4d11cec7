"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams, and all filters use the same slots, so a slot
is a bitmask over languages. The AND of an n-gram's slots gives every language whose filter contains it.
Hits are counted per language and corrected for expected false positives, and the top language is predicted.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    code_points,
    odd_multipliers,
    iter_text_batches,
    window_hashes,
)
from tallyhouse.llm.documents import pack_columns, unpack_columns, sanitize_text
from tallyhouse.llm.workers import ship_package
from tallyhouse.workspace import materialize

UNDETERMINED = "und"
MAX_FILTER_BYTES = 128 * 2**20

_N_HASHES = 3
_CACHE_BATCH_BYTES = 2**16
_COUNT_BATCH_BYTES = 2**21
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted per-language Bloom filters. Bit ``i % 8`` of ``masks[i // 8, slot]`` belongs to ``languages[i]``."""

    languages: tuple[str, ...]
    gram_lengths: tuple[int, ...]
    masks: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        gram_lengths: Sequence[int] = (1, 3, 5),
        min_rate: float = 2e-6,
        min_ratio: float = 0.2,
        slot_bits: int = 20,
    ) -> "LanguageFilters":
        """Fit the filters on the full ``text`` of every document with a non-null ``lang``.

        An n-gram is typical of a language if its relative frequency there is at least ``min_rate`` and
        at least ``min_ratio`` times that in any other language. This keeps quotations and mislabelled
        text out of the filters regardless of corpus size. Each filter has ``2 ** slot_bits`` bits.
        """
        ship_package(docs.sparkSession)
        gram_lengths = tuple(gram_lengths)
        counts = materialize(_count_ngrams(docs, gram_lengths), "n-grams")
        max_languages = 8 * (MAX_FILTER_BYTES >> slot_bits)
        totals = materialize(
            counts.groupBy("lang").agg(F.sum("n").alias("total")), "languages"
        )
        languages = tuple(
            row.lang
            for row in totals.orderBy(F.desc("total"), "lang").take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(
                f"Filters of {slot_bits} slot bits have room for {max_languages} languages"
            )

        rates = counts.join(F.broadcast(totals), "lang").withColumn(
            "rate", F.col("n") / F.col("total")
        )
        frequent_ngrams = rates.filter(F.col("rate") >= min_rate)
        max_rates = frequent_ngrams.groupBy("gram").agg(F.max("rate").alias("highest"))
        typical_ngrams = frequent_ngrams.join(max_rates, "gram").filter(
            F.col("rate") >= min_ratio * F.col("highest")
        )
        return cls(
            languages,
            gram_lengths,
            _build_language_masks(typical_ngrams, languages, slot_bits),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, computed from ``text`` alone and without a shuffle.

        The score, from 0 to 1, is the fraction of the text's n-grams that are typical of the language,
        corrected for false positives. Ties resolve to the language with the most training text. The result
        is ``und`` with score 0 if the text is null or has no letters, or if no languages were fitted.
        """
        ship_package(docs.sparkSession)
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        labels = [*self.languages, UNDETERMINED]
        fp_rates = self.false_positive_rates()

        @F.arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            counts = [
                model_bc.value.count_hits(batch.to_pylist())
                for batch in iter_text_batches(texts, _CACHE_BATCH_BYTES)
            ]
            hits, ngram_counts = map(np.concatenate, zip(*counts))
            scores = (
                hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates
            ) / np.maximum(1 - fp_rates, 1e-9)
            scores = np.column_stack([scores.clip(0, 1), np.zeros(len(texts))])
            best_idx = np.where(
                ngram_counts > 0, scores.argmax(axis=1), len(labels) - 1
            )
            return pa.StructArray.from_arrays(
                [pa.array(labels).take(best_idx), scores.max(axis=1)], ["lang", "score"]
            )

        predictions = pack_columns(docs, guess=predict_language(sanitize_text()))
        return unpack_columns(
            predictions,
            {"lang_pred": F.col("guess.lang"), "score": F.col("guess.score")},
        )

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        bit_counts = [
            np.count_nonzero(self.masks[i // 8] & (1 << i % 8))
            for i in range(len(self.languages))
        ]
        return (np.array(bit_counts) / self.masks.shape[1]) ** _N_HASHES

    def count_hits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's filter hit count per language and its total n-gram count."""
        ngrams, text_indices = _hash_ngrams(texts, self.gram_lengths)
        slots = _bloom_slots(ngrams, self.masks.shape[1].bit_length() - 1)
        hits = np.zeros((len(texts), 8 * len(self.masks)), np.int64)
        for i, masks in enumerate(self.masks):
            hit_masks = np.bitwise_and.reduce(masks.take(slots))
            mask_counts = np.bincount(
                256 * text_indices + hit_masks, minlength=256 * len(texts)
            ).reshape(-1, 256)
            hits[:, 8 * i : 8 * i + 8] = mask_counts @ _BITS_OF_BYTE
        return hits[:, : len(self.languages)], np.bincount(
            text_indices, minlength=len(texts)
        )


@cache
def _case_folding_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables: the lowercase form (0 unless a letter or mark) and an is-letter flag."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    lowercase = np.zeros(len(all_chars), np.uint32)
    is_letter = np.zeros(len(all_chars), bool)
    for match in regex.finditer(r"(\p{L}+)|\p{M}+", all_chars):
        lowercase[match.start() : match.end()] = [
            ord(character.lower()[0]) for character in match[0]
        ]
        is_letter[match.start() : match.end()] = bool(match[1])
    return lowercase, is_letter


def _hash_ngrams(
    texts: Sequence[str], lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return in-word n-gram hashes and text indices, skipping texts with no letters. Word boundaries are symbols."""
    lowercase, is_letter = _case_folding_tables()
    chars, offsets = code_points([f" {text} ".ljust(max(lengths)) for text in texts])
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    has_letter = np.logical_or.reduceat(is_letter.take(chars), offsets[:-1])
    symbols = lowercase.take(chars)
    in_word = (symbols != 0) & np.repeat(has_letter, np.diff(offsets))
    ngrams, ngram_text_indices = [], []
    for length in lengths:
        hashes = window_hashes(symbols, length)
        word_masks = [in_word[i : i + len(hashes)] for i in range(length)]
        is_ngram = (
            np.logical_and.reduce(word_masks[1:-1])
            if length > 2
            else word_masks[0] | word_masks[-1]
        )
        starts = np.flatnonzero(is_ngram)
        ngrams.append(hashes.take(starts))
        ngram_text_indices.append(text_indices.take(starts))
    return np.concatenate(ngrams), np.concatenate(ngram_text_indices)


def _bloom_slots(ngrams: np.ndarray, slot_bits: int) -> np.ndarray:
    return ((odd_multipliers(_N_HASHES)[:, None] * ngrams) >> (64 - slot_bits)).view(
        np.int64
    )


def _count_ngrams(docs: DataFrame, lengths: Sequence[int]) -> DataFrame:
    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in iter_text_batches(
                    batch["text"].filter(pc.equal(batch["lang"], lang)),
                    _COUNT_BATCH_BYTES,
                ):
                    ngrams, counts = np.unique(
                        _hash_ngrams(texts.to_pylist(), lengths)[0], return_counts=True
                    )
                    columns = [
                        pa.repeat(lang, len(ngrams)),
                        ngrams.view(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "n"])

    labelled = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        count_partition_ngrams, "lang string, gram long, n long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _build_language_masks(
    typical_ngrams: DataFrame, languages: Sequence[str], slot_bits: int
) -> np.ndarray:
    """Set the filter bits for each ``lang`` and ``gram``. Spark ORs them into 64-bit words and collects only those."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_ids = (
                pc.index_in(batch["lang"], pa.array(languages, batch["lang"].type))
                .to_numpy()
                .astype(np.int64)
            )
            slots = _bloom_slots(batch["gram"].to_numpy().view(np.uint64), slot_bits)
            bit_positions = (
                8 * ((lang_ids // 8 << slot_bits) + slots) + lang_ids % 8
            ).ravel()
            yield pa.record_batch(
                {"word": bit_positions // 64, "bits": 1 << bit_positions % 64}
            )

    bits = typical_ngrams.select("lang", "gram").mapInArrow(
        set_bits, "word long, bits long"
    )
    nonzero_words = bits.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(math.ceil(len(languages) / 8) * 2**slot_bits // 8, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8).reshape(-1, 2**slot_bits)
