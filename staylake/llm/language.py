"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its typical n-grams. All filters use the same hash functions and are stored
with one bit per language in each slot, so the AND of an n-gram's slots is a bitmask of the languages that contain
it. A text's hits are counted per language and corrected for the filter's false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.arrays import to_struct_array, mix64, tallies
from staylake.llm.frames import collect_at_most
from staylake.llm.text import (
    ALPHABETIC,
    Words,
    byte_ngrams,
    chunk_batches,
    normalize_text,
    make_text_udf,
)
from staylake.operators.sizing import materialize

UNDETERMINED = "und"
NGRAM_SIZES = (3, 5)
NGRAM_BITS = 8 * max(NGRAM_SIZES)
# The slots for all probes are derived from a single 64-bit hash.
NUM_HASHES = 3
MAX_SLOT_BITS = 21
# Caps the model size at 128 MB.
MAX_LANGUAGES = 512


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters, most common language first. `planes[p, slot]` holds the bits of languages 8p to 8p + 7."""

    languages: Sequence[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def guess(self, text: Column | str) -> Column:
        """Predict the language as a struct of `lang_pred` and `score`. See `detect_languages`."""
        return make_text_udf(self._guess, "lang_pred string, score double")(text)

    def shares(self, texts: pa.StringArray) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros((len(texts), 1))
        mask_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        for ngrams, offsets in _extract_ngrams(texts):
            slots = _hash_slots(ngrams, self.planes.shape[1])
            bin_offsets = np.repeat(256 * np.arange(len(texts)), np.diff(offsets))
            totals[:, 0] += np.diff(offsets)
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(probe) for probe in slots])
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=256 * len(texts)
                ).reshape(-1, 256)
                hits[:, plane_index] += mask_counts @ mask_to_bits
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        corrected_rates = (hit_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )
        return np.clip(corrected_rates, 0, 1)

    def _guess(self, texts: pa.StringArray) -> pa.StructArray:
        if not self.languages:
            return to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        scores = self.shares(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return to_struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(scores.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, scores.max(axis=1), 0.0),
        )


def fit(
    docs: DataFrame,
    min_frequency: float = 1e-6,
    min_ratio: float = 0.25,
    slot_bits: int = MAX_SLOT_BITS,
) -> LanguageFilters:
    """Train the language filters on the full `text` of every row with a non-null `lang`.

    An n-gram is added to a language's filter if its relative frequency is at least `min_frequency`, which bounds
    the filter's load, and at least `min_ratio` times its highest frequency in any language. The second threshold
    filters out foreign quotations and mislabelled rows. Each filter has 2 ** `slot_bits` slots.
    """
    if not 3 <= slot_bits <= MAX_SLOT_BITS:
        raise ValueError(f"slot_bits must be from 3 to {MAX_SLOT_BITS}.")
    num_slots = 2**slot_bits
    labelled_docs = docs.where(F.isnotnull("lang")).select("lang", "text")
    language_counts = (
        labelled_docs.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    languages = [
        row.lang for row in collect_at_most(language_counts, MAX_LANGUAGES, "languages")
    ]

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(num_slots, bool)
        bits[np.concatenate(_hash_slots(ngrams["gram"].to_numpy(), num_slots))] = True
        return pa.table(
            {"language": ngrams["language"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    typical_ngrams = _select_typical_ngrams(
        labelled_docs, languages, min_frequency, min_ratio
    )
    planes = np.zeros((-(-len(languages) // 8), num_slots), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    for row in (
        typical_ngrams.groupBy("language")
        .applyInArrow(build_bloom_filter, "language long, bits binary")
        .collect()
    ):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        planes[row.language // 8] |= bits << row.language % 8
        false_positive_rates[row.language] = bits.mean() ** NUM_HASHES
    return LanguageFilters(languages, planes, false_positive_rates)


def detect_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (the fraction of n-grams in that language) for each row of `docs`.

    Predictions use the full `text` and no other column. Ties go to the language with more training rows. Text that
    is null or has no letters is labelled `und` with score 0, as is all text if the model has no languages.
    """
    return docs.select("doc_id", filters.guess("text").alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Return the rows whose `detect_languages` score is at least `min_score`, unchanged and including duplicates."""
    return docs.where(filters.guess("text")["score"] >= min_score)


def _select_typical_ngrams(
    labelled_docs: DataFrame,
    languages: list[str],
    min_frequency: float,
    min_ratio: float,
) -> DataFrame:
    """Return (`language`, `gram`) pairs that meet both thresholds, where `language` is an index into `languages`."""

    def generate_ngram_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in chunk_batches(batches):
            language_ids = (
                pc.index_in(chunk["lang"], pa.array(languages, pa.string()))
                .to_numpy()
                .astype(np.int64)
            )
            for ngrams, offsets in _extract_ngrams(chunk["text"]):
                yield ngrams | np.repeat(language_ids << NGRAM_BITS, np.diff(offsets))

    partial_counts = labelled_docs.mapInArrow(
        lambda batches: tallies(generate_ngram_keys(batches)), "key long, n long"
    )
    language = F.shiftright("key", NGRAM_BITS)
    ngram = F.col("key") % 2**NGRAM_BITS
    counts = materialize(
        partial_counts.groupBy(language.alias("language"), ngram.alias("gram")).agg(
            F.sum("n").alias("n")
        )
    )
    # Safe to broadcast: there are at most MAX_LANGUAGES rows.
    totals = F.broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))
    frequency = F.col("n") / F.col("total")
    return (
        counts.join(totals, "language")
        .where(frequency >= min_frequency)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .where(frequency >= min_ratio * F.col("highest"))
        .select("language", "gram")
    )


def _extract_ngrams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    alphabetic_texts = Words.of(normalize_text(texts), ALPHABETIC).joined(" ", " ")
    return [byte_ngrams(alphabetic_texts, size) for size in NGRAM_SIZES]


def _hash_slots(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    hashes = mix64(ngrams).view(np.int64)
    return [
        (hashes >> probe * MAX_SLOT_BITS) & (num_slots - 1)
        for probe in range(NUM_HASHES)
    ]
