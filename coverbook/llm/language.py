"""Identify languages with multinomial naive Bayes over hashed character n-grams.

Texts are lowercased, and characters other than letters and combining marks are treated as spaces.
The features are the 1- to 4-grams within each space-padded word. Training pre-aggregates counts in
each task and shuffles only those. The log-probability matrix is broadcast, and each batch is
scored by multiplying its sparse n-gram matrix by it. No text is shuffled.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.llm.tasks import (
    Batches,
    map_batches,
    ship_library,
    split_batches,
    text_ranges,
)

UNDETERMINED = "und"
BUCKET_BITS = 17
# Limits the collected and broadcast model size: 512 languages at the default number of buckets.
MAX_MODEL_CELLS = 2**26
SMOOTHING = 0.1

_MAX_NGRAM_LENGTH = 4
_CHARS_PER_BATCH = 2**15
_CELLS_PER_TASK = 2**22
# Zero-weight bucket for n-grams that cross word boundaries.
_UNUSED_BUCKET = 0


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log-prior and per-bucket log-probabilities for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its posterior probability.

        Ties are broken by language name, in code point order.
        """
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            valid_indices = np.flatnonzero(has_letter)
            valid_texts = texts.filter(has_letter)
            for rows in text_ranges(valid_texts):
                log_joint = (
                    self._log_likelihoods(valid_texts[rows]) + self.log_priors[:, None]
                )
                predictions[valid_indices[rows]] = np.array(self.languages, object)[
                    log_joint.argmax(axis=0)
                ]
                scores[valid_indices[rows]] = 1 / np.exp(
                    log_joint - log_joint.max(axis=0)
                ).sum(axis=0)
        columns = [pa.array(predictions, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        totals = np.zeros((len(self.languages), len(texts)))
        bucket_bits = self.log_probabilities.shape[1].bit_length() - 1
        for rows, row_starts, buckets in _iter_sparse_ngrams(texts, bucket_bits):
            for total, weights in zip(totals, self.log_probabilities):
                position_scores = weights.take(buckets).sum(axis=0)
                total[rows] += np.add.reduceat(
                    position_scores, row_starts, dtype=np.float64
                )
        return totals


def train(docs: DataFrame, bucket_bits: int = BUCKET_BITS) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated. If no rows qualify, the model has no languages.
    """
    labelled = docs.select("text", "lang").filter(F.col("lang").isNotNull())
    max_languages = MAX_MODEL_CELLS >> bucket_bits
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"over {max_languages} languages need fewer than {bucket_bits} bucket bits"
        )
    training_docs = labelled.filter(F.col("text").rlike(r"\p{L}"))
    bucket_counts = (
        map_batches(
            training_docs,
            _count_ngrams,
            "lang string, bucket long, n long",
            bits=bucket_bits,
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(bucket_counts["lang"].unique().to_pylist())
    language_indices = pc.index_in(
        bucket_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((len(languages), 2**bucket_bits))
    counts[language_indices, bucket_counts["bucket"].to_numpy()] = bucket_counts[
        "n"
    ].to_numpy()
    return _fit_model(languages, counts)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on the full text.

    They default to ``und`` and 0 if the text is null or has no letters, or if the model has no
    languages. All rows are preserved, including duplicates. Columns with these two names are
    overwritten and others preserved.
    """
    prediction = F.col("lang_pred")
    return docs.withColumn(
        "lang_pred", _build_prediction_column(docs, model)
    ).withColumns({"lang_pred": prediction["lang_pred"], "score": prediction["score"]})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.8
) -> DataFrame:
    """Return the rows with a language score of at least ``min_score``, unchanged.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(_build_prediction_column(docs, model)["score"] >= min_score)


def _build_prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return predict_language("text")


def _fit_model(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """Fit the model with additive smoothing. N-grams unseen in all languages get zero weight."""
    doc_counts = counts[:, _UNUSED_BUCKET].copy()
    counts[:, _UNUSED_BUCKET] = 0
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + SMOOTHING
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def _count_ngrams(batches: Batches, bits: int) -> Batches:
    """Count n-grams by language and bucket. The unused bucket stores the document count."""
    counts_by_language: dict[str, np.ndarray] = {}

    def flush_counts() -> Batches:
        while counts_by_language:
            language, counts = counts_by_language.popitem()
            buckets = np.flatnonzero(counts)
            languages = pa.repeat(language, len(buckets))
            yield pa.record_batch(
                {"lang": languages, "bucket": buckets, "n": counts[buckets]}
            )

    for batch in split_batches(batches):
        for language in batch["lang"].unique().to_pylist():
            if language not in counts_by_language:
                if len(counts_by_language) << bits >= _CELLS_PER_TASK:
                    yield from flush_counts()
                counts_by_language[language] = np.zeros(2**bits, np.int64)
            counts, texts = counts_by_language[language], batch["text"].filter(
                pc.equal(batch["lang"], language)
            )
            doc_count = counts[_UNUSED_BUCKET] + len(texts)
            for _, _, buckets in _iter_sparse_ngrams(texts, bits):
                np.add.at(counts, buckets.ravel(), 1)
            counts[_UNUSED_BUCKET] = doc_count
    yield from flush_counts()


def _iter_sparse_ngrams(
    texts: pa.Array, bits: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the texts' n-grams in compressed sparse row (CSR) form, in chunks of bounded size.

    Each chunk contains the slice of texts it overlaps, their start offsets within the chunk, and
    the n-gram buckets, indexed by n-gram length and start position.
    """
    padded = [f" {text} " for text in texts.to_numpy(zero_copy_only=False)]
    offsets = np.cumsum([0, *map(len, padded)])
    concatenated = "".join(padded) + " " * (_MAX_NGRAM_LENGTH - 1)
    for start in range(0, offsets[-1], _CHARS_PER_BATCH):
        end = min(start + _CHARS_PER_BATCH, offsets[-1])
        chunk = concatenated[start : end + _MAX_NGRAM_LENGTH - 1].encode("utf-32-le")
        rows = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        )
        letters = _letter_codes().take(np.frombuffer(chunk, np.uint32))
        yield rows, np.maximum(offsets[rows] - start, 0), _hash_ngrams_to_buckets(
            letters, bits
        )


def _hash_ngrams_to_buckets(letters: np.ndarray, bits: int) -> np.ndarray:
    count = len(letters) - _MAX_NGRAM_LENGTH + 1
    shifted = [letters[offset : offset + count] for offset in range(_MAX_NGRAM_LENGTH)]
    first_is_letter, second_is_letter, third_is_letter = (
        codes != 0 for codes in shifted[:3]
    )
    in_word_masks = (
        first_is_letter,
        first_is_letter | second_is_letter,
        second_is_letter,
        second_is_letter & third_is_letter,
    )
    buckets = np.empty((_MAX_NGRAM_LENGTH, count), np.intp)
    hashes = np.ones(count, np.uint32)
    for row, codes, mask in zip(buckets, shifted, in_word_masks):
        hashes = (hashes ^ (hashes >> np.uint32(15)) ^ codes) * np.uint32(0x9E3779B1)
        row[:] = (hashes >> np.uint32(32 - bits)) * mask
    return buckets


@cache
def _letter_codes() -> np.ndarray:
    """Build a code point lookup table: lowercase for letters and combining marks, otherwise 0."""
    chars = map(chr, range(sys.maxunicode + 1))
    codes = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0 for c in chars
    )
    return np.fromiter(codes, np.uint32)
