"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from legwork.llm import arrays
from legwork.llm.documents import with_text_metrics
from legwork.llm.multinomials import count_features
from legwork.llm.texts import BATCH_BYTES, TextBatch

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 17
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_SEPARATOR_CODE = 0
_MARK_FLAG = 2**21


class LanguageModel(NamedTuple):
    """Naive Bayes parameters. ``log_probabilities`` has shape (n-gram buckets, languages)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    seen: np.ndarray


def fit_language_model(documents: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Each language's prior is its share of the training text. The model uses at most 128 MB
    regardless of corpus size, because more than ``MAX_LANGUAGES`` languages raise ``ValueError``.
    """
    num_buckets = 2**_BUCKET_BITS
    labelled = documents.select(col("lang").cast("string").alias("label"), "text")
    counts_by_lang = count_features(
        labelled, lambda texts: _extract_ngrams(texts)[1], num_buckets, MAX_LANGUAGES
    )
    counts = np.array(list(counts_by_lang.values())).reshape(-1, num_buckets).T
    totals = counts.sum(axis=0)
    probabilities = (counts + smoothing) / (totals + smoothing * num_buckets)
    return LanguageModel(
        list(counts_by_lang),
        np.log(totals / totals.sum()),
        np.ascontiguousarray(np.log(probabilities), np.float32),
        counts.any(axis=1),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, based only on its full text.

    The score is the posterior probability of the language times the fraction of the text's n-grams
    seen in training, so text in an unknown script scores low. Ties are broken by language name.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Existing columns with the same names are replaced.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.log_priors, model.log_probabilities, model.seen)
    )

    def predict_batch(texts: TextBatch) -> dict:
        label_indices, scores = _classify(texts, *broadcast_model.value)
        return {"lang_pred": labels[label_indices], "score": scores}

    # Scoring allocates one value per n-gram and language, so more languages need smaller batches.
    batch_bytes = BATCH_BYTES // (len(labels) // 16 + 1)
    return with_text_metrics(
        documents, predict_batch, "lang_pred string, score double", batch_bytes
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` for a known language."""
    scored = identify_languages(
        documents.select(struct("*").alias("row"), "text"), model
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored.filter(is_confident).select("row.*")


def _classify(
    texts: TextBatch,
    log_priors: np.ndarray,
    log_probabilities: np.ndarray,
    seen: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index (or -1) and score, using a sparse matrix product."""
    if not len(log_priors):
        return np.full(len(texts), -1), np.zeros(len(texts))
    offsets, buckets, counts = arrays.sparse_counts(
        *_extract_ngrams(texts), len(texts), _BUCKET_BITS
    )
    products = (
        log_probabilities.take(buckets, axis=0) * counts.astype(np.float32)[:, None]
    )
    # Every character is counted once for each n-gram length, which would overstate the evidence.
    log_joint = (
        log_priors + arrays.row_sums(products, offsets, np.float64) / _MAX_NGRAM_LENGTH
    )
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    num_ngrams = arrays.row_sums(counts, offsets)
    seen_fraction = arrays.row_sums(counts * seen[buckets], offsets) / np.maximum(
        num_ngrams, 1
    )
    return (
        np.where(num_ngrams > 0, log_joint.argmax(axis=1), -1),
        posterior * seen_fraction,
    )


def _extract_ngrams(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and bucket of each n-gram ending in a word or the next separator."""
    codes, offsets = texts.characters(_encode_character)
    has_letter = (
        arrays.row_sums((codes != _SEPARATOR_CODE) & (codes < _MARK_FLAG), offsets) > 0
    )
    # Pad with separators so that no n-gram spans two texts.
    codes = np.insert(codes, np.repeat(offsets[1:], _MAX_NGRAM_LENGTH), _SEPARATOR_CODE)
    rows = arrays.row_indices(offsets + _MAX_NGRAM_LENGTH * np.arange(len(offsets)))
    ends = np.flatnonzero(
        (codes != _SEPARATOR_CODE) | (np.roll(codes, 1) != _SEPARATOR_CODE)
    )
    ends = ends[has_letter[rows[ends]]]

    hashes = np.zeros_like(codes)
    buckets = []
    for _ in range(_MAX_NGRAM_LENGTH):
        hashes = (np.roll(hashes ^ (hashes >> 15), 1) + codes + 1) * _GOLDEN_RATIO
        buckets.append(hashes[ends] >> (32 - _BUCKET_BITS))
    return np.tile(rows[ends], _MAX_NGRAM_LENGTH), np.concatenate(buckets)


def _encode_character(character: str) -> int:
    """Encode letters as lowercase, combining marks with a flag, and the rest as separators."""
    if character.isalpha():
        return ord(character.lower()[0])
    is_mark = unicodedata.category(character).startswith("M")
    return ord(character) | _MARK_FLAG if is_mark else _SEPARATOR_CODE
