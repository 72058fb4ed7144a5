"""Document quality filtering with heuristics and a trusted-versus-corpus likelihood ratio.

Trusted text and the raw corpus are modelled as multinomials over hashed unigrams and bigrams
(Xie et al., DSIR, 2023). N-grams that are common in the corpus but rare in trusted text, such as
markup and all-caps words, lower the score.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from legwork.llm import arrays
from legwork.llm.documents import with_text_metrics
from legwork.llm.multinomials import count_features
from legwork.llm.texts import (
    ALPHANUMERIC,
    WHITESPACE,
    TextBatch,
    Tokens,
    build_byte_class_table,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# In nats per n-gram. Set below zero because good text scores near zero in a mostly clean corpus.
MIN_SCORE = -0.4

_BUCKET_BITS = 16
_REPEAT_WINDOW_WORDS = 8
_SYMBOLS = build_byte_class_table(lambda byte: byte in b"#*$%&|<>")
_WORDS_AND_PUNCTUATION = build_byte_class_table(
    lambda byte: 0 if byte in WHITESPACE else 1 if byte in ALPHANUMERIC else 2
)
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "score double"
)


def fit_log_ratios(
    trusted: DataFrame, corpus: DataFrame, smoothing: float = 2.0
) -> np.ndarray:
    """Estimate the log probability ratio of ``trusted`` to ``corpus`` for each n-gram bucket.

    Both inputs are counted in full. Each trusted bucket gets a pseudocount of ``smoothing`` and
    each corpus bucket a proportional one, so rare n-grams are neutral. If either input has no text,
    all log ratios are zero and only the heuristics apply. The result is always 512 KB.
    """
    num_buckets = 2**_BUCKET_BITS
    labelled = trusted.select(lit("trusted").alias("label"), "text").union(
        corpus.select(lit("corpus"), "text")
    )
    counts = count_features(
        labelled, lambda texts: _hash_ngrams(texts)[1], num_buckets, max_labels=2
    )
    if len(counts) < 2:
        return np.zeros(num_buckets)
    expected = counts["corpus"] * (counts["trusted"].sum() / counts["corpus"].sum())
    return np.log((counts["trusted"] + smoothing) / (expected + smoothing))


def assess_quality(
    documents: DataFrame,
    log_ratios: np.ndarray,
    min_score: float = MIN_SCORE,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add quality metrics and pass/fail flags to every row, computed over the full text.

    - ``n_words``, ``word_chars``: counts of ASCII-whitespace-delimited words and their code points.
    - ``n_symbols``: number of characters from the set ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by an 8-gram that occurs more than once.
    - ``score``: mean log ratio of the text's n-grams.
    - ``base_failed``: true if the text has too few words or too high a share of repeated words.
    - ``kept``: true if the base rules pass and the score is at least ``min_score``.

    Results depend only on the text, so identical texts get identical results. Null or empty texts
    get zero for every metric and fail. Existing columns with these names are overwritten.
    """
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(texts: TextBatch) -> dict:
        return _compute_base_metrics(texts) | {
            "score": _score_texts(texts, broadcast_ratios.value)
        }

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return (
        with_text_metrics(documents, compute_metrics, _METRICS_SCHEMA)
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & (col("score") >= min_score))
    )


def _hash_ngrams(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each unigram and bigram.

    Runs of punctuation are treated as separate tokens.
    """
    tokens = texts.tokens(_WORDS_AND_PUNCTUATION)
    unigrams = texts.hashes(tokens)
    bigrams, offsets = arrays.ngram_hashes(unigrams, tokens.offsets, 2)
    row_ids = np.concatenate(
        (arrays.row_indices(tokens.offsets), arrays.row_indices(offsets))
    )
    return row_ids, (np.concatenate((unigrams, bigrams)) >> (64 - _BUCKET_BITS)).view(
        np.int64
    )


def _score_texts(texts: TextBatch, log_ratios: np.ndarray) -> np.ndarray:
    row_ids, buckets = _hash_ngrams(texts)
    ngram_counts = np.bincount(row_ids, minlength=len(texts))
    return np.bincount(row_ids, log_ratios[buckets], len(texts)) / np.maximum(
        ngram_counts, 1
    )


def _compute_base_metrics(texts: TextBatch) -> dict:
    words = texts.tokens()
    continuation_mask = (np.frombuffer(texts.data, np.uint8) & 0xC0) == 0x80
    word_bytes = arrays.row_sums(words.ends - words.starts, words.offsets)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": word_bytes - _count_per_text(continuation_mask, texts),
        "n_symbols": _count_per_text(texts.classes(_SYMBOLS).view(bool), texts),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts.encoded()],
        "n_repeat_words": _count_repeated_words(texts, words),
    }


def _count_per_text(byte_mask: np.ndarray, texts: TextBatch) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask), texts.offsets))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(texts: TextBatch, words: Tokens) -> np.ndarray:
    width = _REPEAT_WINDOW_WORDS
    # Salt each word hash with its row index so windows from different texts do not match.
    hashes = texts.hashes(words) + arrays.row_indices(words.offsets).astype(np.uint64)
    starts = arrays.ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - width + 1, 0)
    )
    window_hashes = arrays.window_hashes(hashes, width)[starts]
    _, inverse, counts = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[counts[inverse] > 1]
    is_repeated = (
        arrays.count_range_coverage(repeat_starts, repeat_starts + width, len(hashes))
        > 0
    )
    return arrays.row_sums(is_repeated, words.offsets)
