import re
from collections import Counter

import numpy as np
import pytest

from legwork.llm import quality, queries
from legwork.sources.datasets import read_dataset
from tests.comparison import dataset_folder
from tests.llm import corpus

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_metrics(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_brute_force(spark):
    eight_words = corpus.generate_text(8, 1)
    texts = [row["text"] for row in corpus.load_test_documents()]
    texts += [
        "a\na\n \n \na\r\nA\n\u00a0\n\u00a0",
        "x " * 8,
        "x " * 9,
        f"{eight_words} {eight_words.upper()}",
    ]
    texts += [
        f"{corpus.generate_text(15, 2)} {corpus.generate_text(n, 3)} {corpus.generate_text(15, 2)}"
        for n in (69, 70)
    ]
    df = corpus.edge_case_documents(spark).unionByName(
        corpus.documents(spark, texts), True
    )
    rows = quality.assess_quality(df, quality.fit_log_ratios(df, df)).collect()
    assert len(rows) == len(texts) + len(corpus.edge_case_rows())
    for row in rows:
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_metrics(
            row.text
        )
        assert row.kept == (not row.base_failed) and row.score == 0


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    trusted_df, raw_df = corpus.documents(spark, ["a b"]), corpus.documents(
        spark, ["a b", "a#"]
    )
    log_ratios = quality.fit_log_ratios(trusted_df, raw_df, smoothing=1)
    (row,) = quality.assess_quality(
        corpus.documents(spark, ["a #"]), log_ratios
    ).collect()
    assert row.score == pytest.approx((np.log(2 / 2) + 2 * np.log(1 / 1.5)) / 3)


def test_predictions_agree_with_held_out_labels(spark):
    folder = dataset_folder("sf0.01")
    docs_df, labels_df = (
        read_dataset(spark, folder, name) for name in ("documents", "labels")
    )
    labelled_df = docs_df.join(labels_df, "doc_id")
    log_ratios = quality.fit_log_ratios(
        labelled_df.filter("quality = 1 AND doc_id % 2 = 0"), docs_df
    )
    scored_df = quality.assess_quality(
        labelled_df.filter("doc_id % 2 = 1"), log_ratios
    ).filter("NOT base_failed")
    confusion_matrix = Counter((row.quality, row.kept) for row in scored_df.collect())
    assert confusion_matrix[1, False] == 0 and confusion_matrix[1, True] > 100
    assert (
        confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 5
    )


def test_report_rejects_documents_that_fail_base_rules(spark):
    rows = queries.document_quality(spark, dataset_folder("sf0.001")).collect()
    outcome_counts = Counter((row.base_failed, row.kept) for row in rows)
    assert (
        outcome_counts[True, True]
        == 0
        < outcome_counts[False, False]
        < outcome_counts[False, True]
    )


def test_log_ratios_are_zero_without_trusted_text(spark):
    empty_df = corpus.documents(spark, [])
    log_ratios = quality.fit_log_ratios(
        empty_df, corpus.documents(spark, ["some text"])
    )
    assert not log_ratios.any() and not quality.fit_log_ratios(empty_df, empty_df).any()
    assert quality.assess_quality(empty_df, log_ratios).count() == 0
