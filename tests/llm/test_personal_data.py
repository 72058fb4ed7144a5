"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from legwork.llm import personal_data, queries, tagger
from legwork.llm.personal_examples import label_excerpts, sample_examples
from legwork.sources.datasets import read_dataset
from tests.comparison import dataset_folder
from tests.llm import corpus

FRAGMENTS = [
    *"a@.-+ (0٣é",
    "b.c",
    "@x.y",
    "1.2",
    "255.",
    "256.",
    "007.",
    "4111111",
    "11",
    "+1 55",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn = [
            sum(divmod(digit << pos % 2, 10)) for pos, digit in enumerate(digits[::-1])
        ]
        return 13 <= len(digits) <= 19 and sum(luhn) % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def trained(spark):
    df = read_dataset(spark, dataset_folder("sf0.001"), "documents")
    return tagger.train_tagger(sample_examples(df))


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert personal_data.pattern_spans(text) == reference_spans(text)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = tagger.Weights(
        *(2 * w.astype(float) for w in tagger.initialize_weights(4, 3, rng))
    )
    codes = rng.integers(45, 50, (7, 3))
    tags = rng.integers(0, 3, (7, 3))
    _, gradients = tagger.compute_loss_and_gradients(weights, codes, tags)
    for name, values in weights._asdict().items():
        step = 1e-6 * rng.normal(size=values.shape)
        loss_plus, loss_minus = (
            tagger.compute_loss_and_gradients(
                weights._replace(**{name: perturbed}), codes, tags
            )[0]
            for perturbed in (values + step, values - step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (getattr(gradients, name) * step).sum(), rel=1e-4
        )


def test_viterbi_decode_matches_brute_force():
    rng = np.random.default_rng(2)
    emissions = rng.normal(size=(5, 3, 40))
    transitions = rng.normal(size=(3, 3))
    emissions[:, 0, :20] += 3
    for window, path in enumerate(tagger.viterbi_decode(emissions, transitions).T):
        path_scores = {
            tags: emissions[range(5), tags, window].sum()
            + transitions[tags[:-1], tags[1:]].sum()
            for tags in itertools.product(range(3), repeat=5)
        }
        assert tuple(path) == max(path_scores, key=path_scores.get)


def test_samples_examples_when_all_documents_are_duplicates(spark):
    assert (
        len(
            sample_examples(corpus.documents(spark, ["one text"] * 5000), sample_size=2)
        )
        == 2
    )


def test_exact_span_precision_and_recall_on_held_out_examples(trained):
    examples = label_excerpts(
        [corpus.generate_text(15, seed, "de") for seed in range(400)], 400, seed=9
    )
    predictions = trained.find(corpus.batch(*(text for text, _ in examples)))
    true_positives = sum(
        len(set(spans) & set(predicted))
        for (_, spans), predicted in zip(examples, predictions)
    )
    assert true_positives >= 0.85 * sum(len(spans) for _, spans in examples)
    assert true_positives >= 0.85 * sum(map(len, predictions))


def test_detects_pii_in_unseen_documents_without_flagging_clean_ones(trained):
    texts = [row["text"] for row in corpus.load_test_documents("sf0.01")]
    predictions = trained.find(corpus.batch(*texts))
    expected = [personal_data.pattern_spans(text, check_cards=False) for text in texts]
    assert not any(
        predicted for predicted, spans in zip(predictions, expected) if not spans
    )
    true_positives = sum(
        len(set(predicted) & set(spans))
        for predicted, spans in zip(predictions, expected)
    )
    assert true_positives >= 0.95 * sum(map(len, expected)) > 30


def test_code_and_ordinary_numbers_are_not_flagged_as_pii(spark, trained):
    texts = [
        "for item in target_list: self.__setitem__(item.key, pattern.search(data)[0] + 1)",
        "On 2024-03-01 at 10:45 we paid $120.50 (17%) for version 3.11.2 of www.example.org.",
    ]
    result_df = personal_data.find_personal_data(
        corpus.documents(spark, texts), trained
    )
    assert [row.added_spans for row in result_df.collect()] == [[], []]


def test_spans_are_not_split_at_window_boundaries(trained):
    card_number = "4111 1111 1111 1112"
    filler = corpus.generate_text(200, 1)
    starts = [0, *range(300, 400), 1000]
    texts = [
        f"{filler[: start - 1]} {card_number}" if start else card_number
        for start in starts
    ]
    expected = [[("card", start, start + len(card_number))] for start in starts]
    assert trained.find(corpus.batch(*texts)) == expected


def test_detects_and_redacts_both_pattern_and_tagger_spans(spark, trained):
    df = corpus.documents(
        spark, ["🙂 write to jo@example.org or ring (415) 555-0132 now", None]
    )
    result, _ = (
        personal_data.find_personal_data(df, trained).orderBy("doc_id").collect()
    )
    assert (result.base_spans, result.added_spans) == (
        [("email", 11, 25)],
        [("phone", 34, 48)],
    )
    redacted_df = personal_data.redact_personal_data(df, trained, "#").orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        "🙂 write to # or ring # now",
        None,
    ]


def test_report_orders_spans_by_kind_and_handles_edge_case_rows(spark, tmp_path):
    text = "+1 (202) 555-0100 or 10.0.0.1 or 4111111111111111 or jo@example.org or 10.0.0.2"
    df = corpus.edge_case_documents(spark).unionByName(
        corpus.documents(spark, [(99, text)]), True
    )
    rows = queries.personal_data_spans(
        spark, corpus.write_dataset(df, tmp_path)
    ).collect()
    serialized_spans = ",".join("%s:%d:%d" % span for span in reference_spans(text))
    empty_summary = (0, 0, 0, 0, hashlib.sha256().hexdigest())
    expected = [(row[0], *empty_summary) for row in corpus.edge_case_rows()]
    expected.append(
        (99, 1, 2, 1, 1, hashlib.sha256(serialized_spans.encode()).hexdigest())
    )
    assert corpus.sorted_rows(row[:6] for row in rows) == corpus.sorted_rows(expected)
    assert [row.spans for row in rows if row.doc_id == 99] == [serialized_spans]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_text_returns_no_spans(spark, tmp_path, texts):
    folder = corpus.write_dataset(corpus.documents(spark, texts), tmp_path)
    rows = queries.personal_data_spans(spark, folder).collect()
    assert [row.spans for row in rows] == [""] * len(texts)
