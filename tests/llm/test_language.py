import zlib

import pytest

from legwork.llm import language, queries
from tests.comparison import dataset_folder
from tests.llm import corpus

LANGUAGES = ("de", "en", "es")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, corpus.generate_text(200, n, lang), lang)
        for lang in LANGUAGES
        for n in range(5)
    ]
    return language.fit_language_model(corpus.documents(spark, rows))


def collect_predictions(spark, model, texts: list) -> list[tuple]:
    predictions = language.identify_languages(
        corpus.documents(spark, texts), model
    ).orderBy("doc_id")
    return [(row.lang_pred, row.score) for row in predictions.collect()]


def test_identifies_language_of_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in corpus.load_test_documents("sf0.01")
    }
    rows = queries.document_languages(spark, dataset_folder("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_excludes_held_out_documents_from_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(40) if zlib.crc32(b"%d" % doc_id) % 5 == 0
    ]
    labels = ["de" if doc_id in held_out_ids else "en" for doc_id in range(40)]
    rows = [
        (doc_id, corpus.generate_text(50, doc_id, lang), lang)
        for doc_id, lang in enumerate(labels)
    ]
    folder = corpus.write_dataset(corpus.documents(spark, rows), tmp_path)
    assert {
        row.lang_pred for row in queries.document_languages(spark, folder).collect()
    } == {"en"}


def test_prediction_uses_full_text_and_ignores_case_and_symbols(spark, model):
    mostly_german = (
        corpus.generate_text(3000, 1) + " " + corpus.generate_text(9000, 2, "de")
    )
    uppercase_spanish = "!!! ".join(corpus.words(20, 3, "es")).upper()
    assert [
        lang
        for lang, _ in collect_predictions(
            spark, model, [mostly_german, uppercase_spanish]
        )
    ] == ["de", "es"]


def test_text_without_letters_is_undetermined(spark, model):
    texts = [None, "", "12 + 34 = 46!", "🙂 \u0301 Ⅳ ²"]
    assert collect_predictions(spark, model, texts) == [("und", 0.0)] * 4


def test_prediction_is_independent_of_other_texts_in_batch(model):
    texts = ["ü", "", "th", "ll x", "7"]
    batched = zip(*language._classify(corpus.batch(*texts), *model[1:]))
    individual = [
        next(zip(*language._classify(corpus.batch(text), *model[1:]))) for text in texts
    ]
    assert list(batched) == individual


def test_breaks_ties_by_language_name(spark):
    tied_documents = corpus.documents(spark, [(1, "abc", "zz"), (2, "abc", "aa")])
    assert collect_predictions(
        spark, language.fit_language_model(tied_documents), ["abc"]
    ) == [("aa", 0.5)]


def test_filter_drops_low_scoring_documents_and_preserves_others(spark, model):
    df = corpus.edge_case_documents(spark).filter(
        "NOT doc_id <=> -9 AND NOT doc_id <=> 6"
    )
    unseen_lang_df = corpus.documents(spark, [(50, "это придуманный текст")])
    filtered = language.filter_by_language_score(
        df.unionByName(unseen_lang_df, True), model
    )
    expected = df.filter("text RLIKE '[a-z]'")
    assert corpus.sorted_rows(filtered.collect()) == corpus.sorted_rows(
        expected.collect()
    )


def test_trains_and_predicts_on_edge_case_rows(spark, tmp_path):
    folder = corpus.write_dataset(corpus.edge_case_documents(spark), tmp_path)
    rows = queries.document_languages(spark, folder).collect()
    assert len(rows) == len(corpus.edge_case_rows())
    assert sum(row.lang_pred == "und" for row in rows) == 4


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = language.fit_language_model(corpus.documents(spark, []))
    assert collect_predictions(spark, empty_model, ["some words"]) == [("und", 0.0)]
    assert collect_predictions(spark, empty_model, []) == []


def test_rejects_too_many_languages_before_collecting(spark):
    rows = [(i, "a", f"l{i}") for i in range(language.MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="257 different labels"):
        language.fit_language_model(corpus.documents(spark, rows))
