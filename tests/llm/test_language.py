"""Tests for language identification on held-out text."""

import zlib

import pytest

from ownershift import InvalidArgument
from ownershift.llm import queries
from ownershift.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import bag, collect_rows, read_stored_rows

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 60, LANGUAGES[n % 4]), LANGUAGES[n % 4], "web")
        for n in range(400)
    ]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_documents=200)


def test_model_has_family_and_language_level_classifiers(model):
    assert model.families.classes == ["germanic", "romance"]
    languages_by_family = {
        family: classifier.classes for family, classifier in model.languages.items()
    }
    assert languages_by_family == {"germanic": ["de", "en"], "romance": ["es", "fr"]}


def test_short_unseen_texts_are_identified(model):
    cases = [
        (generate_text(1000 + n, 4, lang), lang)
        for n in range(100)
        for lang in LANGUAGES
    ]
    assert sum(model.predict(text)[0] == lang for text, lang in cases) >= 0.98 * len(
        cases
    )


def test_prediction_uses_full_text_and_scores_unknown_script_low(model):
    assert (
        model.predict(f"{generate_text(1, 30, 'fr')} {generate_text(2, 5000, 'de')}")[0]
        == "de"
    )
    assert (
        model.predict("Это совсем другой язык")[1]
        < 0.2
        < 0.9
        < model.predict(generate_text(3, 50))[1]
    )


def test_three_language_family_trains_three_one_vs_one_classifiers(labelled):
    model = train_language_model(labelled, families={"most": ("en", "de", "fr")})
    assert model.languages["most"].weights.shape[1] == 3
    assert [
        model.predict(generate_text(999, 30, lang))[0] for lang in LANGUAGES
    ] == LANGUAGES


def test_classifies_edge_case_rows_and_preserves_columns(spark, model):
    docs = create_edge_case_documents(spark)
    predictions = collect_rows(identify_languages(docs, train_language_model(docs)))
    undetermined = {
        row["doc_id"]: row["score"] for row in predictions if row["lang_pred"] == "und"
    }
    assert len(predictions) == len(EDGE_CASE_ROWS) and undetermined == {
        1: 0,
        2: 0,
        3: 0,
    }
    assert all(
        0 <= row["score"] <= 1 and row["result"] == "own result" for row in predictions
    )
    unambiguous_df = docs.where("doc_id IS NULL OR doc_id NOT IN (4, 5, 7, 8)")
    assert bag(filter_by_language_score(unambiguous_df, model)) == bag(
        unambiguous_df.where("length(text) > 10")
    )


def test_unlabelled_training_data_yields_undetermined_language(spark, labelled):
    assert train_language_model(documents(spark, [(1, "text")])).predict("text") == (
        "und",
        0,
    )
    with pytest.raises(InvalidArgument):
        train_language_model(labelled, max_documents=3)


def test_query_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(sample_dir, "documents")
    }
    held_out = [
        row for row in queries.language_id(spark, sample_dir).collect() if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 3 == 1
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.99 * len(
        held_out
    )
