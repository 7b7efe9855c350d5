"""Tests for language identification on held-out documents and synthetic languages."""

import random
import zlib

import pytest
from pyspark.sql.functions import lit

from roomtone.llm import queries
from roomtone.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, sample_table
from tests.support import make_df, get_physical_plan, rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Three closely related languages that differ by one syllable, plus an unrelated one.
SYLLABLES = {
    "da": "ha lo ne ti sæ",
    "nb": "ha lo ne ti kj",
    "sv": "ha lo ne ti ör",
    "xx": "qu wz yb mu",
}


def generate_text(language: str, seed: int, num_words: int = 25) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def training(spark):
    data = [
        (seed, generate_text(code, seed), code)
        for code in SYLLABLES
        for seed in range(40)
    ]
    edge_cases = [
        (None, None, "da"),
        (1, "", "da"),
        (2, "123", "sv"),
        (3, generate_text("xx", 3), None),
    ]
    return make_df(spark, [*data, *edge_cases, data[0]], LABELLED_SCHEMA).withColumn(
        "draw", lit("extra")
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training, rows_per_language=30)


def test_query_accuracy_on_held_out_documents(spark, data_dir):
    labels = dict(sample_table(data_dir, "documents", "doc_id", "lang"))
    predictions = rows(queries.document_languages(spark, data_dir))
    assert len(predictions) == len(labels) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert all(
        held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        for i, held_out, *_ in predictions
    )
    correct = [
        labels[doc_id] == language
        for doc_id, held_out, language, _ in predictions
        if held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_dedicated_classifiers_distinguish_related_languages(spark, model):
    assert model.among_families.groups == (("da", "nb", "sv"), ("xx",))
    assert len(model.weights) == 1 + 3

    data = [
        (seed, generate_text(code, seed), code)
        for code in SYLLABLES
        for seed in range(100, 120)
    ]
    mixed_language_row = (
        0,
        f"{generate_text('xx', 1, 300)} {generate_text('sv', 1, 30_000).upper()}",
        "sv",
    )
    predictions_df = identify_languages(
        make_df(spark, [*data, mixed_language_row], LABELLED_SCHEMA), model
    )
    assert "Exchange" not in get_physical_plan(predictions_df)
    assert all(
        label == predicted
        for label, predicted in rows(predictions_df, "lang", "lang_pred")
    )


def test_model_is_independent_of_partitioning(training, model):
    refit_model = fit_languages(training.repartition(5), rows_per_language=30)
    assert (refit_model.weights == model.weights).all()


def test_only_texts_without_letters_are_undetermined(spark, model):
    data = [*EDGE_CASE_DOCUMENTS, (1, "12 + 3 😀"), (2, "漢")]
    predictions = rows(
        identify_languages(documents(spark, data), model), "text", "lang_pred", "score"
    )
    assert len(predictions) == len(data)
    undetermined = {
        (text, score) for text, language, score in predictions if language == "und"
    }
    assert undetermined == {(text, 0.0) for text in (None, "", " \t\n", "12 + 3 😀")}


def test_filter_drops_non_alphabetic_and_unknown_language_texts(spark, model):
    docs_df = documents(
        spark,
        [(1, generate_text("nb", 500)), (2, None), (3, "42"), (4, "совсем другое")],
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and rows(filtered_df, "doc_id") == [
        (1,)
    ]


@pytest.mark.parametrize(
    ("data", "expected"), [([], "und"), ([(1, "hej", "da")], "da")]
)
def test_handles_empty_and_single_language_training_data(spark, data, expected):
    model = fit_languages(make_df(spark, data, LABELLED_SCHEMA))
    for input_rows, expected_rows in [([(1, "hi")], [(expected,)]), ([], [])]:
        assert (
            rows(identify_languages(documents(spark, input_rows), model), "lang_pred")
            == expected_rows
        )
