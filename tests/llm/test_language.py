"""Test language identification against a naive greedy parser and on held-out documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cityreach.llm.language import (
    drop_unidentified,
    predict_language,
    train_language_model,
)
from cityreach.llm.queries import document_languages
from cityreach.llm.suffix_automaton import build_automaton, count_phrases
from tests.llm.support import (
    SYLLABLES,
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    create_df,
    collect_sorted,
)
from tests.support import read_table


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(deadline=None, database=None)
@given(
    st.text("abé ", max_size=80),
    st.lists(st.text("abcé ", min_size=1, max_size=40), min_size=1, max_size=5),
)
def test_automaton_finds_longest_matches(reference, texts):
    texts = sorted((text.encode() for text in texts), key=len, reverse=True)
    bytes_by_position = [
        np.array([text[i] for text in texts if len(text) > i], np.uint8)
        for i in range(len(texts[0]))
    ]
    actual = count_phrases(build_automaton(reference.encode()), bytes_by_position)
    assert actual.tolist() == [
        count_greedy_phrases(text, reference.encode()) for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labelled_rows = [
        (doc_id, random_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate(["aa"] * 60 + ["bb", "cc"] * 4)
    ]
    return train_language_model(
        documents(spark, labelled_rows + edge_case_rows()),
        sample_documents=20,
        reference_bytes=8000,
    )


def predict_languages(spark, model, texts):
    texts_df = create_df(spark, "text string", [(text,) for text in texts])
    return [
        row[0]
        for row in texts_df.select(predict_language(col("text"), model)).collect()
    ]


def test_identifies_held_out_documents(spark, sample_dir):
    predictions = (
        document_languages(spark, sample_dir)
        .toPandas()
        .merge(read_table(sample_dir, "documents"))
    )
    held_out = predictions[predictions.held_out]
    assert len(predictions) == 1000 and 200 < len(held_out) < 300
    assert (held_out.lang_pred == held_out.lang).groupby(
        held_out.lang
    ).mean().min() > 0.95
    assert predictions.score.between(0, 1).all()


def test_identifies_short_texts_in_rare_languages(spark, model):
    rng = random.Random(2)
    labels = list(SYLLABLES) * 20
    predictions = predict_languages(
        spark, model, [random_text(rng, 3, lang).upper() for lang in labels]
    )
    assert [prediction.lang_pred for prediction in predictions] == labels


def test_prediction_uses_full_text_not_prefix(spark, model):
    rng = random.Random(3)
    assert (
        predict_languages(
            spark, model, [random_text(rng, 100_000) + random_text(rng, 250_000, "cc")]
        )[0].lang_pred
        == "cc"
    )


def test_texts_without_letters_are_undetermined_and_unseen_languages_score_low(
    spark, model
):
    *no_letter_predictions, unseen_prediction = predict_languages(
        spark, model, [None, "", " \n", "12 + 3 = 😀", "совсем другой язык"]
    )
    assert {tuple(prediction) for prediction in no_letter_predictions} == {
        ("und", 0.0, None)
    }
    assert unseen_prediction.lang_pred in SYLLABLES and unseen_prediction.score < 0.05


def test_filter_preserves_edge_case_rows_with_prose(spark, model):
    docs = documents(spark, edge_case_rows())
    assert collect_sorted(drop_unidentified(docs, model)) == sort_rows(
        row for row in collect_sorted(docs) if len(row[1] or "") > 100
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "kaki kuta", "yy"), (2, "kaki kuta", "xx")])
    )
    assert predict_languages(spark, tied_model, ["kuta"])[0][:2] == ("xx", 0.5)


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    assert (
        predict_languages(spark, train_language_model(documents(spark, [])), ["kaki"])[
            0
        ].lang_pred
        == "und"
    )


def test_filter_keeps_prose_in_unlabelled_corpus(spark):
    docs = documents(spark, [(1, "kaki kuta"), (2, "12 + 3"), (3, None)])
    assert collect_sorted(
        drop_unidentified(docs, train_language_model(docs)).select("doc_id")
    ) == [(1,)]


def test_model_size_is_bounded(spark, model):
    assert model.phrase_bits.max() <= np.log2(8000)
    assert max(automaton.nbytes for automaton in model.automata.value) < 40 * 8000
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(documents(spark, edge_case_rows()), max_languages=2)
