"""Tests for language identification: held-out accuracy, mixed-language text and Viterbi decoding."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.language import (
    decode_language_spans,
    fit_language_model,
    filter_by_language,
)
from tests.helpers import row_multiset, make_df, listed
from tests.llm.corpus import documents, edge_case_rows, stored, with_conflicting_columns

ENGLISH_TEXT = (
    "the weather is fine and the children are playing in the garden with their friends"
)
GERMAN_TEXT = (
    "das Wetter ist schön und die Kinder spielen mit ihren Freunden draußen im Garten"
)
RUSSIAN_TEXT = "сегодня хорошая погода и дети играют в саду"


def make_labelled_df(rows):
    return with_conflicting_columns(make_df("lang string, text string", rows))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", ENGLISH_TEXT),
        ("en", ENGLISH_TEXT),
        ("de", GERMAN_TEXT),
        ("ru", RUSSIAN_TEXT),
    ]
    return fit_language_model(
        make_labelled_df([*rows, (None, "unlabelled"), ("fr", None), ("xx", "123")])
    )


def identify_languages(model, texts):
    rows = documents(enumerate(texts)).select("doc_id", model.identify()).collect()
    return [prediction for _, prediction in sorted(rows)]


def test_viterbi_matches_exhaustive_search():
    def score_path(path, offset):
        return scores[path, range(offset, offset + len(path))].sum() - np.count_nonzero(
            np.diff(path)
        )

    bounds = np.cumsum([0, 5, 0, 1, 7, 7, 3, 0])
    scores = np.random.default_rng(0).normal(size=(3, bounds[-1]))
    span_starts, span_languages = decode_language_spans(scores, bounds, penalty=1.0)
    path = np.repeat(span_languages, np.diff(span_starts, append=bounds[-1]))
    for start, end in zip(bounds, bounds[1:]):
        best_score = max(
            score_path(list(candidate), start)
            for candidate in product(range(3), repeat=end - start)
        )
        assert score_path(path[start:end], start) == pytest.approx(best_score)


def test_splits_spans_at_language_and_script_changes(model):
    text = f"🙂 {ENGLISH_TEXT}. {GERMAN_TEXT}: {GERMAN_TEXT} да!"
    (prediction,) = identify_languages(model, [text])
    assert [(span.lang, text[span.start : span.end]) for span in prediction.spans] == [
        ("en", ENGLISH_TEXT),
        ("de", f"{GERMAN_TEXT}: {GERMAN_TEXT}"),
        ("ru", "да"),
    ]
    assert prediction.lang == "de" and 0.6 < prediction.score < 0.7


def test_switch_penalty_prevents_split_on_single_foreign_word(model):
    (prediction,) = identify_languages(model, [f"{ENGLISH_TEXT} ist {ENGLISH_TEXT}"])
    assert [span.lang for span in prediction.spans] == ["en"]


def test_handles_texts_without_known_letters(model):
    assert model.languages == ["en", "de", "ru"]
    predictions = identify_languages(model, [None, "", "12 ?! ́", "漢字", "é"])
    assert [prediction[:2] for prediction in predictions[:4]] == [
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("en", 0),
    ]
    assert predictions[4].spans[0][1:] == (0, 2)


def test_filters_edge_case_rows_independently(model):
    rows = [
        *edge_case_rows()[:3],
        *[(None, GERMAN_TEXT)] * 2,
        (1, f"{RUSSIAN_TEXT} " * 5000),
        (2, "漢字 a"),
    ]
    input_df = documents(rows)
    filtered_df = filter_by_language(input_df, model)
    assert filtered_df.columns == input_df.columns and row_multiset(
        filtered_df, "doc_id"
    ) == {(None,): 2, (1,): 1}
    assert filter_by_language(documents([]), model).collect() == []


def test_model_without_training_data_predicts_undetermined():
    assert identify_languages(
        fit_language_model(make_labelled_df([])), [ENGLISH_TEXT]
    ) == [("und", 0, [])]


def test_held_out_documents_are_identified(spark, data_dir):
    true_labels = dict(stored(data_dir, "documents", "doc_id lang"))
    predictions = listed(
        queries.document_languages(spark, data_dir), "doc_id held_out lang_pred score"
    )
    assert len(predictions) == len(true_labels) and all(
        0 <= row[3] <= 1 for row in predictions
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in predictions
    )
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.98
    )
