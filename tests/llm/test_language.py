"""Test language identification. All languages and texts are synthetic."""

import random

import numpy as np
import pytest

from feedsync.llm import queries, ragged
from feedsync.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import collect_column, make_documents, generate_prose, sample

SYLLABLES = {"aa": "ka lo mi ne tu", "bb": "sch wer gud bry of", "cc": "ка ло ми не ту"}


def generate_text(language: str, n_words: int, seed: int = 0) -> str:
    return generate_prose(random.Random(seed), n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    labels = list(SYLLABLES) * 5
    texts = [generate_text(label, 100, seed) for seed, label in enumerate(labels, 1)]
    docs = make_documents(
        spark, [*texts, "unlabelled", None], lang=[*labels, None, "wordless"]
    )
    return train_language_model(docs)


@pytest.mark.parametrize("penalty", [1, 6, 500])
def test_path_scores_match_reference_viterbi(penalty):
    bounds = ragged.sizes_to_bounds([0, 1, 2, 64, 65, 0, 700])
    scores = np.random.default_rng(0).integers(-5, 1, (3, bounds[-1]), np.int32)
    labels = viterbi_decode(scores, bounds, penalty)
    for start, end in zip(bounds, bounds[1:]):
        best_scores, path = np.zeros(3), labels[start:end]
        for position in range(start, end):
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty)
                + scores[:, position]
            )
        n_switches = np.count_nonzero(np.diff(path))
        assert (
            scores[path, np.arange(start, end)].sum() - penalty * n_switches
            == best_scores.max()
        )


def test_segments_multilingual_text_into_spans(spark, model):
    segments = [
        generate_text("aa", 40),
        generate_text("bb", 12),
        generate_text("cc", 1),
        generate_text("aa", 30),
    ]
    text = "😀 " + " ".join(segments)
    (row,) = identify_languages(make_documents(spark, [text]), model).collect()
    assert [span.lang for span in row.spans] == ["aa", "bb", "cc", "aa"]
    assert [text[span.start : span.end] + "." for span in row.spans] == segments
    assert row.lang_pred == "aa" and 0.6 < row.score < 0.9


def test_switch_penalty_controls_single_word_spans(spark, model):
    docs = make_documents(
        spark, [f"{generate_text('aa', 9)} of {generate_text('aa', 9)}"]
    )
    results = [
        collect_column(identify_languages(docs, model, switch_penalty=p), "spans")
        for p in (1, 50)
    ]
    assert [len(spans) for (spans,) in results] == [3, 1]


def test_falls_back_to_script_for_unseen_letters(spark, model):
    rows = sorted(
        identify_languages(make_documents(spark, ["щъ эюя", "λόγος"]), model).collect()
    )
    assert (rows[0].lang_pred, rows[0].score) == ("cc", 1)
    assert (rows[1].lang_pred, rows[1].score) == ("aa", 0)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    long_text = f"{generate_text('aa', 40_000)} {generate_text('bb', 60_000)}"
    texts = [None, "", "12 + 3 😀", "kalo", "́", "kálo", long_text]
    labelled_df = identify_languages(make_documents(spark, texts), model)
    assert model.languages == ("aa", "bb", "cc")
    assert collect_column(labelled_df, "lang_pred") == [
        "und",
        "und",
        "und",
        "aa",
        "und",
        "aa",
        "bb",
    ]
    assert collect_column(labelled_df, "score")[:3] == [0, 0, 0]


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = train_language_model(make_documents(spark, []))
    assert collect_column(
        identify_languages(make_documents(spark, ["word"]), empty_model), "lang_pred"
    ) == ["und"]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions = (
        queries.language_labels(spark, sample_dir).toPandas().merge(sample(sample_dir))
    )
    held_out = predictions[predictions.held_out]
    assert (
        0.25 < len(held_out) / len(predictions) < 0.4
        and predictions.score.between(0, 1).all()
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.99
