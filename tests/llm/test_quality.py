"""Test the weakly supervised quality classifier. All texts, including the corrupted ones, are synthetic."""

import random

import numpy as np
import pytest

from feedsync.llm import queries
from feedsync.llm.quality import fit_label_model, score_quality, train_quality_model
from tests.llm.corpus import collect_column, make_documents, generate_prose, sample

TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!!" for word in words),
    lambda words: " ".join(f"{word} >>" for word in words),
    lambda words: " ".join(words[:2] * 40),
]


def make_labelled_corpus(seed: int, count: int) -> tuple[list[str], list[bool]]:
    rng = random.Random(seed)
    texts = [generate_prose(rng, rng.randint(20, 200)) for _ in range(count)]
    labels = [i % 5 > 0 for i in range(count)]
    return [
        t if is_clean else rng.choice(TEXT_CORRUPTIONS)(t.split())
        for t, is_clean in zip(texts, labels)
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        make_documents(spark, [*make_labelled_corpus(0, 600)[0], None]),
        training_texts=300,
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([[0.95, 0.9, 0.99, 0.7, 0.55], [0.9, 0.6, 0.5, 0.8, 0.55]])
    labels = np.where(rng.random(50_000) < 0.7, 1, -1)[:, None]
    is_correct = rng.random((50_000, 5)) < np.where(labels > 0, *accuracies)
    votes = np.where(is_correct, labels, -labels) * (rng.random((50_000, 5)) < 0.8)
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    model_preds = label_model.posteriors(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert np.mean(model_preds == (labels[:, 0] > 0)) > np.mean(
        majority_preds == (labels[:, 0] > 0)
    )


def test_classifies_unseen_clean_and_corrupted_texts(spark, model):
    texts, labels = make_labelled_corpus(1, 300)
    assert (
        collect_column(score_quality(make_documents(spark, texts), model), "keep")
        == labels
    )


def test_score_depends_only_on_full_text(spark, model):
    clean_text = generate_prose(random.Random(2), 2_000)
    texts = [
        None,
        "",
        " \n",
        clean_text,
        f"{clean_text} {'BUY!!! ' * 100_000}",
        clean_text,
    ]
    scores = collect_column(score_quality(make_documents(spark, texts), model), "score")
    assert scores[:3] == [0, 0, 0] and scores[4] < 0.5 < scores[3] == scores[5]


@pytest.mark.parametrize("n_texts", [0, 1, 50])
def test_model_trained_without_negatives_keeps_clean_texts(spark, n_texts):
    texts = [generate_prose(random.Random(seed), 60) for seed in range(n_texts + 3)]
    trained_model = train_quality_model(make_documents(spark, texts[:n_texts]))
    assert all(
        collect_column(
            score_quality(make_documents(spark, texts), trained_model), "keep"
        )
    )


def test_sample_corpus_predictions_match_held_out_labels(spark, sample_dir):
    predictions = (
        queries.quality_scores(spark, sample_dir)
        .toPandas()
        .merge(sample(sample_dir, "labels"))
    )
    keep_rates = predictions.groupby("quality").keep.mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
