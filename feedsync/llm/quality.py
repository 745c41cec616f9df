"""Weakly supervised text quality classifier that requires no manual labels.

Heuristic labellers vote on every document. Expectation-maximisation estimates each labeller's
accuracy from their agreement (Dawid and Skene, 1979). The resulting posteriors are soft labels for
a logistic regression on hashed features, which also scores texts on which the labellers abstain.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from feedsync.llm import ragged
from feedsync.llm.kernels import (
    map_batches,
    group_batches,
    iter_slices,
    sanitize_text,
    with_kernel_columns,
)
from feedsync.llm.text_signals import BAD, GOOD, LABELLERS, N_FEATURES, WordBatch

# Prior on labeller accuracy, weighted as ten documents: a labeller rarely flags good text and
# detects only some kinds of bad text. This keeps the classes separated in a small or clean corpus.
_ASSUMED_ACCURACIES = np.array([[0.99], [0.4]])
_ASSUMED_DOCUMENTS = 10

_TEXTS_PER_SHARD = 2_000
# The scorer's L2 regularisation strength, and its convergence tolerance on the gradient norm.
_RIDGE, _TOLERANCE = 1e-4, 1e-5


@dataclass(frozen=True)
class LabelModel:
    """Class prior for good texts, and each labeller's accuracy on good and bad texts."""

    good_share: float
    accuracies: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good | votes) for each row of votes, ignoring abstentions."""
        good_accuracy, bad_accuracy = self.accuracies
        return _logistic(
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(good_accuracy / (1 - bad_accuracy))
            + (votes == BAD) @ np.log((1 - good_accuracy) / bad_accuracy)
        )


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: np.ndarray
    intercept: float


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct vote patterns and counts."""
    model = LabelModel(0.8, _ASSUMED_ACCURACIES.repeat(votes.shape[1], axis=1))
    prev_p_good = np.inf
    while (
        np.abs((p_good := model.posteriors(votes)) - prev_p_good).max(initial=0) > 1e-7
    ):
        class_counts = np.stack([p_good, 1 - p_good]) * counts
        prev_p_good = p_good
        n_correct = np.stack(
            [class_counts[0] @ (votes == GOOD), class_counts[1] @ (votes == BAD)]
        )
        n_votes = class_counts @ np.abs(votes)
        model = LabelModel(
            (class_counts[0].sum() + 0.8 * _ASSUMED_DOCUMENTS)
            / (counts.sum() + _ASSUMED_DOCUMENTS),
            (n_correct + _ASSUMED_ACCURACIES * _ASSUMED_DOCUMENTS)
            / (n_votes + _ASSUMED_DOCUMENTS),
        )
    return model


def train_quality_model(
    docs_df: DataFrame, text_col: str = "text", training_texts: int = 20_000
) -> QualityModel:
    """Estimate labeller accuracies from all rows and fit the scorer on a sample.

    Sampling is by text hash and yields at most roughly ``training_texts`` distinct texts. Tasks
    fit one model per shard, and the weights are averaged (Mann et al., 2009). Only one count per
    vote pattern and one weight per feature are collected to the driver.
    """
    texts_df = docs_df.select(sanitize_text(text_col).alias("text"))

    def compute_votes(texts: pa.Array) -> list[pa.Array]:
        votes = WordBatch(texts).votes()
        return [
            ragged.as_lists(votes.ravel(), np.arange(len(texts) + 1) * len(LABELLERS))
        ]

    votes_df = with_kernel_columns(
        texts_df, col("text"), "votes array<tinyint>", compute_votes
    )
    vote_counts = votes_df.groupBy("votes").count().orderBy("votes").collect()
    votes = np.array([row["votes"] for row in vote_counts]).reshape(-1, len(LABELLERS))
    counts = np.array([row["count"] for row in vote_counts])
    label_model = fit_label_model(votes, counts)

    n_rows = max(int(counts.sum()), 1)
    sampled_df = texts_df.filter(pmod(xxhash64("text"), lit(n_rows)) < training_texts)
    n_shards = -(-min(n_rows, training_texts) // _TEXTS_PER_SHARD)
    train_df = sampled_df.filter(col("text").rlike(r"\S")).distinct()
    sharded_df = train_df.withColumn("shard", pmod(F.hash("text"), lit(n_shards)))

    def fit_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in group_batches(batches, ["shard"]):
            weights = _fit_scorer(*_build_training_examples(shard, label_model))
            yield pa.record_batch(
                {"feature": np.arange(len(weights)), "weight": weights}
            )

    sharded_df = sharded_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        "text"
    )
    weights_df = map_batches(sharded_df, "feature long, weight double", fit_shards)
    features, mean_weights = (
        weights_df.groupBy("feature").avg("weight").toArrow().columns
    )
    weights = np.bincount(features.to_numpy(), mean_weights.to_numpy(), N_FEATURES + 1)
    return QualityModel(label_model, weights[:-1], weights[-1])


def score_quality(
    docs_df: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``score`` (the probability that the text is good) and ``keep`` (``score >= threshold``).

    Null texts and texts with no words score 0. Texts are never truncated. Rows are scored
    independently, so duplicates are preserved and empty input gives empty output. Existing
    ``score`` and ``keep`` columns are overwritten.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        words = WordBatch(texts)
        indices, values, bounds = words.features()
        logits = (
            ragged.segment_sums(model.weights[indices] * values, bounds)
            + model.intercept
        )
        scores = np.where(words.counts > 0, _logistic(logits), 0.0).round(6)
        return [scores, scores >= threshold]

    return with_kernel_columns(
        docs_df, sanitize_text(text_col), "score double, keep boolean", score_batch
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch], label_model: LabelModel
) -> list[np.ndarray]:
    """Return the texts' sparse features (indices, values, row sizes) and soft labels."""
    parts = []
    for texts in (texts for batch in batches for texts in iter_slices(batch["text"])):
        words = WordBatch(texts)
        indices, values, bounds = words.features()
        parts.append(
            (indices, values, np.diff(bounds), label_model.posteriors(words.votes()))
        )
    return [np.concatenate(column) for column in zip(*parts)]


def _fit_scorer(
    indices: np.ndarray, values: np.ndarray, sizes: np.ndarray, soft_labels: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression using Newton's method. The last weight is the intercept."""
    bounds = ragged.sizes_to_bounds(sizes)

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return ragged.segment_sums(weights[indices] * values, bounds) + weights[-1]

    def average_features(row_weights: np.ndarray) -> np.ndarray:
        totals = np.bincount(
            indices, values * np.repeat(row_weights, sizes), N_FEATURES
        )
        return np.append(totals, row_weights.sum()) / len(sizes)

    def compute_loss(weights: np.ndarray) -> float:
        logits = compute_logits(weights)
        return np.mean(
            np.logaddexp(0, logits) - soft_labels * logits
        ) + _RIDGE / 2 * _squared_norm(weights)

    weights = np.zeros(N_FEATURES + 1)
    while True:
        probs = _logistic(compute_logits(weights))
        gradient = average_features(probs - soft_labels) + _RIDGE * weights
        if _squared_norm(gradient) < _TOLERANCE**2:
            return weights
        variance = probs * (1 - probs)
        step = _solve_conjugate_gradient(
            lambda v: average_features(variance * compute_logits(v)) + _RIDGE * v,
            gradient,
        )
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients to a relative residual of 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_sq := _squared_norm(residual)) > _squared_norm(rhs) / 100:
        product = matvec(direction)
        step_size = residual_sq / (direction * product).sum()
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + _squared_norm(residual) / residual_sq * direction
    return solution


def _squared_norm(vector: np.ndarray) -> float:
    return np.square(vector).sum()


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
