"""Graded quality: cumulative-link regression over hashed n-grams with ordered thresholds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trilha.llm.hashed_text import SIZE, FeatureMatrix, linear_scores
from trilha.llm.samples import Adam, labelled_sample, sigmoid
from trilha.llm.words import map_texts

FIELDS = {"expected_grade": pa.float64(), "tail_probability": pa.float64(), "kept": pa.bool_()}


@dataclass(frozen=True)
class GradeModel:
    """P(grade >= k) = sigmoid(score - thresholds[k - 1]); one score serves all grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k from 1 to the highest grade, one column each."""
        return sigmoid(scores[:, None] - self.thresholds)


def fit_grades(docs: DataFrame, ratings: DataFrame, grades: int, rows: int = 5000, steps: int = 150) -> GradeModel:
    """Fit on at most `rows` documents with a `grade` from 0 to grades - 1, by maximum likelihood.

    Grades outside that range and null ones are ignored. Without ratings every grade is equally likely.
    """
    sample = labelled_sample(docs, ratings.where(f"grade between 0 and {grades - 1}"), "grade", rows)
    grade = sample["label"].to_numpy().astype(int)
    weights = np.zeros(SIZE)
    above = np.array([(grade >= k).sum() + 1 for k in range(1, grades)]) / (len(grade) + 2)
    if not len(grade):
        above = 1 - np.arange(1, grades) / grades
    cuts = np.log((1 - above) / above)
    first, gaps = cuts[:1].copy(), np.log(np.maximum(np.diff(cuts), 1e-2))
    features = FeatureMatrix(sample["text"])
    adam = Adam([weights, first, gaps], 0.3)
    each = np.arange(len(grade))
    for _ in range(steps if len(grade) else 0):
        thresholds = np.cumsum(np.concatenate([first, np.exp(gaps)]))
        tail = np.ones((len(grade), grades + 1))
        tail[:, -1] = 0
        tail[:, 1:-1] = sigmoid(features.dot(weights)[:, None] - thresholds)
        low, high = tail[each, grade], tail[each, grade + 1]
        likely = np.maximum(low - high, 1e-9)
        score_slope = (low + high - 1) / len(grade)
        slopes = np.zeros((len(grade), grades + 1))
        slopes[each, grade] = low * (1 - low) / likely
        slopes[each, grade + 1] -= high * (1 - high) / likely
        threshold_slope = slopes[:, 1:-1].mean(0)
        from_here = np.cumsum(threshold_slope[::-1])[::-1]
        adam.step([features.gradient(score_slope) + 1e-7 * weights, from_here[:1], from_here[1:] * np.exp(gaps)])
    return GradeModel(weights.astype(np.float32), np.cumsum(np.concatenate([first, np.exp(gaps)])))


def grade_documents(docs: DataFrame, model: GradeModel, at_least: int, carry: tuple[str, ...] = ("doc_id",),
                    probability: float = 0.5) -> DataFrame:
    """One row per document: expected grade, P(grade >= at_least), and whether that reaches `probability`.

    Null and empty texts hold nothing to select and are never kept; their grade is the one of a text without
    evidence. Repeated rows are graded alike; a carried column named like an output gives way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(data: np.ndarray, offsets: np.ndarray) -> tuple:
        tails = shared.value.tails(linear_scores(data, offsets, shared.value.weights))
        tail = tails[:, at_least - 1]
        return tails.sum(1), tail, (tail >= probability) & (np.diff(offsets) > 0)

    return map_texts(docs, FIELDS, compute, carry=carry)
