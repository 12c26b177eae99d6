"""Quality rules: fixed thresholds on text statistics and on a calibrated quality classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trilha.llm.hashed_text import SIZE, FeatureMatrix, linear_scores
from trilha.llm.samples import Adam, fit_in_task, labelled_rows, sigmoid
from trilha.llm.words import IS_SPACE, filter_texts, map_texts, split_words, sums

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIN_WORDS, MAX_REPEATED_PERCENT, MIN_PROBABILITY = 50, 50, 0.5

FIELDS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
          "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "quality_probability": pa.float64(), "kept": pa.bool_()}


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression over hashed n-grams: probability = sigmoid(slope * score + offset)."""

    weights: np.ndarray
    slope: float
    offset: float


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 5000, steps: int = 80) -> QualityModel:
    """Fit on at most `rows` labelled documents; every fifth of them only calibrates the probabilities.

    Without labelled rows of both kinds the probability is 1 for every text, so only the fixed rules act.
    """
    return fit_in_task(labelled_rows(docs, labels, "quality", rows), lambda sample: _fit(sample, steps))


def _fit(sample: pa.Table, steps: int) -> QualityModel:
    good = sample["label"].to_numpy().astype(float)
    if len(np.unique(good)) < 2:
        return QualityModel(np.zeros(SIZE, np.float32), 0.0, 40.0)
    features = FeatureMatrix(sample["text"])
    held = np.arange(len(good)) % 5 == 4
    weights, bias = np.zeros(SIZE), np.zeros(1)
    adam = Adam([weights, bias], 0.3)
    for _ in range(steps):
        error = np.where(held, 0, sigmoid(features.dot(weights) + bias) - good) / max(1, (~held).sum())
        adam.step([features.gradient(error) + 1e-7 * weights, error.sum(keepdims=True)])
    score = features.dot(weights)
    if len(np.unique(good[held])) < 2:
        held[:] = True
    platt = np.array([1.0, bias[0]])
    adam = Adam([platt], 0.05)
    smooth = np.where(good > 0, 1 - 1 / (good[held].sum() + 2), 1 / ((1 - good[held]).sum() + 2))[held]
    for _ in range(400):
        error = (sigmoid(platt[0] * score[held] + platt[1]) - smooth) / held.sum()
        adam.step([np.array([error @ score[held], error.sum()])])
    return QualityModel(weights.astype(np.float32), float(platt[0]), float(platt[1]))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per text: words, code points in words, symbols, repeated lines, words in repeated 3-word windows."""
    words = split_words(data, offsets)
    letters = sums(~IS_SPACE[data] & ((data & 0xC0) != 0x80), offsets)

    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    starts, ends = cuts[:-1], cuts[1:] - (data[cuts[1:] - 1] == 10)
    texts = np.searchsorted(offsets, starts, "right") - 1
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, texts = starts[filled], ends[filled], texts[filled]
    lines = words.byte_spans(starts, ends) + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, firsts = np.unique(lines, return_index=True)
    again = np.bincount(texts, minlength=len(offsets) - 1) - np.bincount(texts[firsts], minlength=len(offsets) - 1)

    at, windows = words.shingles(3, short=False)
    owner = np.searchsorted(words.first, at, "right") - 1
    at = at[repeated(windows + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))]
    covered = np.zeros(len(words.hashes), bool)
    for step in range(3):
        covered[at + step] = True
    return words.counts, letters, sums(SYMBOLS[data], offsets), again, sums(covered, words.first)


def judge(model: QualityModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The values of FIELDS for texts laid end to end."""
    counts, *others, repeats = text_statistics(data, offsets)
    failed = (counts < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * counts)
    probability = sigmoid(model.slope * linear_scores(data, offsets, model.weights) + model.offset)
    return counts, *others, repeats, failed, probability, ~failed & (probability >= MIN_PROBABILITY)


def apply_quality_rules(docs: DataFrame, model: QualityModel, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document with its statistics, calibrated quality probability and verdict.

    A document is kept if it has at least 50 words, at most half of them in repeated 3-word
    windows, and a quality probability of at least 0.5. Null and empty texts have no words and are
    rejected; repeated rows get the same verdict; a carried column named like an output gives way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, FIELDS, lambda data, offsets: judge(shared.value, data, offsets), carry=carry)


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that the quality rules keep, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, lambda data, offsets: judge(shared.value, data, offsets)[-1])
