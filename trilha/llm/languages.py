"""Language identification with string kernels.

Two texts are alike as far as they hold the same runs of two to four bytes, whatever their number. Texts are
compared with a fixed set of landmark texts only (the Nyström approximation of the kernel), and kernel ridge
regression, one language against the rest, turns these comparisons into a score for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.llm.words import map_texts, slices, sums

RUNS = (2, 3, 4)
BITS = 18
WINDOW = 1 << 18
UNKNOWN = "und"
MAX_LANGUAGES = 500

_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]


def runs_present(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each text the hashes of all runs in it, sorted and without repeats.

    A to Z count as a to z, and other ASCII characters than letters as spaces.
    """
    present = np.zeros(1 << BITS, bool)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        for at in range(start, end, WINDOW):
            codes = _FOLD[data[at : min(end, at + WINDOW + RUNS[-1] - 1)]]
            code = codes
            for size in range(2, RUNS[-1] + 1):
                code = (code[:-1] << np.uint32(8)) | codes[size - 1 :]
                if size in RUNS:
                    present[((code + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(32 - BITS)] = True
        found = np.flatnonzero(present)
        present[found] = False
        yield found


@dataclass
class LanguageModel:
    """Presence of runs in the landmarks, and the weights that lead from kernel values to languages."""

    languages: np.ndarray
    row_of_run: np.ndarray
    presence: np.ndarray
    sizes: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def kernel(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Shared runs of each text (row) and each landmark (column), relative to both their numbers of runs."""
        out = np.zeros((len(offsets) - 1, len(self.sizes)), np.float32)
        for text, runs in enumerate(runs_present(data, offsets)):
            rows = self.row_of_run[runs]
            rows = rows[rows >= 0]
            out[text] = np.ones(len(rows), np.float32) @ self.presence[rows] / np.sqrt(max(len(runs), 1))
        return out / np.sqrt(self.sizes)

    def project(self, kernel: np.ndarray) -> np.ndarray:
        """Kernel values as features whose products approximate the kernel, scaled to length one."""
        out = kernel @ self.features
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) of each text; texts without a letter are of unknown language."""
        language, score = np.full(len(offsets) - 1, UNKNOWN, object), np.zeros(len(offsets) - 1)
        spelt = sums(_ASCII_LETTER[data], offsets) > 0
        for text in np.flatnonzero(~spelt):
            spelt[text] = any(map(str.isalpha, data[offsets[text] : offsets[text + 1]].tobytes().decode()))
        if len(self.languages) and spelt.any():
            values = self.project(self.kernel(data, offsets)) @ self.weights
            language[spelt] = self.languages[values.argmax(1)][spelt]
            score[spelt] = np.clip(values.max(1), 0, 1)[spelt]
        return language, score


def _sample(docs: DataFrame, rows: int) -> pa.Table:
    """Different texts with their languages, about as many of each language, `rows` at most."""
    known = docs.where("lang is not null and text is not null")
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    if not counts:
        return pa.table({"text": pa.array([], pa.string()), "lang": pa.array([], pa.string())})
    shares = docs.sparkSession.createDataFrame([(r["lang"], 1.5 * rows / len(counts) / r["count"]) for r in counts], "lang string, _share double")
    place = F.xxhash64("doc_id", "text")
    return (
        known.select("doc_id", "text", "lang").join(F.broadcast(shares), "lang")
        .where(place / 2.0**64 + 0.5 < F.col("_share"))
        .groupBy("text").agg(F.min("lang").alias("lang"), F.min(place).alias("_place"))
        .orderBy("_place", "text").limit(rows).select("text", "lang").toArrow()
    )


def fit_languages(docs: DataFrame, rows: int = 4000, landmarks: int = 128, ridge: float = 0.1) -> LanguageModel:
    """Learn from at most `rows` documents (doc_id, text, lang), evenly of the 500 most frequent languages.

    `landmarks` of them, of each language those of the most usual size, are what all texts are compared with;
    there should be several for each language.
    """
    sample = _sample(docs, rows)
    texts, names = sample["text"], np.array(sample["lang"].to_pylist(), object)
    languages, label = np.unique(names.astype(str), return_inverse=True)
    runs = [found for _, _, data, offsets in slices(texts) for found in runs_present(data, offsets)]
    sizes = np.array([len(found) for found in runs])
    usual = np.array([np.median(sizes[label == i]) for i in range(len(languages))])
    order = np.argsort(np.abs(sizes - usual[label]), kind="stable") if len(runs) else np.zeros(0, int)
    rank = np.zeros(len(order), int)
    for i in range(len(languages)):
        own = order[label[order] == i]
        rank[own] = np.arange(len(own))
    chosen = np.lexsort((label, rank))[:landmarks]
    chosen = chosen[sizes[chosen] > 0] if len(chosen) else chosen

    known = np.unique(np.concatenate([np.zeros(0, int), *(runs[i] for i in chosen)]))
    row_of_run = np.full(1 << BITS, -1, np.int32)
    row_of_run[known] = np.arange(len(known))
    presence = np.zeros((len(known), len(chosen)), np.float32)
    for column, i in enumerate(chosen):
        presence[row_of_run[runs[i]], column] = 1
    if not len(chosen):
        return LanguageModel(languages[:0], row_of_run, presence, np.ones(0), np.zeros((0, 0)), np.zeros((0, 0)))
    among = presence.T @ presence / np.sqrt(np.outer(sizes[chosen], sizes[chosen]))
    values, vectors = np.linalg.eigh(among)
    kept = values > values[-1] * 1e-5
    model = LanguageModel(languages.astype(object), row_of_run, presence, sizes[chosen], vectors[:, kept] / np.sqrt(values[kept]), np.zeros(0))
    features = model.project(np.concatenate([model.kernel(data, offsets) for _, _, data, offsets in slices(texts)]))
    targets = (label[:, None] == np.arange(len(languages))).astype(float)
    model.weights = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the carried columns, `lang_pred` and its `score` from 0 to 1.

    Only the whole text decides. Null texts and texts without a letter give 'und' with score 0, as does every text if
    nothing was learned; repeated rows are treated alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, {"lang_pred": pa.string(), "score": pa.float64()}, lambda data, offsets: shared.value.predict(data, offsets), carry=carry)
