"""Toxicity: a small convolutional text classifier over hashed word embeddings, trained in numpy."""

from __future__ import annotations

import copy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.llm.samples import Adam, labelled_parts, map_parts, sigmoid, sum_over_parts
from trilha.llm.words import map_texts, slices, split_words

BITS, DEPTH, FILTERS, WIDTHS = 16, 8, 6, (1, 2, 3)
STEMS = (4, 6)
BUCKETS = (1 + len(STEMS)) << BITS

NOT_LETTER = np.zeros(256, bool)
NOT_LETTER[:128] = [not chr(c).isalpha() for c in range(128)]


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each run of letters, ignoring the case of A to Z, and where each text's runs start.

    A word has one bucket of its own and one for its first 4 and its first 6 bytes, which inflected forms share.
    """
    words = split_words(data, offsets, fold_case=True, separators=NOT_LETTER)
    buckets = np.empty((len(words.hashes), 1 + len(STEMS)), np.int32)
    for column, length in enumerate((0, *STEMS)):
        hashes = words.byte_spans(words.starts, np.minimum(words.starts + length, words.ends)) if length else words.hashes
        buckets[:, column] = (hashes >> np.uint64(64 - BITS)).astype(np.int32) + (column << BITS)
    return buckets, words.first


@dataclass
class ToxicityModel:
    """Embeddings, one filter bank per width, and the output layer with its calibration."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    calibration: np.ndarray
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def responses(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Response of every filter at every word."""
        words = self.embeddings[buckets[:, 0]]
        for column in range(1, buckets.shape[1]):
            words += self.embeddings[buckets[:, column]]
        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(buckets))
        out = np.empty((len(buckets), FILTERS * len(WIDTHS)), np.float32)
        out[:] = self.biases
        for step in range(max(WIDTHS)):
            wide = [i for i, width in enumerate(WIDTHS) if width > step]
            ahead = np.zeros_like(words)
            ahead[: len(words) - step] = words[step:]
            ahead[left <= step] = 0
            out[:, wide[0] * FILTERS :] += ahead @ np.concatenate([self.filters[i][step] for i in wide], axis=1)
        return out

    def pooled(self, responses: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Highest response of each filter in each text, 0 at least."""
        out = np.zeros((len(first) - 1, responses.shape[1]), np.float32)
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            out[filled] = np.maximum(np.maximum.reduceat(responses, first[filled]), 0)
        return out

    def raw(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        buckets, first = word_buckets(data, offsets)
        return self.pooled(self.responses(buckets, first), first) @ self.output[:-1] + self.output[-1]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(self.calibration[0] * self.raw(data, offsets) + self.calibration[1])


def _new_model(counts: np.ndarray, totals: np.ndarray) -> ToxicityModel:
    """Start from each word's log odds of occurring in a toxic text, so that filters find rare words soon.

    Both arguments count texts, civil ones first: those with each bucket, and all.
    """
    rng = np.random.default_rng(5)
    odds = np.log((counts[1] + 0.5) / (totals[1] + 1)) - np.log((counts[0] + 0.5) / (totals[0] + 1))
    odds *= (counts[0] + counts[1]) / (counts[0] + counts[1] + 5)
    embeddings = rng.normal(0, 0.05, (BUCKETS, DEPTH)).astype(np.float32)
    embeddings[:, 0] = odds / 4
    filters = [rng.normal(0, 0.2, (width, DEPTH, FILTERS)).astype(np.float32) for width in WIDTHS]
    for bank in filters:
        bank[:, 0] = np.abs(bank[:, 0]) + 0.3
    output = np.full(FILTERS * len(WIDTHS) + 1, 0.1, np.float32)
    output[-1] = -2
    return ToxicityModel(embeddings, filters, np.full(FILTERS * len(WIDTHS), -0.2, np.float32), output, np.array([1.0, 0.0]))


def _train(model: ToxicityModel, buckets: np.ndarray, first: np.ndarray, toxic: np.ndarray, epochs: int, batch: int = 200) -> None:
    rng = np.random.default_rng(6)
    adam = Adam([model.embeddings, *model.filters, model.biases, model.output], 0.01)
    for _ in range(epochs):
        order = rng.permutation(len(toxic))
        for start in range(0, len(order), batch):
            texts = order[start : start + batch]
            edges = np.concatenate([[0], np.cumsum(first[texts + 1] - first[texts])])
            own = np.concatenate([buckets[first[t] : first[t + 1]] for t in texts])
            responses = model.responses(own, edges)
            pooled = model.pooled(responses, edges)
            error = ((sigmoid(pooled @ model.output[:-1] + model.output[-1]) - toxic[texts]) / len(texts)).astype(np.float32)
            slope = error[:, None] * model.output[:-1] * (pooled > 0)
            words = np.repeat(np.arange(len(texts)), np.diff(edges))
            gradients = [np.zeros_like(p) for p in adam.parameters]
            gradients[-1][:] = [*(error @ pooled), error.sum()]
            gradients[-2][:] = slope.sum(0)
            for column in range(responses.shape[1]):
                bank, f = divmod(column, FILTERS)
                hits = np.flatnonzero((responses[:, column] == pooled[words, column]) & (slope[words, column] != 0))
                text, at = np.unique(words[hits], return_index=True)
                place = hits[at]
                for step in range(WIDTHS[bank]):
                    inside = place + step < edges[text + 1]
                    word, amount = own[place[inside] + step], slope[text[inside], column]
                    gradients[1 + bank][step, :, f] += amount @ model.embeddings[word].sum(1)
                    np.add.at(gradients[0], word, (amount[:, None] * model.filters[bank][step, :, f])[:, None])
            adam.step(gradients)


def _split(part: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The texts of a part to learn from, and every fourth one for calibration."""
    held = np.arange(len(part)) % 4 == 3
    return part.filter(pa.array(~held)), part.filter(pa.array(held))


def _features(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, where each text's words start, and whether it is toxic."""
    parts = [word_buckets(data, offsets) for _, _, data, offsets in slices(texts["text"], 1 << 20)]
    buckets = np.concatenate([np.zeros((0, 1 + len(STEMS)), np.int32), *(b for b, _ in parts)])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, int), *(np.diff(edges) for _, edges in parts)]))])
    return buckets, first, texts["label"].to_numpy().astype(np.float32)


def _count_texts(part: pa.Table) -> np.ndarray:
    """Texts of each kind with each bucket, then all texts to learn from and all for calibration."""
    learn, held = _split(part)
    buckets, first, toxic = _features(learn)
    counts = np.zeros((2, BUCKETS + 2), np.int64)
    for text, kind in enumerate(toxic.astype(int)):
        counts[kind, np.unique(buckets[first[text] : first[text + 1]])] += 1
    for column, texts in ((BUCKETS, learn), (BUCKETS + 1, held)):
        counts[:, column] = np.bincount(texts["label"].to_numpy() != 0, minlength=2)
    return counts


def _train_on_parts(parts: DataFrame, model: ToxicityModel, epochs: int) -> None:
    """Train a copy of the model on each part and move the model by the mean of their changes.

    An embedding moves by the mean over the parts in which its words occur, so that rare words are learnt as well.
    """
    shared = parts.sparkSession.sparkContext.broadcast(model)
    dense = [*model.filters, model.biases, model.output]
    sizes = np.cumsum([p.size for p in dense])

    def learn(part: pa.Table) -> np.ndarray:
        own, before = copy.deepcopy(shared.value), shared.value
        buckets, first, toxic = _features(_split(part)[0])
        _train(own, buckets, first, toxic, epochs)
        met = np.zeros(BUCKETS)
        met[buckets] = 1
        changes = [np.subtract(a, b, dtype=np.float64).ravel() for a, b in zip(
            [own.embeddings, *own.filters, own.biases, own.output], [before.embeddings, *before.filters, before.biases, before.output], strict=True)]
        return np.concatenate([*changes, met, [1]])

    sums = sum_over_parts(parts, learn, (BUCKETS * (DEPTH + 1) + sizes[-1] + 1,))
    moved, rest, met = np.split(sums[:-1], [BUCKETS * DEPTH, BUCKETS * DEPTH + sizes[-1]])
    model.embeddings += (moved.reshape(BUCKETS, DEPTH) / np.maximum(met, 1)[:, None]).astype(np.float32)
    for parameter, change in zip(dense, np.split(rest / sums[-1], sizes[:-1]), strict=True):
        parameter += change.reshape(parameter.shape).astype(np.float32)


def _held_scores(parts: DataFrame, model: ToxicityModel) -> pa.Table:
    """How many calibration texts have about the same raw score, and its mean, by label and language."""
    shared = parts.sparkSession.sparkContext.broadcast(model)

    def run(part: pa.Table) -> pa.Table:
        held = _split(part)[1]
        raw = np.concatenate([np.zeros(0), *(shared.value.raw(data, offsets) for _, _, data, offsets in slices(held["text"], 1 << 20))])
        return pa.table({"raw": raw, "label": held["label"], "lang": held["lang"].cast(pa.string())})

    return map_parts(parts, run, "raw double, label int, lang string").groupBy(
        F.round("raw", 3), "label", "lang").agg(F.avg("raw").alias("raw"), F.count("*").alias("count")).orderBy("raw", "label", "lang").toArrow()


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 8000, epochs: int = 6, rounds: int = 3) -> ToxicityModel:
    """Fit on all labelled documents; every fourth of them sets the calibration and thresholds.

    Tasks train on parts of about `rows` documents. With several parts, their models are averaged in each of `rounds`,
    which share the epochs. A language's threshold is the score that gives the best F1 among its calibration texts;
    languages with fewer than 20 toxic ones share a common threshold. Without labels of both kinds every score is 0.
    """
    parts = labelled_parts(docs, labels, "toxic", rows, carry=("lang",))
    counts = sum_over_parts(parts, _count_texts, (2, BUCKETS + 2))
    if not counts[:, BUCKETS:].all():
        model = _new_model(np.zeros((2, BUCKETS)), np.zeros(2))
        model.calibration[:] = 0, -40
        return model
    model = _new_model(counts[:, :BUCKETS], counts[:, BUCKETS])
    rounds = min(rounds, epochs) if counts[:, BUCKETS:].sum() > rows else 1
    for done in range(rounds):
        _train_on_parts(parts, model, (done + 1) * epochs // rounds - done * epochs // rounds)

    held = _held_scores(parts, model)
    raw, truth, times = (held[c].to_numpy().astype(float) for c in ("raw", "label", "count"))
    toxic = (truth * times).sum()
    smooth = np.where(truth > 0, 1 - 1 / (toxic + 2), 1 / (times.sum() - toxic + 2))
    adam = Adam([model.calibration], 0.02)
    for _ in range(600):
        error = times * (sigmoid(model.calibration[0] * raw + model.calibration[1]) - smooth) / times.sum()
        adam.step([np.array([error @ raw, error.sum()])])
    scores = sigmoid(model.calibration[0] * raw + model.calibration[1])
    languages = np.array(held["lang"].to_pylist(), object)
    model.thresholds = {None: _best_threshold(scores, truth, times)}
    for language in {x for x in languages if x is not None}:
        own = languages == language
        if (truth * times)[own].sum() >= 20:
            model.thresholds[language] = _best_threshold(scores[own], truth[own], times[own])
    return model


def _best_threshold(scores: np.ndarray, truth: np.ndarray, times: np.ndarray) -> float:
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum((truth * times)[order])
    best = int(np.argmax(2 * hits / (np.cumsum(times[order]) + hits[-1])))
    following = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((scores[order[best]] + following) / 2)


def score_toxicity(docs: DataFrame, model: ToxicityModel, carry: tuple[str, ...] = ("doc_id", "lang")) -> DataFrame:
    """One row per document: the carried columns, `score` (0 to 1) and `flagged` by its language's threshold.

    Only the text decides the score. Null and empty texts get the score of a text without any signal;
    documents without a known language use the common threshold; repeated rows are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = map_texts(docs, {"score": pa.float64()}, lambda data, offsets: (shared.value.score(data, offsets),),
                       carry=tuple(dict.fromkeys([*carry, "lang"])))
    threshold = F.lit(model.thresholds.get(None, 0.5))
    for language, value in model.thresholds.items():
        if language is not None:
            threshold = F.when(F.col("lang") == language, value).otherwise(threshold)
    return scored.withColumn("flagged", F.col("score") >= threshold)
