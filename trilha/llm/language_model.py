"""Language-model scoring by logistic mixing of hashed-context bit predictors.

A token is a word or the end of its text. Its hash puts it into one of 1024 classes, whose number
is predicted bit by bit, each bit from four predictors: no context, the word before, and the
endings of the two words before. Mixing weights are chosen by the bit's position, and a last table refines the
mixed prediction. Within a class, tokens have their smoothed share of the class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.llm.ordering import stored
from trilha.llm.samples import sigmoid
from trilha.llm.words import mix, slices, split_words

BITS, CONTEXTS = 10, 3
CLASSES = 1 << BITS
END = np.uint64(0x1F83D9ABFB41BD6B)
LEVELS = 33
PRIOR = 100
"""How many tokens' worth of evidence the starting weights and an unrefined level have."""
START = np.tile([0.2, *[0.4] * CONTEXTS, 0.0], (BITS, 1))
FREQUENT = 1_000_000
"""Tokens with a share of one in FREQUENT or more are at most that many; the others are joined."""


@dataclass
class Tokens:
    """Token hashes of texts laid end to end, the context of each, and where each text starts."""

    hashes: np.ndarray
    contexts: list[np.ndarray]
    edges: np.ndarray

    @property
    def classes(self) -> np.ndarray:
        return class_of(self.hashes)


def class_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).view(np.int64)


def tokenize(data: np.ndarray, offsets: np.ndarray, contexts: bool = True) -> Tokens:
    words = split_words(data, offsets, fold_case=True)
    hashes = np.insert(words.hashes, words.first[1:], END)
    edges = words.first + np.arange(len(words.first))
    if not contexts:
        return Tokens(hashes, [], edges)
    endings = np.insert(words.byte_spans.endings(words.starts, words.ends), words.first[1:], END)
    found = []
    for values, back in ((hashes, 1), (endings, 1), (mix(endings, 1), 2)):
        context = np.zeros(len(hashes), np.int64)
        context[back:] = class_of(values[: max(0, len(values) - back)])
        for start in range(back):
            at = edges[:-1] + start
            context[at[at < edges[1:]]] = 0
        found.append(context)
    return Tokens(hashes, found, edges)


def count_tokens(docs: DataFrame) -> DataFrame:
    """(token, n) over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [tokenize(data, offsets, contexts=False).hashes for _, _, data, offsets in slices(batch.column("text"))]
            tokens, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "n"])

    return docs.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def count_contexts(docs: DataFrame, fan_in: int = 64) -> np.ndarray:
    """How often each class follows each context, over all texts: CONTEXTS x 1024 x 1024.

    Every task sums its texts into one table of that fixed size; tables are added up in two steps.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CONTEXTS, CLASSES * CLASSES), np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column("text")):
                tokens = tokenize(data, offsets)
                classes = tokens.classes
                for table, context in zip(total, tokens.contexts, strict=True):
                    table += np.bincount((context << BITS) | classes, minlength=len(table))
        yield from pack(total)

    def pack(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        if total.any():
            rows = total.reshape(-1, CLASSES * 64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array([r.astype("<i8").tobytes() for r in rows])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), "<i8")
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total)), pa.array([t.tobytes() for t in total.values()])], ["part", "counts"])

    schema = "part long, counts binary"
    tables = docs.select("text").mapInArrow(count, schema).withColumn("_group", F.spark_partition_id() % fan_in)
    summed = tables.repartition("part", "_group").select("part", "counts").mapInArrow(add, schema)
    summed = summed.repartition("part").mapInArrow(add, schema).toArrow()
    out = np.zeros((CONTEXTS * CLASSES // 64, CLASSES * 64), np.int64)
    for part, counts in zip(summed["part"].to_pylist(), summed["counts"].to_pylist(), strict=True):
        out[part] += np.frombuffer(counts, "<i8")
    return out.reshape(CONTEXTS, CLASSES, CLASSES)


def bit_counts(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each context and node of the binary tree over classes: how often a 0 and a 1 followed."""
    zeros = np.zeros(classes.shape, np.float32)
    ones = np.zeros(classes.shape, np.float32)
    level = classes
    for bit in range(BITS - 1, -1, -1):
        pairs = level.reshape(*level.shape[:-1], -1, 2)
        zeros[..., 1 << bit : 2 << bit], ones[..., 1 << bit : 2 << bit] = pairs[..., 0], pairs[..., 1]
        level = pairs.sum(-1)
    return zeros, ones


def by_position(nodes: np.ndarray) -> list[np.ndarray]:
    """Values of the tree's nodes, one or two to a node, as one compact table for each bit position.

    Most positions have few nodes, so a table stays in the processor's cache while all tokens look up its position.
    """
    width = nodes.shape[-1] // CLASSES
    return [nodes[..., width << p : 2 * width << p].reshape(*nodes.shape[:-2], -1) for p in range(BITS)]


@dataclass
class BitModel:
    """Log odds of each predictor (as from `by_position`), mixing weights by bit position, and the refinement table."""

    single: list[np.ndarray]
    tables: list[np.ndarray]
    weights: np.ndarray
    refined: np.ndarray

    def log_probability(self, tokens: Tokens) -> np.ndarray:
        """Natural logarithm of the probability of each token's class."""
        classes = tokens.classes
        total = np.zeros(len(classes), np.float32)
        for position, (single, tables, weights) in enumerate(zip(self.single, self.tables, self.weights, strict=True)):
            path = classes >> (BITS - position)
            odds = single.take(path) * weights[0] + weights[-1]
            for table, context, weight in zip(tables, tokens.contexts, weights[1:-1], strict=True):
                odds += table.take((context << position) | path) * weight
            odds += self.refined[position][level_of(odds)]
            bit = (classes >> (BITS - 1 - position)) & 1
            against = np.where(bit, -odds, odds)
            total -= np.maximum(against, 0) + np.log1p(np.exp(-np.abs(against)))
        return total


def level_of(odds: np.ndarray) -> np.ndarray:
    return (np.clip(odds, -8, 8) * 2 + 16.5).astype(np.int8)


def without_own(zeros: np.ndarray, ones: np.ndarray) -> list[np.ndarray]:
    """Log odds by position as a token sees them that was counted itself: at each node first for a token whose bit is 0, then for a 1."""
    odds = np.stack([(ones + 0.4) / (np.maximum(zeros - 1, 0) + 0.4), (np.maximum(ones - 1, 0) + 0.4) / (zeros + 0.4)], -1)
    return by_position(np.log(odds).reshape(*zeros.shape[:-1], -1))


def weight_sums(inputs: np.ndarray, odds: np.ndarray, bit: np.ndarray, chance: np.ndarray) -> list[np.ndarray]:
    """Gradient and curvature of the log probability in the weights."""
    return [inputs @ (bit - chance), ((inputs * (chance * (1 - chance))) @ inputs.T).ravel()]


def level_sums(inputs: np.ndarray, odds: np.ndarray, bit: np.ndarray, chance: np.ndarray) -> list[np.ndarray]:
    """Per level the number of bits, the ones among them and their mixed probabilities."""
    level = level_of(odds).astype(np.int64)
    return [np.bincount(level, minlength=LEVELS), np.bincount(level, bit, LEVELS), np.bincount(level, chance, LEVELS)]


def mixing_sums(tokens: Tokens, single: list[np.ndarray], tables: list[np.ndarray], weights: np.ndarray,
                wanted: tuple[Callable[..., list[np.ndarray]], ...] = (weight_sums, level_sums)) -> np.ndarray:
    """What the tokens add to the fit, for each bit position: the `wanted` sums side by side.

    `single` and `tables` hold log odds without the token itself, for a next bit 0 and for a next bit 1.
    """
    classes = tokens.classes
    inputs = np.ones((weights.shape[1], len(classes)), np.float32)
    out = []
    for position in range(BITS):
        path = classes >> (BITS - 1 - position)
        bit = path & 1
        single[position].take(path, out=inputs[0], mode="clip")
        for row, table, context in zip(inputs[1:-1], tables[position], tokens.contexts, strict=True):
            table.take((context << (position + 1)) | path, out=row, mode="clip")
        odds = weights[position].astype(np.float32) @ inputs
        chance = sigmoid(odds)
        out.append(np.concatenate([x for sums in wanted for x in sums(inputs, odds, bit, chance)]))
    return np.array(out, np.float64)


def fit_mixer(counts: np.ndarray, training: DataFrame, steps: int = 1) -> BitModel:
    """Learn mixing weights, then the refinement table, from all training texts.

    Each of `steps` Newton steps and the refinement read the texts once; tasks return only sums. The texts
    are part of what was counted, so each token's own occurrence is taken out of the counts.
    """
    zeros, ones = bit_counts(counts)
    all_zeros, all_ones = bit_counts(counts[0].sum(0))
    shared = training.sparkSession.sparkContext.broadcast((without_own(all_zeros, all_ones), without_own(zeros, ones)))

    def sums_for(weights: np.ndarray, wanted: Callable[..., list[np.ndarray]], width: int) -> np.ndarray:
        total = np.zeros((BITS, width))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = np.zeros_like(total)
            for batch in batches:
                for _, _, data, offsets in slices(batch.column("text")):
                    own += mixing_sums(tokenize(data, offsets), *shared.value, weights, (wanted,))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(own.size)), pa.array(own.ravel())], ["at", "value"])

        found = training.select("text").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
        total.ravel()[found["at"].to_numpy()] = found["value"].to_numpy()
        return total

    weights, size = START.copy(), START.shape[1]
    for _ in range(steps):
        gradient, curvature = np.split(sums_for(weights, weight_sums, size + size * size), [size], axis=1)
        curvature = curvature.reshape(BITS, size, size) + PRIOR * np.eye(size)
        weights += np.linalg.solve(curvature, (gradient - PRIOR * (weights - START))[..., None])[..., 0]
    bits, hits, chances = np.split(sums_for(weights, level_sums, 3 * LEVELS), 3, axis=1)
    mean = (chances + 0.5) / (bits + 1)
    seen = (hits + PRIOR * mean) / (bits + PRIOR)
    refined = np.log(seen / (1 - seen)) - np.log(mean / (1 - mean))
    tables = np.log((ones + 0.4) / (zeros + 0.4)).astype(np.float32)
    single = np.log((all_ones + 0.4) / (all_zeros + 0.4)).astype(np.float32)
    return BitModel(by_position(single), by_position(tables), weights.astype(np.float32), refined.astype(np.float32))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte.

    Scores are log10 probabilities of the whole text under the texts of `training`, ignoring the case
    of A to Z: base_score with add-one smoothed token shares, score with the mixed model. Counts and
    mixing weights come from all training texts. Null and empty texts consist of their end; rows are scored one by one, repeated or not; without training texts every token is unknown.
    """
    vocabulary = stored(count_tokens(training))
    per_class = (
        vocabulary.groupBy(F.shiftrightunsigned("token", 64 - BITS).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("types")).toArrow()
    )
    class_sizes = np.zeros((2, CLASSES), np.int64)
    class_sizes[:, per_class["class"].to_numpy()] = per_class["n"].to_numpy(), per_class["types"].to_numpy()
    total, types = (int(x) for x in class_sizes.sum(1))
    common = vocabulary.where(F.col("n") * FREQUENT >= max(total, 1)).toArrow()
    order = np.argsort(common["token"].to_numpy().view(np.uint64))
    known, known_counts = common["token"].to_numpy().view(np.uint64)[order], common["n"].to_numpy()[order]
    model = fit_mixer(count_contexts(training), training)
    shared = docs.sparkSession.sparkContext.broadcast((model, known, known_counts, -np.log10(class_sizes.sum(0) + 1.0)))
    rare_type = pa.list_(pa.struct([("token", pa.int64()), ("times", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, known_counts, share = shared.value
        logs = np.log10(known_counts + 1.0)
        for batch in batches:
            sizes, counts, seen, within, mixed, rare = [], [], [], [], [], []
            for _, _, data, offsets in slices(batch.column("text")):
                tokens = tokenize(data, offsets)
                unique, place = np.unique(tokens.hashes, return_inverse=True)
                at = np.minimum(np.searchsorted(known, unique), max(len(known) - 1, 0))
                is_known = known[at] == unique if len(known) else np.zeros(len(unique), bool)
                value = np.where(is_known, logs[at], 0.0) if len(known) else np.zeros(len(unique))
                start = tokens.edges[:-1]
                sizes.append(np.diff(offsets))
                counts.append(np.diff(tokens.edges))
                seen.append(np.add.reduceat(is_known[place].astype(np.int64), start))
                within.append(np.add.reduceat(value[place], start))
                mixed.append(np.add.reduceat(model.log_probability(tokens) / np.log(10) + share[tokens.classes], start))
                left = np.flatnonzero(~is_known[place])
                text = np.searchsorted(tokens.edges, left, "right") - 1
                pairs, times = np.unique(text * len(unique) + place[left], return_counts=True)
                values = pa.StructArray.from_arrays([pa.array(unique[pairs % len(unique)].view(np.int64)), pa.array(times)], ["token", "times"])
                cuts = np.searchsorted(pairs, np.arange(len(offsets)) * len(unique)).astype(np.int32)
                rare.append(pa.ListArray.from_arrays(cuts, values).cast(rare_type))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(np.concatenate(x)) for x in (sizes, counts, seen, within, mixed)),
                                              pa.chunked_array(rare, rare_type).combine_chunks()],
                                             ["doc_id", "n_bytes", "n_tokens", "seen", "within", "mixed", "rare"])

    schema = docs.select("doc_id", *[F.lit(0).cast(t).alias(c) for c, t in
                                     (("n_bytes", "long"), ("n_tokens", "long"), ("seen", "long"), ("within", "double"), ("mixed", "double"))],
                         F.array(F.struct(F.lit(0).cast("long").alias("token"), F.lit(0).cast("long").alias("times"))).alias("rare")).schema
    for name in schema.names:
        schema[name].nullable = True
    scored = stored(docs.select("doc_id", "text").mapInArrow(run, schema)).withColumn("_row", F.monotonically_increasing_id())
    rare = scored.select("_row", F.inline("rare")).join(vocabulary, "token").groupBy("_row").agg(
        F.sum("times").alias("_seen"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_within"))
    within = F.col("within") + F.coalesce("_within", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("seen") + F.coalesce("_seen", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (within - F.col("n_tokens") * float(np.log10(total + types + 1))).alias("base_score"), (within + F.col("mixed")).alias("score"),
    ).withColumn("bits_per_byte", -F.col("score") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1)))
