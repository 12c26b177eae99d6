"""Labelled documents for fitting classifiers: bounded, repeatable samples, or all of them in parts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from trilha.llm.ordering import stored

FILTER_BITS = 1 << 26
SUM_VALUES = 1 << 15
"""Sums travel in pieces of this many numbers."""


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id",
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """At most `rows` labelled documents: columns text, label and those of `carry`.

    The choice follows a hash of the key, so it is the same in every run. Rows without a key or
    label are never chosen, and a key that occurs again counts once per row of `docs`.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
        .dropDuplicates(["_key"])
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(rows)
    )
    return (
        docs.select(F.col(key).alias("_key"), "text", *carry)
        .join(F.broadcast(chosen), "_key")
        .orderBy(F.xxhash64("_key"), "_key", "text")
        .limit(rows)
        .select("text", "label", *carry)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id",
                    carry: tuple[str, ...] = ()) -> pa.Table:
    """The rows of `labelled_rows`, collected."""
    return labelled_rows(docs, labels, label, rows, key, carry).toArrow()


def _likely_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id has a hash that also an id of `ids` has, so that few others take part in a join."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = ids.select(bucket.alias("_bucket"), bit.alias("_bit")).groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (docs.withColumns({"_bucket": bucket, "_bit": bit}).join(F.broadcast(marks), "_bucket")
            .where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1).select(*docs.columns))


def labelled_parts(docs: DataFrame, labels: DataFrame, label: str, rows: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """All labelled documents in parts of about `rows`: columns part, order, text, label and those of `carry`.

    Parts and order follow a hash of doc_id, so they are the same in every run, and each part lies ordered in one
    partition. Documents without an id or a label are left out.
    """
    known = stored(labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
                   .select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"]))
    parts = max(1, -(-docs.select("doc_id").join(known, "doc_id").count() // rows))
    # Labels travel beside the texts, so that each text moves once, into its part.
    texts = _likely_in(docs.select("doc_id", "text", *carry), known).withColumn("_text", F.lit(True))
    order = F.xxhash64("doc_id")
    rows = (texts.unionByName(known, allowMissingColumns=True)
            .withColumns({"part": F.pmod(order, F.lit(parts)), "order": order}).repartition("part"))
    own = Window.partitionBy("part", "order", "doc_id")
    return stored(rows.withColumn("label", F.max("label").over(own)).where(F.col("_text") & F.col("label").isNotNull())
                  .select("part", "order", "text", "label", *carry).sortWithinPartitions("part", "order", "text"))


def map_parts(parts: DataFrame, compute: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """What `compute` makes of each whole part of `labelled_parts`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own in groupby((piece for batch in batches for piece in _cut(batch)), lambda piece: piece.column("part")[0].as_py()):
            yield from compute(pa.Table.from_batches(own)).to_batches()

    return parts.mapInArrow(run, schema)


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch, cut where the next part begins."""
    part = batch.column("part").to_numpy()
    edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)]
    return (batch.slice(start, end - start) for start, end in pairwise(edges) if end > start)


def sum_over_parts(parts: DataFrame, compute: Callable[[pa.Table], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of what `compute` makes of each part, an array of the given shape; tasks add the arrays up piece by piece."""
    names = ["piece", "sums"]

    def run(part: pa.Table) -> pa.Table:
        values = compute(part).astype("<f8").ravel()
        pieces = [values[at : at + SUM_VALUES].tobytes() for at in range(0, len(values), SUM_VALUES)]
        return pa.table([pa.array(range(len(pieces)), pa.int64()), pa.array(pieces, pa.binary())], names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, sums in zip(batch.column("piece").to_pylist(), batch.column("sums"), strict=True):
                total[piece] = total.get(piece, 0) + np.frombuffer(sums.as_buffer(), "<f8")
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int64()), pa.array([t.tobytes() for t in total.values()], pa.binary())], names)

    schema = "piece long, sums binary"
    found = map_parts(parts, run, schema).repartition("piece").mapInArrow(add, schema).toArrow()
    out = np.zeros(int(np.prod(shape)))
    for piece, sums in zip(found["piece"].to_pylist(), found["sums"].to_pylist(), strict=True):
        out[piece * SUM_VALUES : (piece + 1) * SUM_VALUES] = np.frombuffer(sums, "<f8")
    return out.reshape(shape)


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], Any]) -> Any:
    """What `fit` makes of a bounded sample, worked out in one task, so that the driver holds only the model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(fit(pa.Table.from_batches(batches, schema)))]})

    schema = to_arrow_schema(sample.schema)
    return pickle.loads(sample.coalesce(1).mapInArrow(run, "model binary").first()["model"])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Adam:
    """Adam steps for a list of numpy parameters, applied in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float) -> None:
        self.parameters, self.rate, self.step_count = parameters, rate, 0
        self.first = [np.zeros_like(p) for p in parameters]
        self.second = [np.zeros_like(p) for p in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.step_count += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.step_count) / (1 - 0.9**self.step_count)
        for p, g, m, v in zip(self.parameters, gradients, self.first, self.second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * m / (np.sqrt(v) + 1e-8)
