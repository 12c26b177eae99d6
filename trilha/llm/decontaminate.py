"""Benchmark decontamination: MinHash containment search of test items in documents."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from trilha.llm.ordering import stored
from trilha.llm.words import filter_texts, mix, slices, split_words

SHINGLE_WORDS, MIN_CONTAINMENT = 5, 0.8
BLOCK_BYTES = 64 << 20
SAMPLES = 24
"""Minima per item: all 24 miss a document that holds 80% of the item once in 10**16 times."""


class Partition(NamedTuple):
    """Items of similar size: their shingles, and the MinHash samples that find them."""

    least: int
    sampled: np.ndarray
    sampled_item: np.ndarray


class Items(NamedTuple):
    """`short` has, for each length under five words, the hashes of items of that length and the items, by hash."""

    ids: np.ndarray
    shingles: np.ndarray
    edges: np.ndarray
    partitions: list[Partition]
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def index_items(ids: np.ndarray, texts: pa.ChunkedArray, containment: float = MIN_CONTAINMENT) -> Items:
    """Partition items by the power of two of their shingle count and sample each one's minima."""
    sets, lengths = [], []
    for _, _, data, offsets in slices(texts):
        words = split_words(data, offsets, fold_case=True)
        starts, hashes = words.shingles(SHINGLE_WORDS)
        cuts = np.searchsorted(starts, words.first)
        sets += [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        lengths += words.counts.tolist()
    sizes, lengths = np.array([len(s) for s in sets], int), np.array(lengths, int)
    short = {}
    for length in np.unique(lengths[(lengths > 0) & (lengths < SHINGLE_WORDS)]).tolist():
        members = np.flatnonzero(lengths == length)
        keys = np.array([sets[item][0] for item in members], np.uint64)
        order = np.argsort(keys, kind="stable")
        short[length] = keys[order], members[order]
    sampled = lengths >= SHINGLE_WORDS
    partitions = []
    for power in np.unique(np.log2(sizes[sampled]).astype(int)):
        minima: dict[tuple[int, int], None] = {}
        for item in np.flatnonzero(sampled & (sizes >= 2**power) & (sizes < 2 ** (power + 1))):
            for seed in range(SAMPLES):
                minima[int(sets[item][np.argmin(mix(sets[item], seed + 1))]), int(item)] = None
        if minima:
            keys = np.array([k for k, _ in minima], np.uint64)
            order = np.argsort(keys)
            partitions.append(Partition(int(np.ceil(2**power * containment)), keys[order], np.array([i for _, i in minima])[order]))
    return Items(ids, np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum(sizes)]), partitions, short)


def search(data: np.ndarray, offsets: np.ndarray, items: Items, containment: float) -> list[tuple[int, int, int, int]]:
    """(text, item, shared shingles, item's shingles) for every item that a text holds to the given extent."""
    words = split_words(data, offsets, fold_case=True)
    starts, hashes = words.shingles(SHINGLE_WORDS)
    cuts = np.searchsorted(starts, words.first)
    texts = np.searchsorted(cuts, np.arange(len(hashes)), "right") - 1
    candidates = set()
    for part in items.partitions:
        at = np.minimum(np.searchsorted(part.sampled, hashes), len(part.sampled) - 1)
        for hit in np.flatnonzero(part.sampled[at] == hashes):
            text = int(texts[hit])
            if cuts[text + 1] - cuts[text] >= part.least:
                last = int(np.searchsorted(part.sampled, hashes[hit], "right"))
                candidates.update((text, int(item)) for item in part.sampled_item[at[hit] : last])
    found = []
    for text, item in sorted(candidates):
        wanted = items.shingles[items.edges[item] : items.edges[item + 1]]
        shared = int(np.isin(wanted, hashes[cuts[text] : cuts[text + 1]]).sum())
        if shared >= containment * len(wanted) - 1e-9:
            found.append((text, item, shared, len(wanted)))
    for length, (keys, members) in items.short.items():
        starts, hashes = words.shingles(length, short=False)
        low, high = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, "right")
        hits = np.flatnonzero(low < high)
        texts = np.searchsorted(words.first, starts[hits], "right") - 1
        held = np.unique(np.stack([texts, low[hits], high[hits]]), axis=1)
        found += [(int(text), int(item), 1, 1) for text, a, b in held.T for item in members[a:b]]
    return found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, containment: float = MIN_CONTAINMENT,
                         block_rows: int = 20_000) -> DataFrame:
    """Pairs (doc_id, item_id, n_shared, n_shingles, containment) of documents and test items they hold.

    A text is its set of five-word shingles, ignoring the case of A to Z. An item is held if at least 80% of its
    shingles occur in the document; an item of fewer words is held where they stand in the document in that order. Items are
    searched in blocks of at most `block_rows` and about BLOCK_BYTES, each against all documents in one pass, so any number of
    them works. Items and documents that are null or have no words match nothing. Repeated rows
    give repeated pairs.
    """
    found = None
    for block in _blocks(benchmark, block_rows):
        pairs = _search_block(docs, block, containment)
        found = pairs if found is None else found.unionAll(pairs)
    return found


def _blocks(benchmark: DataFrame, block_rows: int) -> Iterator[pa.Table]:
    """The items that have a text, in blocks of about `block_rows`."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where(F.col("text").isNotNull())
    count, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // block_rows), -(-size // BLOCK_BYTES))
    for block in range(blocks):
        yield (rows if blocks == 1 else rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)).toArrow()


def _search_block(docs: DataFrame, block: pa.Table, containment: float) -> DataFrame:
    items = index_items(block["item_id"].to_numpy(zero_copy_only=False), block["text"], containment)
    id_list = block["item_id"].to_pylist()
    shared = docs.sparkSession.sparkContext.broadcast((items, id_list))
    schema = StructType([docs.schema["doc_id"], StructField("item_id", LongType()), StructField("n_shared", LongType()),
                         StructField("n_shingles", LongType()), StructField("containment", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, id_list = shared.value
        for batch in batches:
            found = [(row + t, i, s, n) for row, _, data, offsets in slices(batch.column("text"))
                     for t, i, s, n in search(data, offsets, items, containment)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array([f[0] for f in found], pa.int64())),
                pa.array([id_list[f[1]] for f in found], pa.int64()),
                pa.array([f[2] for f in found], pa.int64()),
                pa.array([f[3] for f in found], pa.int64()),
                pa.array([f[2] / f[3] for f in found], pa.float64()),
            ], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = MIN_CONTAINMENT, block_rows: int = 20_000) -> DataFrame:
    """The documents that hold no test item, with all their columns; each row is judged by its own text.

    Items of few words count as well (see `find_benchmark_items`), so leave single common words out of the benchmark. The
    documents are stored between blocks of items, so that no task holds more than one block.
    """
    for number, block in enumerate(_blocks(benchmark, block_rows)):
        shared = docs.sparkSession.sparkContext.broadcast(index_items(block["item_id"].to_numpy(zero_copy_only=False), block["text"], containment))

        def clean(data: np.ndarray, offsets: np.ndarray, shared: Broadcast = shared) -> np.ndarray:
            keep = np.ones(len(offsets) - 1, bool)
            keep[np.array([text for text, *_ in search(data, offsets, shared.value, containment)], int)] = False
            return keep

        docs = filter_texts(stored(docs) if number else docs, clean)
    return docs
