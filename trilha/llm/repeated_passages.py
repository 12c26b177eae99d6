"""Substring deduplication: recurring phrases, Aho-Corasick automata that locate them, exact windows."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.llm.ordering import stored
from trilha.llm.quality_rules import repeated
from trilha.llm.words import Words, map_texts, slices, split_words

WINDOW, PHRASE = 20, 8
"""Words in a passage that counts as repeated, and in the phrases that lead to such passages."""
SEPARATOR = 0xFFF


def _phrases(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the phrases that stand for each window: the smallest hash among its phrases.

    Equal windows choose equal phrases, so a window that occurs twice holds a chosen phrase that does.
    """
    starts, hashes = words.shingles(PHRASE, short=False)
    windows, _ = words.shingles(window, short=False)
    span, reach = window - PHRASE + 1, 1
    least = np.append(hashes, np.full(span, 2**64 - 1, np.uint64))
    while reach * 2 <= span:
        least[: len(least) - reach] = np.minimum(least[: len(least) - reach], least[reach:])
        reach *= 2
    at = np.searchsorted(starts, windows)
    chosen = np.minimum(least[at], least[at + span - reach])
    begin = np.zeros(len(windows), bool)
    begin[np.searchsorted(windows, words.first[:-1][words.counts >= window])] = True
    new = begin | (np.diff(chosen, prepend=np.uint64(0)) != 0)
    return windows[new], chosen[new]


def sketch_phrases(docs: DataFrame, window: int) -> DataFrame:
    """Per row: its word sequence's fingerprint, word count, chosen phrases, and whether a window recurs inside it."""
    fields = {"whole": pa.int64(), "n_words": pa.int64(), "inside": pa.bool_(), "phrases": pa.list_(pa.int64())}

    def compute(data: np.ndarray, offsets: np.ndarray) -> tuple:
        words = split_words(data, offsets)
        at, chosen = _phrases(words, window)
        cuts = np.searchsorted(at, words.first).astype(np.int32)
        windows, hashes = words.shingles(window, short=False)
        owner = np.searchsorted(words.first, windows, "right") - 1
        again = repeated(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        inside = np.bincount(owner[again], minlength=len(offsets) - 1) > 0
        whole = words.spans(words.first[:-1], words.first[1:]).view(np.int64)
        return whole, words.counts, inside, pa.ListArray.from_arrays(cuts, chosen.view(np.int64))

    return map_texts(docs, fields, compute, carry=("_row", "doc_id"))


def _letters(hashes: np.ndarray) -> np.ndarray:
    """Each word as two letters of separate small alphabets, so that automaton nodes have few children."""
    return np.stack([0x100 + (hashes & np.uint64(127)), 0x200 + ((hashes >> np.uint64(7)) & np.uint64(127))], 1).astype(np.uint32)


def locate(words: Words, phrases: np.ndarray) -> np.ndarray:
    """Word positions at which any of the recurring phrases starts, found by one automaton over all texts."""
    starts, hashes = words.shingles(PHRASE, short=False)
    letters = _letters(words.hashes)
    _, firsts = np.unique(hashes, return_index=True)
    known = firsts[np.isin(hashes[firsts], phrases)]
    if not len(known):
        return np.zeros(0, int)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start in starts[known]:
        automaton.add_word(letters[start : start + PHRASE].tobytes().decode("utf-32-le"))
    automaton.make_automaton()
    stream = np.insert(letters.ravel(), words.first[1:-1] * 2, SEPARATOR)
    ends = np.fromiter((end for end, _ in automaton.iter(stream.tobytes().decode("utf-32-le"))), np.int64)
    text = np.searchsorted(words.first[1:-1] * 2 + np.arange(len(words.first) - 2), ends, "right")
    return (ends - text + 1) // 2 - PHRASE


def _candidates(rows: DataFrame, window: int) -> DataFrame:
    """Per text with recurring phrases: the distinct windows that hold one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for row, end, data, offsets in slices(batch.column("text")):
                words = split_words(data, offsets)
                phrases = np.unique(batch.column("phrases").slice(row, end - row).flatten().to_numpy().view(np.uint64))
                reach = np.zeros(len(words.hashes) + 1, np.int64)
                found = locate(words, phrases)
                np.add.at(reach, np.maximum(found - (window - PHRASE), 0), 1)
                np.add.at(reach, found + 1, -1)
                starts, hashes = words.shingles(window, short=False)
                held = np.cumsum(reach)[starts] > 0
                starts, hashes = starts[held], hashes[held]
                cuts = np.searchsorted(starts, words.first)
                lists += [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("_row", "doc_id")), pa.array(lists, pa.list_(pa.int64()))], ["_row", "doc_id", "windows"])

    return rows.select("_row", "doc_id", "text", "phrases").mapInArrow(run, rows.select("_row", "doc_id", F.col("phrases").alias("windows")).schema)


def _cut(rows: DataFrame, window: int) -> DataFrame:
    """Remove the words of windows listed in `earlier`, and of windows that the text itself holds before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            earlier = batch.column("earlier")
            for row, _, data, offsets in slices(batch.column("text")):
                words = split_words(data, offsets)
                starts, hashes = words.shingles(window, short=False)
                cuts = np.searchsorted(starts, words.first)
                for text in range(len(offsets) - 1):
                    own = hashes[cuts[text] : cuts[text + 1]]
                    gone = np.ones(len(own), bool)
                    gone[np.unique(own, return_index=True)[1]] = False
                    listed = earlier[row + text]
                    if listed.is_valid:
                        gone |= np.isin(own, listed.values.to_numpy().view(np.uint64))
                    count = int(words.counts[text])
                    edges = np.zeros(count + 1, int)
                    at = np.flatnonzero(gone)
                    edges[at] += 1
                    edges[at + window] -= 1
                    stays = np.cumsum(edges)[:count] == 0
                    parts = data[offsets[text] : offsets[text + 1]].tobytes().split()
                    counts.append(count)
                    removed.append(count - int(stays.sum()))
                    kept.append(b" ".join([parts[i] for i in np.flatnonzero(stays)] if removed[-1] else parts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    schema = rows.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept_text")).schema
    return rows.select("doc_id", "text", "earlier").mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_text, the remaining words joined by spaces.

    A word goes if a run of `window` words around it also starts earlier: in a document with a
    smaller doc_id, or before in the same one. Runs are compared as they stand in the input. Null texts
    have no words. Rows that share a doc_id count as one place in that order, so what only they have in common stays;
    rows without doc_id lose text to other rows only if it is a whole copy.

    Whole copies are settled by their fingerprint. Of the other texts, each window is represented by one short
    phrase; phrases that occur once are dropped by a count. Every batch of the remaining texts gets an automaton of
    its recurring phrases, which locates them, and the windows around them are compared exactly.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row"))
    sketches = stored(sketch_phrases(docs, window))
    first = sketches.groupBy("whole").agg(F.min("doc_id").alias("_first"))
    sketches = sketches.join(first, "whole")
    is_copy = F.col("_first").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("_first")) & (F.col("n_words") >= window)
    copies = sketches.where(is_copy)

    phrases = sketches.where(~is_copy).select("_row", F.explode("phrases").alias("phrase"))
    recurring = phrases.groupBy("phrase").count().where("count > 1")
    per_row = phrases.join(recurring.select("phrase"), "phrase").groupBy("_row").agg(F.collect_set("phrase").alias("phrases"))
    alone = sketches.where(~is_copy & F.col("inside")).select("_row", F.array().cast("array<long>").alias("phrases"))
    per_row = stored(per_row.unionAll(alone).groupBy("_row").agg(F.flatten(F.collect_list("phrases")).alias("phrases")))

    affected = _candidates(docs.join(per_row, "_row").dropDuplicates(["_row"]), window)  # not stored: both joins read one shuffle of the texts
    windows = affected.where("doc_id is not null").select("doc_id", F.explode("windows").alias("window"))
    starts_here = windows.groupBy("window").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.collect_list("window").alias("_here"))
    none = F.array().cast("array<long>")
    elsewhere = F.when(F.col("doc_id").isNull(), none).otherwise(F.array_except("windows", F.coalesce("_here", none)))
    earlier = affected.join(starts_here, "doc_id", "left").select("_row", elsewhere.alias("earlier"), F.lit(False).alias("_copy"))

    settled = earlier.unionAll(copies.select("_row", F.lit(None).cast("array<long>"), F.lit(True)).distinct())
    left = docs.join(settled, "_row", "left").where("_copy is null or not _copy")
    return _cut(left, window).unionAll(copies.select("doc_id", "n_words", F.col("n_words").alias("n_removed"), F.lit("").alias("kept_text")))
