"""MinHash near-duplicate detection: banded one-permutation sketches, exact confirmation, classes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trilha.llm.components import connected_components
from trilha.llm.ordering import stored, whole_row
from trilha.llm.words import map_texts, mix, slices, split_words
from trilha.operators.joins import checked_broadcast

BAND_ROWS, BANDS = 7, 48
"""Two sets with similarity 0.8 share no band once in 80,000 times: (1 - 0.8**7)**48."""
BINS = BAND_ROWS * BANDS
PROBES = 32

TILE_SETS, TILE_SHINGLES = 1000, 1_000_000
"""Candidates around one hub are compared in tiles of one or two parts, each about this large."""

_random = np.random.default_rng(77)
_PROBE = _random.integers(0, BINS, (PROBES, BINS))
_RANK = _random.random((BINS, BINS)).argsort(1).argsort(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and where each text's shingles start."""
    words = split_words(data, offsets, fold_case=True)
    starts, hashes = words.shingles(size)
    cuts = np.searchsorted(starts, words.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(int)


def sketch(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One minimum per bin and set; an empty bin borrows from the first filled one in its own fixed order."""
    sets = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(int)
    cell = sets * BINS + bins
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    values = np.zeros((len(edges) - 1, BINS), np.uint64)
    filled = np.zeros(values.shape, bool)
    values.flat[cell[first]] = shingles[first]
    filled.flat[cell[first]] = True
    row, column = np.nonzero(~filled & filled.any(1, keepdims=True))
    for probe in _PROBE:
        source = probe[column]
        hit = filled[row, source]
        values[row[hit], column[hit]] = values[row[hit], source[hit]]
        row, column = row[~hit], column[~hit]
    for r in np.unique(row):
        own, wanted = np.flatnonzero(filled[r]), column[row == r]
        values[r, wanted] = values[r, own[np.argmin(_RANK[wanted][:, own], axis=1)]]
    return values


def _bands(values: np.ndarray) -> np.ndarray:
    parts = mix(values.reshape(len(values), BANDS, BAND_ROWS) + np.arange(BINS, dtype=np.uint64).reshape(BANDS, BAND_ROWS))
    return mix(parts.sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64), 3).view(np.int64)


def set_ids(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles, 5), dtype=np.uint64)])
    return mix(total[edges[1:]] - total[edges[:-1]]).view(np.int64)


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: number of distinct shingles, an id of the shingle set, and its band keys (null without words)."""

    def compute(data: np.ndarray, offsets: np.ndarray) -> tuple:
        shingles, edges = shingle_sets(data, offsets, shingle_words)
        counts = np.diff(edges)
        bands = pa.FixedSizeListArray.from_arrays(pa.array(_bands(sketch(shingles, edges)).ravel()), BANDS).cast(pa.list_(pa.int64()))
        return counts, pa.array(set_ids(shingles, edges), mask=counts == 0), bands

    return map_texts(docs, {"n_shingles": pa.int64(), "set_id": pa.int64(), "bands": pa.list_(pa.int64())}, compute, carry=("doc_id", "_row"))


def similar_pairs(shingles: np.ndarray, edges: np.ndarray, percent: int) -> np.ndarray:
    """Which of the given sets have at least `percent` percent of their union in common, as a square matrix."""
    count = len(edges) - 1
    sizes = np.diff(edges)
    _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    rows, column = np.repeat(np.arange(count), sizes)[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((count, count), np.float32)
    width = 4096
    cuts = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + width, width))
    for block, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        present = np.zeros((count, min(width, int(column[b - 1]) - block * width + 1) if b > a else 0), np.float32)
        present[rows[a:b], column[a:b] - block * width] = 1
        common += present @ present.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _links(ids: np.ndarray, similar: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same sets as the matrix does, one for each set that is not the first of its class."""
    found, open_ = [], np.ones(len(ids), bool)
    for start in range(len(ids)):
        if not open_[start]:
            continue
        open_[start] = False
        reached = [start]
        while reached:
            new = np.flatnonzero(similar[reached].any(0) & open_)
            open_[new] = False
            found += [(int(ids[start]), int(ids[n])) for n in new]
            reached = new.tolist()
    return found


def confirm(rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between the sets of each tile, from rows of (hub, tile, set_id, text) sorted by tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(rows: list[pa.RecordBatch]) -> list[tuple[int, int]]:
            table = pa.Table.from_batches(rows)
            sets, counts = [], []
            for _, _, data, offsets in slices(table["text"]):
                shingles, edges = shingle_sets(data, offsets, shingle_words)
                sets.append(shingles)
                counts.append(np.diff(edges))
            shingles, edges = np.concatenate(sets), np.concatenate([[0], np.cumsum(np.concatenate(counts))])
            ids = table["set_id"].to_numpy()
            similar = similar_pairs(shingles, edges, percent)
            similar[set_ids(shingles, edges) != ids] = False  # a repeated doc_id brought another text
            return _links(ids, similar & similar.T)

        waiting: list[pa.RecordBatch] = []
        key = None
        found: list[tuple[int, int]] = []
        for batch in batches:
            keys = batch.column("tile").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                if waiting and keys[a] != key:
                    found += finish(waiting)
                    waiting = []
                key = keys[a]
                waiting.append(batch.slice(a, b - a))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])
            found = []
        if waiting:
            found = finish(waiting)
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return rows.select("tile", "set_id", "text").mapInArrow(run, "a long, b long")


def _tiles_for(shingles: str) -> Column:
    """How many parts the sets of a group fill."""
    return F.greatest(F.ceil(F.count("*") / TILE_SETS), F.ceil(F.sum(shingles) / TILE_SHINGLES))


def _upto(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _tiles_with_hub(around: DataFrame) -> DataFrame:
    """(set_id, tile): each part of the sets around a hub, together with the hub."""
    part = F.explode(F.when(F.col("set_id") == F.col("hub"), _upto("parts")).otherwise(F.array("part"))).alias("part")
    return around.select("set_id", "hub", part).select("set_id", F.xxhash64("hub", "part").alias("tile"))


def _tiles_of_sets_apart(around: DataFrame, classes: DataFrame) -> DataFrame:
    """(set_id, tile) for the comparisons that can still join classes around a hub.

    Sets of the hub's largest class are connected already. Only the sets apart from it are compared with all
    others, so the work grows with the group's size times the number of sets apart, not with its square.
    """
    rooted = around.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    sizes = rooted.groupBy("hub", "root").agg(F.count("*").alias("n"))
    rooted = rooted.join(sizes.groupBy("hub").agg(F.max(F.struct("n", "root"))["root"].alias("main")), "hub")
    apart = rooted.where("root <> main")
    blocks = apart.groupBy("hub").agg(_tiles_for("n_shingles").alias("blocks"))
    everyone = rooted.join(blocks, "hub").select("set_id", "hub", "part", F.explode(_upto("blocks")).alias("block"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).alias("block")
    apart = apart.join(blocks, "hub").select("set_id", "hub", F.explode(_upto("parts")).alias("part"), block)
    return everyone.unionAll(apart).select("set_id", F.xxhash64("hub", "part", "block").alias("tile")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of shingles (runs of words, ignoring the case of A to Z) have at least
    `percent` percent of their union in common; component_id is the smallest doc_id that links reach,
    and kept marks that document. Fewer words than a shingle form one shingle. Null texts and texts without words
    are linked with nothing. Rows that repeat a doc_id share its class if their texts are alike. A row without
    doc_id is kept if no row of its class has one.

    Equal sets count as one from the start. In each band bucket every set is paired with the
    bucket's smallest set only, its hub. Sets around one hub are then compared on their full shingles, in parts
    together with the hub; sets that this leaves apart from the hub's largest class are compared with all
    others. So no connection between members of a bucket is lost, and only links that connect them go on.
    """
    found = _classify(_with_row(docs), shingle_words, percent)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _with_row(docs: DataFrame) -> DataFrame:
    """The documents with a key of doc_id and text, which tells rows apart that share a doc_id or have none."""
    return docs.withColumn("_row", F.xxhash64("doc_id", "text"))


def _classify(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Per row: doc_id, _row, n_shingles, component_id, and root, which names its class (null without words)."""
    sketches = stored(sketch_documents(docs, shingle_words))
    with_words = sketches.where("set_id is not null")
    first = stored(with_words.groupBy("set_id").agg(F.min("doc_id").alias("first_doc"), F.min("_row").alias("_row")))

    keyed = with_words.dropDuplicates(["set_id"]).select("set_id", "n_shingles", F.explode("bands").alias("band"))
    hubs = keyed.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("_last")).where("hub < _last")
    around = keyed.join(hubs, "band").groupBy("hub", "set_id").agg(F.max("n_shingles").alias("n_shingles"))
    around = stored(around)
    parts = around.groupBy("hub").agg(_tiles_for("n_shingles").alias("parts"))
    around = around.join(parts, "hub").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")))
    owners = around.select("set_id").distinct().join(first, "set_id").select("_row", "set_id")
    texts = docs.select("_row", "text").join(owners, "_row").dropDuplicates(["_row"])

    def links_in(tiles: DataFrame) -> DataFrame:
        rows = texts.join(tiles, "set_id").repartition("tile").sortWithinPartitions("tile")
        return stored(confirm(rows, shingle_words, percent))

    links = links_in(_tiles_with_hub(around))
    classes = connected_components(links)
    wide = stored(around.where("parts > 1"))
    if not wide.isEmpty():
        classes = connected_components(links.unionAll(links_in(_tiles_of_sets_apart(wide, classes))))

    named = first.join(classes, first.set_id == classes.node, "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = named.join(smallest, "root").select("set_id", "root", "component_id")
    return (
        sketches.select("doc_id", "_row", "n_shingles", "set_id").join(named, "set_id", "left")
        .select("doc_id", "_row", "n_shingles", F.coalesce("component_id", F.when(F.col("root").isNull(), F.col("doc_id"))).alias("component_id"), "root")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each class, with all its columns: the one with the smallest doc_id.

    Rows that share a doc_id are told apart by their texts. Rows without words stay, but only once if they repeat a doc_id and text.
    """
    found = stored(_classify(_with_row(docs), shingle_words, percent).select("doc_id", "_row", "root").where("doc_id is not null or root is not null"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "_row"))["_row"].alias("_best")
    first = found.where("root is not null").groupBy("root").agg(best)
    rows = found.join(first, "root", "left").groupBy("_row").agg(
        F.count("*").alias("_rows"), F.max(F.col("_best").isNull() | (F.col("_best") == F.col("_row"))).alias("_kept"))
    keyed = docs.select(whole_row(docs.columns), F.xxhash64("doc_id", "text").alias("_row"))
    marked = keyed.join(checked_broadcast(rows.where("_rows > 1 or not _kept"), 1_000_000), "_row", "left")
    once = marked.where("_rows is null")
    repeated = marked.where("_rows > 1 and _kept").dropDuplicates(["_row"])
    return once.unionAll(repeated).select("_doc.*")
