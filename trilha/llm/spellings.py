"""Spelling variants: rare words that differ by one letter from a much more frequent one.

Words one insertion, deletion or replacement apart agree in their first or in their last half. Words that
share such a half are indexed together by bitsets: for every position and letter, the set of words with
that letter there. Each word is then compared with all of them at once, letter by letter, while two sets
are kept: the words that agree so far, and those that agree but for one error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.llm.ordering import stored

LETTERS = r"([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TILE_WORDS = 16_384
"""Words that share a half are compared in tiles of about this size."""
SMALL_GROUPS = 2048
"""Up to this many words of neighbouring groups are indexed together."""
QUERY_BITS = 1 << 22
"""Bits of a set that is kept at a time, over all words that are compared at once."""


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of Latin letters of the whole texts, A to Z in lower case. Null texts have none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(1))).alias("word")).select(
        "doc_id", F.translate("word", UPPER, LOWER).alias("word"))


class PositionIndex:
    """For each position and letter, the set of words with that letter there, as bits of 64-bit numbers."""

    def __init__(self, letters: np.ndarray) -> None:
        """`letters` has a row for each word and a column for each position, 0 beyond a word's end."""
        self.width = -(-len(letters) // 64)
        self.rows, self.sets = [], []
        for column in letters.T:
            values, row = np.unique(column, return_inverse=True)
            self.rows.append(values)
            self.sets.append(self.bits(np.arange(len(values))[:, None] == row))

    def bits(self, members: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(members), self.width * 64), bool)
        padded[:, : members.shape[1]] = members
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each of `letters`, the set of words with it at the position."""
        values = self.rows[position]
        row = np.minimum(np.searchsorted(values, letters), len(values) - 1)
        return np.where((values[row] == letters)[:, None], self.sets[position][row], np.uint64(0))

    def one_error(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words of one length: the sets of words with one letter replaced, and with one letter more.

        Words beyond the wanted length are not told apart here.
        """
        equal = np.full((len(words), self.width), ~np.uint64(0))
        replaced, longer = np.zeros_like(equal), np.zeros_like(equal)
        for position in range(words.shape[1]):
            here = self.having(position, words[:, position])
            replaced = (replaced & here) | (equal & ~here)
            longer = (longer | equal) & self.having(position + 1, words[:, position])
            equal &= here
        return replaced, longer | equal


def near_pairs(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different words, one of `length` letters and one of as many or one more, that are one error apart.

    `words` are distinct numpy strings of these two lengths. Two words of equal length are given in both orders.
    """
    letters = np.zeros((len(words), length + 1), np.uint32)
    letters.ravel()[:] = words.astype(f"U{length + 1}").view(np.uint32)
    short = letters[:, length] == 0
    index = PositionIndex(letters)
    same_length, one_more = index.bits(short[None])[0], index.bits(~short[None])[0]
    queries = np.flatnonzero(short)
    step = max(1, QUERY_BITS // (64 * index.width))
    left, right = [np.zeros(0, int)], [np.zeros(0, int)]
    for start in range(0, len(queries), step):
        chosen = queries[start : start + step]
        replaced, longer = index.one_error(letters[chosen, :length])
        found = (replaced & same_length) | (longer & one_more)
        query, block = np.nonzero(found)
        hit, bit = np.nonzero(np.unpackbits(found[query, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        left.append(chosen[query[hit]])
        right.append(block[hit] * 64 + bit)
    return np.concatenate(left), np.concatenate(right)


NEAR = "word string, near string, near_n long"


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find near words among rows sorted by length and group; the last group of a batch waits for the next one."""
    left = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if left is None else pa.concat_tables([left, rows])
        group = rows["group"].to_numpy()
        whole = len(group) - int(np.argmax(np.append(group[::-1] != group[-1], True))) if len(group) else 0
        if whole:
            yield from _compare_rows(rows.slice(0, whole))
        left = rows.slice(whole)
    if left:
        yield from _compare_rows(left)


def _compare_rows(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Find near words in whole groups, indexing neighbouring small groups of the same length together.

    A pair counts only where both words stand in the same group: among equal first halves, or else among
    equal last halves. Of a large group, tiles of two parts count only pairs between these parts.
    """
    group, length, tile, part, n = (rows[c].to_numpy() for c in ("group", "length", "tile", "part", "n"))
    suffix = rows["suffix"].to_numpy()
    ends = np.flatnonzero(np.append(group[1:] != group[:-1], True)) + 1
    begin = 0
    for end, following in zip(ends, [*ends[1:], None], strict=True):
        if following and length[following - 1] == length[begin] and following - begin <= SMALL_GROUPS:
            continue
        size = int(length[begin])
        words = np.array(rows["word"].slice(begin, end - begin).to_pylist(), f"U{size + 1}")
        heads = words.astype(f"U{size // 2}")
        a, b = near_pairs(words, size)
        own, other = a + begin, b + begin
        keep = (suffix[own] == suffix[other]) & ((heads[a] == heads[b]) != suffix[own])
        keep &= (tile[own] == tile[other]) & ((part[own] < 0) | (part[own] != part[other]))
        a, b = a[keep], b[keep]
        longer = np.strings.str_len(words[b]) > size
        a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
        yield pa.RecordBatch.from_arrays([pa.array(words[a], pa.string()), pa.array(words[b], pa.string()), pa.array(n[begin + b])],
                                         ["word", "near", "near_n"])
        begin = end


def near_words(vocabulary: DataFrame, min_length: int) -> DataFrame:
    """(word, near, near_n) for every two words of the vocabulary (word, n) that are one error apart, in both orders."""
    size = F.length("word")
    halves = F.explode(F.array(*[
        F.struct((size - less).alias("length"), F.lit(suffix).alias("suffix"),
                 (F.expr(f"right(word, ceil((length(word) - {less}) / 2))") if suffix else F.expr(f"left(word, floor((length(word) - {less}) / 2))")).alias("half"))
        for less in (0, 1) for suffix in (False, True)]))
    keyed = vocabulary.select("word", "n", halves.alias("key")).select("word", "n", "key.*").where(F.col("length") >= min_length)
    sizes = keyed.groupBy("length", "suffix", "half").agg(F.ceil(F.count("*") / TILE_WORDS).alias("parts"), F.count("*").alias("_words"))
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        (F.least(own, other) * F.col("parts") + F.greatest(own, other)).alias("tile"), F.when(own == other, -1).otherwise(own).alias("part")))
    # in a tile of one part every pair counts, in a tile of two parts those between them
    rows = (
        keyed.join(sizes.where("_words > 1"), ["length", "suffix", "half"])
        .select("word", "n", "length", "suffix", "half", F.inline(tiles))
        .select("word", "n", "length", "suffix", "tile", "part", F.xxhash64("length", "suffix", "half", "tile").alias("group"))
    )
    return rows.repartition("group").sortWithinPartitions("length", "group").mapInArrow(_compare_groups, NEAR)


def group_spellings(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row per distinct word of at least `min_length` letters and `min_count` rows, with the spelling it varies.

    n: how often the word occurs; n_near: how many other words are one error apart; form: the most frequent of
    these (of equally frequent ones the first in code-point order) if it is at least `ratio` times as frequent
    as the word, else null; form_n: its n; root: where following forms from the word ends, the word itself without
    a form. Null words do not count, other columns are left out, and an empty table gives no rows.
    """
    vocabulary = stored(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    near = near_words(vocabulary, min_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    form = -F.col("best.order") >= ratio * F.col("n")
    found = stored(vocabulary.join(near, "word", "left").select(
        "word", F.when(form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form, -F.col("best.order")).alias("form_n")))
    roots = _last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form. Every step at least doubles how far each word has followed its forms."""
    roots = stored(forms.withColumnRenamed("form", "root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = stored(roots.join(onward, "root", "left"))
        if further.where("_next is not null").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("_next", "root").alias("root"))
