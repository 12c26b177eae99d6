"""Words, word hashes and shingles of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space and the control characters 9 to 13. A null text has
no words. Hashes are 64 bits wide and depend on the words alone, so they agree between
tasks and sessions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

BATCH_BYTES = 1 << 20
"""Texts are processed in slices of about this many bytes; one longer text forms its own slice."""

WINDOW_BYTES = 1 << 18

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_random = np.random.default_rng(20_240_501)
_AS_WRITTEN = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _AS_WRITTEN.copy()
_LOWER[65:91] = _LOWER[97:123]
_BYTE_STEP, _WORD_STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class _Powers:
    """Powers of an odd step modulo 2**64, as products of entries of two small tables."""

    def __init__(self, step: int) -> None:
        self.low, self.high = (np.full(1 << 16, step**exponent % 2**64, np.uint64) for exponent in (1, 1 << 16))
        for table in (self.low, self.high):
            table[0] = 1
            np.multiply.accumulate(table, out=table)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.low[at & 0xFFFF] * self.high[at >> 16]

    def run(self, start: int, length: int) -> np.ndarray:
        """The powers of `length` exponents in a row; `start` is a multiple of 2**16."""
        rows = self.high[start >> 16 : (start + length + 0xFFFF) >> 16]
        return (rows[:, None] * self.low[:length]).ravel()[:length]


def _up_and_down(step: int) -> tuple[_Powers, _Powers]:
    return _Powers(step), _Powers(pow(step, -1, 2**64))


_bytes, _words = _up_and_down(_BYTE_STEP), _up_and_down(_WORD_STEP)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; each seed gives another permutation."""
    out = values ^ np.uint64(seed * 0xA24BAED4963EE407 % 2**64)
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


class Spans:
    """Hashes of any spans of a sequence that do not depend on where in it a span stands."""

    def __init__(self, values: np.ndarray, powers: tuple[_Powers, _Powers]) -> None:
        up, self.down = powers
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[np.arange(len(values))], out=self.total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts])


class ByteSpans:
    """Like Spans, for byte spans in order that do not overlap; holds running totals of one window of bytes at a time."""

    def __init__(self, data: np.ndarray, values: np.ndarray) -> None:
        self.data, self.values = data, values

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        up, down = _bytes
        wanted = starts, ends
        found = [np.zeros(len(starts), np.uint64) for _ in wanted]
        before = np.zeros(1, np.uint64)
        for at in range(0, len(self.data), WINDOW_BYTES):
            window = self.data[at : at + WINDOW_BYTES]
            total = np.concatenate([before, self.values.take(window) * up.run(at, len(window))])
            np.cumsum(total, out=total)
            for positions, totals in zip(wanted, found, strict=True):
                first, last = np.searchsorted(positions, (at, at + len(window)), "right") if at else (0, np.searchsorted(positions, len(window), "right"))
                totals[first:last] = total[positions[first:last] - at]
            before = total[-1:]
        return mix((found[1] - found[0]) * down[starts])

    def endings(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the last two bytes of each span, or of its only byte."""
        first, last = self.values[self.data[np.maximum(ends - 2, starts)]], self.values[self.data[ends - 1]]
        return mix(np.where(ends - starts > 1, first + last * np.uint64(_BYTE_STEP), last))


class Words(NamedTuple):
    """Words of a slice of texts; word i of text d has first[d] <= i < first[d + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    byte_spans: ByteSpans

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each sequence of words [start, end)."""
        return Spans(self.hashes, _words)(starts, ends)

    def shingles(self, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each run of `size` words; with `short`, fewer words form one shingle."""
        at = np.arange(len(self.hashes))
        end = np.repeat(self.first[1:], self.counts)
        whole = at + size <= end
        if short:
            whole |= (at == np.repeat(self.first[:-1], self.counts)) & (at < end)
        starts = at[whole]
        return starts, self.spans(starts, np.minimum(starts + size, end[whole]))


def slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, end row, bytes, offsets of each text), nulls as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, separators: np.ndarray = IS_SPACE) -> Words:
    """Find and hash the words of texts laid end to end.

    fold_case ignores the case of A to Z; `separators` marks the bytes that end a word.
    """
    inside = ~separators[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[offsets < len(data)]
    begins[edges] = inside[edges]
    edges = offsets[offsets > 0] - 1
    closes[edges] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    spans = ByteSpans(data, _LOWER if fold_case else _AS_WRITTEN)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), spans(starts, ends), spans)


def sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of values between each two neighbouring edges; empty ranges give 0."""
    total = np.concatenate([np.zeros(1, np.int64 if values.dtype.kind in "bui" else np.float64), np.cumsum(values)])
    return total[edges[1:]] - total[edges[:-1]]


def map_texts(
    docs: DataFrame,
    fields: dict[str, pa.DataType],
    compute: Callable[[np.ndarray, np.ndarray], tuple],
    text: str = "text",
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """One output row per input row: the carried columns, then `fields` computed from the whole text.

    `compute` gets the bytes of some texts laid end to end and their offsets, and returns one
    array per field. A carried column that has a field's name is left out.
    """
    carry = [c for c in carry if c not in fields]
    rows = docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*carry, text])])
    schema = StructType([rows.schema[c] for c in carry] + [StructField(k, from_arrow_type(v)) for k, v in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [compute(data, offsets) for _, _, data, offsets in slices(batch.column(text))]
            new = [pa.chunked_array([pa.array(p[i], t) for p in parts], t).combine_chunks() for i, t in enumerate(fields.values())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), *new], [*carry, *fields])

    return rows.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, whose whole text passes `keep`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = [keep(data, offsets) for _, _, data, offsets in slices(batch.column("text"))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, bool), *masks])))

    return docs.mapInArrow(run, docs.schema)
