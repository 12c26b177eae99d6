"""Hashed word and character n-gram features of whole texts, and linear scores over them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from trilha.llm.words import mix, slices, split_words, sums

WORD_BITS, CHAR_BITS = 17, 16
SIZE = 2 * (1 << WORD_BITS) + (1 << CHAR_BITS)
"""Buckets: single words, then pairs of neighbouring words, then runs of three bytes."""


def _buckets(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per kind of feature: the bucket of each occurrence, and where each text's occurrences end."""
    words = split_words(data, offsets)
    single = (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32)
    start, pairs = words.shingles(2, short=False)
    pair = (mix(pairs, 1) >> np.uint64(64 - WORD_BITS)).astype(np.int32) + (1 << WORD_BITS)
    code = data[:-2].astype(np.uint32) | data[1:-1].astype(np.uint32) << 8 | data[2:].astype(np.uint32) << 16
    inside = np.ones(len(code), bool)
    for back in (1, 2):
        edge = offsets[1:-1] - back
        inside[edge[(edge >= 0) & (edge < len(code))]] = False
    at = np.flatnonzero(inside)
    run = ((code[at] * np.uint32(2654435761)) >> np.uint32(32 - CHAR_BITS)).astype(np.int32) + (2 << WORD_BITS)
    return [(single, words.first), (pair, np.searchsorted(start, words.first)), (run, np.searchsorted(at, offsets))]


def linear_scores(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum over the kinds of features of the mean weight of a text's occurrences; 0 for an empty text."""
    out = np.zeros(len(offsets) - 1)
    for bucket, edges in _buckets(data, offsets):
        out += sums(weights[bucket], edges) / np.maximum(np.diff(edges), 1)
    return out


class FeatureMatrix:
    """Sparse features of a bounded sample of texts; a row's product equals its linear score.

    The features stay in blocks of about a megabyte of text, so that products need little memory besides.
    """

    def __init__(self, texts: pa.ChunkedArray) -> None:
        self.length = len(texts)
        self.blocks = []
        for row, _, data, offsets in slices(texts, 1 << 20):
            for bucket, edges in _buckets(data, offsets):
                counts = np.diff(edges)
                text = np.repeat(np.arange(len(counts)), counts)
                keys, times = np.unique(text * SIZE + bucket, return_counts=True)
                text = keys // SIZE
                self.blocks.append(((text + row).astype(np.int32), (keys % SIZE).astype(np.int32), (times / counts[text]).astype(np.float32)))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return sum((np.bincount(rows, values * weights[buckets], self.length) for rows, buckets, values in self.blocks), np.zeros(self.length))

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        return sum((np.bincount(buckets, values * errors[rows], SIZE) for rows, buckets, values in self.blocks), np.zeros(SIZE))
