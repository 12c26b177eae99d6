"""Cross-tokenizer alignment: where two tokenizers cut the same text alike, and which of their tokens belong together.

Both token sequences of a text are cut at the byte offsets where a token of either ends. The shared
offsets are found by divide and conquer, and what lies between two of them is a group of tokens that
spell the same bytes.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from trilha.llm.ordering import stored
from trilha.llm.words import slices, sums

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 2 << 20
SINGLE_SPACE = re.compile(r"(?<=\S)\x20(?=\S)")
LONG_BLANK = re.compile(r"\s{1000}")
CACHED_PIECES, CACHED_CHARS = 1 << 18, 40


class ByteTokenizer:
    """Byte-level BPE from a tokenizer file; a text is encoded with a space before it."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        ids = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if all(c in byte_of for c in token)}
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = token
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        self.slow = Tokenizer.from_file(path)  # long white space overflows the stack of the fast one
        self.slow.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        if LONG_BLANK.search(text):
            return self.slow.encode(" " + text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(" " + text)


class PieceTokenizer:
    """A sentencepiece model; it puts a space before a text by itself."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


class TokenizerPair:
    """Encodes texts with two tokenizers, piece by piece.

    A text is cut at its single spaces, each left out, because both tokenizers put a space before every piece. No
    token of either goes on after such a space, so the pieces' tokens are the text's tokens, and most pieces recur.
    """

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.sides = ByteTokenizer(byte_path), PieceTokenizer(piece_path)
        self.lengths = tuple(np.array([len(token) for token in side.tokens]) for side in self.sides)
        self.known = lru_cache(CACHED_PIECES)(self.encode_piece)

    def encode_piece(self, piece: str) -> tuple[bytes, bytes] | None:
        """The ids as 32-bit numbers; None if a tokenizer loses some of the piece's bytes."""
        ids = [side.encode(piece) for side in self.sides]
        if any(b"".join([side.tokens[i] for i in own]) != b" " + piece.encode() for side, own in zip(self.sides, ids, strict=True)):
            return None
        return tuple(np.array(own, np.int32).tobytes() for own in ids)

    def encode(self, text: str | None) -> list[np.ndarray]:
        """Ids of the text under both tokenizers; none if it is null or empty or either loses some of its bytes."""
        found = [self.known(p) if len(p) <= CACHED_CHARS else self.encode_piece(p) for p in SINGLE_SPACE.split(text)] if text else []
        if None in found:
            found = []
        return [np.frombuffer(b"".join([piece[side] for piece in found]), np.int32) for side in (0, 1)]


@lru_cache(maxsize=1)
def load_tokenizers(byte_path: str, piece_path: str) -> TokenizerPair:
    return TokenizerPair(byte_path, piece_path)


def _meet(a: np.ndarray, b: np.ndarray, at: np.ndarray, forward: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where the sorted arrays hold the same value, nearest to a[at] in one direction: its index in each.

    Each array is bisected for the value that the other has reached, until both agree.
    """
    side, back = ("left", 0) if forward else ("right", 1)
    in_a, in_b = at.copy(), np.searchsorted(b, a[at], side) - back
    apart = np.flatnonzero(b[in_b] != a[in_a])
    while len(apart):
        in_a[apart] = np.searchsorted(a, b[in_b[apart]], side) - back
        apart = apart[b[in_b[apart]] != a[in_a[apart]]]
        in_b[apart] = np.searchsorted(b, a[in_a[apart]], side) - back
        apart = apart[b[in_b[apart]] != a[in_a[apart]]]
    return in_a, in_b


def shared_cuts(a: np.ndarray, b: np.ndarray, known: np.ndarray) -> np.ndarray:
    """All values that both sorted arrays hold, by divide and conquer between the `known` ones.

    Each interval is cut at a shared value near its middle and both halves are treated alike; an interval
    without one is left whole. All intervals of a level are searched at once.
    """
    ends = np.stack([np.searchsorted(a, known), np.searchsorted(b, known)])
    low, high = ends[:, :-1], ends[:, 1:]
    found = [known]
    while True:
        wide = (high - low > 1).all(0)
        low, high = low[:, wide], high[:, wide]
        if not low.shape[1]:
            return np.sort(np.concatenate(found))
        middle = (low[0] + high[0]) // 2
        cut = np.stack(_meet(a, b, middle, True))
        late = np.flatnonzero(cut[0] == high[0])
        cut[:, late] = _meet(a, b, middle[late], False)
        inside = cut[0] > low[0]
        found.append(a[cut[0, inside]])
        halves = np.stack([inside, inside], 1)
        halves[late, 1] = False  # nothing is shared between the middle and the end
        halves = halves.ravel()
        low, high = (np.stack(pair, 2).reshape(2, -1)[:, halves] for pair in ((low, cut), (cut, high)))


class Alignment(NamedTuple):
    """Tokens of some texts laid end to end, cut into groups; group g has the tokens from first_a[g] and first_b[g] on."""

    a: np.ndarray
    b: np.ndarray
    first_a: np.ndarray
    first_b: np.ndarray
    text_a: np.ndarray
    text_b: np.ndarray
    text_group: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    text_link: np.ndarray


def align(ids: list[list[np.ndarray]], lengths: tuple[np.ndarray, np.ndarray]) -> Alignment:
    """Align the two encodings of each text; `lengths` are the byte lengths of all tokens."""
    tokens = [np.concatenate([np.zeros(0, np.int32), *(pair[side] for pair in ids)]) for side in (0, 1)]
    edges = [np.concatenate([[0], np.cumsum(size[t])]).astype(np.int32) for size, t in zip(lengths, tokens, strict=True)]
    firsts = [np.concatenate([[0], np.cumsum([len(pair[side]) for pair in ids], dtype=np.int64)]) for side in (0, 1)]
    texts = edges[0][firsts[0]]
    cuts = shared_cuts(*edges, np.unique(texts))
    marks = [np.zeros(edges[0][-1] + 1, bool) for _ in edges]
    for mark, edge in zip(marks, edges, strict=True):
        mark[edge[:-1]] = True
    starts = np.flatnonzero(marks[0] | marks[1])  # each overlap of two tokens starts where one of them does
    links = [np.cumsum(mark[starts]) - 1 for mark in marks]
    return Alignment(*tokens, *(np.searchsorted(edge, cuts) for edge in edges), *firsts, np.searchsorted(cuts, texts),
                     *(t[link] for t, link in zip(tokens, links, strict=True)), np.searchsorted(starts, texts))


def _decimals(size: int) -> np.ndarray:
    """The decimal digits of 0 to size - 1 as bytes, with zero bytes before and one after each."""
    numbers = np.arange(size)
    out = np.zeros((size, len(str(size)) + 1), np.uint8)
    for place in range(out.shape[1] - 1):
        scale = 10**place
        out[:, -2 - place] = np.where((numbers >= scale) | (place == 0), 48 + numbers // scale % 10, 0)
    return out


def group_texts(found: Alignment, decimals: np.ndarray) -> list[bytes]:
    """Per text its groups as `a1,a2|b1;a3|b2,b3`."""
    groups_a, groups_b = np.diff(found.first_a), np.diff(found.first_b)
    place_a = np.arange(len(found.a)) + np.repeat(found.first_b[:-1], groups_a)
    place_b = np.arange(len(found.b)) + np.repeat(found.first_a[1:], groups_b)
    rows = np.empty((len(found.a) + len(found.b), decimals.shape[1]), np.uint8)
    rows[place_a], rows[place_b] = decimals[found.a], decimals[found.b]
    rows[:, -1] = ord(",")
    rows[place_a[found.first_a[1:] - 1], -1] = ord("|")
    rows[place_b[found.first_b[1:] - 1], -1] = ord(";")
    filled = rows != 0
    ends = np.concatenate([[0], np.cumsum(filled.sum(1))])[found.text_a + found.text_b]
    whole = rows[filled].tobytes()
    return [whole[start : max(start, end - 1)] for start, end in zip(ends[:-1], ends[1:], strict=True)]


DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
BLOCK = f"documents array<struct<{DOCUMENT}>>, links binary, pairs array<long>, times array<long>"


def _pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(np.stack(columns).astype(np.uint32).tobytes(), 1)


def _unpack(packed: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint32).reshape(columns, -1).astype(np.int64)


def _align_block(ids: pa.Array, texts: list[str | None], tokenizers: TokenizerPair, decimals: np.ndarray, digest: bool) -> dict:
    """One row for a block of documents: what the query returns for each, and how often each linked id pair occurs in it."""
    found = align([tokenizers.encode(text) for text in texts], tokenizers.lengths)
    groups = [text and (hashlib.sha256(text).hexdigest() if digest else text.decode()) or "" for text in group_texts(found, decimals)]
    counts = (np.diff(edges).tolist() for edges in (found.text_a, found.text_b, found.text_group, found.text_link))
    keys = found.link_a.astype(np.int64) * len(tokenizers.lengths[1]) + found.link_b
    pairs, place, times = np.unique(keys, return_inverse=True, return_counts=True)
    document = np.repeat(np.arange(len(texts)), np.diff(found.text_link))
    own, own_times = np.unique(document * len(pairs) + place, return_counts=True)
    fields = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")
    return {
        "documents": [dict(zip(fields, row, strict=True)) for row in zip(ids.to_pylist(), *counts, groups, strict=True)],
        "links": _pack(*np.divmod(own, max(len(pairs), 1)), own_times),
        "pairs": pairs, "times": times,
    }


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, digest: bool = False) -> DataFrame:
    """One row per document: how the tokens of a byte-level BPE file (A) and a sentencepiece model (B) belong together.

    n_a, n_b: tokens; n_groups: groups between shared cuts; n_links: pairs of an A and a B token that overlap;
    n_best: links whose id pair is the most frequent of its B id in all documents; count_sum: sum over the
    links of how often their id pair is linked in all documents; groups: the ids as `a1,a2|b1;a3|b2,b3`, or with
    `digest` the SHA-256 of that text. Null and empty texts, and texts that B cannot spell, have zeros and ''.
    Repeated rows each give a row and count each; extra columns are left out.
    """
    spark = docs.sparkSession
    schema = spark.createDataFrame([], BLOCK).schema
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(byte_tokenizer, piece_model)
        decimals = _decimals(max(map(len, tokenizers.lengths)))
        for batch in batches:
            texts = batch.column("text")
            for row, end, _, _ in slices(texts, BLOCK_BYTES):
                block = _align_block(batch.column("doc_id")[row:end], texts[row:end].to_pylist(), tokenizers, decimals, digest)
                yield pa.RecordBatch.from_pylist([block], arrow)

    blocks = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
                    .withColumn("block", F.monotonically_increasing_id()))
    size_b = sentencepiece.SentencePieceProcessor(model_file=piece_model).get_piece_size()
    pairs = blocks.select("block", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    counts = stored(pairs.groupBy("pair").agg(F.sum("times").alias("n")).withColumn("b", F.col("pair") % size_b))
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))  # one row per B id at most
    known = counts.join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    looked_up = pairs.join(known, "pair").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pair", "n", "best"))).alias("known"))
    rows = blocks.select("block", "documents", "links").join(looked_up, "block", "left").select(
        "documents", "links", F.col("known.n").alias("n"), F.col("known.best").alias("best"))
    return rows.mapInArrow(_sum_links, f"{DOCUMENT}, n_best long, count_sum long")


def _sum_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack blocks into documents, with the corpus-wide counts of each one's links added up."""
    for batch in batches:
        for row in range(len(batch)):
            documents = pa.RecordBatch.from_struct_array(batch.column("documents")[row].values)
            document, pair, times = _unpack(batch.column("links")[row].as_py(), 3)
            n, best = (np.array(batch.column(name)[row].values if len(pair) else [], np.int64) for name in ("n", "best"))
            edges = np.searchsorted(document, np.arange(len(documents) + 1))
            for name, values in (("n_best", times * best[pair]), ("count_sum", times * n[pair])):
                documents = documents.append_column(name, pa.array(sums(values, edges)))
            yield documents
