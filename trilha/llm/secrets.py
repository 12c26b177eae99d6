"""Secret scan: known key formats, and random strings found by how badly a tokenizer packs them."""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
DIGEST = re.compile(r"(?:[0-9a-f]+|[0-9A-F]+)")
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-zA-Z])"
PART = re.compile(rf"{UUID}|[^/_-]+")
KNOWN_PART = re.compile(rf"{UUID}|[0-9+=]+|.{{1,3}}")
MIN_RANDOM = 16
MAX_CHARS_PER_TOKEN = 2.2

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def load_encoding(path: str) -> tiktoken.Encoding:
    """A tiktoken encoding from a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def random_span(word: str, encoding: tiktoken.Encoding, limit: float) -> tuple[int, int] | None:
    """Where in a run of key characters the random string stands, if there is one.

    Parts between slashes, hyphens and underscores that are UUIDs, numbers, short or well packed are left out at both ends.
    """
    packs_badly = lambda text: len(text) <= limit * len(encoding.encode_ordinary(text))
    is_random = lambda part: not KNOWN_PART.fullmatch(part[0]) and packs_badly(part[0])
    parts = list(PART.finditer(word))
    first = next((part.start() for part in parts if is_random(part)), None)
    if first is None:
        return None
    last = next(part.end() for part in reversed(parts) if is_random(part))
    rest = word[first:last]
    if len(rest) < MIN_RANDOM or len(rest) in DIGEST_LENGTHS and DIGEST.fullmatch(rest) or not packs_badly(rest):
        return None
    return first, last


def find_secrets(text: str, encoding: tiktoken.Encoding, limit: float = MAX_CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret in a text, in order; kind indexes KINDS.

    Random strings stand in runs of 20 or more key characters and are packed by the vocabulary into at most
    `limit` characters per token, also if they consist of letters only. Of a path or a name with hyphens only the random
    part is reported. Digests of usual lengths, UUIDs and numbers are not random strings, nor is anything that overlaps a
    known format.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found.sort()
    starts, reach = [start for start, _, _ in found], list(accumulate((end for _, _, end in found), max))
    for m in CANDIDATE.finditer(text):
        span = random_span(m[0], encoding, limit)
        if span is None:
            continue
        start, end = m.start() + span[0], m.start() + span[1]
        before = bisect_left(starts, end)
        if not before or reach[before - 1] <= start:
            found.append((start, 3, end))
    return sorted(found)


def scan_secrets(docs: DataFrame, ranks_path: str | None = None, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the carried columns and `secrets`, an array of (kind, start, end).

    Positions count code points, ends are exclusive. Null and empty texts have no secrets. The
    tokenizer's rank file is read where the texts are scanned; by default it is
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    carry = tuple(c for c in carry if c != "secrets")
    rows = docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*carry, "text"])])
    found = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        for batch in batches:
            secrets = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(text.as_py() or "", encoding)]
                       for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carry), pa.array(secrets, found)], [*carry, "secrets"])

    schema = rows.select(*[F.col(f"`{c}`") for c in carry]).schema.add("secrets", from_arrow_type(found))
    return rows.mapInArrow(run, schema)


def span_text(secrets: str, base_only: bool) -> F.Column:
    """The spans as 'kind:start:end' joined by commas, with or without the random strings."""
    rows = F.filter(secrets, lambda s: s["kind"] != KINDS[3]) if base_only else F.col(secrets)
    return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
