"""Token alignment against a token-by-token comparison of whole texts."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from trilha.llm.alignment import align_tokens

TEXTS = [
    "the cat sat on the mat", "the cat sat on the mat", None, "", " ", "a", "  two  spaces \n\tand   tabs ", "naïve Straße, 日本語 😀 1234567 <s> <|endoftext|>",
    "can't WON'T 'twas odd", "lower ▁ block", "x" * 300, "blank" + " " * 3000 + "text", "internationalisation " * 400, "\u0000 nul \r\n end ",
]


def expected(rows, files):
    first = Tokenizer.from_file(f"{files}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{files}/piece_bpe_32k.model")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    found, counts = [], Counter()
    for _, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([second.id_to_piece(i)[3:5] and int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode() if text else True:
            found.append(([], [], [], ""))
            continue
        owner_a = [i for i, token in zip(range(len(a)), bytes_a) for _ in token]
        owner_b = [j for j, token in zip(range(len(b)), bytes_b) for _ in token]
        links = [(a[i], b[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]
        groups, start = [], 0
        for end in range(1, len(owner_a) + 1):
            if end == len(owner_a) or owner_a[end] != owner_a[end - 1] and owner_b[end] != owner_b[end - 1]:
                groups.append("|".join(",".join(str(ids[i]) for i in dict.fromkeys(owner[start:end])) for ids, owner in ((a, owner_a), (b, owner_b))))
                start = end
        counts.update(links)
        found.append((a, b, links, ";".join(groups)))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (key, len(a), len(b), groups.count("|"), len(links), groups, sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        for (key, _), (a, b, links, groups) in zip(rows, found)
    ]


def test_alignment_equals_a_comparison_byte_by_byte(spark):
    files = os.environ.get("TOKENIZER_DIR")
    if not files:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [*enumerate(TEXTS), (3, "a repeated id"), (None, "the mat")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_a string")
    paths = f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model"
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, align_tokens(docs, *paths).collect()), key=key) == sorted(expected(rows, files), key=key)
    assert align_tokens(docs.limit(0), *paths).count() == 0
