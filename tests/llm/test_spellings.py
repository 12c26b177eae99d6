"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from trilha.llm import spellings


def one_error(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(occurrences, min_length=7, min_count=2, ratio=10):
    n = {w: c for w, c in Counter(w for w in occurrences if w).items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_error(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: best[w] if best[w] and n[best[w]] >= ratio * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.fixture(scope="module")
def occurrences():
    """Made-up words of few letters, so that many are one error apart, with odd ones among them."""
    rng = random.Random(4)
    stems = ["".join(rng.choice("abç") for _ in range(rng.choice((7, 7, 8, 9)))) for _ in range(150)]
    counted = [w for w in stems for _ in range(rng.choice((1, 2, 3, 30, 400)))]
    return [*counted, None, "", "short", "ü" * 3000, "ü" * 3000, "ü" * 2999, "ü" * 2999, "aaaaaa", "aaaaaa"]


@pytest.mark.parametrize("tile", [16_384, 5])
def test_spellings_equal_a_comparison_of_all_pairs(spark, occurrences, monkeypatch, tile):
    monkeypatch.setattr(spellings, "TILE_WORDS", tile)
    words = spark.createDataFrame([(w, "x") for w in occurrences], "word string, form string")
    got = [tuple(r) for r in spellings.group_spellings(words).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(occurrences)
    assert spellings.group_spellings(words.limit(0)).count() == 0


def test_groups_longer_than_a_batch(spark, occurrences):
    """Rows reach the tasks in batches, and one group may fill several of them."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    try:
        words = spark.createDataFrame([(w,) for w in occurrences], "word string")
        assert {tuple(r) for r in spellings.group_spellings(words).collect()} == expected(occurrences)
    finally:
        spark.conf.set(setting, before)


def test_near_pairs_of_one_index():
    rng = random.Random(5)
    words = sorted({"".join(rng.choice("ab") for _ in range(rng.choice((7, 8)))) for _ in range(150)})
    a, b = spellings.near_pairs(np.array(words), 7)
    want = {(x, y) for x in words for y in words if one_error(x, y) and len(x) == 7 <= len(y)}
    assert {(words[i], words[j]) for i, j in zip(a, b)} == want and len(a) == len(want)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été, l'École ABC-def 12xāy"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spellings.words_of(docs).collect()] == ["Été", "l", "École", "abc", "def", "x", "y"]
