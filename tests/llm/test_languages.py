"""Language identification: kernel values against sets of runs, and accuracy on texts that were held out."""

from __future__ import annotations

import random

import numpy as np
import pytest

from trilha.llm import languages

SYLLABLES = {"aa": "ka lo mi ter un", "bb": "sch ei ße zu gen", "cc": "ção que ar os é"}
SCHEMA = "doc_id long, text string, lang string, lang_pred string"


@pytest.fixture(scope="module")
def rows():
    """Made-up languages, each with syllables of its own."""
    rng = random.Random(2)
    word = lambda lang: "".join(rng.choice(SYLLABLES[lang].split()) for _ in range(rng.randint(2, 4)))
    texts = [(lang, " ".join(word(lang) for _ in range(rng.choice((3, 20, 200))))) for lang in (["aa"] * 6 + ["bb"] * 2 + ["cc"]) * 30]
    return [(i, text, lang, "x") for i, (lang, text) in enumerate(texts)]


def test_held_out_texts_are_recognised(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    model = languages.fit_languages(docs.where("doc_id % 5 <> 0"), rows=100, landmarks=12)
    found = languages.identify_languages(docs.where("doc_id % 5 = 0"), model, carry=("doc_id", "lang", "lang_pred")).collect()
    assert len(found) == 54 and found[0].asDict().keys() == {"doc_id", "lang", "lang_pred", "score"}
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)


def test_texts_without_letters_and_missing_labels(spark, rows):
    odd = [(1, None, "aa", None), (2, "", None, None), (2, " 12 !?", "bb", None), (None, "ção que", None, None), (5, "日本語", None, None),
           (6, "kalomi " * 100_000, None, None)]
    docs = spark.createDataFrame(odd, SCHEMA)
    model = languages.fit_languages(spark.createDataFrame(rows, SCHEMA), landmarks=12)
    found = {(r.doc_id, r.lang_pred) for r in languages.identify_languages(docs, model).collect() if r.doc_id != 5}
    assert found == {(1, "und"), (2, "und"), (None, "cc"), (6, "aa")}
    for none in (docs.limit(0), docs.where("lang is null")):
        untaught = languages.fit_languages(none)
        assert {(r.lang_pred, r.score) for r in languages.identify_languages(docs, untaught).collect()} == {("und", 0.0)}
    assert languages.identify_languages(docs.limit(0), model).count() == 0


def test_kernel_values_equal_shared_runs(spark, rows):
    model = languages.fit_languages(spark.createDataFrame(rows[:40], SCHEMA), landmarks=5)
    data = b"Ka-LOMI terun"
    runs = {b"ka lomi terun"[i : i + size] for size in (2, 3, 4) for i in range(14 - size)}
    offsets = np.array([0, len(data)])
    assert len(next(languages.runs_present(np.frombuffer(data, np.uint8), offsets))) == len(runs)
    texts = [r[1] for r in rows[:40]]
    kernel = model.kernel(np.frombuffer(data, np.uint8), offsets)[0]
    fold = lambda text: "".join(c.lower() if c.isascii() else c for c in text).encode()
    sets = [{fold(t)[i : i + size] for size in (2, 3, 4) for i in range(len(fold(t)) - size + 1)} for t in texts]
    possible = [len(runs & s) / np.sqrt(len(runs) * len(s)) for s in sets]
    assert all(np.abs(np.array(possible) - value).min() < 1e-3 for value in kernel)
