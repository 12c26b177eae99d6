"""Figures of the corpus operators against plain-Python versions, and columns that look like working columns."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from trilha.llm import decontaminate, language_model, mixing, near_duplicates, quality_rules, secrets, sharding, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(rng, count, letters="abcde"):
    return [rng.choice(letters) + rng.choice("aeiou") for _ in range(count)]


def grams(words, size):
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


@pytest.mark.parametrize("block_rows", [1000, 7])
def test_benchmark_items_of_any_length_equal_brute_force(spark, block_rows):
    rng = random.Random(1)
    texts = [made_up(rng, rng.choice([1, 3, 5, 40, 400])) for _ in range(40)] + [[]]
    items = [t[a : a + n] for n in (1, 2, 3, 4, 5, 6, 20, 21) for t in rng.sample(texts, 3) for a in [rng.randrange(max(1, len(t) - n + 1))]]
    items += [made_up(rng, 3, "xyz"), made_up(rng, 9, "xyz"), items[0], []]
    for item in items[18:24]:
        item[-1:] = ["other"]
    expected = set()
    for i, item in enumerate(items):
        wanted = grams(item, min(5, len(item))) if item else set()
        for d, text in enumerate(texts):
            shared = len(wanted & grams(text, min(5, len(item)))) if item else 0
            if wanted and 5 * shared >= 4 * len(wanted):
                expected.add((d, i, shared, len(wanted)))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_benchmark_items(docs, benchmark, block_rows=block_rows).collect()
    assert sorted((r.doc_id, r.item_id, r.n_shared, r.n_shingles) for r in found) == sorted(expected)
    left = decontaminate.drop_contaminated(docs, benchmark, block_rows=block_rows).collect()
    assert {r.doc_id for r in left} == set(range(len(texts))) - {d for d, *_ in expected}


def test_columns_named_like_working_columns_come_back_unchanged(spark):
    names = ["target", "source_size", "_source", "_hash", "_rank", "_row", "_doc", "_bucket", "copies"]
    rows = [(i, f"text number {i} " * 3, f"s{i % 2}", *[f"{n}{i}" for n in names]) for i in range(12)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    mixed = mixing.mix_documents(docs, mixing.rotating_weights((1, 1)), share=1.0)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} == set(rows)
    placed = sharding.interleave(docs, 3)
    assert placed.columns == [*docs.columns, "shard", "slot"] and {tuple(r)[:-2] for r in placed.collect()} == set(rows)
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {tuple(r) for r in left.collect()} <= set(rows)


def test_every_shard_holds_each_source_in_proportion(spark):
    sizes = {"a": 300, "b": 90, None: 30}
    rows = [(i, "x", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    placed = sharding.interleave(spark.createDataFrame(rows, "doc_id long, text string, source string"), 6).collect()
    held = Counter((r.shard, r.source) for r in placed)
    assert all(abs(held[shard, source] - n / 6) <= 1 for shard in range(6) for source, n in sizes.items())


def test_sources_come_near_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(made_up(rng, rng.randint(0, 30))), "abc"[min(i % 7, 2)]) for i in range(700)]
    size = Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    documents, _ = mixing.plan_mixture(docs, mixing.rotating_weights((3, 1, 2)))
    weights, open_sources, target, left = {"a": 3, "b": 1, "c": 2}, set("abc"), {}, 1.5 * sum(size.values())
    while True:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 2 * size[s]}
        if not full:
            break
        target |= {s: 2.0 * size[s] for s in full}
        left, open_sources = left - sum(2 * size[s] for s in full), open_sources - full
    target |= {s: level * weights[s] for s in open_sources}
    taken = Counter()
    for r in documents.collect():
        assert r.source_size == size[r.source] and r.target == pytest.approx(target[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 30 for s in "abc")


def test_base_score_is_the_smoothed_share_of_each_token(spark):
    rng = random.Random(3)
    texts = [" ".join(made_up(rng, rng.randint(0, 50))) for _ in range(30)] + ["AB new\tÉ"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = [[w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t)] + [None] for t in texts]
    counts = Counter(t for i, ts in enumerate(tokens) if i < 20 for t in ts)
    total, types = sum(counts.values()), len(counts)
    for r in language_model.score_texts(docs, docs.where("doc_id < 20")).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in own))


def test_mixing_weights_follow_from_every_training_text(spark):
    rng = random.Random(6)
    texts = [" ".join(made_up(rng, rng.randint(1, 9), "ab" if i % 2 else "abcdefgh")) for i in range(4000)]
    training = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    counts = language_model.count_contexts(training)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    tokens = language_model.tokenize(data, np.cumsum([0, *map(len, texts)]))
    tables, single = (language_model.without_own(*language_model.bit_counts(c)) for c in (counts, counts[0].sum(0)))
    size = language_model.START.shape[1]
    sums = language_model.mixing_sums(tokens, single, tables, language_model.START)
    assert (sums[:, size * (size + 1) :][:, : language_model.LEVELS].sum(1) == sum(len(t.split()) + 1 for t in texts)).all()
    step = [np.linalg.solve(row[size : size * (size + 1)].reshape(size, size) + language_model.PRIOR * np.eye(size), row[:size]) for row in sums]
    model = language_model.fit_mixer(counts, training)
    assert np.allclose(model.weights, language_model.START + step, atol=1e-3)


def test_each_pass_over_the_training_texts_works_out_only_the_sums_it_needs(spark, monkeypatch):
    """Counted by the sums that a pass returns: gradient and curvature for the weights, then levels for the refinement."""
    rng = random.Random(8)
    training = spark.createDataFrame([(" ".join(made_up(rng, 9)),) for _ in range(50)], "text string")
    widths, collect = [], type(training).toArrow
    monkeypatch.setattr(type(training), "toArrow", lambda rows: widths.append(len(found := collect(rows))) or found)
    counts = language_model.count_contexts(training)
    widths.clear()
    language_model.fit_mixer(counts, training)
    size = language_model.START.shape[1]
    assert widths == [language_model.BITS * size * (size + 1), language_model.BITS * 3 * language_model.LEVELS]


def test_class_probability_is_the_product_of_its_mixed_bits():
    rng = np.random.default_rng(9)
    text = " ".join(made_up(random.Random(9), 300)) + " b É"
    tokens = language_model.tokenize(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))
    bits, classes = language_model.BITS, language_model.CLASSES
    single, tables = rng.normal(0, 3, classes).astype(np.float32), rng.normal(0, 3, (3, classes, classes)).astype(np.float32)
    weights, refined = rng.normal(0.4, 0.1, language_model.START.shape), rng.normal(0, 0.1, (bits, language_model.LEVELS))
    model = language_model.BitModel(language_model.by_position(single), language_model.by_position(tables), weights, refined)
    for i, (own, got) in enumerate(zip(tokens.classes, model.log_probability(tokens), strict=True)):
        total, node = 0.0, 1
        for position, bit in enumerate(map(int, f"{own:0{bits}b}")):
            odds = np.dot(weights[position], [single[node], *(t[c[i], node] for t, c in zip(tables, tokens.contexts, strict=True)), 1])
            odds += refined[position][int(min(max(odds, -8), 8) * 2 + 16.5)]
            total -= math.log1p(math.exp(-odds if bit else odds))
            node = 2 * node + bit
        assert got == pytest.approx(total, rel=1e-4)


def test_word_endings_hash_like_the_same_bytes_anywhere():
    data = np.frombuffer("Ab c\nxyAB É".encode(), np.uint8)
    found = words.split_words(data, np.array([0, len(data)]), fold_case=True)
    got = found.byte_spans.endings(found.starts, found.ends)
    assert (got == found.byte_spans(np.maximum(found.ends - 2, found.starts), found.ends)).all()
    assert got[0] == got[2] and len(set(got.tolist())) == 3


@pytest.mark.parametrize("length", [1, 65_536, 65_537, 262_145])
def test_words_hash_alike_wherever_they_stand(length):
    data = np.frombuffer((b"ab c " * (length // 5 + 1))[:length] + b" ab c", np.uint8)
    found = words.split_words(data, np.array([0, len(data)]))
    spelled = [bytes(data[a:b]) for a, b in zip(found.starts, found.ends, strict=True)]
    assert len(set(zip(spelled, found.hashes.tolist(), strict=True))) == len(set(spelled)) == len(set(found.hashes.tolist()))


def test_ordinary_names_are_no_secrets_and_keys_in_paths_stand_alone():
    encoding = secrets.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for name in ("2024-03-11-weekly-report-v2-final", "covid-19-vaccine-trial-2021-q3-results", "/var/lib/postgresql/16/main/pg_wal",
                 "SPARK_LOCAL_DIRS_CONFIG", "items/123e4567-e89b-12d3-a456-426614174000/edit"):
        assert secrets.find_secrets(name, encoding) == []
    key = "x9Kq2ZvT7mLw4RbN8sYp3HdF"  # made up for the test
    assert secrets.find_secrets(f"/home/user/{key}/file", encoding) == [(11, 3, 11 + len(key))]


def test_text_statistics_equal_counting_by_hand(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n\n", "é#é *\né#é *\n\n \né#é *", "a b c a b c", "a b c a b", "<|$%&|>\r\n<|$%&|>"]
    texts += ["".join(rng.choices("abé# \n\t", k=rng.randint(1, 200))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality_rules.QualityModel(np.zeros(quality_rules.SIZE, np.float32), 0.0, 40.0)
    for r in quality_rules.apply_quality_rules(docs, model).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(again))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words)) and r.kept == (not r.base_failed)
