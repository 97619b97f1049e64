"""Corpus operators that compare texts with each other, against plain versions of themselves."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from keytally.llm import language_model, near_duplicates
from keytally.llm.exact_dedup import exact_duplicates
from keytally.llm.language_model import fit_language_model, score_texts
from keytally.llm.near_duplicates import near_duplicate_groups
from keytally.llm.repeated_spans import remove_repeated_spans
from keytally.llm.storage import stored

SCHEMA = "doc_id long, text string, set_key int, key int"  # the last two clash with names used inside


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str | None]]:
    """Made-up texts that share passages, with copies, near copies, empty texts and short ones."""
    rng = random.Random(7)
    book = [rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("aeiou") for _ in range(4000)]
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two three", "a b c d e", "a b c d e a b c d e"]
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            start = rng.randrange(3900)
            parts += book[start : start + rng.randrange(5, 90)] + [str(rng.random())]
        texts.append(" ".join(parts))
    family = texts[-1].split()
    for _ in range(40):  # one large group of near copies
        copy = list(family)
        copy[rng.randrange(len(copy))] = str(rng.random())
        texts.append(" ".join(copy))
    texts += [texts[20], texts[20].replace(" ", "\n "), texts[20]]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return list(zip(order, texts))


def _pairs_of(text: str | None) -> list[tuple[str | None, str | None]]:
    words = [None, *_words((text or "").lower()), None]
    return list(zip(words, words[1:]))


def _table(spark, corpus):
    return spark.createDataFrame([(i, text, 0, 0) for i, text in corpus], SCHEMA)


def test_equal_texts_are_named_alike(spark, corpus):
    groups = defaultdict(list)
    for i, text in corpus:
        groups["".join(_words(text))].append((-len(text or ""), i))
    expected = {
        i: (min(group)[1], len(group), i == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, group in groups.items()
        for _, i in group
    }
    for block in (4096, 50):
        found = exact_duplicates(_table(spark, corpus), block_chars=block).collect()
        assert {row.doc_id: tuple(row)[1:] for row in found} == expected
    assert exact_duplicates(_table(spark, corpus).limit(0)).count() == 0


def test_similar_texts_are_linked(spark, corpus):
    sets = {}
    for i, text in corpus:
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    expected = {i: (len(sets[i]), component[i]) for i in sets}
    for block in (8_000_000, 2000):  # the second splits the large group among several tasks
        found = near_duplicate_groups(_table(spark, corpus), block_shingles=block).collect()
        assert {row.doc_id: tuple(row)[1:] for row in found} == expected
    assert near_duplicate_groups(_table(spark, corpus).limit(0)).count() == 0


@pytest.mark.parametrize("window", [35, 8])
def test_repeated_windows_are_removed(spark, corpus, window):
    words = {i: _words(text) for i, text in corpus}
    seen = Counter(tuple(w[j : j + window]) for w in words.values() for j in range(len(w) - window + 1))
    expected = {}
    for i, own in words.items():
        hit = {k for j in range(len(own) - window + 1) if seen[tuple(own[j : j + window])] > 1 for k in range(j, j + window)}
        expected[i] = (len(own), len(hit), " ".join(word for j, word in enumerate(own) if j not in hit))
    found = remove_repeated_spans(_table(spark, corpus), window).collect()
    assert {row.doc_id: tuple(row)[1:] for row in found} == expected


def test_language_model_counts_all_words_and_beats_them(spark, corpus):
    table = _table(spark, corpus)
    model = fit_language_model(table.where("doc_id % 3 > 0"), common_words=400, common_pairs=300)
    counts = Counter(w for i, text in corpus if i % 3 > 0 for w in [*_words((text or "").lower()), None])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    rows = {row.doc_id: row for row in score_texts(table, model).collect()}
    for i, text in corpus:
        words = [*_words((text or "").lower()), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert rows[i].base_score == pytest.approx(base)
    held = [row for i, row in rows.items() if i % 3 == 0]
    assert sum(row.score for row in held) > sum(row.base_score for row in held)
    assert score_texts(table, fit_language_model(table.limit(0))).where("n_known = 0").count() == len(corpus)


def test_language_model_chances_add_up_to_one(spark, corpus):
    """Every one-word text, weighted by how likely it is to end there, is part of one whole."""
    model = fit_language_model(_table(spark, corpus), common_words=400, common_pairs=300)
    for bucket in np.unique(model.weights[model.weights.sum(axis=1) > 0], axis=0):
        assert bucket.sum() == pytest.approx(1)
    seen = Counter()
    for row in model.pair_counts.where("pair >= 0").collect():
        seen[row.pair >> 32] += row.n
    assert all(n <= model.word_counts[place] for place, n in seen.items())
    assert model.pair_counts.agg({"n": "sum"}).first()[0] == model.tokens
    vocabulary = sorted({w for _, text in corpus for w in _words((text or "").lower())})
    texts = spark.createDataFrame(list(enumerate([*vocabulary, "never-seen", ""])), "doc_id long, text string")
    assert 0 < sum(10**row.score for row in score_texts(texts, model).collect()) <= 1


def test_language_model_scores_use_every_pair(spark, corpus):
    """However few words and pairs the tasks hold, scores come from all pair counts."""
    table = _table(spark, corpus)
    texts = {i: [None, *_words((text or "").lower()), None] for i, text in corpus}
    words, pairs = Counter(), Counter()
    for i, own in texts.items():
        if i % 3:
            words.update(own[1:])
            pairs.update(zip(own, own[1:]))
    for common in ({}, {"common_words": 400, "common_pairs": 300}, {"common_words": 1, "common_pairs": 1}):
        model = fit_language_model(table.where("doc_id % 3 > 0"), **common)
        assert model.pair_counts.count() == len(pairs)
        for row in score_texts(table, model).collect():
            score = 0
            for before, word in zip(texts[row.doc_id], texts[row.doc_id][1:]):
                by_pair, by_word, new = model.weights[words[before].bit_length()]
                chance = by_pair * pairs[before, word] / max(1, words[before]) + by_word * words[word] / model.tokens
                score += math.log10(chance + new / (model.distinct + 1))
            assert row.score == pytest.approx(score, rel=1e-5)


def test_language_model_looks_up_texts_while_it_counts(spark, corpus, monkeypatch):
    """Texts scored along with the fit get the same scores, and a pair is sent once by a chunk, not by each text."""
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 1000)
    sent, send = [], language_model._sent
    monkeypatch.setattr(language_model, "_sent", lambda *what: sent.append(send(*what)) or sent[-1])
    table = _table(spark, [(i, text) for i, text in corpus for _ in range(2)]).coalesce(1)
    model = fit_language_model(table, learned=F.col("doc_id") % 3 > 0)
    together = sorted(score_texts(None, model).collect())
    assert len(sent) == 1
    kinds = [{p for i, text in corpus if (i % 3 > 0) == learned for p in _pairs_of(text)} for learned in (True, False)]
    assert replace(model, counts=sent[0]).pair_counts.count() == sum(map(len, kinds))
    counts = Counter(p for i, text in corpus if i % 3 > 0 for p in _pairs_of(text) * 2)
    assert sorted(row.n for row in model.pair_counts.collect()) == sorted(counts.values())
    apart = sorted(score_texts(table, fit_language_model(table.where("doc_id % 3 > 0"))).collect())
    assert len(together) == len(apart) == 2 * len(corpus)
    for one, other in zip(together, apart):
        assert one[:3] == other[:3]
        assert one[3:] == pytest.approx(other[3:])


def test_a_chain_of_overlapping_texts_is_not_compared_as_a_whole(spark, monkeypatch):
    words = [f"w{i}" for i in range(60 * 40 + 100)]
    texts = [(i, " ".join(words[40 * i : 40 * i + 100])) for i in range(60)]
    searched = []

    def components(edges):
        searched.append(edges.count())
        return connected_components(edges)

    connected_components = near_duplicates.connected_components
    monkeypatch.setattr(near_duplicates, "connected_components", components)
    found = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), block_shingles=500).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(i, i) for i, _ in texts]
    assert searched[-1] < 6 * len(texts)  # each text meets its neighbours, not all 59 others


def test_stored_tables_leave_no_shuffle_files(spark):
    def files():
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in found.mkString("\n").split("\n") if "/shuffle_" in name}

    before = files()
    table = stored(spark.range(1000).repartition(3, "id"))
    deadline = time.monotonic() + 20
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not files() - before
    assert table.count() == 1000
