"""Runs of repeated words, against a search through every stretch and period."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from keytally.llm.periodic_runs import find_runs, run_report, word_runs


def _plain_runs(words, repeats, min_words):
    n, found = len(words), {}
    for period in range(1, n // repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(min_words, repeats * period):
                found.setdefault((start, end - start + period), period)  # smaller periods come first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_a_search_through_all_periods(seed):
    rng = random.Random(seed)
    for _ in range(400):
        words = []
        while len(words) < rng.randrange(60):
            block = [rng.randrange(1 + seed) for _ in range(rng.randrange(1, 7))]
            words += (block * rng.randrange(1, 9))[: rng.randrange(1, 40)]
        for repeats, least in ((4, 6), (2, 2), (3, 10)):
            assert word_runs(np.array(words, np.int64), repeats, least) == _plain_runs(words, repeats, least), words


def test_long_periodic_texts_are_searched_in_reasonable_time():
    words = np.tile(np.arange(7), 30_000)
    assert word_runs(words) == [(0, len(words), 7)]
    line = [*range(40), -1]
    repeated_line = np.array([w if w >= 0 else 40 + i for i in range(3_000) for w in line])
    assert word_runs(repeated_line) == []


def test_every_row_gets_its_runs_and_collapsed_text(spark):
    texts = [
        None, "", " \n", "a", "x a b\ta b a b  a b y", "no no " * 7, "A a A a A a A a", "a a a a a", "é é é é é é",
        "w " * 5_000 + "z",
    ]  # made up
    rows = [(i, text, "extra", 3) for i, text in enumerate(texts)] + [(None, texts[4], None, None), (4, texts[4], "", 0)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, runs string, start int")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed_text) for r in find_runs(documents).collect()]
    expected = []
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _plain_runs(words, 4, 6) if len(words) < 100 else [(0, 5_000, 1)]
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        expected.append((i, runs, " ".join(w for j, w in enumerate(words) if j not in dropped)))
    assert sorted(found, key=str) == sorted(expected, key=str)
    report = {r.doc_id: r for r in run_report(documents.where("doc_id is not null")).collect()}
    assert tuple(report[4])[1:6] == (1, 1, 8, 2, 4000)
    assert tuple(report[0])[1:6] == (0, None, None, None, None)
    assert run_report(documents.limit(0)).count() == 0
