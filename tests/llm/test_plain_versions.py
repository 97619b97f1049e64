"""Operators against plain Python versions of what they compute, with long, repeated and missing rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keytally.llm import exact_dedup
from keytally.llm.decontamination import find_contamination
from keytally.llm.exact_dedup import exact_duplicates
from keytally.llm.near_duplicates import near_duplicate_groups
from keytally.llm.repeated_spans import remove_repeated_spans
from keytally.llm.url_rules import ALLOW, BLOCK, judge_urls, site_rule, word_rule


def _site(url: str | None) -> tuple[str, str]:
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    return host.lower(), re.match(r"[^?#]*", rest[len(host) :])[0]


def test_thousands_of_site_rules_decide_like_a_search_through_all(spark):
    rng = random.Random(3)
    hosts = [f"{a}.{b}" for a in ("shop", "news", "a-b", "x1") for b in ("example.org", "example.com", "org")]
    paths = ["", "/", "/en/", "/en/1", "/en/12/", "/De/x", "/en"]
    sites = {f"{h}{p}" for h in (*hosts, "example.org", "org", "com") for p in paths}
    rules = {site: rng.choice((ALLOW, BLOCK)) for site in sorted(sites)[::2]}
    rules |= {f"host{i}.example.net/{i}/": BLOCK for i in range(2000)}
    urls = [f"http://{rng.choice(['', 'www.', 'my'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '3', '?q', '#en/'])}" for _ in range(300)]
    urls += ["https://www.HOST7.example.net/7/x", "https://host7.example.net/77/", "://", "http://", "org/en/", None]

    def plain(url):
        host, path = _site(url)
        fits = []
        for rule in rules:
            own, slash, start = rule.partition("/")
            if (host == own or host.endswith(f".{own}")) and path.startswith(slash + start):
                fits.append((len(rule), rule))
        return max(fits)[1] if fits else None

    rows = spark.createDataFrame([(url,) for url in urls], "url string")
    found = judge_urls(rows, [site_rule(verdict, site) for site, verdict in rules.items()]).collect()
    assert len(found) == len(urls)
    for row in found:
        assert (row.host, row.path) == _site(row.url)
        assert row.rule == plain(row.url)
        assert row.verdict == rules.get(row.rule, ALLOW)
    assert judge_urls(rows.limit(0), [word_rule(BLOCK, "spam")]).count() == 0
    assert {row.verdict for row in judge_urls(rows, []).collect()} == {ALLOW}


def _plain_contamination(text: str | None, items: list[tuple[str, str | None]], length: int):
    def words(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))

    own, hit, hit_items = words(text), set(), set()
    for item, passage in items:
        passage = words(passage)
        for i in range(max(1, len(passage) - length + 1) if passage else 0):
            window = passage[i : i + length]
            for j in range(len(own) - len(window) + 1):
                if own[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    hit_items.add(item)
    return len(own), len(hit), sorted(hit_items)


@pytest.mark.parametrize("chars", [2_000_000, 500])
def test_contamination_equals_a_search_for_every_window(spark, chars):
    rng = random.Random(5)
    book = [rng.choice(["ab", "Été", "c3", "x", "語", "long"]) + rng.choice(["", "a", "B"]) for _ in range(700)]

    def passage(most):
        start = rng.randrange(600)
        return rng.choice([" ", ", ", "\n"]).join(book[start : start + rng.randrange(most)])

    items = [(f"i{i % 35}", passage(30)) for i in range(40)] + [("none", None), ("empty", "?!"), ("same", "ab x"), ("too", "ab x")]
    texts = [f"{passage(60)} {passage(9)}; {passage(60)}" for _ in range(50)] + [None, "", "ab", "AB x"]
    rows = [(i % 50, text) for i, text in enumerate(texts)]  # some ids repeat
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = find_contamination(documents, benchmark, window_words=5, benchmark_chars=chars).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.hit_items) for r in found) == sorted(
        (i, *_plain_contamination(text, items, 5)) for i, text in rows
    )
    assert find_contamination(documents.limit(0), benchmark, benchmark_chars=chars).count() == 0


@pytest.mark.parametrize("clashing", [False, True])
def test_blocks_with_one_checksum_keep_their_own_names(spark, monkeypatch, clashing):
    if clashing:
        monkeypatch.setattr(exact_dedup, "_checksum", lambda content: F.length(content))
    texts = ["abcdefgh" * 9, "abcdefgh" * 9, "abcdefgh " * 9, "hgfedcba" * 9, "hgfedcba" * 9, "ab", "ba", "ab", None, " ", "x" * 65, "x" * 65]
    rows = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, "ab")], "doc_id long, text string")
    found = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(rows, block_chars=8).collect() if r.doc_id is not None)
    assert found == [
        (0, 2, 4, False), (0, 2, 4, False), (1, 2, 4, False), (2, 2, 4, True), (3, 3, 2, True), (4, 3, 2, False), (5, 5, 3, True),
        (6, 6, 1, True), (7, 5, 3, False), (8, 9, 2, False), (9, 9, 2, True), (10, 10, 2, True), (11, 10, 2, False),
    ]
    assert exact_duplicates(rows.limit(0)).count() == 0


def test_long_texts_repeated_ids_and_empty_tables(spark):
    rng = random.Random(6)
    long = " ".join(f"w{rng.randrange(10**6)}" for _ in range(60_000))  # over 400 KB
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [long, f"{long} more", f"{passage} end", f"start {passage}", "alone", "alone"]
    rows = spark.createDataFrame([*enumerate(texts), (2, texts[2])], "doc_id long, text string")
    near = defaultdict(set)
    for row in near_duplicate_groups(rows).collect():
        near[row.doc_id].add((row.n_shingles, row.component_id))
    assert near == {0: {(59_996, 0)}, 1: {(59_997, 0)}, 2: {(37, 2)}, 3: {(37, 2)}, 4: {(1, 4)}, 5: {(1, 4)}}
    removed = {row.doc_id: (row.n_words, row.n_removed, row.kept_text) for row in remove_repeated_spans(rows).collect()}
    assert removed[0] == (60_000, 60_000, "") and removed[1] == (60_001, 60_000, "more")
    assert removed[3] == (41, 40, "start") and removed[4] == (1, 0, "alone")
    assert near_duplicate_groups(rows.limit(0)).count() == 0
    assert remove_repeated_spans(rows.limit(0)).count() == 0
