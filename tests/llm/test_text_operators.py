"""Corpus operators on single texts: encoding, main text, toxicity, URLs, benchmark passages, quality."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from keytally.llm.decontamination import find_contamination
from keytally.llm.main_text import extract_main_text, fit_blocks, main_blocks, text_blocks
from keytally.llm.pieces import Chunk, Pieces, decode_pieces, edge_states, encode_pieces
from keytally.llm.quality import fit_quality, quality_features, score_quality
from keytally.llm.toxicity import fit_toxicity, score_toxicity
from keytally.llm.url_rules import ALLOW, BLOCK, judge_urls, site_rule, word_rule

# Texts made up for the tests, odd ones among them.
TEXTS = ["A plain text, with words.", "", None, "  two  blanks \n\n", "x" * 700, "漢字 ☃ \x00 é", "▁ a▁b", "word " * 900]


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_chunks_get_the_pieces_of_the_whole_text(model_file):
    pieces, rng = Pieces(model_file), random.Random(3)
    texts = [text or "" for text in TEXTS]
    texts += ["".join(rng.choice(letters) for _ in range(400)) for letters in ("thengi \n", "thenginadlore漢é", " .,a") for _ in range(12)]
    for text in texts:
        normal, margin = pieces.model.normalize(text), 2 * pieces.longest
        chunks = []
        for start in range(0, len(normal), 70):
            stop, before = min(start + 70, len(normal)), min(start, margin)
            chunks.append(Chunk(pieces, normal[start - before : stop + margin], before, before + stop - start))
        states = edge_states([chunk.matrix() for chunk in chunks])
        ids = [i for chunk, a, b in zip(chunks, states, states[1:]) for i in chunk.trace(a, b)]
        assert ids == pieces.model.encode(text), text[:50]


def test_encoding_is_the_library_s_own_and_decodes_again(spark, model_file):
    model = Pieces(model_file).model
    rows = spark.createDataFrame([(i, text, "old") for i, text in enumerate(TEXTS + TEXTS)], "id int, text string, piece_ids string")
    found = decode_pieces(encode_pieces(rows, model_file, chunk_chars=200), model_file).collect()
    assert len(found) == 2 * len(TEXTS)
    for row in found:
        assert row.piece_ids == model.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")
    together = encode_pieces(rows, model_file, chunk_chars=200, decode=True).collect()
    assert sorted(map(str, together)) == sorted(map(str, found))
    assert encode_pieces(rows.limit(0), model_file).count() == 0


def test_main_text_is_the_article_s(spark):
    # Pages made up for the test.
    pages = [
        (1, "<title>t</title><nav><a href=/>Home</a></nav><article><h1>Big &amp; new</h1><p>One <b>two\n three<br>four.<p>Five.</p>"
            "<div class='ad'>Buy now</div><div id=comments><p>I liked this very much</p></div></article><footer>c</footer>",
         "Big & new\nOne two three four.\nFive."),
        (2, "<script>var a = '<p>no</p>';</script><!-- <p>no</p> --><main><p>yes &lt;p&gt;", "yes <p>"),
        (3, None, ""),
        (4, "", ""),
        (5, "<nav><a href=1>a</a><a href=2>b</a></nav>", ""),
    ]
    rows = spark.createDataFrame([(i, html, "x") for i, html, _ in pages], "page_id int, html string, text string")
    found = {row.page_id: row.text for row in extract_main_text(rows, fit_blocks(spark)).collect()}
    assert found == {i: text for i, _, text in pages}


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<p>one <svg class='a'/>two<p>three <svg><title/><text>no</text></svg>four", ["one two", "three four"]),
        ("<p>one<video-player src=a>two</video-player><p>three", ["one", "two", "three"]),
        ("<p>one <button>two<p>three <button>no</button>four", ["one two", "three four"]),
        ("<p>one <svg><svg>no</svg>no</svg>two <script>var a = '<svg>';</script>three<script>no", ["one two three"]),
    ],
)
def test_hidden_elements_end_where_they_end(html, expected):
    assert text_blocks(html)[0] == expected


def test_what_is_around_the_text_does_not_set_it_apart(spark):
    # Pages made up for the test.
    text = " ".join(["word"] * 60)
    inner = f"<p>{text}</p><p>{text}</p><div class='ad'>Buy this now or never</div>"
    pages = [
        f"<body class='no-sidebar'>{inner}",
        f"<body class=sidebar>{inner}",
        f"<body><div class='has-navbar content-with-sidebar'>{inner}</div>",
        f"<body><form action=/><div id=widget>{inner}</div></form><footer>All rights reserved</footer>",
    ]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    assert [row.text for row in extract_main_text(rows, fit_blocks(spark)).sort("page_id").collect()] == [f"{text}\n{text}"] * 4
    for start, end in (("<div id=comments>", "</div>"), ("<footer>", "</footer>")):
        page = f"<p>{text}</p>{start}<p>{text}</p><p>{text}</p>{end}"
        assert list(text_blocks(page)[1][:, -1]) == [0, 1, 1]


@pytest.mark.parametrize(
    "around",
    [
        '<div class="comment-list"><p>{}</p></div>', '<div id="cookie-banner"><p>{}</p></div>', '<div class="site-footer wide"><p>{}</p></div>',
        "<aside><article><h3>More</h3><p>{}</p></article></aside>", "<footer><article><p>{}</p></article></footer>",
        '<div class="newsletter"><p>{0}</p><p>{0}</p><p>{0}</p></div>', '<div class="sidebar"><p>{0} {0} {0}</p></div>', "<form><p>{0}</p><p>{0} {0}</p></form>",
    ],
)
def test_what_is_set_apart_stays_out_however_long_it_is(tree, around):
    text = "Rivers carry sand and gravel to the sea, where waves sort both by size along the shore."  # made up
    other = around.format("These words stand beside the article and are not a part of what it says to readers today.")
    for page in ("<article><p>{0}</p><p>{0}</p></article>", "<div class='content-with-sidebar no-comments'><p>{0}</p><p>{0}</p></div>"):
        for html in (page.format(text) + other, other + page.format(text)):
            assert main_blocks(f"<html><body>{html}</body></html>", tree) == [text, text]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_blocks(spark)


def test_toxicity_is_learned_from_labels(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(80)]

    def text(toxic: bool) -> str:
        found = rng.choices(words, k=40)
        if toxic:
            found.insert(rng.randrange(40), "nastyword")  # stands for an insult
        return " ".join(found)

    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    learned = spark.createDataFrame(rows[:450], "doc_id int, text string, label int")
    classifier = fit_toxicity(learned)
    tested = spark.createDataFrame([*rows[450:], (900, None, 0), (901, "", 0)], "doc_id int, text string, label int")
    scored = score_toxicity(tested, classifier).collect()
    assert len(scored) == 152 and all(0 <= row.toxicity <= 1 for row in scored)
    assert np.mean([(row.toxicity >= 0.5) == (row.label == 1) for row in scored]) > 0.97
    none = fit_toxicity(learned.limit(0))
    assert all(row.toxicity < 0.5 for row in score_toxicity(tested, none).collect())


def test_the_longest_site_rule_decides_then_words(spark):
    rules = [site_rule(ALLOW, "org/"), site_rule(BLOCK, "example.org/en/1"), word_rule(BLOCK, "cheap-pills")]
    cases = {
        "https://a.Example.ORG/en/12?x#y": ("a.example.org", "/en/12", "example.org/en/1", BLOCK),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", ALLOW),
        "https://example.org": ("example.org", "", None, ALLOW),
        "http://notorg/": ("notorg", "/", None, ALLOW),
        "http://cheap-pills.example.com/a": ("cheap-pills.example.com", "/a", None, BLOCK),
        "http://cheap-pills.org/a": ("cheap-pills.org", "/a", "org/", ALLOW),
        "no scheme.org/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = spark.createDataFrame([(url, "old") for url in cases], "url string, rule string")
    found = {row.url: (row.host, row.path, row.rule, row.verdict) for row in judge_urls(rows, rules).collect()}
    assert found == cases


def test_benchmark_windows_are_found_where_they_are(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    documents = [
        (1, f"Intro – {item.upper().replace(' ', ', ')}! end"),
        (2, " ".join(item.split()[:12])),
        (3, "Short, ITEM here; a short item"),
        (4, None),
        (5, "shortitem"),
    ]
    benchmark = spark.createDataFrame([(10, item), (9, "short item"), (9, "short item"), (8, None), (None, "end")], "item_id int, text string")
    rows = spark.createDataFrame(documents, "doc_id int, text string")
    found = {row.doc_id: row for row in find_contamination(rows, benchmark).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i].hit_items) for i in range(1, 6)] == [
        (17, 14, ["10"]), (12, 0, []), (6, 4, ["9"]), (0, 0, []), (1, 0, []),
    ]
    place = found[1].hit_places[0]
    assert re.findall(r"\w+", documents[0][1][place.start : place.end].lower()) == item.split()
    assert find_contamination(rows, benchmark.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0
    for chars in (10, 80):  # the benchmark is searched for in parts, the first item's windows among several
        parts = find_contamination(rows, benchmark, benchmark_chars=chars)
        assert parts.columns == find_contamination(rows, benchmark).columns
        assert {row.doc_id: row for row in parts.collect()} == found


def test_quality_is_learned_from_both_sides(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(800):
        good = i % 3 > 0
        words = [rng.choice(("the", "sea", "was", "calm", "and", "blue", "again")) + ("" if good else "$$$") for _ in range(60)]
        rows.append((i, " ".join(words), "books" if good else "spam", "en", 300))
        if i < 300:
            labels.append((i, int(good)))
    rows += [(900, None, None, None, None), (None, "", "", "", -1), (7, *rows[7][1:])]
    documents = spark.createDataFrame(rows, "doc_id int, text string, source string, lang string, n_chars int")
    labels = spark.createDataFrame(labels, "doc_id int, label int")
    features = quality_features(documents, labels.union(labels))
    scored = score_quality(features, fit_quality(features)).collect()
    scores = {row.doc_id: row.quality for row in scored}
    assert len(scored) == 803 and np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(300, 800)]) > 0.98
    for rows, expected in ((documents, 803), (documents.limit(0), 0)):
        features = quality_features(rows, labels.limit(0))
        assert score_quality(features, fit_quality(features)).where("quality = 0.5").count() == expected
