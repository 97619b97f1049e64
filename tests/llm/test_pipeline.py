"""The whole corpus pipeline on a small made-up corpus with odd columns, copies and nulls."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def test_every_kept_row_comes_back_unchanged(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(4)
    plain = ["river", "stone", "walks", "under", "green", "hills", "and", "finds", "old", "maps", "of", "towns", "by", "night"]
    rude = ["vile", "scum", "idiot", "trash"]  # made up for the test

    def text(words, n=60):
        return " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(n))

    question = text(plain, 20)
    good, toxic = [text(plain) for _ in range(40)], [text(plain, 30) + " " + " ".join(rng.choices(rude, k=40)) for _ in range(40)]
    texts = {i: x for i, x in enumerate(good)} | {100 + i: x for i, x in enumerate(toxic)}
    texts |= {200: good[0], 201: good[1].replace(" ", "\n"), 202: f"{good[2]} more", 203: f"{question} {text(plain, 30)}", 204: "kept " * 3}
    rows = [(i, x, "en", {"a": str(i)}, 0.9, i, "x") for i, x in texts.items()]
    rows += [rows[5], (300, None, None, None, None, None, None), (None, text(plain), None, {}, 0.1, 1, "")]
    spark.createDataFrame(
        rows, "doc_id long, text string, lang string, tags map<string, string>, toxicity double, n_words long, n_hit string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0) for i in range(30)] + [(100 + i, 1) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", question), ("none", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {row.doc_id: row for row in found}
    assert len(found) == len(kept)
    # Of equal texts the longer original stays, then the lesser id.
    assert set(kept) == {*range(40), 204, 300, None}
    given = {row[0]: row for row in rows}
    for doc_id, row in kept.items():
        assert tuple(row)[:7] == given[doc_id]
        assert row.decodes_exactly
