"""Long passages that repeat anywhere in a corpus, found through a compacted de Bruijn graph.

A window of 35 words repeats if the same words also start at another place, in the same
document or another. Looking up every window of a corpus would shuffle a row for each word,
so the graph is built on chosen k-mers only:

1. Of the 18-word k-mers inside each window the one with the least hash is an edge of the
   graph. Equal windows choose the same one, so a window whose k-mer occurs once is unique.
2. Repeated edges that always follow one another, at the same distance, form a nonbranching
   path. Joined to the places where its edges occur, a path is one long repeated span.
3. Where paths branch or end, the windows around are looked up themselves, at the places in
   their source documents. Those that occur twice are repeated, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.storage import stored
from keytally.llm.words import hashed_words, mixed

WINDOW_WORDS = 35


def _edges(window: int, length: int):
    """The chosen k-mers of each text: place, hash, and what comes before and after (0 at an end)."""
    choices = window - length + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                kmers, begins = words.runs(length)
                if len(kmers) < choices:
                    continue
                least = np.lib.stride_tricks.sliding_window_view(kmers, choices).argmin(axis=1) + np.arange(len(kmers) - choices + 1)
                owners = np.repeat(np.arange(len(words)), np.diff(begins))
                within = owners[: len(least)] == owners[choices - 1 :]
                places = np.unique(least[within])
                owner, kmer = owners[places], kmers[places]
                linked = owner[1:] == owner[:-1]
                gap = np.diff(places).astype(np.uint64)
                after, before = np.zeros(len(places), np.uint64), np.zeros(len(places), np.uint64)
                after[:-1] = np.where(linked, mixed(kmer[1:] + gap) | np.uint64(1), 0)
                before[1:] = np.where(linked, mixed(kmer[:-1] + gap) | np.uint64(1), 0)
                ids = batch.column(0).slice(words.first_row, len(words)).take(pa.array(owner))
                columns = [pa.array((places - begins[owner]).astype(np.int32)), *(pa.array(x.view(np.int64)) for x in (kmer, before, after))]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "place", "kmer", "before", "after"])

    return run


def _spans(window: int, length: int):
    """Repeated spans of each text along whole paths, and the windows that have to be looked up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, edges = batch.column("doc_id"), batch.column("edges")
            for words in hashed_words(batch.column("text")):
                windows, begins = words.runs(window)
                found = []
                for i in range(len(words)):
                    own, count = edges[words.first_row + i].values, int(begins[i + 1] - begins[i])
                    place = own.field("place").to_numpy()
                    joined = own.field("one_after").to_numpy(zero_copy_only=False)[:-1] & own.field("one_before").to_numpy(zero_copy_only=False)[1:]
                    turns = np.flatnonzero(~joined)
                    starts, ends = place[np.append(0, turns + 1)], place[np.append(turns, len(place) - 1)] + length
                    whole = ends - starts >= window
                    change = np.zeros(count + 1, np.int64)
                    np.add.at(change, np.clip(place - (window - length), 0, count), 1)
                    np.add.at(change, np.clip(place + 1, 0, count), -1)
                    open_ = np.cumsum(change[:-1]) > 0
                    for a, b in zip(starts[whole], ends[whole]):
                        open_[a : b - window + 1] = False
                    single = np.flatnonzero(open_)
                    found.append((words.first_row + i, np.append(starts[whole], single), np.append(ends[whole], single + window), windows[begins[i] + single], int(whole.sum())))
                rows = np.repeat([x[0] for x in found], [len(x[1]) for x in found])
                hashes = np.concatenate([np.append(np.zeros(x[4], np.uint64), x[3]) for x in found]).view(np.int64)
                looked_up = np.concatenate([np.arange(len(x[1])) >= x[4] for x in found])
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(rows.astype(np.int64))),
                        pa.array(np.concatenate([x[1] for x in found]).astype(np.int32)),
                        pa.array(np.concatenate([x[2] for x in found]).astype(np.int32)),
                        pa.array(hashes, mask=~looked_up),
                    ],
                    ["doc_id", "start", "stop", "window"],
                )

    return run


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blanks = {0x09: " ", 0x0A: " ", 0x0B: " ", 0x0C: " ", 0x0D: " "}
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            rows = []
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans")):
                words = [word for word in (text or "").translate(blanks).split(" ") if word]
                total = len(words)
                if spans.is_valid:
                    change = np.zeros(total + 1, np.int64)
                    np.add.at(change, np.minimum(spans.values.field("start").to_numpy(), total), 1)
                    np.add.at(change, np.minimum(spans.values.field("stop").to_numpy(), total), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                rows.append((total, total - len(words), " ".join(words)))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_spans(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word of ``documents`` (``doc_id``, ``text``) that lies in a repeated window.

    All copies of a passage go, the first one too, and windows are judged on the texts as given.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the remaining words with
    one blank between them. Other columns are ignored. A null text has no words. ``doc_id`` tells
    the rows apart: of rows that share one, each loses the places found in any of them, and rows
    without one are returned whole, though their windows count.
    """
    length = window_words // 2 + 1
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    edges = texts.mapInArrow(_edges(window_words, length), "doc_id long, place int, kmer long, before long, after long")
    graph = (
        edges.groupBy("kmer")
        .agg(F.count("*").alias("n"), *(f(c).alias(f"{c}_{f.__name__}") for c in ("before", "after") for f in (F.min, F.max)))
        .where("n > 1")
        .select("kmer", *(F.expr(f"{c}_min = {c}_max and {c}_min <> 0").alias(f"one_{c}") for c in ("before", "after")))
    )
    repeated = (
        edges.select("doc_id", "place", "kmer")
        .join(graph, "kmer")
        .where("doc_id is not null")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.struct("place", "one_before", "one_after"))).alias("edges"))
    )
    spans = stored(
        texts.join(repeated.hint("shuffle_hash"), "doc_id").mapInArrow(
            _spans(window_words, length), "doc_id long, start int, stop int, window long"
        )
    )
    windows = spans.where("window is not null")
    twice = windows.groupBy("window").count().where("count > 1").select("window")
    found = spans.where("window is null").drop("window").union(windows.join(twice, "window").drop("window"))
    found = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return texts.join(found.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, kept_text string"
    )
