"""Toxicity scores from character n-grams.

A linear classifier over the n-grams that occur in a text, each scaled by its naive Bayes
log-count ratio (how much more often toxic texts hold it than others). It is fitted on a
bounded sample of labelled texts; every text is then scored whole in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.storage import stored
from keytally.llm.words import mixed, portions

NGRAM_BYTES = (5, 6, 7, 8)
#: Most labelled texts that a classifier is fitted on.
SAMPLE_ROWS = 20_000
FEATURES = 1024
_BUCKET_BITS = 22
_PROMISING = 8192
_TASKS = 8
_SLICE_BYTES = 1 << 18

_FOLDED = np.arange(1, 257, dtype=np.uint64)
_FOLDED[ord("A") : ord("Z") + 1] = _FOLDED[ord("a") : ord("z") + 1]
_FOLDED[0x09:0x0E] = _FOLDED[0x20]


@dataclass(frozen=True)
class Classifier:
    """``ngrams`` (ascending hashes) with their ``weights``, and the score of a text without any."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float


def _ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, Iterator[np.ndarray]]]:
    """Slices of a text column: first row, where each text begins, and its n-gram hashes by length.

    A blank stands before and after each text, white space counts as a blank and A-Z as a-z.
    """
    blank = pa.scalar(" ", pa.large_string())
    texts = pc.binary_join_element_wise(blank, texts.cast(pa.large_string()).fill_null(""), blank, pa.scalar("", pa.large_string()))
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, "right")) - 1)

        def hashes(values: np.ndarray = _FOLDED[data[offsets[row] : offsets[end]]]) -> Iterator[np.ndarray]:
            run = np.zeros(len(values), np.uint64)
            for length in range(1, max(NGRAM_BYTES) + 1):
                if len(values) < length:
                    return
                run = run[: len(values) - length + 1] * np.uint64(0x9E3779B97F4A7C15) + values[length - 1 :]
                if length in NGRAM_BYTES:
                    yield mixed(run)

        yield row, offsets[row : end + 1] - offsets[row], hashes()
        row = end


def _present(texts: pa.Array, wanted: np.ndarray) -> Iterator[np.ndarray]:
    """For each text the distinct n-grams it holds, of those whose bucket is ``wanted``."""
    for _, begins, hashes in _ngrams(texts):
        found, owners = [], []
        for length, ngrams in zip(NGRAM_BYTES, hashes):
            places = np.flatnonzero(wanted[ngrams >> np.uint64(64 - _BUCKET_BITS)])
            owner = np.searchsorted(begins, places, "right") - 1
            inside = places + length <= begins[owner + 1]
            found.append(ngrams[places[inside]])
            owners.append(owner[inside])
        found, owners = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (found, owners))
        order = np.argsort(owners, kind="stable")
        found, ends = found[order], np.searchsorted(owners[order], np.arange(len(begins)))
        for i in range(len(begins) - 1):
            yield np.unique(found[ends[i] : ends[i + 1]])


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of either label each bucket of n-grams occurs."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for batch in portions(batches):
        labels = batch.column("label").to_numpy()
        for row, begins, hashes in _ngrams(batch.column("text")):
            buckets = [(x >> np.uint64(64 - _BUCKET_BITS)).astype(np.uint32) for x in hashes]
            for i in range(len(begins) - 1):
                own = [x[begins[i] : max(begins[i], begins[i + 1] - n + 1)] for n, x in zip(NGRAM_BYTES, buckets)]
                counts[labels[row + i], np.unique(np.concatenate(own or [np.zeros(0, np.uint32)]))] += 1
    for start in range(0, counts.shape[1], 1 << 18):
        found = start + np.flatnonzero(counts[:, start : start + (1 << 18)].any(axis=0))
        columns = [pa.array(x.astype(np.int64)) for x in (found, *counts[:, found])]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "other", "toxic"])


def _ngram_counts(wanted: np.ndarray):
    """In how many texts of either label each n-gram of the ``wanted`` buckets occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = list(_present(batch.column("text"), wanted))
            ngrams, column = np.unique(np.concatenate(found), return_inverse=True)
            labels = np.repeat(batch.column("label").to_numpy(), [len(x) for x in found])
            toxic = np.bincount(column, labels, len(ngrams)).astype(np.int64)
            other = np.bincount(column, minlength=len(ngrams)) - toxic
            columns = [pa.array(x) for x in (ngrams.view(np.int64), other, toxic)]
            yield pa.RecordBatch.from_arrays(columns, ["ngram", "other", "toxic"])

    return run


def _held(ngrams: np.ndarray, texts: pa.Array, wanted: np.ndarray) -> Iterator[np.ndarray]:
    """For each text the places in ``ngrams`` (ascending) of those it holds."""
    for found in _present(texts, wanted):
        place = np.searchsorted(ngrams, found)
        known = place < len(ngrams)
        known[known] = ngrams[place[known]] == found[known]
        yield place[known]


def _marked(ngrams: np.ndarray):
    """One bit for each text and each of ``ngrams``: whether the text holds it."""
    wanted = _buckets(ngrams)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            marks = np.zeros((len(batch), len(ngrams)), bool)
            for row, places in enumerate(_held(ngrams, batch.column("text"), wanted)):
                marks[row, places] = True
            marks = pa.array([x.tobytes() for x in np.packbits(marks, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("label"), marks], ["label", "marks"])

    return run


def _buckets(ngrams: np.ndarray) -> np.ndarray:
    wanted = np.zeros(1 << _BUCKET_BITS, bool)
    wanted[ngrams >> np.uint64(64 - _BUCKET_BITS)] = True
    return wanted


def _most_telling(counts: DataFrame, key: str, totals: dict[int, int], most: int) -> list:
    """The ``most`` rows whose shares of toxic and of other texts differ most for their frequency.

    The counts are summed in a few tasks, because each sends ``most`` rows to the driver.
    """
    summed = counts.groupBy(key).agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).coalesce(_TASKS)
    apart = F.abs(F.col("toxic") / totals[1] - F.col("other") / totals[0])
    return summed.orderBy((apart / F.sqrt(F.col("toxic") + F.col("other") + 1)).desc(), key).limit(most).collect()


def _fitted(labels: np.ndarray, marks: np.ndarray, ratios: np.ndarray, penalty: float = 5.0) -> np.ndarray:
    """Weights of the n-grams, scaled by ``ratios``, and of the constant: Newton steps on the penalised likelihood."""
    penalties = np.append(np.full(len(ratios), penalty), 1e-3)
    weights = np.zeros(len(ratios) + 1)
    for _ in range(10):
        slope, bend = penalties * weights, np.diag(penalties)
        for start in range(0, len(marks), 2000):
            held = np.unpackbits(marks[start : start + 2000], axis=1, count=len(ratios))
            part = np.hstack([held * ratios, np.ones((len(held), 1))])
            score = 1 / (1 + np.exp(-np.clip(part @ weights, -30, 30)))
            slope += part.T @ (score - labels[start : start + 2000])
            bend += (part * (score * (1 - score))[:, None]).T @ part
        weights = weights - np.linalg.solve(bend, slope)
    return weights


def fit_toxicity(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """Fit on ``labelled`` (``text``; ``label`` 1 for toxic, 0 for not; rows with another label are left out).

    If there are more than ``sample_rows`` rows, about so many are used, chosen by a hash of
    all their columns; an id among these keeps copies of a text from being chosen together.
    The driver gets the chosen n-grams and one bit for each of them and each text. Without
    rows of both kinds the classifier gives every text the one label seen, or 0.
    """
    rows = labelled.withColumn("label", F.col("label").cast("int")).where("label in (0, 1)")
    share = min(1.0, sample_rows / max(1, rows.count()))
    chosen = F.pmod(F.xxhash64(*labelled.columns), F.lit(1_000_000)) < int(share * 1_000_000)
    rows = stored(rows.where(chosen).select("text", "label")).coalesce(_TASKS)
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(totals) < 2:
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), 8.0 if 1 in totals else -8.0)
    counts = rows.mapInArrow(_bucket_counts, "bucket long, other long, toxic long")
    wanted = np.zeros(1 << _BUCKET_BITS, bool)
    wanted[[r["bucket"] for r in _most_telling(counts, "bucket", totals, _PROMISING)]] = True
    counts = rows.mapInArrow(_ngram_counts(wanted), "ngram long, other long, toxic long")
    found = _most_telling(counts, "ngram", totals, FEATURES)
    ngrams, other, toxic = (np.array([r[x] for r in found], np.int64) for x in ("ngram", "other", "toxic"))
    order = np.argsort(ngrams.view(np.uint64))
    ngrams, other, toxic = ngrams.view(np.uint64)[order], other[order], toxic[order]
    ratios = np.log((toxic + 1) / (totals[1] + 2)) - np.log((other + 1) / (totals[0] + 2))
    sample = rows.mapInArrow(_marked(ngrams), "label int, marks binary").toArrow()
    marks = np.frombuffer(b"".join(sample["marks"].to_pylist()), np.uint8).reshape(len(sample), -1)
    weights = _fitted(sample["label"].to_numpy(), marks, ratios)
    return Classifier(ngrams, weights[:-1] * ratios, float(weights[-1]))


def score_toxicity(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``toxicity`` (0 to 1; toxic at 0.5 or more) to ``documents``, from their whole ``text``.

    A column of that name is replaced. A null text scores as an empty one.
    """
    wanted = _buckets(classifier.ngrams)
    documents = documents.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            held = _held(classifier.ngrams, batch.column("text"), wanted)
            scores = [classifier.bias + classifier.weights[places].sum() for places in held]
            scores = 1 / (1 + np.exp(-np.clip(np.array(scores, float), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{schema}, toxicity double")
