"""Document quality by co-training.

Two classifiers see different sides of a document: one its text, the other what is known
about it (where it is from, its language and its stated size). Each starts from the same
labelled documents. In every round each labels, of all documents without a label, those of
which it is most certain, for the other to learn from. At the end both are calibrated on
labelled documents that neither has learned from, and their odds are averaged.

Texts are read once, into a table of a few dozen numbers for each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.llm.storage import stored
from keytally.llm.words import hashed_words, portions
from keytally.operators.joins import join_checked_small

#: About how many labelled documents the classifiers are fitted on at most.
SAMPLE_ROWS = 20_000
ROUNDS = 5
#: Share of the unlabelled documents that each classifier labels for the other in a round, and the most it labels.
CONFIDENT = 0.02
MOST_CONFIDENT = 400
_NAME_SLOTS = _WORD_SLOTS = 64

_KIND = np.full(256, 0)
_KIND[list(b"abcdefghijklmnopqrstuvwxyz")] = 1
_KIND[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 2
_KIND[list(b"0123456789")] = 3
_KIND[list(b".,;:?'\"()-")] = 4
_KIND[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = 5
_KIND[list(b" \t\r\v\f")] = 6
_KIND[0x0A] = 7


def _text_view(data: np.ndarray, words: np.ndarray) -> list[float]:
    """What the text itself is like: its characters, how much its words repeat, and which words they are."""
    kinds = np.bincount(_KIND[data], minlength=8) / max(1, len(data))
    count = max(1, len(words))
    distinct, times = np.unique(words, return_counts=True)
    again = float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0
    slots = np.bincount((words % np.uint64(_WORD_SLOTS)).astype(np.int64), minlength=_WORD_SLOTS) / count
    shape = [len(distinct) / count, len(distinct) / count**0.8, float(times.max(initial=0)) / count, again, len(data) / count / 10, np.log1p(len(words)) / 5]
    return [*np.sqrt(kinds), *shape, *np.sqrt(slots)]


def _other_view(source: str | None, lang: str | None, n_chars: int | None) -> list[float]:
    """What is known about the document: origin, language and stated size."""
    names = np.zeros(_NAME_SLOTS)
    for name in (f"source {source}", f"lang {lang}"):
        names[zlib.crc32(name.encode()) % _NAME_SLOTS] = 1
    size = np.log1p(max(n_chars or 0, 0))
    return [size / 10, size * size / 100, float((n_chars or 0) < 100), *names]


def quality_features(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Both sides of every row of ``documents`` as numbers, with its label if it has one.

    ``documents`` has ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars``, ``labels`` has ``doc_id``
    and ``label`` (0 or 1; of several the least counts); other columns are ignored. Null texts
    count as empty, null sources and languages as one of their own. The result is stored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sides: tuple[list, list] = ([], [])
            texts = batch.column("text")
            for words in hashed_words(texts, fold_case=True):
                for i in range(len(words)):
                    row = words.first_row + i
                    data = np.frombuffer((texts[row].as_py() or "").encode(), np.uint8)
                    sides[0].append(_text_view(data, words.hashes[words.offsets[i] : words.offsets[i + 1]]))
                    sides[1].append(_other_view(*(batch.column(name)[row].as_py() for name in ("source", "lang", "n_chars"))))
            views = [pa.array(side, pa.list_(pa.float32())) for side in sides]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *views], ["doc_id", "a", "b"])

    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", "source", "lang", F.col("n_chars").cast("long").alias("n_chars")
    )
    known = labels.where("label in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("label").cast("int").alias("label"))
    return stored(join_checked_small(rows.mapInArrow(run, "doc_id long, a array<float>, b array<float>"), known, on="doc_id", how="left"))


@dataclass(frozen=True)
class _View:
    """A logistic classifier on standardised features, and the line that calibrates its odds."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def odds(self, rows: np.ndarray) -> np.ndarray:
        return self.scale * (np.column_stack([(rows - self.centre) / self.spread, np.ones(len(rows))]) @ self.weights) + self.shift


def _logistic(rows: np.ndarray, labels: np.ndarray, penalty: float) -> np.ndarray:
    weights, penalties = np.zeros(rows.shape[1]), np.append(np.full(rows.shape[1] - 1, penalty), 1e-3)
    for _ in range(12):
        score = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        bend = (rows * (score * (1 - score))[:, None]).T @ rows + np.diag(penalties)
        weights = weights - np.linalg.solve(bend, rows.T @ (score - labels) + penalties * weights)
    return weights


def _fit_view(rows: np.ndarray, labels: np.ndarray) -> _View:
    centre, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    return _View(centre, spread, _logistic(np.column_stack([(rows - centre) / spread, np.ones(len(rows))]), labels, 2.0))


def _calibrated(view: _View, rows: np.ndarray, labels: np.ndarray) -> _View:
    scale, shift = _logistic(np.column_stack([view.odds(rows), np.ones(len(rows))]), labels, 0.1)
    return _View(view.centre, view.spread, view.weights, float(scale), float(shift))


def _side(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _pseudo_labels(features: DataFrame, views: list[_View], taken: set[int], good: int, bad: int) -> list:
    """The unlabelled documents that each view is surest are good, or bad: ``kind`` is the view, and 2 more for bad."""

    limits = (good, good, bad, bad)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surest: dict[int, pa.Table] = {}  # at most the limit for each kind, whatever the task reads
        for batch in batches:
            free = np.array([i not in taken for i in batch.column("doc_id").to_pylist()], bool)
            for kind, limit in enumerate(limits) if free.any() else ():
                odds = views[kind % 2].odds(_side(batch.column("ab"[kind % 2]))) * (1 if kind < 2 else -1)
                sure = np.flatnonzero(free & (odds > (2 if kind < 2 else 1)))
                own = pa.Table.from_batches([batch]).take(sure).append_column("odds", pa.array(odds[sure]))
                own = own.append_column("kind", pa.array(np.full(len(sure), kind, np.int32)))
                own = pa.concat_tables([surest[kind], own]) if kind in surest else own
                surest[kind] = own.sort_by([("odds", "descending"), ("doc_id", "ascending")]).slice(0, limit).combine_chunks()
        for own in surest.values():
            yield from own.to_batches()

    pool = features.where("label is null and doc_id is not null").select("doc_id", "a", "b")
    sure = pool.mapInArrow(run, "doc_id long, a array<float>, b array<float>, odds double, kind int")
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("odds"), "doc_id", "a"))
    best = sure.withColumn("place", place).where(F.col("place") <= max(limits))
    return best.where(F.col("place") <= F.when(F.col("kind") < 2, good).otherwise(bad)).collect()


def fit_quality(features: DataFrame, sample_rows: int = SAMPLE_ROWS, rounds: int = ROUNDS) -> tuple[_View, _View] | float:
    """Learn from the table that :func:`quality_features` makes.

    At most about ``sample_rows`` labelled documents take part, chosen by a hash of ``doc_id``;
    pseudo-labels come from all others, at most :data:`MOST_CONFIDENT` from each classifier and
    round. Without labels of both kinds there is nothing to learn, and the result is the one
    score that all documents get.
    """
    labelled, others = features.agg(F.count("label"), F.count_if(F.col("label").isNull())).first()
    share = int(1_000_000 * min(1.0, sample_rows / max(1, labelled)))
    chosen = features.where("label is not null").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    sample = chosen.toPandas().sort_values("doc_id", kind="stable")
    labels_known = sample["label"].to_numpy().astype(float)
    if len(set(labels_known)) < 2:
        return float(labels_known[0]) if len(labels_known) else 0.5
    both = [np.stack(sample[name].to_numpy()).astype(np.float64) for name in ("a", "b")]
    held = np.arange(len(labels_known)) % 4 == 0
    if len(set(labels_known[held])) < 2 or len(set(labels_known[~held])) < 2:
        held = np.zeros(len(labels_known), bool)
    learned = [(x[~held], labels_known[~held]) for x in both]
    count = min(MOST_CONFIDENT, max(1, int(CONFIDENT * others)))
    positive = labels_known.mean()
    taken: set[int] = set()
    for last in range(rounds, -1, -1):
        views = [_fit_view(*x) for x in learned]
        found = _pseudo_labels(features, views, taken, max(1, round(count * positive)), max(1, round(count * (1 - positive)))) if last else []
        if not found:
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            own = [row for row in found if row.kind % 2 == teacher]
            if own:
                more = np.array([row["ab"[pupil]] for row in own], np.float64), np.array([float(row.kind < 2) for row in own])
                learned[pupil] = tuple(np.concatenate(x) for x in zip(learned[pupil], more))
        taken |= {row.doc_id for row in found}
    tested = held if held.any() else ~held
    return tuple(_calibrated(view, x[tested], labels_known[tested]) for view, x in zip(views, both))


def score_quality(features: DataFrame, classifiers: tuple[_View, _View] | float) -> DataFrame:
    """Score every row of the table that :func:`quality_features` makes from 0 to 1.

    Returns ``doc_id``, ``quality`` and the calibrated scores of either side, ``text_quality``
    and ``other_quality``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            if isinstance(classifiers, float):
                scores = [np.full(len(batch), classifiers)] * 3
            else:
                odds = [view.odds(_side(batch.column(name))) for view, name in zip(classifiers, "ab")]
                scores = [1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (sum(odds) / 2, *odds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, scores)], ["doc_id", "quality", "text_quality", "other_quality"])

    return features.select("doc_id", "a", "b").mapInArrow(run, "doc_id long, quality double, text_quality double, other_quality double")
