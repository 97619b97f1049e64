"""Runs: stretches of a text in which the same few words repeat back to back.

A run with period p is a stretch whose words equal those p places on. If its period is the
smallest one, its first and second repetition start a maximal pair: two equal stretches that
neither the word before nor the word after extends. So the runs of a text are exactly the
maximal pairs whose distance is short against their length.

Maximal pairs come from the tree of LCP intervals over the sorted suffixes. It is built from
the longest common prefixes downwards. Each interval keeps where its suffixes start, in text
order, and pairs up neighbours that come from different children and follow different words.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.llm.words import portions

#: A run repeats at least this often and is at least this many words long.
MIN_REPEATS = 4
MIN_WORDS = 6

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def _sorted_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the lengths of their common prefixes.

    Suffixes that can't have ``least`` words in common with another one are left out.

    Ranks of stretches of 1, 2, 4, ... words come from the ranks of their halves; a stretch that
    reaches the end of the text ends in 0, so no other one equals it.
    """
    n, ranks = len(words), [np.append(np.unique(words, return_inverse=True)[1] + 1, 0)]
    while True:
        span, rank = 1 << (len(ranks) - 1), ranks[-1][:-1]
        half = np.zeros(n, np.int64)
        half[: max(n - span, 0)] = rank[span:]
        kinds, longer = np.unique(rank * (n + 2) + half, return_inverse=True)
        ranks.append(np.append(longer + 1, 0))
        if len(kinds) == n:
            break
    stretches = ranks[min(least.bit_length(), len(ranks)) - 1][:-1]  # of at most ``least`` words
    alike = np.bincount(stretches)[stretches] > 1
    suffixes = np.argsort(ranks[-1][:-1])
    suffixes = suffixes[alike[suffixes]]
    common = np.zeros(max(len(suffixes) - 1, 0), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][suffixes[:-1] + common] == ranks[level][suffixes[1:] + common]
        common[same] += 1 << level
    return suffixes, common


def _promising(suffixes: np.ndarray, common: np.ndarray, least: int, repeats: int) -> Iterator[tuple[int, int]]:
    """Stretches of sorted suffixes with ``least`` words in common, two of them close enough for a run."""
    cuts = np.flatnonzero(np.concatenate(([True], common < least, [True])))
    for first, last in zip(cuts[:-1], cuts[1:]):
        if last - first > 1:
            places = np.sort(suffixes[first:last])
            if common[first : last - 1].max() >= (repeats - 1) * np.diff(places).min():
                yield int(first), int(last)


def word_runs(words: np.ndarray, repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers, in order.

    A run has at least ``repeats`` periods (2 or more) and ``min_words`` words.
    """
    if len(words) < max(repeats, min_words):
        return []
    least = min(max(min_words - period, (repeats - 1) * period) for period in range(1, min_words + 1))
    suffixes, common = _sorted_suffixes(words, least)
    periods: dict[tuple[int, int], int] = {}
    for first, last in _promising(suffixes, common, least, repeats):
        starts = {i: [place] for i, place in enumerate(suffixes[first:last].tolist())}
        begin, end = list(range(last - first)), list(range(last - first))
        shared = common[first : last - 1]
        for i in np.argsort(-shared, kind="stable").tolist():
            overlap, left, right = int(shared[i]), begin[i], end[i + 1]
            few, many = sorted((starts[left], starts.pop(i + 1)), key=len)
            for place in few:
                at = bisect(many, place)
                for other in many[max(at - 1, 0) : at + 1]:
                    a, b = min(place, other), max(place, other)
                    period = b - a
                    if (repeats - 1) * period <= overlap >= min_words - period and (a == 0 or words[a - 1] != words[b - 1]):
                        run = (a, period + overlap)
                        periods[run] = min(period, periods.get(run, period))
            if 8 * len(few) < len(many):
                for place in few:
                    insort(many, place)
            else:
                many += few
                many.sort()
            starts[left] = many
            begin[right], end[left] = left, right
    return sorted((start, length, period) for (start, length), period in periods.items())


def find_runs(documents: DataFrame, repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> DataFrame:
    """Find the runs in every row of ``documents`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per input row: ``doc_id``, ``runs`` (an array of ``start``, ``length`` and
    ``period``, counted in words from 0, by start and then period) and ``collapsed_text``, the
    words joined by one space, where of every run only its first period stays. Words are
    separated by white space. A null or empty text has no words and no runs. Texts are judged
    one by one, so repeated rows and null ids change nothing.
    """
    schema = T.StructType([documents.schema["doc_id"], T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed_text", T.StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in _RUN.names]))
        for batch in portions(batches):
            runs, collapsed = [], []
            for text in batch.column("text").cast(pa.large_binary()):
                words = (text.as_py() or b"").split()
                numbers: dict[bytes, int] = {}
                coded = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
                found = word_runs(coded, repeats, min_words)
                if found:
                    kept = np.ones(len(words), bool)
                    for start, length, period in found:
                        kept[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                runs.append([dict(zip(_RUN.names, run)) for run in found])
                collapsed.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(runs, runs_type), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed_text"],
            )

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(search, schema)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period; the four
    columns about it are null where there is none. ``exponent_milli`` is its length in
    thousandths of its period, rounded down.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return find_runs(documents).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
