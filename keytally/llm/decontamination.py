"""Benchmark passages inside documents, found with an automaton.

Texts are compared by their words: runs of letters and digits, A-Z as a-z. Every run of
thirteen words of a benchmark item is a pattern; an Aho-Corasick automaton over all patterns
passes over each document once. It reads each word as two letters, which keeps it small.
A benchmark too large for one automaton is cut into parts, and each has its own pass. Places
are mapped back to the original text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.storage import stored

WINDOW_WORDS = 13
#: Characters of benchmark text in one automaton, which takes some 150 bytes for each.
BENCHMARK_CHARS = 2_000_000

_ADDED = "n_words long, n_hit long, hit_items array<string>, hit_places array<struct<start: long, end: long>>"
_NAMES = ("n_words", "n_hit", "hit_items", "hit_places")
_TYPES = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
_ROW = "_contamination_row"
_STRETCHES = "_contamination_stretches"
_ITEMS = "_contamination_items"

_WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_NORMAL = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b in _WORD_BYTES else 0x20 for b in range(256)
)


def _normal(text: str | None) -> tuple[bytes, list[bytes]]:
    """The text's bytes with separators blanked out, and its words."""
    blanked = (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL)
    return blanked, blanked.split()


def _letters(number: int) -> str:
    """Two letters for the word with this number; first and second ones differ, so places stay aligned.

    The automaton tries the letters that may follow one by one, so there must not be one for each word.
    """
    return chr(0x101 + number // 0x100) + chr(1 + number % 0x100)


class _Patterns:
    """An automaton over the windows of ``items`` (id and text)."""

    def __init__(self, items: list[tuple[str, str]], length: int) -> None:
        self.known: dict[bytes, str] = {}
        self.automaton = ahocorasick.Automaton()
        for item, text in items:
            words = [self.known.setdefault(word, _letters(len(self.known))) for word in _normal(text)[1]]
            own = (min(length, len(words)), {item})  # shared by the item's windows, so never changed
            for i in range(max(1, len(words) - length + 1) if words else 0):
                window = "".join(words[i : i + length])
                held = self.automaton.get(window, None)
                if held is None:
                    self.automaton.add_word(window, own)
                elif len(held[1]) == 1:
                    self.automaton.add_word(window, (own[0], held[1] | own[1]))
                else:
                    held[1].add(item)
        self.automaton.make_automaton()

    def stretches(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """First word and end of each stretch of ``words`` inside patterns, and the items of these patterns."""
        text = "".join(map(self.known.get, words, repeat("\0\0")))
        found = list(self.automaton.iter(text)) if len(self.automaton) else []
        if not found:
            return np.zeros((0, 2), np.int64), set()
        ends = np.array([end for end, _ in found]) // 2 + 1
        starts = ends - [length for _, (length, _) in found]
        items = {id(own): own for _, (_, own) in found}
        return _united(np.column_stack([starts, ends]), len(words)), set().union(*items.values())


_built: dict[str, _Patterns] = {}


def _patterns(name: str, items: Broadcast, length: int) -> _Patterns:
    """The automaton called ``name``, built once by each Python worker, which keeps only the last one."""
    if name not in _built:
        _built.clear()
        _built[name] = _Patterns(items.value, length)
    return _built[name]


def _united(stretches: np.ndarray, n_words: int) -> np.ndarray:
    """The stretches with those that overlap or touch made one, in order."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, stretches[:, 0], 1)
    np.add.at(change, stretches[:, 1], -1)
    hit = (np.cumsum(change)[:-1] > 0).astype(np.int8)
    return np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])))).reshape(-1, 2)


def _places(blanked: bytes, stretches: np.ndarray) -> list[dict[str, int]]:
    """Stretches of words as code point offsets into the original text."""
    data = np.frombuffer(blanked, np.uint8)
    inside = np.concatenate(([False], data != 0x20, [False]))
    starts, ends = (np.flatnonzero(x) for x in (inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]))
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return [{"start": int(points[starts[a]]), "end": int(points[ends[b - 1] + 1])} for a, b in stretches]


def _result(blanked: bytes, n_words: int, stretches: np.ndarray, items: set[str]) -> tuple:
    if not len(stretches):
        return n_words, 0, [], []
    return n_words, int(np.diff(stretches).sum()), sorted(items), _places(blanked, stretches)


def _with_results(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * 4, _TYPES)]
    return pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *_NAMES])


def _pieces(text: str, length: int, chars: int) -> Iterator[str]:
    """Cut a text into pieces of about ``chars`` that have the same windows of ``length`` words."""
    words = [word.decode("utf-8", "surrogatepass") for word in _normal(text)[1]]
    sizes = np.cumsum([0, *(len(word) + 1 for word in words)])
    start, last = 0, len(words) - length
    while start <= max(0, last):
        end = max(start + length, int(np.searchsorted(sizes, sizes[start] + chars, "right")) - 1)
        yield " ".join(words[start:end])
        start = end - length + 1


def _parts(items: DataFrame, length: int, chars: int) -> Iterator[list[tuple[str, str]]]:
    """All items in lists of about ``chars``, dealt by hash in pieces far smaller than that."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*(column.to_pylist() for column in batch.columns)):
                pieces = list(_pieces(text, length, chars // 100))
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(pieces), pa.string()), pa.array(pieces, pa.string())], ["item_id", "text"])

    pieces = stored(items.mapInArrow(cut, "item_id string, text string"))
    parts = -(-(pieces.agg(F.sum(F.length("text"))).first()[0] or 0) // chars)
    for part in range(parts):
        yield [tuple(r) for r in pieces.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]


def _find_in_parts(documents: DataFrame, parts: Iterator[list[tuple[str, str]]], length: int, schema: str) -> DataFrame:
    """Pass over the documents once for each part, then unite what the passes found in a document."""
    context = documents.sparkSession.sparkContext
    documents = stored(documents.withColumn(_ROW, F.monotonically_increasing_id()))

    def hits(part: list[tuple[str, str]]) -> DataFrame:
        name, items = uuid.uuid4().hex, context.broadcast(part)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            patterns = _patterns(name, items, length)
            for batch in batches:
                found = [(row.as_py(), *patterns.stretches(_normal(text.as_py())[1])) for row, text in zip(*batch.columns)]
                found = [(row, stretches.ravel().tolist(), list(hit)) for row, stretches, hit in found if hit]
                kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()))
                columns = [pa.array(x, kind) for x, kind in zip(zip(*found) if found else [[]] * 3, kinds)]
                yield pa.RecordBatch.from_arrays(columns, [_ROW, _STRETCHES, _ITEMS])

        found = stored(documents.select(_ROW, "text").mapInArrow(scan, f"{_ROW} long, {_STRETCHES} array<long>, {_ITEMS} array<string>"))
        items.unpersist()
        return found

    found = reduce(DataFrame.union, map(hits, parts))
    found = found.groupBy(_ROW).agg(*(F.flatten(F.collect_list(x)).alias(x) for x in (_STRETCHES, _ITEMS)))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, stretches, items in zip(*(batch.column(x) for x in ("text", _STRETCHES, _ITEMS))):
                blanked, words = _normal(text.as_py())
                n_words = len(words)
                stretches = np.array(stretches.as_py() or [], np.int64).reshape(-1, 2)
                rows.append(_result(blanked, n_words, _united(stretches, n_words), set(items.as_py() or [])))
            yield _with_results(batch.drop_columns([_STRETCHES, _ITEMS]), rows)

    return documents.join(found, _ROW, "left").drop(_ROW).mapInArrow(unite, schema)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, benchmark_chars: int = BENCHMARK_CHARS
) -> DataFrame:
    """Add to ``documents`` what their ``text`` shares with ``benchmark`` (``item_id``, ``text``).

    New columns, which replace others of their names: ``n_words``, ``n_hit`` (words inside any
    occurrence of a pattern), ``hit_items`` (items with an occurrence, ascending as text) and
    ``hit_places`` (start and end of each stretch of hit words in the original text). An item
    with fewer words than a window is one pattern as a whole. Null texts have no words; items
    without ``item_id`` are left out.

    The automaton goes to every task. A benchmark of more than ``benchmark_chars`` is searched for
    in parts of about that size, with a pass over the documents for each.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where(
        "item_id is not null and text is not null"
    )
    documents = documents.drop(*_NAMES)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema), _ADDED])
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > benchmark_chars:
        return _find_in_parts(documents, _parts(items, window_words, benchmark_chars), window_words, schema)
    name, items = uuid.uuid4().hex, documents.sparkSession.sparkContext.broadcast([tuple(r) for r in items.collect()])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = _patterns(name, items, window_words)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                blanked, words = _normal(text.as_py())
                rows.append(_result(blanked, len(words), *patterns.stretches(words)))
            yield _with_results(batch, rows)

    return documents.mapInArrow(scan, schema)
