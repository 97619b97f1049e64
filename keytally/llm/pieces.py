"""SentencePiece encoding and decoding, with giant documents encoded in parallel chunks.

Most texts are encoded where they lie. A giant one is cut into chunks of a fixed size, at
any character, and still gets exactly the pieces that the whole text would get:

- Byte-pair encoding gives the one sequence of pieces in which every adjacent pair would be
  encoded as that pair. So what a chunk's pieces may be depends only on the piece that
  reaches across its left edge: the *state* there.
- Each chunk yields a matrix over its states left and right: 0 where the left piece can be
  continued to the right one, minus infinity where it can't. Products of such matrices, with
  maximum for addition and addition for multiplication, join neighbouring chunks in any order.
- The product up to each edge, from the left and from the right, fixes the state there. Then
  every chunk traces its own pieces back by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.storage import stored

CHUNK_CHARS = 1 << 15
_SPACE = "▁"
_NO = -np.inf
_SLICE_CHARS = 1 << 20

#: A piece that reaches an edge: its start and end, relative to the edge. Where no piece can
#: reach across, the edge has one state.
State = tuple[int, int]
CUT: State = (0, 0)


class Pieces:
    """A byte-pair model's pieces and the rule for which of them may stand side by side."""

    def __init__(self, model_file: str) -> None:
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        plain = [i for i in range(model.get_piece_size()) if not any(test(i) for test in special)]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.in_pieces = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.side_by_side = lru_cache(1 << 16)(lambda a, b: self.merged(a + b) == [a, b])
        self.whole = lru_cache(1 << 16)(lambda a: len(a) == 1 or a in self.ids and self.merged(a) == [a])

    def merged(self, text: str) -> list[str]:
        """Byte-pair encoding of a short text: join the best-scored adjacent pair, leftmost first."""
        parts = list(text)
        while True:
            pairs = [(self.scores.get(a + b, _NO), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            score, place = max(pairs, default=(_NO, 0))
            if score == _NO:
                return parts
            parts[-place : 2 - place] = [parts[-place] + parts[1 - place]]

    def cut(self, text: str, place: int) -> bool:
        """Whether a word starts at ``place`` that no piece joins to what is before it."""
        return place in (0, len(text)) or text[place] == _SPACE and text[place - 1 : place + 1] not in self.in_pieces

    def states(self, text: str, edge: int) -> list[State]:
        """Every piece that starts before ``edge`` and ends there or beyond."""
        if self.cut(text, edge):
            return [CUT]
        return [
            (start - edge, end - edge)
            for start in range(max(0, edge - self.longest), edge)
            for end in range(edge, min(len(text), start + self.longest) + 1)
            if self.whole(text[start:end])
        ]

    def reached(self, text: str, last: tuple[int, int], stop: int) -> dict[int, int]:
        """Where pieces can end after the piece ``last``, each with the start of the one piece that ends there.

        Pieces that start at ``stop`` or later are left out. ``last`` is empty at a cut.
        """
        starts = {last[1]: last[0]}
        for end in range(last[1] + 1, min(len(text), stop + self.longest) + 1):
            for start in range(max(last[1], end - self.longest), min(end, stop)):
                if start in starts and self.whole(text[start:end]):
                    before = text[starts[start] : start]
                    if not before or self.side_by_side(before, text[start:end]):
                        starts[end] = start
                        break
        return starts

    def to_ids(self, pieces: list[str]) -> Iterator[int]:
        for piece in pieces:
            if piece in self.ids:
                yield self.ids[piece]
            else:
                yield from (self.model.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode("utf-8", "surrogatepass"))


@lru_cache(2)
def _pieces(model_name: str) -> Pieces:
    """The model that Spark has brought to this machine, loaded once by each Python process."""
    return Pieces(SparkFiles.get(model_name))


class Chunk:
    """Part of a normalised text, from ``start`` to ``stop``, with some of the text around it."""

    def __init__(self, pieces: Pieces, text: str, start: int, stop: int) -> None:
        self.pieces, self.text, self.start, self.stop = pieces, text, start, stop
        self.left, self.right = pieces.states(text, start), pieces.states(text, stop)
        self.first = next((i for i in range(start, stop + 1) if pieces.cut(text, i)), None)
        self.last = next((i for i in range(stop, start - 1, -1) if pieces.cut(text, i)), None)

    def _after(self, state: State, stop: int) -> dict[int, int]:
        return self.pieces.reached(self.text, (self.start + state[0], self.start + state[1]), stop)

    def matrix(self) -> np.ndarray:
        """0 where a piece at the left edge can lead to one at the right edge, else minus infinity."""
        if self.first is None:
            reached = [self._after(state, self.stop) for state in self.left]
            allowed = [[x.get(self.stop + end) == self.stop + start for start, end in self.right] for x in reached]
        else:
            tail = self.pieces.reached(self.text, (self.last, self.last), self.stop)
            ends = [self.last == self.stop or tail.get(self.stop + end) == self.stop + start for start, end in self.right]
            allowed = [[self.first in self._after(state, self.first) and end for end in ends] for state in self.left]
        return np.where(np.array(allowed, bool), 0.0, _NO)

    def trace(self, left: int, right: int) -> list[int]:
        """Ids of the pieces after the left edge's, up to the right edge's and with it."""

        def back(starts: dict[int, int], end: int, begin: int) -> list[int]:
            found = []
            while end > begin:
                found.append(self.text[starts[end] : end])
                end = starts[end]
            return list(self.pieces.to_ids(found[::-1]))

        begin, end = self.start + self.left[left][1], self.stop + self.right[right][1]
        if self.first is None:
            return back(self._after(self.left[left], self.stop), end, begin)
        head = back(self._after(self.left[left], self.first), self.first, begin)
        words = self.text[self.first + 1 : self.last].replace(_SPACE, " ")
        if words:  # encoding puts the first blank back, except for an empty text
            middle = self.pieces.model.encode(words, num_threads=1)
        else:
            middle = list(self.pieces.to_ids(list(self.text[self.first : self.last])))
        return head + middle + back(self.pieces.reached(self.text, (self.last, self.last), self.stop), end, self.last)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix of two neighbouring stretches of text: their max-plus product."""
    return (left[:, :, None] + right[None]).max(axis=1)


def edge_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at every edge of a text, from its chunks' matrices in order."""
    forward, backward = [np.zeros((1, 1))], [np.zeros((1, 1))]
    for matrix in matrices:
        forward.append(joined(forward[-1], matrix))
    for matrix in reversed(matrices):
        backward.append(joined(matrix, backward[-1]))
    return [int(np.argmax(f[0] + b[:, 0])) for f, b in zip(forward, reversed(backward))]


def _chunked(model: str, size: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _pieces(model)
        margin = 2 * pieces.longest
        for frame in frames:
            for key, text in zip(frame["text_key"], frame["text"]):
                text = pieces.model.normalize(text)
                for chunk, start in enumerate(range(0, len(text), size)):
                    stop, before = min(start + size, len(text)), min(start, margin)
                    part = text[start - before : stop + margin]
                    yield pd.DataFrame({"text_key": [key], "chunk": [chunk], "part": [part], "start": [before], "stop": [before + stop - start]})

    return run


def _matrices(model: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [Chunk(_pieces(model), *x).matrix() for x in zip(frame["part"], frame["start"], frame["stop"])]
            yield frame[["text_key", "chunk"]].assign(width=[x.shape[1] for x in found], matrix=[x.ravel() for x in found])

    return run


def _solved(chunks: pd.DataFrame) -> pd.DataFrame:
    chunks = chunks.sort_values("chunk")
    states = edge_states([np.asarray(m).reshape(-1, w) for m, w in zip(chunks["matrix"], chunks["width"])])
    return chunks[["text_key", "chunk"]].assign(left=states[:-1], right=states[1:])


def _traced(model: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = zip(frame["part"], frame["start"], frame["stop"], frame["left"], frame["right"])
            ids = [Chunk(_pieces(model), part, start, stop).trace(left, right) for part, start, stop, left, right in rows]
            yield frame[["text_key", "chunk"]].assign(piece_ids=ids)

    return run


def _encode_giants(texts: DataFrame, model: str, chunk_chars: int) -> DataFrame:
    """``text_key`` and ``piece_ids`` of each distinct text."""
    chunks = stored(
        texts.dropDuplicates(["text_key"]).mapInPandas(
            _chunked(model, chunk_chars), "text_key long, chunk int, part string, start int, stop int"
        )
    ).repartition("text_key", "chunk")
    states = (
        chunks.mapInPandas(_matrices(model), "text_key long, chunk int, width int, matrix array<double>")
        .groupBy("text_key")
        .applyInPandas(_solved, "text_key long, chunk int, left int, right int")
    )
    traced = chunks.join(states, ["text_key", "chunk"]).mapInPandas(_traced(model), "text_key long, chunk int, piece_ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("chunk", "piece_ids")))
    return traced.groupBy("text_key").agg(F.flatten(in_order.getField("piece_ids")).alias("piece_ids"))


def _slices(texts: pa.Array, chars: int = _SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of rows with about ``chars`` characters, to bound what is held as Python objects."""
    start, held, size = 0, [], 0
    for row, text in enumerate(texts):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= chars:
            yield start, held
            start, held, size = row + 1, [], 0
    if held:
        yield start, held


def _encoder(model: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _pieces(model).model
        for batch in batches:
            for start, texts in _slices(batch.column("text")):
                ids = pa.array(encoder.encode(texts, num_threads=1), pa.list_(pa.int32()))
                own = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*own.columns, ids], [*own.schema.names, "piece_ids"])

    return encode


def _decoder(model: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _pieces(model).model
        for batch in batches:
            for start in range(0, len(batch), 500):
                own = batch.slice(start, 500)
                texts = decoder.decode([x or [] for x in own.column("piece_ids").to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(texts, pa.string())], [*own.schema.names, "decoded"])

    return decode


def _schema(rows: DataFrame, *added: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), *added])


def encode_pieces(documents: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS, decode: bool = False) -> DataFrame:
    """Add ``piece_ids`` to ``documents``: the ids that the byte-pair model gives to the whole ``text``.

    ``model_file`` is a SentencePiece model on the driver, which Spark brings to the executors.
    Texts of more than two ``chunk_chars`` are encoded in parallel chunks. A null or empty text
    has no ids. With ``decode`` the text that the ids stand for is added as ``decoded``, by the
    same Python workers. Columns of these names are replaced.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(model_file)
    model = model_file.rstrip("/").rsplit("/", 1)[-1]
    documents = documents.drop("piece_ids", *(["decoded"] if decode else []))
    giant = F.coalesce(F.length("text") > 2 * chunk_chars, F.lit(False))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoder(model)(_encoder(model)(batches))

    added = ["piece_ids array<int>", *(["decoded string"] if decode else [])]
    ordinary = documents.where(~giant).mapInArrow(both if decode else _encoder(model), _schema(documents, *added))
    giants = documents.where(giant)
    key = F.xxhash64("text").alias("text_key")
    ids = _encode_giants(giants.select(key, "text"), model, chunk_chars)
    giants = giants.select("*", key).join(ids, "text_key").drop("text_key")
    return ordinary.unionByName(decode_pieces(giants, model_file) if decode else giants)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded`` to ``encoded``: the text of its ``piece_ids``. Null ids give an empty text."""
    encoded.sparkSession.sparkContext.addFile(model_file)
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decoder(model_file.rstrip("/").rsplit("/", 1)[-1]), _schema(encoded, "decoded string"))
