"""Words of whole Arrow batches as 64-bit hashes, without a Python step per word.

A word is a run of bytes that are not white space (``\\x20``, ``\\x09`` to ``\\x0D``). Its
hash is a polynomial over one random 64-bit value per byte, so that the hash of any stretch
comes from two running sums; the same trick then hashes runs of words. Two different words
or runs share a hash with a chance of about one in 2**64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text in one batch that :func:`portions` makes, unless a single text is longer.
PORTION_BYTES = 1 << 22
#: Bytes hashed together; temporary arrays take about 50 times this.
SLICE_BYTES = 1 << 18

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, extended when longer texts come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def portions(batches: Iterator[pa.RecordBatch], size: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into shorter ones of at most ``size`` bytes of ``text``, so that copies of them stay small."""
    for batch in batches:
        lengths = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """Words of the texts ``first_row`` onwards; text i has ``hashes[offsets[i]:offsets[i+1]]``."""

    first_row: int
    offsets: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``length`` words inside one text, and each text's first run.

        Returns ``(hashes, offsets)`` laid out as the words are.
        """
        counts = np.diff(self.offsets)
        per_text = np.maximum(counts - length + 1, 0)
        offsets = np.concatenate(([0], np.cumsum(per_text)))
        starts = np.arange(offsets[-1]) + np.repeat(self.offsets[:-1] - offsets[:-1], per_text)
        return _stretches(self.hashes, starts, starts + length), offsets


def _hash_slice(data: np.ndarray, texts: np.ndarray, byte_values: np.ndarray):
    """Word hashes of ``data``, whose texts begin at ``texts[:-1]``, and word offsets by text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    begins = texts[:-1][texts[:-1] < texts[1:]]  # a text also ends the last word before it
    first[begins] = inside[1:-1][begins]
    begins = begins[begins > 0]
    last[begins - 1] = inside[1:-1][begins - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return _stretches(byte_values[data], starts, ends), np.searchsorted(starts, texts)


def hashed_words(texts: pa.Array, fold_case: bool = False) -> Iterator[Words]:
    """Hash the words of a string column in slices of about ``SLICE_BYTES``.

    A null text has no words. With ``fold_case`` the letters A-Z count as a-z. A text longer
    than a slice is cut at white space, and its parts are hashed one after another.
    """
    byte_values = _FOLDED if fold_case else _BYTE
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        start, stop = int(offsets[row]), int(offsets[end])
        if stop - start <= SLICE_BYTES:
            hashes, words = _hash_slice(data[start:stop], offsets[row : end + 1] - start, byte_values)
        else:
            parts = []
            while start < stop:
                cut = min(start + SLICE_BYTES, stop)
                while cut < stop and not _IS_SPACE[data[cut]]:
                    cut += 1
                parts.append(_hash_slice(data[start:cut], np.array([0, cut - start]), byte_values)[0])
                start = cut
            hashes = np.concatenate(parts)
            words = np.array([0, len(hashes)])
        yield Words(row, words, hashes)
        row = end
