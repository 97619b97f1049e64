"""Scores of texts under a word language model with deleted interpolation.

The probability of a word after another mixes three estimates: how often the pair occurs,
how often the word occurs, and a uniform share for words never seen. The mixture weights
depend on how frequent the context is; they are learned by expectation-maximisation on
counts from which the predicted word itself is held out, so a word seen once counts as new.

Counts of words and pairs cover the whole training text and stay distributed. What each task
holds is bounded by shares of the corpus: at most ``n`` words can make up one token in ``n``.

Texts are cut into chunks of about half a million tokens. A chunk names each of its distinct pairs
and rare words once, split by hash into buckets. A bucket adds up what all chunks have sent and
answers each with the totals in the order of its names, so that no text, document or name
travels with a count. With the answers a chunk has all it needs to score its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.llm.storage import stored
from keytally.llm.words import Words, hashed_words, mixed, portions

#: A word (a pair) is held by every task if it is at least one token in so many.
COMMON_WORDS = 1 << 21
COMMON_PAIRS = 1 << 20
#: Tokens of a chunk, unless a single text has more.
CHUNK_TOKENS = 1 << 19
#: There is a bucket for so many tokens.
BUCKET_TOKENS = 1 << 20
_END = np.uint64(0)

#: Keys of pairs of two common words are their places, ``context << 32 | word``. Other keys are
#: hashes with the highest bit set; the lowest bit tells pairs from words.
_HASHED = np.uint64(1 << 63)
_PAIR = np.uint64(1)
_NO_PAIRS = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
_CHUNK = "learned boolean, doc_id array<long>, n_tokens array<long>, words binary, tokens binary"
_COUNTS = "chunk long, bucket int, keys binary, n binary"
#: Bins of pairs by the sizes of context, pair and word, for learning the weights.
_BINS = (66, 132, 132)


@dataclass(frozen=True)
class LanguageModel:
    """``words`` (ascending hashes) are common ones, seen ``word_counts`` times.

    ``weights[b]`` holds the shares of pair, word and uniform estimate for contexts seen at
    least ``2 ** (b - 1)`` times; bucket 0 is for contexts never seen. ``counts`` has every
    pair and every word that is not common, packed by bucket; ``pair_counts`` has a row for
    every pair (``pair``, ``n``). ``chunks`` are the texts that the model was fitted with, and
    ``answers`` what they have looked up in ``buckets`` buckets.
    """

    words: np.ndarray
    word_counts: np.ndarray
    weights: np.ndarray
    tokens: int
    distinct: int
    common_pairs: int
    counts: DataFrame
    chunks: DataFrame
    answers: DataFrame
    buckets: int

    @property
    def pair_counts(self) -> DataFrame:
        return _rows(self.counts, lambda keys, _: (keys < _HASHED) | (keys & _PAIR > 0)).withColumnRenamed("key", "pair")


def _buckets(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(float))[1]


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words with an end after each text's, and where each text begins."""
    offsets = words.offsets + np.arange(len(words.offsets))
    return np.insert(words.hashes, words.offsets[1:], _END), offsets


def _places(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` is in ascending ``values``, or -1."""
    if not len(values):
        return np.full(len(wanted), -1)
    place = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return np.where(values[place] == wanted, place, -1)


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers without the high bytes that none of them uses; equal bytes stand together and compress well."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + b"".join((values >> 8 * i).astype(np.uint8).tobytes() for i in range(width))


def _unpacked(value: pa.BinaryScalar) -> np.ndarray:
    data = np.frombuffer(value.as_buffer(), np.uint8)
    parts = data[1:].reshape(data[0], -1)
    values = parts[0].astype(np.uint64)
    for i in range(1, len(parts)):
        values |= parts[i].astype(np.uint64) << 8 * i
    return values


def _unpacked_keys(value: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(_unpacked(value), dtype=np.uint64)


def _chunks(texts: DataFrame, doc_id: Column, learned: Column) -> DataFrame:
    """Texts in chunks, of which all or none are ``learned``.

    ``words`` are the distinct ones as ascending hashes, and ``tokens`` their places there.
    """

    def chunk(learned: bool, ids: list[pa.Array], sizes: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        lists = [pa.array([x], pa.list_(pa.int64())) for x in (pa.concat_arrays(ids), np.concatenate(sizes))]
        packed = [pa.array([_packed(x)], pa.binary()) for x in (np.diff(words, prepend=_END), tokens)]
        return pa.RecordBatch.from_arrays([pa.array([learned]), *lists, *packed], ["learned", "doc_id", "n_tokens", "words", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {True: ([], [], []), False: ([], [], [])}
        sizes = {True: 0, False: 0}
        for batch in portions(batches):
            for which in held:
                part = batch.filter(pc.equal(batch.column(2), which))
                for own in hashed_words(part.column(1), fold_case=True):
                    hashes, offsets = _tokens(own)
                    for values, x in zip(held[which], (part.column(0).slice(own.first_row, len(own)), np.diff(offsets), hashes)):
                        values.append(x)
                    sizes[which] += len(hashes)
                    if sizes[which] >= CHUNK_TOKENS:
                        yield chunk(which, *held[which])
                        held[which], sizes[which] = ([], [], []), 0
        for which in held:
            if sizes[which]:
                yield chunk(which, *held[which])

    texts = texts.select(doc_id.cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    return stored(texts.mapInArrow(run, _CHUNK).withColumn("chunk", F.monotonically_increasing_id()))


def _n_tokens(chunks: DataFrame) -> int:
    return chunks.agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda x, y: x + y))).first()[0] or 0


class _Pairs:
    """The distinct pairs of a chunk, and the keys under which it looks up pairs and rare words."""

    def __init__(self, words: pa.BinaryScalar, tokens: pa.BinaryScalar, common: np.ndarray, held: np.ndarray) -> None:
        hashes, self.tokens = _unpacked_keys(words), _unpacked(tokens).view(np.int64)
        before = np.concatenate(([0], self.tokens[:-1]))  # a text begins where another has ended; the end's hash is least
        pairs, self.pair_of, self.times = np.unique(before * len(hashes) + self.tokens, return_inverse=True, return_counts=True)
        self.context, self.word = np.divmod(pairs, len(hashes))
        self.places = _places(common, hashes)
        self.rare = np.flatnonzero(self.places < 0)
        context, word = self.places[self.context], self.places[self.word]
        hashed = mixed(mixed(hashes[self.context]) + hashes[self.word]) | _HASHED | _PAIR
        keys = np.where((context < 0) | (word < 0), hashed, (context << 32 | word).view(np.uint64))
        self.keys = np.concatenate([(hashes[self.rare] | _HASHED) & ~_PAIR, keys])
        self.held = _places(held, self.keys)
        self.asked = np.flatnonzero(self.held < 0)

    def counts(self, answers: pa.Table, buckets: int, word_counts: np.ndarray, pair_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each word and each pair of the chunk occur in the training text."""
        found = np.append(pair_numbers, 0)[self.held]
        order, _ = _by_bucket(self.keys[self.asked], buckets)
        answers = answers.sort_by("bucket")["n"]
        found[self.asked[order]] = np.concatenate([np.zeros(0, np.uint64), *map(_unpacked, answers)])
        words = np.append(word_counts, 0)[self.places]
        words[self.rare] = found[: len(self.rare)]
        return words, found[len(self.rare) :]


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``keys`` by bucket and key, and the bucket of each key in that order."""
    bucket = ((mixed(keys) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((keys, bucket))
    return order, bucket[order]


def _split(chunk: int | None, keys: np.ndarray, n: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``_COUNTS``, one for each bucket that has any of ``keys``."""
    order, bucket = _by_bucket(keys, buckets)
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    starts = np.concatenate(([0], cuts)) if len(keys) else cuts
    parts = [[_packed(np.diff(x, prepend=_END)) for x in np.split(keys[order], cuts)], [_packed(x) for x in np.split(n[order], cuts)]]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([chunk] * len(starts), pa.int64()),
            pa.array(bucket[starts], pa.int32()),
            *(pa.array(x[: len(starts)], pa.binary()) for x in parts),
        ],
        ["chunk", "bucket", "keys", "n"],
    )


def _sent(chunks: DataFrame, held, buckets: int) -> DataFrame:
    """What each chunk looks up, with how often it adds to the training text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, _, pairs, _ = held.value
        for batch in batches:
            for chunk, learned, words, tokens in zip(*batch.columns):
                own = _Pairs(words, tokens, common, pairs)
                n = np.concatenate([np.bincount(own.tokens)[own.rare], own.times]) * learned.as_py()
                yield from _split(chunk.as_py(), own.keys[own.asked], n[own.asked], buckets)

    return chunks.select("chunk", "learned", "words", "tokens").mapInArrow(run, _COUNTS)


def _answers(sent: DataFrame, with_totals: bool) -> DataFrame:
    """Add up the counts of every key; each chunk gets the sums of the keys it has sent, in their order.

    Rows without a chunk are counts that nobody waits for. ``with_totals`` adds such rows with all keys of the training text.
    """

    def run(rows: pa.Table) -> pa.Table:
        parts = [_unpacked_keys(x) for x in rows["keys"]]
        ends, keys = np.cumsum([len(x) for x in parts]), np.concatenate(parts)
        del parts
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
        totals = np.add.reduceat(np.concatenate([_unpacked(n) for n in rows["n"]])[order], starts)
        answers = np.empty(len(keys), np.uint64)
        answers[order] = np.repeat(totals, np.diff(starts, append=len(keys)))
        keys = keys[starts]
        found = [(chunk, None, _packed(n)) for chunk, n in zip(rows["chunk"].to_pylist(), np.split(answers, ends[:-1])) if chunk is not None]
        if with_totals:
            seen = totals > 0
            found.append((None, _packed(np.diff(keys[seen], prepend=_END)), _packed(totals[seen])))
        chunk, keys, n = zip(*found) if found else ((), (), ())
        bucket = pa.array([rows["bucket"][0].as_py()] * len(found), pa.int32())
        return pa.table({"chunk": pa.array(chunk, pa.int64()), "bucket": bucket, "keys": pa.array(keys, pa.binary()), "n": pa.array(n, pa.binary())})

    return stored(sent.groupBy("bucket").applyInArrow(run, _COUNTS))


def _with_answers(chunks: DataFrame, answers: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    answers = answers.select("chunk", "bucket", "n").join(F.broadcast(chunks.select("chunk")), "chunk", "left_semi")
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(use, schema)


def _rows(counts: DataFrame, kept: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """A row (``key``, ``n``) for each packed count that is ``kept``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n in zip(batch.column("keys"), batch.column("n")):
                keys, n = _unpacked_keys(keys), _unpacked(n).view(np.int64)
                which = kept(keys, n)
                yield pa.RecordBatch.from_arrays([pa.array(keys[which].view(np.int64)), pa.array(n[which])], ["key", "n"])

    return counts.mapInArrow(run, "key long, n long")


def _held(counts: DataFrame, kept: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys of the ``kept`` counts, and these."""
    found = _rows(counts, kept).toArrow()
    keys, n = found["key"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], n[order]


def _mixture(estimates: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``estimates`` that make events seen ``times`` most likely."""
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(50):
        shares = estimates * weights
        total = shares.sum(axis=1, keepdims=True)
        shares = np.divide(shares, total, out=np.zeros_like(shares), where=total > 0)
        learned = (shares * times[:, None]).sum(axis=0) + 1e-9
        weights = learned / learned.sum()
    return weights


def _learned_weights(chunks: DataFrame, answers: DataFrame, held, buckets: int, tokens: int, distinct: int) -> np.ndarray:
    """The mixture for each size of context, from all pairs without the token that is predicted."""

    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        common, word_counts, pairs, pair_numbers = held.value
        own = _Pairs(chunk["words"][0], chunk["tokens"][0], common, pairs)
        words, n = own.counts(answers, buckets, word_counts, pair_numbers)
        n_context, n_word = words[own.context], words[own.word]
        halves = [np.round(2 * np.log2(x)).astype(np.int64) for x in (n, n_word)]
        used, bins = np.unique(np.ravel_multi_index((_buckets(n_context), *halves), _BINS), return_inverse=True)
        shares = (1, (n - 1) / np.maximum(n_context - 1, 1), (n_word - 1) / max(1, tokens - 1))
        return pa.table([used, *(np.bincount(bins, own.times * x) for x in shares)], ["bin", "n", "by_pair", "by_word"])

    found = _with_answers(chunks, answers, run, "bin long, n double, by_pair double, by_word double")
    found = stored(found.groupBy("bin").agg(*(F.sum(x).alias(x) for x in ("n", "by_pair", "by_word")))).toArrow()
    bins, times, by_pair, by_word = (x.to_numpy() for x in found.columns)
    weights = np.zeros((_BINS[0], 3))
    weights[0, 2] = 1
    if len(bins):
        sizes = np.unravel_index(bins, _BINS)[0]
        estimates = np.column_stack([by_pair / times, by_word / times, np.full(len(bins), 1 / (distinct + 1))])
        weights[0, 1:] = _mixture(estimates[:, 1:], times)
        for size in np.unique(sizes):
            weights[size] = _mixture(estimates[sizes == size], times[sizes == size])
    return weights


def _word_counts(chunks: DataFrame, buckets: int) -> DataFrame:
    """Packed counts of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, tokens in zip(*batch.columns):
                yield from _split(None, _unpacked_keys(words), np.bincount(_unpacked(tokens).view(np.int64)), buckets)

    return _answers(chunks.select("words", "tokens").mapInArrow(run, _COUNTS), with_totals=True)


def fit_language_model(
    texts: DataFrame, common_words: int = COMMON_WORDS, common_pairs: int = COMMON_PAIRS, learned: Column | None = None
) -> LanguageModel:
    """Learn from every ``text`` of ``texts``. Null texts count as empty ones: each has just an end.

    If only some texts are to be learned from, but all are to be scored, ``learned`` marks the
    former. The others are then looked up along with the counting, for ``score_texts(None, model)``.
    """
    chunks = _chunks(texts, F.lit(None) if learned is None else F.col("doc_id"), F.lit(True) if learned is None else learned)
    own = chunks.where("learned")
    buckets = _n_tokens(chunks) // BUCKET_TOKENS + 1
    all_words = _word_counts(own, buckets)
    tokens, distinct = (int(x or 0) for x in _rows(all_words, lambda _, n: n > 0).agg(F.sum("n"), F.count("*")).first())
    words, word_counts = _held(all_words, lambda _, n: n * common_words >= tokens)
    held = texts.sparkSession.sparkContext.broadcast((words, word_counts, *_NO_PAIRS))
    answers = _answers(_sent(chunks, held, buckets), with_totals=True)
    weights = _learned_weights(own, answers, held, buckets, tokens, distinct)
    counts = answers.where("chunk is null")
    return LanguageModel(words, word_counts, weights, tokens, distinct, common_pairs, counts, chunks, answers, buckets)


def _looked_up(documents: DataFrame, model: LanguageModel):
    """Chunks of ``documents`` with their answers; pairs that are common in the training text are held, not sent."""
    tokens, common_pairs = model.tokens, model.common_pairs
    chunks = _chunks(documents, F.col("doc_id"), F.lit(False))
    buckets = (tokens + _n_tokens(chunks)) // BUCKET_TOKENS + 1
    pairs, n = _held(model.counts, lambda keys, n: (keys < _HASHED) & (n * common_pairs >= tokens))
    held = documents.sparkSession.sparkContext.broadcast((model.words, model.word_counts, pairs, n))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n in zip(batch.column("keys"), batch.column("n")):
                yield from _split(None, _unpacked_keys(keys), _unpacked(n), buckets)

    sent = _sent(chunks, held, buckets).union(model.counts.mapInArrow(known, _COUNTS))
    return chunks, _answers(sent, with_totals=False), held, buckets


def score_texts(documents: DataFrame | None, model: LanguageModel) -> DataFrame:
    """Score every whole text of ``documents`` (``doc_id``, ``text``; other columns are ignored).

    Without ``documents``, those are scored that the model was fitted with, ``learned`` or not.

    Returns one row per input row: ``doc_id``, ``n_tokens`` (words and the end), ``n_known``
    (those seen in training), ``base_score`` (smoothed word counts alone) and ``score``, both
    log10 probabilities of the text. A null text is an empty one.
    """
    weights, distinct, tokens = model.weights, model.distinct, max(1, model.tokens)
    total = model.tokens + 0.5 * (distinct + 1)
    if documents is None:
        held = model.chunks.sparkSession.sparkContext.broadcast((model.words, model.word_counts, *_NO_PAIRS))
        chunks, answers, buckets = model.chunks, model.answers, model.buckets
    else:
        chunks, answers, held, buckets = _looked_up(documents, model)

    def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        common, word_counts, pairs, pair_numbers = held.value
        own = _Pairs(chunk["words"][0], chunk["tokens"][0], common, pairs)
        words, n = own.counts(answers, buckets, word_counts, pair_numbers)
        n_context = words[own.context]
        by_pair, by_word, new = weights[_buckets(n_context)].T
        chance = by_pair * n / np.maximum(n_context, 1) + by_word * words[own.word] / tokens + new / (distinct + 1)
        logs = np.log10(np.maximum(chance, 1e-300))[own.pair_of]
        base = np.log10((words + 0.5) / total)[own.tokens]
        n_tokens = chunk["n_tokens"][0].values
        starts = np.cumsum(n_tokens.to_numpy()) - n_tokens.to_numpy()
        sums = [np.add.reduceat(x, starts) for x in ((words > 0).astype(np.int64)[own.tokens], base, logs)]
        return pa.table([chunk["doc_id"][0].values, n_tokens, *sums], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return _with_answers(chunks, answers, run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
