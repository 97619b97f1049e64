"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

A document's set holds its distinct runs of five words. Two documents link when their sets'
similarity reaches the threshold, and linked documents form groups.

1. Documents with equal sets are one class, and only its representative is compared.
2. Two similar sets share many of the shingles that come first in any fixed order, here the
   order of their hashes. Each class lists only those first ones. A class of which too few
   are listed by others has no partner; most documents end here.
3. Classes that share one of their rarest listed shingles may be similar. All that list a
   shingle meet in the neighbourhood of the least class among them, so that a class is in as
   many neighbourhoods as its own shingles lead to, however large the table is. Each
   neighbourhood is searched by T-occurrence: the short inverted lists of a document's
   shingles are merged, candidates found often enough are looked up in the long lists by
   binary search, and those that reach the required overlap are links.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.components import connected_components
from keytally.llm.storage import stored
from keytally.llm.words import Words, hashed_words, mixed

SHINGLE_WORDS = 5
SIMILARITY = Fraction(3, 4)
#: Shingles searched by one task; larger neighbourhoods are searched block by block.
BLOCK_SHINGLES = 8_000_000


def _ceil(x: Fraction) -> int:
    return -(-x.numerator // x.denominator)


def _shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending, as signed 64-bit integers."""
    runs, offsets = words.runs(length)
    for i in range(len(words)):
        own = runs[offsets[i] : offsets[i + 1]]
        count = words.offsets[i + 1] - words.offsets[i]
        if 0 < count < length:
            whole = Words(0, np.array([0, count]), words.hashes[words.offsets[i] : words.offsets[i + 1]])
            own = whole.runs(count)[0] + np.uint64(count)
        own = np.sort(own.view(np.int64))
        yield own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own


def _listed(size: int, similarity: Fraction) -> int:
    """How many of its first shingles a set of ``size`` lists.

    Partners share at least ``similarity * size`` shingles. A list that is ``extra`` longer
    than the number that may differ has ``extra`` in common with a partner's list, or the
    partner's own ``extra`` if that is less.
    """
    return size - _ceil(similarity * size) + size // 10 + 1


def _list_array(lists: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate(([0], np.cumsum([len(x) for x in lists]))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(lists))


def _set_keys(length: int):
    """Each text's set in two numbers: its size, and a key that equal sets share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), fold_case=True):
                sets = [x.view(np.uint64) for x in _shingle_sets(words, length)]
                sizes = np.array([len(x) for x in sets], np.int64)
                keys = np.array([np.bitwise_xor.reduce(mixed(x)) for x in sets], np.uint64)
                keys = mixed(keys + sizes.view(np.uint64)).view(np.int64)
                ids = batch.column(0).slice(words.first_row, len(words))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(keys)], ["doc_id", "n_shingles", "set_key"])

    return run


def _listed_shingles(length: int, similarity: Fraction):
    """One row for each of the first shingles of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), fold_case=True):
                lists = [x[: _listed(len(x), similarity)] if len(x) else x for x in _shingle_sets(words, length)]
                ids = batch.column(0).slice(words.first_row, len(words)).to_numpy(zero_copy_only=False)
                ids = np.repeat(ids, [len(x) for x in lists])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(lists))], ["doc_id", "shingle"])

    return run


def _full_sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.remove_column(batch.schema.get_field_index("text"))
            for words in hashed_words(batch.column("text"), fold_case=True):
                own = rest.slice(words.first_row, len(words))
                sets = _list_array(list(_shingle_sets(words, length)))
                yield pa.RecordBatch.from_arrays([*own.columns, sets], [*own.schema.names, "shingles"])

    return run


def similar_groups(sets: list[np.ndarray], similarity: Fraction = SIMILARITY) -> np.ndarray:
    """Group sorted sets linked by their similarity; returns each set's group as an index.

    DivideSkip: of the inverted lists of a set's shingles the longest are left out of the
    merge, and only the candidates that the short ones bring up often enough are looked up
    in them. Candidates already known to be in the set's group need no look-up.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    owners = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate([sets[i] for i in order]) if len(sets) else np.zeros(0, np.int64)
    by_shingle = np.argsort(shingles, kind="stable")
    lists = owners[by_shingle]  # ascending inside each list, smaller sets first
    shingles = shingles[by_shingle]
    group = np.arange(len(sets))
    for query in range(1, len(sets)):
        own, size = sets[order[query]], int(sizes[query])
        smallest = np.searchsorted(sizes, _ceil(similarity * size))
        starts, ends = np.searchsorted(shingles, own), np.searchsorted(shingles, own, "right")
        if smallest == query or not size:
            continue
        lengths = ends - starts
        needed = _ceil(similarity * size)
        skipped = min(needed - 1, int(needed / (0.0085 * np.log2(lengths.max() + 1) + 1)))
        by_length = np.argsort(lengths, kind="stable")
        short, long = by_length[: size - skipped], by_length[size - skipped :]
        merged = np.concatenate([lists[starts[i] : ends[i]] for i in short if lengths[i] > 1] or [lists[:0]])
        merged = merged[(merged < query) & (merged >= smallest)]
        merged = merged[group[merged] != group[query]]
        found, counts = np.unique(merged, return_counts=True)
        found, counts = found[counts >= needed - skipped], counts[counts >= needed - skipped]
        for left, i in enumerate(long):
            if not len(found):
                break
            own_list = lists[starts[i] : ends[i]]
            counts = counts + (own_list[np.minimum(np.searchsorted(own_list, found), len(own_list) - 1)] == found)
            alive = counts + (skipped - left - 1) >= needed
            found, counts = found[alive], counts[alive]
        union = size + sizes[found] - counts
        linked = found[counts * similarity.denominator >= union * similarity.numerator]
        if len(linked):
            joined = np.isin(group, np.append(group[linked], group[query]))
            group[joined] = group[joined].min()
    result = np.empty(len(sets), np.int64)
    result[order] = order[group]
    return result


def _search(similarity: Fraction):
    def run(neighbourhood: pd.DataFrame) -> pd.DataFrame:
        ids = neighbourhood["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[similar_groups(list(neighbourhood["shingles"]), similarity)]})

    return run


def _neighbourhoods(texts: DataFrame, compared: DataFrame, classes: DataFrame, shingle_words: int, similarity: Fraction) -> DataFrame:
    """Where to look for partners: two classes that may be similar share at least one ``hood``.

    Returns ``doc_id`` (of a class), ``hood`` and ``shingles``, the size of all sets in the hood.
    """
    # Shingles in one list only can't lead to a partner. Copies list theirs more than once, so
    # what is left is counted again by class. Counts are written before each join back to them,
    # so that Spark can split it at a shingle that very many texts share.
    listed = texts.where("doc_id is not null").mapInArrow(
        _listed_shingles(shingle_words, similarity), "doc_id long, shingle long"
    )
    repeated = stored(listed.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle"))
    found = stored(
        listed.join(repeated, "shingle")
        .join(compared.select("doc_id", "set_key").distinct(), "doc_id")
        .select("set_key", "shingle")
        .distinct()
    )
    lists = stored(found.groupBy("shingle").agg(F.count("*").alias("lists"), F.min("set_key").alias("centre")).where("lists > 1"))
    # A set shares at least ``common`` listed shingles with any partner, so the two also meet
    # in one that is not among the ``common - 1`` most frequent.
    needed = f"(n_shingles * {similarity.numerator} + {similarity.denominator - 1}) div {similarity.denominator}"
    common = F.expr(f"cast(({needed}) div 10 + 1 as int)")
    meetings = stored(
        found.join(lists, "shingle")
        .groupBy("set_key")
        .agg(F.array_sort(F.collect_list(F.struct("lists", "shingle", "centre"))).alias("found"))
        .join(classes, "set_key")
        .where(F.size("found") >= common)
        .select("class_id", "n_shingles", F.explode(F.slice("found", F.lit(1), F.size("found") - common + 1)).alias("found"))
        .select(F.col("class_id").alias("doc_id"), "n_shingles", F.col("found.centre").alias("hood"))
        .distinct()
    )
    sizes = stored(meetings.groupBy("hood").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles")).where("sets > 1"))
    return meetings.join(sizes.drop("sets"), "hood").select("doc_id", "hood", "shingles")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: Fraction = SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``; other columns are ignored) by similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (the size of its set) and
    ``component_id``, the least ``doc_id`` that links lead to, itself included. Letters A-Z
    count as a-z. A text of fewer words than a shingle is one shingle as a whole; a null or
    empty one, or one of white space, has none and links with nothing. Rows that repeat a
    ``doc_id`` count as one document. A row without ``doc_id`` gets the component of the equal
    documents, or null.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(texts.mapInArrow(_set_keys(shingle_words), "doc_id long, n_shingles long, set_key long"))
    compared = rows.where("n_shingles > 0 and doc_id is not null")
    classes = compared.groupBy("set_key").agg(F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n_shingles"))

    members = (
        _neighbourhoods(texts, compared, classes, shingle_words, similarity)
        .withColumn("blocks", F.ceil(2 * F.col("shingles") / block_shingles))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("hood", "blocks", "block")).alias("hoods"))
    )
    sets = texts.join(members.hint("shuffle_hash"), "doc_id").select("doc_id", "hoods", "text")
    sets = (
        sets.mapInArrow(
            _full_sets(shingle_words),
            "doc_id long, hoods array<struct<hood: long, blocks: long, block: long>>, shingles array<long>",
        )
        .select("doc_id", "shingles", F.inline("hoods"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("blocks") - 1))))
    )
    links = (
        sets.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .groupBy("hood", "low", "high")
        .applyInPandas(_search(similarity), "a long, b long")
    )
    components = connected_components(links)

    groups = classes.join(components, F.col("class_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "class_id").alias("component_id")
    )
    return rows.join(groups, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
