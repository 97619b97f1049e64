"""Exact duplicates, found by naming blocks of text.

Texts are compared without white space. Each is cut into blocks of a fixed size; equal
blocks get one integer name. Adjacent names are paired and the pairs named in turn, until
one name stands for the whole text. Two texts share it only if they are equal: names are
given to the blocks themselves, never to hashes of them.

Only texts that could have a copy, because another one has the same length and checksum,
need names. Equal blocks are folded where they are read, so that a text with very many copies
is sent only a few times. Every step is a built-in DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.llm.storage import stored
from keytally.operators.joins import DEFAULT_MAX_BROADCAST_ROWS

BLOCK_CHARS = 4096
_PLACE = ["size", "mark", "block"]


def _checksum(content: str) -> Column:
    return F.xxhash64(content)


def _named(parts: DataFrame, content: list[str]) -> DataFrame:
    """Name each part after the least document that holds the same content at the same place."""
    place = [*_PLACE, *content]
    names = stored(parts.groupBy(*place).agg(F.min("key").alias("name")))
    return parts.join(names, place).select("key", *_PLACE, "name")


def _named_blocks(blocks: DataFrame) -> DataFrame:
    """Name blocks of text.

    Names are given to the texts themselves. A block then finds its name by its checksum, or by
    its text where different texts share that.
    """
    blocks = blocks.withColumn("checksum", _checksum("content"))
    place = [*_PLACE, "checksum"]
    contents = blocks.groupBy(*place, "content").agg(F.min("key").alias("name"))
    names = stored(contents.groupBy(*place).agg(F.count("*").alias("contents"), F.min("name").alias("name")))
    named = blocks.join(names.where("contents = 1"), place).select("key", *_PLACE, "name")
    clashing = names.where("contents > 1").select(place)
    return named if clashing.isEmpty() else named.union(_named(blocks.join(clashing, place), ["content"]))


def exact_duplicates(documents: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Find the rows of ``documents`` (``doc_id``, ``text``; other columns are ignored) with equal texts.

    Returns one row per input row: ``doc_id``, ``keep_id`` (of equal texts the row with the
    most code points stays, then the one with the least ``doc_id``), ``group_size``, ``kept``
    and ``text_sha256`` of the text without white space. A null text counts as an empty one,
    so all empty texts are equal. Rows that repeat both ``doc_id`` and text are equal rows of
    one document and are all marked as kept. A null ``doc_id`` comes after all others.
    """
    last = F.lit(2**63 - 1)
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), last).alias("key"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
        F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", "").alias("normal"),
    ).withColumns({"size": F.length("normal"), "mark": F.xxhash64("normal")})

    rows = stored(texts.select("doc_id", "key", "n_chars", "size", "mark", F.sha2("normal", 256).alias("text_sha256")))
    alike = stored(rows.groupBy("size", "mark").count().where("count > 1").select("size", "mark"))
    if alike.count() <= DEFAULT_MAX_BROADCAST_ROWS:  # otherwise all texts get names
        texts = texts.join(F.broadcast(alike), ["size", "mark"])
    blocks = texts.select(
        "key", "size", "mark", F.posexplode(F.expr(f"regexp_extract_all(normal, '(?s).{{1,{block_chars}}}', 0)")).alias("block", "content")
    )
    empty = rows.where("size = 0").select("key", "size", "mark", F.lit(0).alias("block"), F.lit(0).cast("long").alias("name"))
    names = stored(_named_blocks(blocks).union(empty).distinct())
    longest, width = names.agg(F.max("size")).first()[0] or 0, block_chars
    finished = names.where(F.col("size") <= width)
    while longest > width:
        pairs = names.where(F.col("size") > width).groupBy("key", "size", "mark", F.expr("block div 2").cast("int").alias("block")).agg(
            F.max(F.expr("if(block % 2 = 0, name, null)")).alias("left"),
            F.coalesce(F.max(F.expr("if(block % 2 = 1, name, null)")), F.lit(-1)).alias("right"),
        )
        names, width = stored(_named(pairs, ["left", "right"])), 2 * width
        finished = finished.union(names.where(F.col("size") <= width))

    named = rows.join(finished.select("key", "size", "mark", "name"), ["key", "size", "mark"], "left")
    identity = ["size", "mark", "name"]
    # Written first, so that Spark can split the join back at a group with very many copies.
    groups = stored(
        named.where("name is not null")
        .groupBy(*identity)
        .agg(F.count("*").alias("group_size"), F.min(F.struct((-F.col("n_chars")).alias("shortness"), "key", "doc_id")).alias("best"))
    )
    return named.join(groups, identity, "left").select(
        "doc_id",
        F.expr("if(name is null, doc_id, best.doc_id)").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.expr("name is null or best.key = key").alias("kept"),
        "text_sha256",
    )
