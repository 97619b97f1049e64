"""Keeping only the newest message of every key, the way a compacted topic does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.text import decode_utf8
from keytally.operators.joins import join_checked_small
from keytally.operators.records import POSITION

MESSAGE = [*POSITION, "key", "value"]


def newest_per_key(records: DataFrame) -> DataFrame:
    """The record with the largest offset for every topic, partition and non-null key.

    Keys compare as bytes. A null value stays in the result as the mark of a deleted key, so
    that the result can be merged with records read later, or earlier ones read late. Only
    offsets and keys are aggregated, within each task first; values are fetched afterwards
    for the offsets that stay, so a key with very many records moves none of their values.
    """
    keyed = records.where(F.col("key").isNotNull()).select(*MESSAGE)
    newest = keyed.groupBy("topic", "partition", "key").agg(F.max("offset").alias("offset")).select(*POSITION)
    return join_checked_small(keyed, newest, on=POSITION, how="left_semi").dropDuplicates(POSITION)


def live_messages(newest: DataFrame) -> DataFrame:
    """``topic, partition, offset, key, value`` as text, without the deleted keys."""
    kept = newest.where(F.col("value").isNotNull())
    return kept.select(*POSITION, decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))
