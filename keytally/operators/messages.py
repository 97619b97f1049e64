"""Turning count records into publishable messages: JSON body, key, emptiness check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.batches import epoch_millis_text
from keytally.functions.json import (
    count_message_json,
    has_control_character,
    html_safe_json,
    needs_html_escaping,
)


def with_message_body(counts: DataFrame, html_safe: bool = False) -> DataFrame:
    """Add ``value``: the JSON message body of each count record.

    The plain body escapes only quote, backslash and control characters; ``html_safe``
    also escapes ``< > & = '`` and U+2028, U+2029. Stamps and totals never hold those, so
    the re-escaping runs only for the few names that do, after one pattern test on the name.
    """
    body = count_message_json("name", "total", "date_time")
    if html_safe:
        name = F.col("name")
        safe = html_safe_json(body, has_control_character(name))
        body = F.when(needs_html_escaping(name), safe).otherwise(body)
    return counts.withColumn("value", body)


def keyed_messages(counts: DataFrame, batch_end_col: str = "batch_end", keyless: bool = False) -> DataFrame:
    """Messages ``key, value`` for count records that still carry their batch end.

    The key is the batch end in epoch milliseconds as decimal text, so every message of a
    batch shares it; ``keyless`` sends no key at all, which spreads a batch with many names
    over all partitions of the output topic instead of one.

    A count body always starts with ``{"name":``, so none is empty and
    :func:`skip_empty_messages` has nothing to remove here; leaving it out keeps Spark from
    encoding every body twice, once for the test and once for the output.
    """
    body = count_message_json("name", "total", "date_time")
    key = F.lit(None).cast("string") if keyless else epoch_millis_text(batch_end_col)
    return counts.select(key.alias("key"), body.alias("value"))


def skip_empty_messages(messages: DataFrame) -> DataFrame:
    """Leave out messages whose value is null or empty; nothing is sent for them.

    White space is not empty. Use it before publishing values that may be empty, such as
    raw record values.
    """
    return messages.where(F.col("value") != F.lit(""))
