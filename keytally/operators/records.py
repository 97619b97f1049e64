"""Record-level steps: decode bytes, keep values, extract names, handle malformed records.

Every step is a narrow ``DataFrame -> DataFrame`` projection or filter over the record
schema, so the same code serves a live stream, a file stream and a stored table, and
Catalyst fuses it into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.defaults import DEFAULT_LOG_PREFIX
from keytally.functions.text import (
    DEFAULT_DELIMITER,
    DEFAULT_FIELD_INDEX,
    decode_utf8,
    is_valid_utf8_bytes,
    log_line,
    malformed_reason,
    name_field,
)

POSITION = ["topic", "partition", "offset"]

ON_MALFORMED_FAIL = "fail"
ON_MALFORMED_DROP = "drop"


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, keeping each record's position in the log."""
    return records.select(
        *POSITION,
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )


def record_values(records: DataFrame) -> DataFrame:
    """Only the decoded message value of every record."""
    return records.select(decode_utf8("value").alias("value"))


def record_pairs(records: DataFrame) -> DataFrame:
    """Decoded key and value of every record."""
    return records.select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))


def with_names(
    records: DataFrame,
    delimiter: str = DEFAULT_DELIMITER,
    index: int = DEFAULT_FIELD_INDEX,
    text_col: str = "text",
) -> DataFrame:
    """Add the decoded value as ``text`` and its name field as ``name`` (null when malformed)."""
    text = decode_utf8("value")
    return records.withColumn(text_col, text).withColumn(
        "name", name_field(F.col(text_col), delimiter, index)
    )


def extract_names(records: DataFrame, delimiter: str = DEFAULT_DELIMITER, index: int = DEFAULT_FIELD_INDEX) -> DataFrame:
    """Position and name of every well-formed record; malformed records are left out."""
    named = records.select(*POSITION, name_field(decode_utf8("value"), delimiter, index).alias("name"))
    return named.where(F.col("name").isNotNull())


def quarantine_malformed(
    records: DataFrame, delimiter: str = DEFAULT_DELIMITER, index: int = DEFAULT_FIELD_INDEX
) -> DataFrame:
    """Every record without a name field, with its decoded value and the reason.

    ``reason`` is ``null_value`` for a null value and ``missing_field`` otherwise. Together
    with :func:`extract_names` this splits the log into two disjoint parts.
    """
    decoded = records.select(*POSITION, decode_utf8("value").alias("value"))
    reason = malformed_reason(F.col("value"), name_field(F.col("value"), delimiter, index))
    return decoded.withColumn("reason", reason).where(F.col("reason").isNotNull())


def non_empty_messages(records: DataFrame) -> DataFrame:
    """Records whose decoded value may be sent as a message: neither null nor empty.

    White space is not empty, and values without a name field still qualify. Decoding
    keeps null as null and never turns non-empty bytes into empty text (an invalid sequence
    becomes U+FFFD), so the test runs on the byte length before anything is decoded.
    """
    sendable = records.where(F.octet_length("value") > 0)
    return sendable.select(*POSITION, decode_utf8("value").alias("value"))


def invalid_utf8_records(records: DataFrame) -> DataFrame:
    """One row per record and column (``key`` or ``value``) whose bytes are not valid UTF-8.

    ``text`` is what the bytes decode to with U+FFFD for invalid sequences. Valid and null
    columns give no row; a record bad in both columns gives two. The cheap validity test runs
    first, so only bad records are unpivoted.
    """
    key_bad = ~is_valid_utf8_bytes("key")
    value_bad = ~is_valid_utf8_bytes("value")
    suspects = records.select(*POSITION, "key", "value").where(key_bad | value_bad)
    unpivoted = suspects.select(
        *POSITION,
        F.explode(
            F.array(
                F.struct(F.lit("key").alias("field"), F.col("key").alias("bytes")),
                F.struct(F.lit("value").alias("field"), F.col("value").alias("bytes")),
            )
        ).alias("cell"),
    )
    return unpivoted.where(~is_valid_utf8_bytes("cell.bytes")).select(
        *POSITION, F.col("cell.field").alias("field"), decode_utf8("cell.bytes").alias("text")
    )


def apply_malformed_policy(named: DataFrame, on_malformed: str = ON_MALFORMED_FAIL) -> DataFrame:
    """Keep the records that have a name, deciding what happens to the others.

    ``fail`` stops the job at the first malformed record, as the counting service does by
    default; ``drop`` leaves malformed records out so that a checkpointed stream does not hit
    the same bad record after every restart.
    """
    if on_malformed == ON_MALFORMED_DROP:
        return named.where(F.col("name").isNotNull())
    if on_malformed == ON_MALFORMED_FAIL:
        checked = F.coalesce(
            F.col("name"),
            F.raise_error(F.lit("malformed record: the value has no name field")).cast("string"),
        )
        return named.withColumn("name", checked)
    raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")


def record_log_lines(records: DataFrame, prefix: str = DEFAULT_LOG_PREFIX) -> DataFrame:
    """Position and ``prefix + value`` of every record; a null value logs as ``null``."""
    return records.select(*POSITION, log_line(decode_utf8("value"), prefix).alias("line"))
