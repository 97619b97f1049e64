"""Column expressions over record text: decoding bytes and pulling out the name field.

Every function here returns a ``Column`` built from built-in Spark expressions, so it runs
inside whole-stage code generation on the executors; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keytally.defaults import DEFAULT_DELIMITER, DEFAULT_FIELD_INDEX, DEFAULT_LOG_PREFIX
from keytally.functions.columns import as_column

# Reasons attached to records that carry no name.
REASON_NULL_VALUE = "null_value"
REASON_MISSING_FIELD = "missing_field"


def decode_utf8(col: str | Column) -> Column:
    """Decode bytes as UTF-8 text the way a string deserializer of the message bus does.

    Each invalid byte sequence becomes U+FFFD, valid text is kept byte for byte, the empty
    byte string becomes the empty string and null stays null.
    """
    return F.make_valid_utf8(as_column(col).cast("string"))


def is_valid_utf8_bytes(col: str | Column) -> Column:
    """True when the bytes are valid UTF-8, null when they are null."""
    return F.is_valid_utf8(as_column(col).cast("string"))


def _check_delimiter(delimiter: str) -> None:
    if len(delimiter) != 1:
        raise ValueError(f"delimiter must be one character, got {delimiter!r}")


def name_field(
    text: str | Column,
    delimiter: str = DEFAULT_DELIMITER,
    index: int = DEFAULT_FIELD_INDEX,
) -> Column:
    """Field ``index`` (0-based, at least 1) of a delimited line, or null when the line has none.

    The line is split at every delimiter and trailing empty fields are dropped, exactly like
    Java's ``String.split``: ``"t,,x"`` has the empty name, while ``"t,"``, ``"t,,"`` and
    ``","`` have no field 1. The field is returned as is, with no trimming, case folding or
    quote handling.

    Instead of materialising the split array (payloads may carry kilobytes of free text), the
    trailing delimiters are trimmed and the field is cut out with ``substring_index``: after
    the trim, field ``index`` exists exactly when the line still holds ``index`` delimiters.
    """
    _check_delimiter(delimiter)
    if index < 1:
        raise ValueError("index must be 1 or more")
    line = as_column(text)
    # Trimming scans the whole line, so it only runs when there is something to trim.
    trimmed = F.when(line.endswith(delimiter), F.rtrim(line, F.lit(delimiter))).otherwise(line)
    if index == 1:
        has_field = F.locate(delimiter, trimmed) > 0
    else:
        before = F.substring_index(trimmed, delimiter, index)
        has_field = F.octet_length(before) < F.octet_length(trimmed)
    field = F.substring_index(F.substring_index(trimmed, delimiter, index + 1), delimiter, -1)
    return F.when(has_field, field)


def capture_time(text: str | Column, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """The time in the first field of a line as a UTC wall clock, or null when it holds none.

    The field must be exactly ``yyyy-MM-dd HH:mm:ss`` in ASCII digits and name a real date
    and time; other spellings, quotes and blanks around it don't count.
    """
    _check_delimiter(delimiter)
    field = F.substring_index(as_column(text), delimiter, 1)
    exact = field.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(exact, field).try_cast("timestamp_ntz")


def malformed_reason(text: str | Column, name: str | Column) -> Column:
    """Why a record has no name: ``null_value``, ``missing_field``, or null when it has one."""
    return (
        F.when(as_column(text).isNull(), F.lit(REASON_NULL_VALUE))
        .when(as_column(name).isNull(), F.lit(REASON_MISSING_FIELD))
    )


def log_line(text: str | Column, prefix: str = DEFAULT_LOG_PREFIX) -> Column:
    """``prefix`` followed by the text, or by ``null`` when the text is null."""
    return F.concat(F.lit(prefix), F.coalesce(as_column(text), F.lit("null")))
