"""SQL fragments shared by the DuckDB queries that state what each job returns.

DuckDB has no decoder that replaces invalid UTF-8, so ``DECODE_UTF8`` spells one out:
the bytes are written as hex, cut into tokens that are either a well-formed UTF-8 sequence,
the longest prefix of one that breaks off (a maximal subpart), or a single byte, and every
token that is not well formed becomes EF BF BD (U+FFFD). That is the replacement rule of
Spark's ``make_valid_utf8`` and of the JDK's decoder.
"""

from __future__ import annotations

# One continuation byte, as two hex digits.
_C = "[89AB][0-9A-F]"

# Well-formed UTF-8 sequences of four, three, two and one bytes (RFC 3629, table 3-7 of the
# Unicode standard), as upper-case hex.
_WELL_FORMED = "|".join(
    [
        f"F0[9AB][0-9A-F]{_C}{_C}",
        f"F[1-3]{_C}{_C}{_C}",
        f"F48[0-9A-F]{_C}{_C}",
        f"E0[AB][0-9A-F]{_C}",
        f"E[1-9A-CEF]{_C}{_C}",
        f"ED[89][0-9A-F]{_C}",
        f"(?:C[2-9A-F]|D[0-9A-F]){_C}",
        "[0-7][0-9A-F]",
    ]
)

# Prefixes of a well-formed sequence that break off before it is complete.
_BROKEN_OFF = "|".join(
    [
        f"F0[9AB][0-9A-F](?:{_C})?",
        f"F[1-3]{_C}(?:{_C})?",
        f"F48[0-9A-F](?:{_C})?",
        "E0[AB][0-9A-F]",
        f"E[1-9A-CEF]{_C}",
        "ED[89][0-9A-F]",
    ]
)

_TOKEN = f"{_WELL_FORMED}|{_BROKEN_OFF}|[0-9A-F]{{2}}"


def decode_utf8(blob_sql: str) -> str:
    """DuckDB expression decoding ``blob_sql`` with U+FFFD for invalid sequences."""
    repaired = (
        f"decode(unhex(array_to_string(list_transform(regexp_extract_all(hex({blob_sql}), '{_TOKEN}'), "
        f"lambda t: CASE WHEN regexp_full_match(t, '{_WELL_FORMED}') THEN t ELSE 'EFBFBD' END), '')))"
    )
    return (
        f"(CASE WHEN {blob_sql} IS NULL THEN NULL "
        f"WHEN try(decode({blob_sql})) IS NOT NULL THEN decode({blob_sql}) "
        f"ELSE {repaired} END)"
    )


def name_field(text_sql: str) -> str:
    """DuckDB expression for field 1 of a comma-separated line, trailing empty fields dropped."""
    return f"string_split(rtrim({text_sql}, ','), ',')[2]"


def batch_end_us(ts_sql: str, interval_us: int) -> str:
    """DuckDB expression for the epoch microseconds of the end of the batch holding ``ts``."""
    us = f"epoch_us({ts_sql})"
    return f"({us} - ((({us}) % {interval_us}) + {interval_us}) % {interval_us} + {interval_us})"


def stamp_text(us_sql: str) -> str:
    """DuckDB expression formatting epoch microseconds as UTC ``yyyy-MM-dd HH:mm:ss``."""
    return f"strftime(make_timestamp({us_sql}), '%Y-%m-%d %H:%M:%S')"


def count_json(name_sql: str, total_sql: str, date_time_sql: str) -> str:
    """DuckDB expression for the compact JSON message body of a count record."""
    return f"to_json({{name: {name_sql}, total: {total_sql}, date_time: {date_time_sql}}})::VARCHAR"


# Every record of the stored log with its decoded value and name.
NAMED_RECORDS_CTE = f"""
named AS (
  SELECT topic, "partition", "offset", "timestamp", text, {name_field('text')} AS name
  FROM (SELECT topic, "partition", "offset", "timestamp", {decode_utf8('value')} AS text
        FROM topic_records)
)"""
