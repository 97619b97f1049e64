"""Column expressions that encode count records as JSON message bodies.

The body is compact JSON with the fields ``name``, ``total`` and ``date_time`` in that
order, ``total`` a bare integer, for example
``{"name":"A&B","total":2,"date_time":"2026-03-02 11:05:00"}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keytally.functions.columns import as_column

# Characters that the HTML-safe encoding writes as escapes, with their escapes: the set a
# Java JSON writer escapes when HTML escaping is on, spelled with lower-case hex.
HTML_SAFE_ESCAPES = [
    ("<", "\\u003c"),
    (">", "\\u003e"),
    ("&", "\\u0026"),
    ("=", "\\u003d"),
    ("'", "\\u0027"),
    ("\u2028", "\\u2028"),
    ("\u2029", "\\u2029"),
]

# Control characters that have no short escape and whose hex code holds a letter. Spark's
# JSON writer spells these with upper-case hex digits; the HTML-safe encoding wants
# lower case.
_UPPER_HEX_CONTROLS = ["000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F"]

# An escape is real when an even number of backslashes stands before it; an odd number
# means its backslash is itself escaped text.
_REAL_ESCAPE = r"(?<!\\)((?:\\\\)*)\\u"


def count_message_json(
    name: str | Column = "name",
    total: str | Column = "total",
    date_time: str | Column = "date_time",
) -> Column:
    """Compact JSON escaping only quote, backslash and control characters."""
    return F.to_json(
        F.struct(
            as_column(name).alias("name"),
            as_column(total).cast("long").alias("total"),
            as_column(date_time).alias("date_time"),
        )
    )


def html_safe_json(plain_json: str | Column, contains_control: Column | None = None) -> Column:
    """Re-escape a plain JSON body so that it is safe to embed in HTML.

    ``< > & = '`` and U+2028, U+2029 can only occur inside JSON strings, so they are
    replaced in the text as a whole. Control-character escapes are turned to lower-case
    hex; that slower regular-expression pass only runs on rows where ``contains_control``
    is true (every row when it is not given).
    """
    out = as_column(plain_json)
    for char, escape in HTML_SAFE_ESCAPES:
        out = F.replace(out, F.lit(char), F.lit(escape))
    lowered = out
    for code in _UPPER_HEX_CONTROLS:
        lowered = F.regexp_replace(lowered, _REAL_ESCAPE + code, "$1\\\\u" + code.lower())
    if contains_control is None:
        return lowered
    return F.when(contains_control, lowered).otherwise(out)


def has_control_character(text: str | Column) -> Column:
    """True when the text holds a character below U+0020."""
    return as_column(text).rlike("[\\x00-\\x1f]")


def needs_html_escaping(text: str | Column) -> Column:
    """True when the text holds a character the HTML-safe encoding escapes differently.

    Those are ``< > & = '``, U+2028, U+2029 and the control characters; text without any of
    them encodes the same in both forms.
    """
    chars = "".join(char for char, _ in HTML_SAFE_ESCAPES)
    return as_column(text).rlike("[" + chars + "\\x00-\\x1f]")
