from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from keytally.functions.text import decode_utf8, log_line, malformed_reason, name_field


def java_split_field(line: str | None, index: int = 1, delimiter: str = ","):
    """Model of ``line.split(delimiter)[index]`` in Java: trailing empty fields are dropped."""
    if line is None:
        return None
    parts = line.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts[index] if len(parts) > index else None


NAME_CASES = [
    ("t,Toyota", "Toyota"),
    (",Toyota", "Toyota"),
    ("t,Toyota,red", "Toyota"),
    ("t,Toyota,", "Toyota"),
    ("t, Toyota", " Toyota"),
    ("t,Toyota\r", "Toyota\r"),
    ('t,"A,B"', '"A'),
    ("t,,x", ""),
    ("t,\n", "\n"),
    ("t,", None),
    ("t,,", None),
    (",", None),
    ("t", None),
    ("", None),
    (None, None),
    ("t;x", None),
    ("x", None),
    (" ", None),
    ("\ufeffcaptured_at,make", "make"),
]


def _names(spark, values, **kwargs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", name_field(F.col("v"), **kwargs).alias("n")).collect()
    return [r.n for r in sorted(rows, key=lambda r: r.i)]


def test_name_field_edge_cases(spark):
    values = [v for v, _ in NAME_CASES]
    assert _names(spark, values) == [n for _, n in NAME_CASES]


def test_name_field_matches_java_split_on_every_short_string(spark):
    alphabet = [",", "a", " ", "\n"]
    values = ["".join(p) for k in range(6) for p in itertools.product(alphabet, repeat=k)]
    assert _names(spark, values) == [java_split_field(v) for v in values]


def test_name_field_other_index_and_delimiter(spark):
    values = ["a;b;c", "a;b;", "a;;c;", "a", "a;b;c;d;"]
    assert _names(spark, values, delimiter=";", index=2) == [java_split_field(v, 2, ";") for v in values]


def test_name_field_rejects_bad_parameters():
    with pytest.raises(ValueError):
        name_field("v", delimiter=",,")
    with pytest.raises(ValueError):
        name_field("v", index=0)


def test_decode_replaces_invalid_bytes(spark):
    # Deliberately broken UTF-8, made up for the test.
    samples = [b"A\xffB", b"", None, "Škoda速风".encode(), b"Ve\xc3(", b"\xe2\x82B", b"\xed\xa0\x80x"]
    df = spark.createDataFrame([(i, bytearray(b) if b is not None else None) for i, b in enumerate(samples)], "i int, b binary")
    rows = sorted(df.select("i", decode_utf8("b").alias("t")).collect(), key=lambda r: r.i)
    expected = [b.decode("utf-8", "replace") if b is not None else None for b in samples]
    assert [r.t for r in rows] == expected
    assert rows[0].t == "A�B"


def test_log_line_and_reason(spark):
    df = spark.createDataFrame([(None,), ("",), ("t,x",), ("t",)], "v string")
    out = df.select(
        log_line(F.col("v")).alias("line"),
        malformed_reason(F.col("v"), name_field(F.col("v"))).alias("reason"),
    ).collect()
    assert [r.line for r in out] == ["kafka: null", "kafka: ", "kafka: t,x", "kafka: t"]
    assert [r.reason for r in out] == ["null_value", "missing_field", None, "missing_field"]
