from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from keytally.functions.batches import interval_micros
from keytally.functions.json import count_message_json, html_safe_json
from keytally.operators import counts, messages, records
from keytally.schema import RECORD_SCHEMA


def _records(spark, rows):
    """Records in the message-bus schema from (timestamp, value) pairs."""
    data = [
        (b"cam", value.encode() if value is not None else None, "t", 0, i, ts, 0)
        for i, (ts, value) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def _utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


BOUNDARY_ROWS = [
    (_utc(2018, 11, 9, 11, 4, 31), "2018-11-09 11:04:45,Toyota"),
    (_utc(2018, 11, 9, 11, 4, 45), "2018-11-09 11:04:45,Toyota"),
    (_utc(2018, 11, 9, 11, 4, 59, 999000), "2018-11-09 11:04:45,Honda"),
    (_utc(2018, 11, 9, 11, 5, 0), "2018-11-09 11:04:45,Toyota"),
    (_utc(2018, 11, 9, 11, 5, 10), "2018-11-09 11:04:45,Ford"),
    (_utc(2018, 11, 9, 11, 6, 5), "2018-11-09 11:04:45,A&B"),
    (_utc(1969, 12, 31, 23, 59, 59, 999000), "t,Early"),
]


def test_batch_boundaries_keys_and_pre_epoch(spark):
    named = records.with_names(_records(spark, BOUNDARY_ROWS))
    per_batch = counts.batch_counts(named, keep_batch_end=True)
    got = {(r.name, r.total, r.date_time) for r in per_batch.collect()}
    assert got == {
        ("Honda", 1, "2018-11-09 11:05:00"),
        ("Toyota", 2, "2018-11-09 11:05:00"),
        ("Ford", 1, "2018-11-09 11:05:30"),
        ("Toyota", 1, "2018-11-09 11:05:30"),
        ("A&B", 1, "2018-11-09 11:06:30"),
        ("Early", 1, "1970-01-01 00:00:00"),
    }
    keyed = {r.key for r in messages.keyed_messages(per_batch).collect()}
    assert keyed == {"1541761500000", "1541761530000", "1541761590000", "0"}


def test_stamps_do_not_depend_on_session_zone(spark):
    # 02:30 on 2026-03-08 is a wall-clock time that New York skips for daylight saving.
    rows = BOUNDARY_ROWS[:3] + [(_utc(2026, 3, 8, 2, 29, 50), "t,Gap")]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        named = records.with_names(_records(spark, rows))
        stamps = {r.date_time for r in counts.batch_counts(named).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert stamps == {"2018-11-09 11:05:00", "2026-03-08 02:30:00"}


def test_wall_clock_timestamps_are_read_as_utc(spark):
    rows = [
        (dt.datetime(2018, 11, 9, 11, 4, 59), "t,Honda"),
        (dt.datetime(1969, 12, 31, 23, 59, 59, 500000), "t,Early"),
        (dt.datetime(2026, 3, 8, 2, 30, 5), "t,Gap"),  # skipped by daylight saving in New York
    ]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, text string")
    named = df.withColumn("name", F.substring_index("text", ",", -1))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {(r.name, r.date_time) for r in counts.batch_counts(named).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {("Honda", "2018-11-09 11:05:00"), ("Early", "1970-01-01 00:00:00"), ("Gap", "2026-03-08 02:30:30")}


def test_interval_parsing():
    assert interval_micros("30 seconds") == 30_000_000
    assert interval_micros("1 hour") == 3_600_000_000
    assert interval_micros("1 day") == 86_400_000_000
    assert interval_micros(dt.timedelta(minutes=2)) == 120_000_000
    assert interval_micros(5) == 5_000_000
    for bad in ("0 seconds", "soon", -1):
        with pytest.raises(ValueError):
            interval_micros(bad)


# Names with quotes, backslashes, HTML-sensitive and control characters, made up for the test.
JSON_CASES = [
    ("Toyota", '{"name":"Toyota","total":2,"date_time":"2018-11-09 11:05:00"}', None),
    ("A&B", '{"name":"A&B","total":2,"date_time":"2018-11-09 11:05:00"}',
     '{"name":"A\\u0026B","total":2,"date_time":"2018-11-09 11:05:00"}'),
    ('a"b\\c', '{"name":"a\\"b\\\\c","total":2,"date_time":"2018-11-09 11:05:00"}', None),
    ("Škoda", '{"name":"Škoda","total":2,"date_time":"2018-11-09 11:05:00"}', None),
    ("", '{"name":"","total":2,"date_time":"2018-11-09 11:05:00"}', None),
    ("<x='y'>", None, '{"name":"\\u003cx\\u003d\\u0027y\\u0027\\u003e","total":2,"date_time":"2018-11-09 11:05:00"}'),
    ("tab\there", '{"name":"tab\\there","total":2,"date_time":"2018-11-09 11:05:00"}', None),
    ("\x1f\u2028", None, '{"name":"\\u001f\\u2028","total":2,"date_time":"2018-11-09 11:05:00"}'),
    ("\\u001F", None, '{"name":"\\\\u001F","total":2,"date_time":"2018-11-09 11:05:00"}'),
    ("a\u2029b", '{"name":"a\u2029b","total":2,"date_time":"2018-11-09 11:05:00"}',
     '{"name":"a\\u2029b","total":2,"date_time":"2018-11-09 11:05:00"}'),
]


def test_json_bodies(spark):
    df = spark.createDataFrame([(n, 2, "2018-11-09 11:05:00") for n, _, _ in JSON_CASES], "name string, total long, date_time string")
    out = messages.with_message_body(df).withColumnRenamed("value", "plain")
    out = out.withColumn("safe", html_safe_json(count_message_json()))
    gated = messages.with_message_body(df.withColumn("value", F.lit(None)), html_safe=True)
    out = out.join(gated.select("name", F.col("value").alias("gated")), "name")
    got = {r.name: (r.plain, r.safe) for r in out.collect()}
    assert all(r.safe == r.gated for r in out.collect())
    for name, plain, safe in JSON_CASES:
        if plain is not None:
            assert got[name][0] == plain
        if safe is not None:
            assert got[name][1] == safe
        parsed = json.loads(got[name][1])
        assert parsed == {"name": name, "total": 2, "date_time": "2018-11-09 11:05:00"}
        assert json.loads(got[name][0]) == parsed


def test_json_round_trip_with_from_json(spark):
    df = spark.createDataFrame([(n, 7, "d") for n, _, _ in JSON_CASES], "name string, total long, date_time string")
    body = messages.with_message_body(df, html_safe=True)
    parsed = body.select(F.from_json("value", "name string, total long, date_time string").alias("p"))
    assert sorted(r.p.name for r in parsed.collect()) == sorted(n for n, _, _ in JSON_CASES)
