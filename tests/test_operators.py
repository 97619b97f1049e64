"""Operators without a SQL statement of their result, checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keytally.operators import backlog, counts, positions, preview, records
from keytally.operators.ordering import with_global_index
from keytally.schema import OFFSET_COMMITS_SCHEMA, RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

from tests.conftest import as_multiset


def _record(topic, partition, offset, value, key=b"cam-1", seconds=0):
    return (key, value, topic, partition, offset, T0 + dt.timedelta(seconds=seconds), 0)


def test_offset_ranks_match_brute_force_with_copies_and_a_hot_partition(spark):
    rng = random.Random(3)
    rows = []
    for topic, partition, n in [("a", 0, 900), ("a", 1, 40), ("b", 0, 5)]:
        offsets = sorted(rng.sample(range(10_000, 60_000), n))
        for off in offsets:
            copies = 1 + (rng.random() < 0.2) + (rng.random() < 0.05)
            rows += [(topic, partition, off)] * copies
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    # Narrow buckets force many buckets per partition, so the prefix sums are exercised.
    ranked = backlog.offset_ranks(df, bucket_bits=6).collect()
    distinct = {}
    for topic, partition, off in set(rows):
        distinct.setdefault((topic, partition), []).append(off)
    expected = Counter()
    for topic, partition, off in rows:
        expected[(topic, partition, off, sorted(distinct[(topic, partition)]).index(off))] += 1
    assert Counter((r.topic, r.partition, r.offset, r.rank) for r in ranked) == expected


def test_capped_batches_count_copies_and_drop_malformed_after_batching(spark):
    rows = [_record("t", 0, 100 + i, f"x,{'A' if i % 2 else 'B'}".encode()) for i in range(7)]
    rows.append(_record("t", 0, 101, b"x,A"))  # a redelivered copy of offset 101
    rows.append(_record("t", 0, 107, b"bad"))  # malformed, still takes rank 7
    rows.append(_record("t", 0, 108, b"x,A"))
    rows.append(_record("t", 1, 5, b"x,B"))
    named = records.with_names(spark.createDataFrame(rows, RECORD_SCHEMA))
    got = {(r.batch_index, r.name): r.total for r in backlog.capped_batch_counts(named, batch_cap=3).collect()}
    # Partition 0 ranks offsets 100..108 as 0..8 in batches of three: {100 B, 101 A twice,
    # 102 B}, {103 A, 104 B, 105 A}, {106 B, 107 malformed, 108 A}; partition 1 adds a B to batch 0.
    assert got == {(0, "B"): 3, (0, "A"): 2, (1, "A"): 2, (1, "B"): 1, (2, "B"): 1, (2, "A"): 1}


def test_global_index_matches_sorted_order_with_shared_times(spark):
    rng = random.Random(5)
    times = [T0 + dt.timedelta(seconds=rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(500)]
    rows = [(f"p/{rng.random():.12f}", t) for t, _ in zip(times, range(500))]
    df = spark.createDataFrame(rows, "path string, modified timestamp")
    got = with_global_index(df, ["modified", "path"], "i", num_partitions=7).collect()
    expected = {path: i for i, (path, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r.path: r.i for r in got} == expected


def _commit(group, partition, offset, seconds):
    return (group, "t", partition, offset, T0 + dt.timedelta(seconds=seconds), None)


COMMITS = [
    _commit("g", 0, 10, 1),
    _commit("g", 0, 10, 1),  # repeated row
    _commit("g", 0, 7, 5),  # a rewind after a replay is the latest
    _commit("g", 0, 9, 5),  # same time, larger offset wins
    _commit("g", 1, -1, 9),  # invalid, ignored
    _commit("g", 1, 3, 2),
    _commit("h", 2, -1, 1),  # a group with only invalid commits has no position
]


def test_latest_positions_and_incremental_merge_in_any_order(spark):
    whole = positions.latest_positions(spark.createDataFrame(COMMITS, OFFSET_COMMITS_SCHEMA))
    expected = {("g", "t", 0, 9), ("g", "t", 1, 3)}
    assert {(r.group_id, r.topic, r.partition, r.committed_offset) for r in whole.collect()} == expected
    rng = random.Random(11)
    for _ in range(3):
        shuffled = COMMITS[:]
        rng.shuffle(shuffled)
        cut = rng.randrange(1, len(shuffled))
        first = positions.latest_positions(spark.createDataFrame(shuffled[:cut], OFFSET_COMMITS_SCHEMA))
        merged = positions.merge_positions(first, spark.createDataFrame(shuffled[cut:], OFFSET_COMMITS_SCHEMA))
        assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


def test_lag_and_restart_reads(spark):
    recs = spark.createDataFrame(
        [_record("t", 0, o, b"x,A") for o in (5, 6, 7, 8, 9)] + [_record("t", 1, 1, b"x,B"), _record("t", 3, 4, b"x,C")],
        RECORD_SCHEMA,
    )
    latest = positions.latest_positions(spark.createDataFrame(COMMITS + [_commit("g", 2, 4, 1)], OFFSET_COMMITS_SCHEMA))
    lag = {(r.partition, r.end_offset, r.lag) for r in positions.consumer_lag(latest, positions.end_offsets(recs)).collect()}
    assert lag == {(0, 10, 1), (1, 2, -1), (2, None, None)}
    start = positions.group_positions(latest, "g")
    read = positions.records_from_positions(recs, start)
    assert sorted((r.partition, r.offset) for r in read.collect()) == [(0, 9)]


def test_top_per_batch_breaks_ties_by_name_and_keeps_small_batches(spark):
    rows = [("b1", f"n{i:02d}", 5) for i in range(12)] + [("b1", "top", 9), ("b2", "only", 1)]
    df = spark.createDataFrame(rows, "batch string, name string, total long")
    got = sorted((r.batch, r.name) for r in preview.top_per_batch(df, ["batch"], n=10).collect())
    assert got == sorted([("b1", "top")] + [("b1", f"n{i:02d}") for i in range(9)] + [("b2", "only")])
    ranked = preview.top_names(df.select("name", "total"), n=3).collect()
    assert [(r.rank, r.name) for r in ranked] == [(1, "top"), (2, "n00"), (3, "n01")]


def test_malformed_policy_fail_stops_and_drop_keeps_the_rest(spark):
    df = records.with_names(spark.createDataFrame([_record("t", 0, 1, b"x,A"), _record("t", 0, 2, b"bad")], RECORD_SCHEMA))
    assert [r.name for r in records.apply_malformed_policy(df, "drop").collect()] == ["A"]
    with pytest.raises(Exception, match="malformed record"):
        records.apply_malformed_policy(df, "fail").collect()
    with pytest.raises(ValueError):
        records.apply_malformed_policy(df, "ignore")


def test_invalid_utf8_gives_a_row_per_bad_column(spark):
    # Keys and values with deliberately broken UTF-8, made up for the test.
    rows = [
        _record("t", 0, 1, b"x,\xffA", key=b"k\xfe"),
        _record("t", 0, 2, b"x,A", key=None),
        _record("t", 0, 3, None, key=b"\xc3("),
    ]
    got = records.invalid_utf8_records(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("t", 0, 1, "key", "k�"),
        ("t", 0, 1, "value", "x,�A"),
        ("t", 0, 3, "key", "�("),
    ]


def test_redelivered_copies_count_once(spark):
    rows = [_record("t", 0, 1, b"x,A")] * 3 + [_record("t", 0, 2, b"x,A"), _record("t", 1, 1, b"x,A")]
    named = records.with_names(spark.createDataFrame(rows, RECORD_SCHEMA))
    once = counts.drop_redelivered(named, keep=["timestamp", "name"])
    assert counts.batch_counts(once).collect()[0].total == 3
    assert counts.batch_counts(named).collect()[0].total == 5
    assert once.where(F.col("name").isNull()).count() == 0


def test_quarantine_table_holds_the_malformed_records(spark, tmp_path):
    from keytally.sinks.quarantine import write_quarantine

    # Records with deliberately malformed values, made up for the test.
    rows = [_record("t", 0, 1, b"x,A"), _record("t", 0, 2, None), _record("t", 0, 3, b"x,"), _record("t", 0, 4, b"x,,y")]
    path = f"{tmp_path}/quarantine"
    assert write_quarantine(spark.createDataFrame(rows, RECORD_SCHEMA), path) == 2
    assert write_quarantine(spark.createDataFrame(rows, RECORD_SCHEMA), f"{path}-more") == 2
    assert write_quarantine(spark.createDataFrame(rows, RECORD_SCHEMA), f"{path}-more", mode="append") == 2
    got = sorted((r.offset, r.value, r.reason) for r in spark.read.parquet(path).collect())
    assert got == [(2, None, "null_value"), (3, "x,", "missing_field")]


def test_checked_join_falls_back_to_a_shuffle_join_above_the_bound(spark):
    from keytally.operators.joins import join_checked_small

    big = spark.createDataFrame([(k % 3, k) for k in range(30)], "key int, v int")
    small = spark.createDataFrame([(0, "a"), (2, "c")], "key int, tag string")
    broadcast = join_checked_small(big, small, "key")
    shuffled = join_checked_small(big, small, "key", max_rows=1)
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, broadcast.collect()))
    assert shuffled.count() == 20


def test_preview_text_layout():
    text = preview.preview_text(1541761500000, [("Toyota", 2), ("Honda", 1)], more=True)
    assert text == "\n".join(["-" * 43, "Time: 1541761500000 ms", "-" * 43, "(Toyota,2)", "(Honda,1)", "..."]) + "\n\n"


def test_every_job_runs_on_empty_tables(spark, tmp_path):
    from keytally.plans.catalog import JOBS
    from keytally.schema import LANDED_FILES_SCHEMA, LANDED_LINES_SCHEMA, RECORD_WITH_HEADERS_SCHEMA

    tables = {
        "topic_records": RECORD_WITH_HEADERS_SCHEMA,
        "landed_files": LANDED_FILES_SCHEMA,
        "landed_lines": LANDED_LINES_SCHEMA,
        "offset_commits": OFFSET_COMMITS_SCHEMA,
    }
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for name, job in sorted(JOBS.items()):
        assert job(spark, str(tmp_path)).count() == 0, name


def test_outputs_given_by_the_caller_are_never_replaced(spark, data_root, tmp_path):
    from keytally.__main__ import main
    from keytally.sinks.quarantine import write_quarantine

    out = f"{tmp_path}/top"
    assert main(["run", "top_names", f"{data_root}/sf0.001", out]) == 0
    with pytest.raises(Exception, match="already exists"):
        main(["run", "top_names", f"{data_root}/sf0.001", out])
    recs = spark.createDataFrame([_record("t", 0, 1, b"bad")], RECORD_SCHEMA)
    assert write_quarantine(recs, f"{tmp_path}/q") == 1
    with pytest.raises(Exception, match="already exists"):
        write_quarantine(recs, f"{tmp_path}/q")


def test_pairs_keep_key_and_value_and_empty_messages_are_skipped(spark):
    from keytally.operators.messages import skip_empty_messages
    from keytally.operators.records import record_pairs

    rows = spark.createDataFrame([(b"k", b"v"), (None, b""), (b"k", None), (b"k", b" ")], "key binary, value binary")
    pairs = record_pairs(rows)
    assert as_multiset(pairs.collect()) == as_multiset([("k", "v"), (None, ""), ("k", None), ("k", " ")])
    assert as_multiset(skip_empty_messages(pairs).collect()) == as_multiset([("k", "v"), ("k", " ")])
