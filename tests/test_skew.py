"""Hot keys: one name, one partition, one batch and one group of copies each hold a third of
the rows. The operators must stay exact; every result is checked against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from keytally.operators import backlog, counts, positions, preview, records
from keytally.schema import OFFSET_COMMITS_SCHEMA, RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
N = 3000


def _batch_end(ts: dt.datetime) -> int:
    us = (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return us - us % 30_000_000 + 30_000_000


@pytest.fixture(scope="module")
def skewed():
    # A made-up log: a hot name, a hot partition, a hot batch and one record delivered N/3 times.
    rng = random.Random(17)
    rows = []
    for i in range(N):
        name = "Hot" if i % 3 == 0 else f"n{rng.randrange(40)}"
        partition = 0 if i % 3 == 1 else rng.randrange(1, 6)
        seconds = 5 if i % 3 == 2 else rng.randrange(0, 3600)
        value = f"t,{name}" if rng.random() > 0.05 else "malformed"
        rows.append((b"k", value.encode(), "gate", partition, 10_000 + i, T0 + dt.timedelta(seconds=seconds), 0))
    copied = (b"k", b"t,Copied", "gate", 7, 5, T0, 0)
    rows += [copied] * (N // 3)
    return rows


def _named(spark, rows):
    return records.with_names(spark.createDataFrame(rows, RECORD_SCHEMA))


def _name(value: bytes | None):
    if value is None:
        return None
    parts = value.decode().split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts[1] if len(parts) > 1 else None


def test_batch_counts_and_previews_under_skew(spark, skewed):
    expected = Counter((_batch_end(ts), _name(v)) for _, v, _, _, _, ts, _ in skewed if _name(v) is not None)
    got = counts.batch_counts(_named(spark, skewed), keep_batch_end=True).collect()
    assert {(r.batch_end, r.name): r.total for r in got} == dict(expected)

    per_batch = defaultdict(list)
    for (end, name), total in expected.items():
        per_batch[end].append((-total, name))
    want = {(end, name) for end, items in per_batch.items() for _, name in sorted(items)[:10]}
    top = preview.top_per_batch(counts.batch_counts(_named(spark, skewed), keep_batch_end=True), ["batch_end"])
    assert {(r.batch_end, r.name) for r in top.collect()} == want


def test_redelivered_copies_under_skew(spark, skewed):
    distinct = {(t, p, o): (_batch_end(ts), _name(v)) for _, v, t, p, o, ts, _ in skewed}
    expected = Counter(key for key in distinct.values() if key[1] is not None)
    folded = counts.drop_redelivered(counts.with_batch_end(_named(spark, skewed)), keep=["batch_end", "name"])
    got = counts.count_names(folded, by=["batch_end"]).collect()
    assert {(r.batch_end, r.name): r.total for r in got} == dict(expected)
    per_partition = {(r.topic, r.partition): (r.records, r.distinct_records, r.copies)
                     for r in counts.redelivered_by_partition(spark.createDataFrame(skewed, RECORD_SCHEMA)).collect()}
    assert per_partition[("gate", 7)] == (N // 3, 1, N // 3 - 1)


def test_capped_batches_under_skew(spark, skewed):
    offsets = defaultdict(set)
    for _, _, t, p, o, _, _ in skewed:
        offsets[(t, p)].add(o)
    ranks = {key: {o: i for i, o in enumerate(sorted(offs))} for key, offs in offsets.items()}
    expected = Counter(
        (ranks[(t, p)][o] // 50, _name(v)) for _, v, t, p, o, _, _ in skewed if _name(v) is not None
    )
    got = backlog.capped_batch_counts(_named(spark, skewed), batch_cap=50, bucket_bits=5).collect()
    assert {(r.batch_index, r.name): r.total for r in got} == dict(expected)


def test_positions_under_a_hot_group_partition(spark):
    # A made-up commit history where one group and partition holds a third of the commits.
    rng = random.Random(5)
    rows = [("hot", "gate", 0, rng.randrange(-1, 10_000), T0 + dt.timedelta(seconds=rng.randrange(500)), None)
            for _ in range(1000)]
    rows += [("g", "gate", p, rng.randrange(0, 100), T0 + dt.timedelta(seconds=rng.randrange(50)), None)
             for p in range(1, 5) for _ in range(500)]
    best = {}
    for g, t, p, off, ts, _ in rows:
        if off >= 0 and ((g, t, p) not in best or (ts, off) > best[(g, t, p)]):
            best[(g, t, p)] = (ts, off)
    got = positions.latest_positions(spark.createDataFrame(rows, OFFSET_COMMITS_SCHEMA)).collect()
    assert {(r.group_id, r.topic, r.partition): r.committed_offset for r in got} == {k: v[1] for k, v in best.items()}
