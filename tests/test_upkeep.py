"""Stored tables kept from the record stream: pieces, repeats and failures leave the same table."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from keytally.functions.batches import interval_micros
from keytally.operators import offsets, positions
from keytally.operators.compaction import live_messages
from keytally.operators.counts import batch_counts
from keytally.operators.records import with_names
from keytally.plans import stored_log
from keytally.schema import RECORD_SCHEMA, RECORD_WITH_HEADERS_SCHEMA
from keytally.sinks.archive import archive_records, read_archive
from keytally.sinks.newest import read_newest, store_newest
from keytally.sinks.totals import add_counts, read_totals
from keytally.sources.files import record_file_stream
from keytally.streaming import jobs
from tests.conftest import as_multiset

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def _records(spark, rows, headers=False):
    """Made-up records from ``(partition, offset, seconds after T0, key, value)``."""
    schema = RECORD_WITH_HEADERS_SCHEMA if headers else RECORD_SCHEMA
    made = []
    for partition, offset, seconds, key, value in rows:
        row = (key, value, "gate", partition, offset, (T0 + dt.timedelta(seconds=seconds)).replace(tzinfo=dt.timezone.utc), 0)
        made.append((*row, [("trace", b"\xff"), ("a", None)] if offset % 2 else ([] if offset % 4 else None)) if headers else row)
    return spark.createDataFrame(made, schema)


# Made up for the test, among them a malformed value.
LOG = [
    (0, 1, 0, b"a", b"t,X"), (0, 2, 5, b"a", b"t,X"), (0, 3, 40, b"b", b"t,Y"), (0, 4, 41, None, b"t,X"),
    (0, 5, 90_000, b"a", None), (1, 1, 10, b"a", b"t,X"), (1, 2, 45, b"", b"t,X"), (1, 3, 46, b"b", b""),
    (1, 4, -5_000, b"A", b"t,Y"), (1, 4, -5_000, b"A", b"t,Y"), (1, 9, 47, b"b", b"bad"),
]


def _pieces():
    return [LOG[:4], LOG[4:7], LOG[7:]]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_totals_do_not_depend_on_the_order_of_reading(spark, tmp_path, order):
    root = f"{tmp_path}/totals"
    for update, piece in enumerate(order):
        counts = batch_counts(with_names(_records(spark, _pieces()[piece])), keep_batch_end=True)
        assert add_counts(counts, root, update)
        assert not add_counts(counts, root, update)  # the same update again
    assert sorted(map(tuple, read_totals(spark, root).collect())) == [
        ("X", 5, "2026-03-02 10:01:00", 3, "2026-03-02 10:00:30"),
        ("Y", 3, "2026-03-02 10:01:00", 2, "2026-03-02 08:37:00"),
    ]
    with pytest.raises(ValueError):
        add_counts(counts, root, -1)


def test_an_update_that_failed_between_its_two_tables_counts_once(spark, tmp_path, monkeypatch):
    from keytally.sinks import totals

    root = f"{tmp_path}/totals"
    counts = batch_counts(with_names(_records(spark, LOG)), keep_batch_end=True)

    def fail(*_):
        raise OSError("no space left")

    with monkeypatch.context() as broken:
        broken.setattr(totals, "write_batch", fail)
        with pytest.raises(OSError):
            add_counts(counts, root, 0)
    assert read_totals(spark, root).count() == 0
    add_counts(counts, root, 0)
    assert {r.name: (r.total, r.peak_total) for r in read_totals(spark, root).collect()} == {"X": (5, 3), "Y": (3, 2)}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 0, 1, 2, 0)])
def test_a_deleted_key_never_comes_back(spark, tmp_path, order):
    root = f"{tmp_path}/newest"
    for piece in order:
        store_newest(spark, root, _records(spark, _pieces()[piece]))
    assert sorted(map(tuple, live_messages(read_newest(spark, root)).collect())) == [
        ("gate", 0, 3, "b", "t,Y"), ("gate", 1, 1, "a", "t,X"), ("gate", 1, 2, "", "t,X"),
        ("gate", 1, 4, "A", "t,Y"), ("gate", 1, 9, "b", "bad"),
    ]


def test_overlapping_pieces_give_one_archive_that_other_jobs_read(spark, tmp_path, data_root):
    whole, pieces = f"{tmp_path}/whole", f"{tmp_path}/pieces/topic_records.parquet"
    archive_records(_records(spark, LOG, headers=True), whole)
    for rows in (LOG[5:], LOG[2:8], LOG[:4], LOG):
        archive_records(_records(spark, rows, headers=True), pieces)
    expected = as_multiset(read_archive(spark, whole).collect())
    assert as_multiset(read_archive(spark, pieces).collect()) == expected
    assert sum(expected.values()) == 10
    assert {row[0] for row in expected} == {"2026-03-02", "2026-03-03"}

    counted = {(r.name, r.total) for r in stored_log.count_by_name(spark, f"{tmp_path}/pieces").collect()}
    assert counted == {("X", 5), ("Y", 2)}
    out = f"{tmp_path}/log"
    jobs.start_tail_job(
        record_file_stream(spark, pieces), f"{tmp_path}/ckpt", output_folder=out, with_position=True, available_now=True
    ).awaitTermination()
    assert spark.read.parquet(out).count() == 10


def test_counts_from_an_archive_count_redelivered_records_once(spark, tmp_path, data_root):
    tables = f"{data_root}/odd"
    archive_records(spark.read.parquet(f"{tables}/topic_records.parquet"), f"{tmp_path}/topic_records.parquet")
    assert as_multiset(stored_log.batch_counts(spark, str(tmp_path)).collect()) == as_multiset(
        stored_log.exactly_once_batch_counts(spark, tables).collect()
    )


def test_jobs_keep_the_tables_current_from_a_stream(spark, tmp_path):
    source = f"{tmp_path}/source"
    for piece in _pieces():
        _records(spark, piece, headers=True).coalesce(1).write.mode("append").parquet(source)

    def stream():
        return record_file_stream(spark, source, max_files_per_trigger=1, schema=RECORD_WITH_HEADERS_SCHEMA)

    for start, name in ((jobs.start_totals_job, "totals"), (jobs.start_newest_job, "newest"), (jobs.start_archive_job, "archive")):
        start(stream(), f"{tmp_path}/{name}", f"{tmp_path}/{name}-ckpt", available_now=True).awaitTermination()
    assert read_archive(spark, f"{tmp_path}/archive").count() == 10
    assert live_messages(read_newest(spark, f"{tmp_path}/newest")).count() == 5
    # The totals belong to the streaming query, whose id their folders carry.
    assert {r.name: r.total for r in read_totals(spark, f"{tmp_path}/totals").collect()} == {"X": 5, "Y": 3}


def test_gaps_and_ranges_are_found_across_buckets(spark):
    held = [*range(5, 9), 9, 9, 12, 13, 40, 41, 90]
    log = _records(spark, [(0, offset, 0, None, None) for offset in held] + [(1, 7, 0, None, None)])
    expected = [("gate", 0, 10, 11, 2), ("gate", 0, 14, 39, 26), ("gate", 0, 42, 89, 48)]
    for bits in (1, 3, 20):
        assert sorted(map(tuple, offsets.missing_offsets(log, bits).collect())) == expected
        bounds = spark.createDataFrame([("gate", 0, b) for b in range(0, 100, 7)] + [("none", 0, 3)], "topic string, partition int, bound long")
        for row in offsets.offsets_below(log, bounds, bits).collect():
            assert row.below == (len({o for o in held if o < row.bound}) if row.topic == "gate" else 0)


def test_every_move_back_is_a_rewind_of_its_own(spark):
    day = interval_micros("1 day") // 1_000_000
    commits = [(10, 0), (10, 0), (4, 5), (6, 5), (8, day), (-1, day + 1), (2, 3 * day), (2, 3 * day + 1), (9, 4 * day)]
    rows = [("g", "gate", 0, offset, T0 + dt.timedelta(seconds=seconds)) for offset, seconds in commits]
    table = spark.createDataFrame(rows, "group_id string, topic string, partition int, committed_offset long, commit_time timestamp")
    log = _records(spark, [(0, offset, 0, None, None) for offset in (1, 2, 2, 3, 7, 9, 10)])
    found = positions.rewound_reads(table, log).select("from_offset", "to_offset", "records").collect()
    assert sorted(map(tuple, found)) == [(2, 8, 3), (6, 10, 2)]
