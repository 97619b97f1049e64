"""Streaming jobs on small folders the tests build, one file per batch."""

from __future__ import annotations

import datetime as dt
import os
import threading

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from keytally.operators.batch_step import batch_summary
from keytally.plans.live_log import batch_step_results
from keytally.sinks import positions as position_table
from keytally.sinks.versions import versions
from keytally.sources.files import record_file_stream
from keytally.streaming import jobs
from keytally.streaming.resume import run_restart

T0 = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)

RECORD_ARROW = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)

# Lines of each batch file, in the order the stream picks them up; "bad" is a malformed line
# made up for the test.
BATCHES = [
    ["t,Toyota", "t,Honda", "t,Toyota"],
    ["t,Toyota", "t,Ford"],
    [],
    ["bad"],
]


def _touch(path: str, order: int) -> None:
    stamp = 1_700_000_000 + order
    os.utime(path, (stamp, stamp))


def _write_text(folder: str, order: int, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/part-{order:03d}.txt"
    with open(path, "w", encoding="utf-8") as out:
        out.write("".join(line + "\n" for line in lines))
    _touch(path, order)


def _write_records(folder: str, order: int, lines: list[str], partition: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    rows = {
        "key": [b"cam-1"] * len(lines),
        "value": [line.encode() for line in lines],
        "topic": ["gate"] * len(lines),
        "partition": [partition] * len(lines),
        "offset": [order * 100 + i for i in range(len(lines))],
        "timestamp": [T0] * len(lines),
        "timestampType": [0] * len(lines),
    }
    path = f"{folder}/part-{order:03d}.parquet"
    pq.write_table(pa.table(rows, schema=RECORD_ARROW), path)
    _touch(path, order)


def test_count_job_fails_on_a_malformed_record_by_default(spark, tmp_path):
    source = f"{tmp_path}/records"
    _write_records(source, 0, ["t,Toyota", "bad"])
    stream = record_file_stream(spark, source)
    query = jobs.start_count_job(stream, f"{tmp_path}/ckpt", printer=lambda _: None, available_now=True)
    with pytest.raises(StreamingQueryException, match="no name field"):
        query.awaitTermination()


def test_tail_jobs_log_every_record_and_line(spark, tmp_path):
    source, out = f"{tmp_path}/records", f"{tmp_path}/out"
    _write_records(source, 0, ["t,Toyota", "", "no comma"])
    stream = record_file_stream(spark, source)
    jobs.start_tail_job(stream, f"{tmp_path}/ckpt", output_folder=out, available_now=True).awaitTermination()
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == ["kafka: ", "kafka: no comma", "kafka: t,Toyota"]

    stream = record_file_stream(spark, source)
    out3 = f"{tmp_path}/out3"
    jobs.start_tail_job(stream, f"{tmp_path}/ckpt3", output_folder=out3, with_position=True, available_now=True).awaitTermination()
    rows = sorted(tuple(r) for r in spark.read.parquet(out3).collect())
    assert rows == [("gate", 0, 0, "kafka: t,Toyota"), ("gate", 0, 1, "kafka: "), ("gate", 0, 2, "kafka: no comma")]

    landing, out2 = f"{tmp_path}/landing", f"{tmp_path}/out2"
    _write_text(landing, 0, ["\ufeffcaptured_at,make", "", "t,Kia"])
    jobs.start_landing_tail_job(spark, landing, f"{tmp_path}/ckpt2", output_folder=out2, available_now=True).awaitTermination()
    got = sorted(r.value for r in spark.read.text(out2).collect())
    # Spark's line reader drops a byte-order mark at the very start of a file.
    assert got == ["kafka: ", "kafka: captured_at,make", "kafka: t,Kia"]


def test_restart_counts_from_stored_positions_then_commits(spark, tmp_path):
    source = f"{tmp_path}/records"
    _write_records(source, 0, ["t,A", "t,B", "t,A"], partition=0)  # offsets 0..2
    _write_records(source, 1, ["t,C", "bad"], partition=1)  # offsets 100..101
    _write_records(source, 2, ["t,D"], partition=2)  # no stored position: starts at the end
    all_records = spark.read.parquet(source)
    root = f"{tmp_path}/positions"
    commits = spark.createDataFrame(
        [("g", "gate", 0, 1, T0), ("g", "gate", 1, 100, T0), ("other", "gate", 2, 0, T0)],
        "group_id string, topic string, partition int, committed_offset long, commit_time timestamp",
    )
    assert position_table.store_commits(spark, root, commits) == 1

    first = run_restart(spark, all_records, root, "g", f"{tmp_path}/out1", commit_time=T0 + dt.timedelta(hours=1))
    assert sorted(map(tuple, first.collect())) == [("A", 1), ("B", 1), ("C", 1)]
    stored = position_table.read_positions(spark, root)
    assert sorted((r.group_id, r.partition, r.committed_offset) for r in stored.collect()) == [
        ("g", 0, 3), ("g", 1, 102), ("other", 2, 0),
    ]

    again = run_restart(spark, all_records, root, "g", f"{tmp_path}/out2", commit_time=T0 + dt.timedelta(hours=2))
    assert again.count() == 0
    assert versions(spark, root) == (3, 3)


def test_a_restart_repeated_after_a_crash_loses_nothing(spark, tmp_path, monkeypatch):
    source, root = f"{tmp_path}/records", f"{tmp_path}/positions"
    _write_records(source, 0, ["t,A", "t,B"], partition=0)
    commits = spark.createDataFrame(
        [("g", "gate", 0, 0, T0)],
        "group_id string, topic string, partition int, committed_offset long, commit_time timestamp",
    )
    position_table.store_commits(spark, root, commits)

    def crash(*_):
        raise RuntimeError("stopped before the positions were stored")

    with monkeypatch.context() as patch:
        patch.setattr(position_table, "store_commits", crash)
        with pytest.raises(RuntimeError, match="stopped before"):
            run_restart(spark, spark.read.parquet(source), root, "g", f"{tmp_path}/out1")
    _write_records(source, 1, ["t,C", "t,D"], partition=0)  # the log grows before the next try
    runs = [run_restart(spark, spark.read.parquet(source), root, "g", f"{tmp_path}/out{n}") for n in (1, 2)]
    assert [sorted(map(tuple, run.collect())) for run in runs] == [[("A", 1), ("B", 1)], [("C", 1), ("D", 1)]]


def test_positions_can_be_stored_after_a_failed_write(spark, tmp_path):
    root = f"{tmp_path}/positions"
    schema = "group_id string, topic string, partition int, committed_offset long, commit_time timestamp"
    assert position_table.store_commits(spark, root, spark.createDataFrame([("g", "t", 0, 1, T0)], schema)) == 1
    (tmp_path / "positions" / "version=00000002").mkdir()  # what a failed write leaves
    later = spark.createDataFrame([("g", "t", 0, 5, T0 + dt.timedelta(hours=1))], schema)
    assert position_table.store_commits(spark, root, later) == 3
    assert [r.committed_offset for r in position_table.read_positions(spark, root).collect()] == [5]


def test_a_new_checkpoint_on_a_used_folder_is_refused(spark, tmp_path):
    source, out = f"{tmp_path}/records", f"{tmp_path}/out"
    _write_records(source, 0, ["t,A"])

    def run(checkpoint):
        stream = record_file_stream(spark, source, topics="gate")
        jobs.start_count_job(stream, checkpoint, output_folder=out, available_now=True).awaitTermination()

    run(f"{tmp_path}/first")
    run(f"{tmp_path}/first")  # a restart has nothing new to read
    with pytest.raises(StreamingQueryException, match="new output folder"):
        run(f"{tmp_path}/second")


def test_stop_gracefully_waits_for_the_running_batch(spark, tmp_path):
    source, out = f"{tmp_path}/records", f"{tmp_path}/out"
    _write_records(source, 0, ["t,A", "t,B"])
    stream = record_file_stream(spark, source)
    query = jobs.start_tail_job(stream, f"{tmp_path}/ckpt", output_folder=out, interval=1)
    query.processAllAvailable()
    assert jobs.stop_gracefully(query, timeout_seconds=30) is True
    assert not query.isActive
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["kafka: t,A", "kafka: t,B"]


def test_custom_step_on_a_stored_log_groups_by_batch(spark, data_root):
    from pyspark.sql import functions as F

    from keytally.plans.stored_log import custom_batch_step

    def records_per_batch(batch):
        return batch.groupBy("date_time").agg(F.count(F.lit(1)).alias("n"))

    result = custom_batch_step(spark, f"{data_root}/sf0.001", step=records_per_batch)
    assert result.agg(F.sum("n")).first()[0] == spark.read.parquet(f"{data_root}/sf0.001/topic_records.parquet").count()


def test_custom_step_on_a_stored_log_runs_once_per_batch(spark, data_root, tmp_path):
    from keytally.plans.stored_log import custom_batch_step

    def count_batch(batch):
        return batch.groupBy().count()

    rows = custom_batch_step(spark, f"{data_root}/sf0.001", step=count_batch, batch_cap=400).collect()
    assert sorted(row.batch_index for row in rows) == [0, 1, 2]
    assert sum(row["count"] for row in rows) == 4644
    pq.write_table(pq.read_table(f"{data_root}/sf0.001/topic_records.parquet").slice(0, 0), f"{tmp_path}/topic_records.parquet")
    assert custom_batch_step(spark, str(tmp_path)).count() == 0


def test_positions_job_merges_commit_files_as_they_arrive(spark, tmp_path):
    from keytally.schema import OFFSET_COMMITS_SCHEMA

    arrow = pa.schema(
        [("group_id", pa.string()), ("topic", pa.string()), ("partition", pa.int32()),
         ("committed_offset", pa.int64()), ("commit_time", pa.timestamp("us", tz="UTC")), ("metadata", pa.string())]
    )
    source, root = f"{tmp_path}/commits", f"{tmp_path}/positions"
    os.makedirs(source)
    arrivals = [
        [("g", "gate", 0, 10, T0), ("g", "gate", 1, 5, T0)],
        [("g", "gate", 0, 7, T0 + dt.timedelta(minutes=1)), ("g", "gate", 1, -1, T0 + dt.timedelta(minutes=2))],
        [("g", "gate", 0, 3, T0 - dt.timedelta(minutes=1))],  # an older commit arriving late changes nothing
    ]
    for order, rows in enumerate(arrivals):
        table = pa.table({name: [r[i] if i < 5 else None for r in rows] for i, name in enumerate(arrow.names)}, schema=arrow)
        pq.write_table(table, f"{source}/part-{order}.parquet")
        _touch(f"{source}/part-{order}.parquet", order)
    stream = spark.readStream.schema(OFFSET_COMMITS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    jobs.start_positions_job(stream, root, f"{tmp_path}/ckpt", available_now=True).awaitTermination()
    stored = position_table.read_positions(spark, root)
    assert sorted((r.partition, r.committed_offset) for r in stored.collect()) == [(0, 7), (1, 5)]
    assert versions(spark, root) == (3, 3)


def test_backlog_steps_run_side_by_side(spark, tmp_path):
    _write_records(str(tmp_path / "topic_records.parquet"), 0, ["t,Toyota"] * 5)
    together = threading.Barrier(2, timeout=60)

    def step(batch):
        together.wait()  # breaks unless the other batch's step starts meanwhile
        return batch_summary(batch)

    found = batch_step_results(spark, str(tmp_path), step, batch_cap=3)
    assert sorted((r.batch_index, r.records) for r in found.collect()) == [(0, 3), (1, 2)]
