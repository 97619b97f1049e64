"""The live jobs run over a stored topic log, which they read in place as a stream.

They show that the streaming form of a job gives what its backfill form gives. A job's
checkpoint and output are new folders below the session's checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.plans.duckdb_sql import NAMED_RECORDS_CTE
from keytally.session import new_folder
from keytally.sinks.folders import read_batches
from keytally.operators.batch_step import BatchStep, batch_summary
from keytally.operators.backlog import DEFAULT_BATCH_CAP
from keytally.sources.files import record_file_stream
from keytally.sources.tables import TOPIC_RECORDS, read_topic_records, table_path
from keytally.streaming.backlog import run_steps, start_capped_steps, store_batches
from keytally.streaming.jobs import start_count_job, start_tail_job


def _log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log as a stream, be the table one file or a folder; only a pattern may name a file."""
    return record_file_stream(spark, table_path(tables_dir, f"{{{TOPIC_RECORDS}}}"))


def stream_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's log line and position, written by the live tail job."""
    root = new_folder(spark, "tail")
    start_tail_job(
        _log_stream(spark, tables_dir), f"{root}/checkpoint", output_folder=f"{root}/log", with_position=True, available_now=True
    ).awaitTermination()
    return spark.read.parquet(f"{root}/log").select("topic", "partition", "offset", "line")


def stream_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per name from the messages that the live count job publishes; the log is one batch."""
    root = new_folder(spark, "counts")
    start_count_job(
        _log_stream(spark, tables_dir),
        f"{root}/checkpoint",
        on_malformed="drop",
        output_folder=f"{root}/messages",
        printer=lambda _: None,
        available_now=True,
    ).awaitTermination()
    body = F.from_json("value", "name string, total long, date_time string")
    return read_batches(spark, f"{root}/messages").select(
        F.col("batch_id").cast("long").alias("batch_id"), body["name"].alias("name"), body["total"].alias("total")
    )


STREAM_BATCH_COUNTS_SQL = f"""
WITH {NAMED_RECORDS_CTE.strip()}
SELECT 0::BIGINT AS batch_id, name, count(*) AS total
FROM named WHERE name IS NOT NULL GROUP BY name
"""


def batch_step_results(
    spark: SparkSession, tables_dir: str, step: BatchStep = batch_summary, batch_cap: int | None = DEFAULT_BATCH_CAP
) -> DataFrame:
    """A caller's step run by the live job on every micro-batch of the backlog, with its ``batch_index``.

    A batch takes at most ``batch_cap`` offsets of each partition; None lifts the cap.
    """
    log = read_topic_records(spark, tables_dir)
    batches = store_batches(log, new_folder(spark, "batches"), batch_cap)
    root = new_folder(spark, "steps")
    if log.isEmpty():  # a stream without batches has no result to take the columns from
        return run_steps(spark, batches, step, root)
    queries = start_capped_steps(spark, batches, step, f"{root}/checkpoint", f"{root}/results")
    try:
        for query in queries.values():
            query.awaitTermination()
    finally:
        for query in queries.values():  # after a failure the others would go on
            query.stop()
    results = reduce(DataFrame.unionByName, [read_batches(spark, folder).drop("batch_id") for folder in queries])
    return results.select("batch_index", *[c for c in results.columns if c != "batch_index"])
