"""A stored log read as the live job reads a backlog: batch by batch under the intake cap.

Spark's file source can limit how many files a batch takes, but not how many records of each
partition. So the log is written once in batches, one file each; a stream that takes one file
at a time then gets exactly what the cap allows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytally.functions.batches import stamp_text
from keytally.functions.text import decode_utf8
from keytally.operators.backlog import DEFAULT_BATCH_CAP, with_batch_index
from keytally.operators.batch_step import BatchStep
from keytally.operators.records import POSITION
from keytally.schema import RECORD_SCHEMA
from keytally.sources.files import record_file_stream
from keytally.streaming.jobs import start_batch_step_job

# Backlog batches whose steps run at the same time.
SIDE_BY_SIDE = 8

_BATCH_SCHEMA = "batch_index long, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RECORD_SCHEMA)


def store_batches(records: DataFrame, folder: str, batch_cap: int | None = DEFAULT_BATCH_CAP) -> str:
    """Write ``records`` to ``folder``, one file per batch of at most ``batch_cap`` offsets per partition."""
    batched = with_batch_index(records.select(*RECORD_SCHEMA.names), batch_cap)
    # The column is kept in the files, where a stream finds it; the folders are for looking up one batch.
    placed = batched.withColumn("batch", F.col("batch_index"))
    placed.repartition("batch").write.partitionBy("batch").parquet(folder)
    return folder


def start_capped_steps(
    spark: SparkSession, batches: str, step: BatchStep, checkpoint_location: str, output_folder: str
) -> dict[str, StreamingQuery]:
    """Stream stored batches one by one through a caller's step; each result keeps its ``batch_index``.

    Most of a small batch's time is spent on starting it, so the batches are shared out by their
    last digit to streams that run side by side. Returns each stream by the folder of its results.
    """

    def indexed(batch: DataFrame) -> DataFrame:
        index = batch.select("batch_index").first()[0]
        return step(batch.drop("batch_index")).withColumn("batch_index", F.lit(index).cast("long"))

    schema = RECORD_SCHEMA.__class__([*RECORD_SCHEMA.fields]).add("batch_index", "long")
    last = spark.read.schema(_BATCH_SCHEMA).parquet(batches).agg(F.max("batch_index")).first()[0] or 0
    queries = {}
    for digit in range(min(last, 9) + 1):
        ends = f"[{digit}_]" if digit == 0 else digit  # records without an offset are in a folder that ends with _
        stream = record_file_stream(spark, f"{batches}/batch=*{ends}", max_files_per_trigger=1, schema=schema)
        results = f"{output_folder}/{digit}"
        queries[results] = start_batch_step_job(
            stream, indexed, f"{checkpoint_location}/{digit}", results, available_now=True, keep=("batch_index",)
        )
    return queries


def run_steps(spark: SparkSession, batches: str, step: BatchStep, output_folder: str) -> DataFrame:
    """A caller's step called on every stored batch by itself, :data:`SIDE_BY_SIDE` of them at a time.

    Each result is written on its own, as the live job does, and read back with its ``batch_index``.
    """
    stored = spark.read.schema(_BATCH_SCHEMA).parquet(batches)
    ran = F.unix_micros(F.lit(datetime.now(timezone.utc)))

    def result(batch: DataFrame) -> DataFrame:
        decoded = batch.select(
            *POSITION, "timestamp", decode_utf8("key").alias("key"), decode_utf8("value").alias("value")
        )
        return step(decoded.withColumn("batch_end", ran).withColumn("date_time", stamp_text(ran)))

    def run(index: int) -> None:
        batch = spark.read.schema(_BATCH_SCHEMA).parquet(f"{batches}/batch={index}")
        result(batch).write.parquet(f"{output_folder}/batch_index={index}")

    last = stored.agg(F.max("batch_index")).first()[0]
    if last is None:  # no batch, but the columns of a result
        found = result(stored).limit(0).withColumn("batch_index", F.lit(0))
    else:
        with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
            list(pool.map(inheritable_thread_target(spark)(run), range(last + 1)))
        found = spark.read.parquet(output_folder)
    return found.select(F.col("batch_index").cast("long").alias("batch_index"), *found.drop("batch_index").columns)
