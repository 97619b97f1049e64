"""The service's jobs as Structured Streaming queries.

Every job takes a streaming DataFrame (from :mod:`keytally.sources.kafka` or
:mod:`keytally.sources.files`), a checkpoint location and its outputs, and returns the
running ``StreamingQuery``. The checkpoint keeps the read position: a restart resumes from
it, and a batch that did not finish runs again with the same input and stamp. Batches fire
every ``interval`` of processing time, or, with ``available_now``, back to back until the
input present at start is read (for backfills and tests).

Counts restart in every batch: they are computed inside ``foreachBatch`` on the batch's
own rows, so no state is kept between batches.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keytally.defaults import DEFAULT_DELIMITER, DEFAULT_FIELD_INDEX, DEFAULT_INTERVAL, DEFAULT_LOG_PREFIX
from keytally.functions.batches import interval_micros
from keytally.functions.text import decode_utf8, log_line, name_field
from keytally.operators.batch_step import BatchStep
from keytally.operators.preview import DEFAULT_PREVIEW_SIZE
from keytally.operators.counts import batch_counts
from keytally.operators.records import ON_MALFORMED_DROP, ON_MALFORMED_FAIL, POSITION, with_names
from keytally.sinks.archive import archive_records
from keytally.sinks.newest import store_newest
from keytally.sinks.positions import store_commits
from keytally.sinks.totals import add_counts
from keytally.sources.files import landing_text_stream
from keytally.streaming.handlers import (
    BatchReport,
    BatchStepHandler,
    CountBatchHandler,
    FileCountBatchHandler,
    Publisher,
    Reporter,
    folder_reporter,
)


def _trigger(
    writer: DataStreamWriter, interval: str | int | _dt.timedelta | None, available_now: bool
) -> DataStreamWriter:
    if available_now:
        return writer.trigger(availableNow=True)
    if interval is None:
        return writer
    seconds = interval_micros(interval) / 1_000_000
    return writer.trigger(processingTime=f"{seconds:g} seconds")


def _reporters(spark: SparkSession, report: Reporter | None, metrics_folder: str | None) -> Reporter:
    """The caller's reporter, the metrics folder, both, or neither."""
    targets = [report] if report else []
    if metrics_folder:
        targets.append(folder_reporter(spark, metrics_folder))

    def fan_out(batch_report: BatchReport) -> None:
        for target in targets:
            target(batch_report)

    return fan_out


def _stamped(stream: DataFrame) -> DataFrame:
    """Add ``batch_time``; Spark fixes it per micro-batch and keeps it across a replay."""
    return stream.withColumn("batch_time", F.current_timestamp())


def count_input(
    records: DataFrame,
    delimiter: str = DEFAULT_DELIMITER,
    index: int = DEFAULT_FIELD_INDEX,
    keep_records: bool = False,
) -> DataFrame:
    """``batch_time, name`` of each record of a record stream; name is null when malformed.

    ``keep_records`` also keeps each record's position and decoded ``value``, for setting
    malformed records aside.
    """
    text = decode_utf8("value")
    if keep_records:
        kept = records.select(*POSITION, text.alias("value"))
        names = kept.withColumn("name", name_field(F.col("value"), delimiter, index))
    else:
        names = records.select(name_field(text, delimiter, index).alias("name"))
    return _stamped(names)


def start_count_job(
    records: DataFrame,
    checkpoint_location: str,
    *,
    interval: str | int | _dt.timedelta = DEFAULT_INTERVAL,
    on_malformed: str = ON_MALFORMED_FAIL,
    preview_size: int = DEFAULT_PREVIEW_SIZE,
    output_folder: str | None = None,
    output_topic_options: dict[str, str] | None = None,
    keyless: bool = False,
    report: Reporter | None = None,
    printer: Callable[[str], None] = print,
    available_now: bool = False,
    query_name: str | None = None,
    delimiter: str = DEFAULT_DELIMITER,
    index: int = DEFAULT_FIELD_INDEX,
    quarantine_folder: str | None = None,
    metrics_folder: str | None = None,
) -> StreamingQuery:
    """Count names per batch, print each batch's preview, and publish every count.

    Messages go to ``output_folder`` (one subfolder per batch, written once even when a
    batch runs again; see :mod:`keytally.sinks.folders`) and/or
    a topic described by ``output_topic_options`` (see :func:`keytally.sinks.kafka.sink_options`);
    with neither, the job only previews. ``on_malformed="fail"`` stops at a batch holding a
    record without a name; ``"drop"`` leaves such records out and reports their number, and
    with ``quarantine_folder`` also sets them aside there, per batch, with their position,
    value and reason. ``metrics_folder`` stores each batch's records read and dropped.
    """
    if quarantine_folder and on_malformed != ON_MALFORMED_DROP:
        raise ValueError("setting malformed records aside needs on_malformed='drop'")
    publisher = None
    if output_folder or output_topic_options:
        publisher = Publisher(folder=output_folder, kafka_options=output_topic_options, keyless=keyless)
    handler = CountBatchHandler(
        on_malformed=on_malformed,
        preview_size=preview_size,
        publisher=publisher,
        report=_reporters(records.sparkSession, report, metrics_folder),
        printer=printer,
        quarantine_folder=quarantine_folder,
    )
    stream = count_input(records, delimiter, index, keep_records=bool(quarantine_folder))
    writer = stream.writeStream.foreachBatch(handler)
    writer = writer.option("checkpointLocation", checkpoint_location)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, interval, available_now).start()


def start_tail_job(
    records: DataFrame,
    checkpoint_location: str,
    *,
    output_folder: str | None = None,
    prefix: str = DEFAULT_LOG_PREFIX,
    with_position: bool = False,
    interval: str | int | _dt.timedelta = DEFAULT_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Log every record as ``prefix + value``, to a folder or, without one, the console.

    The folder holds text lines, or with ``with_position`` Parquet rows
    ``topic, partition, offset, line``. The folder sink records each finished batch in its
    own log, so a batch that runs again after a failure is not written twice.
    """
    line = log_line(decode_utf8("value"), prefix)
    if with_position:
        logged = records.select(*POSITION, line.alias("line"))
    else:
        logged = records.select(line.alias("value"))
    writer = logged.writeStream.option("checkpointLocation", checkpoint_location)
    if output_folder:
        writer = writer.format("parquet" if with_position else "text").option("path", output_folder)
    else:
        writer = writer.format("console").option("truncate", "false")
    return _trigger(writer, interval, available_now).start()


def start_file_count_job(
    spark: SparkSession,
    landing_folder: str,
    checkpoint_location: str,
    output_folder: str,
    *,
    publish: bool = False,
    report: Reporter | None = None,
    interval: str | int | _dt.timedelta | None = None,
    available_now: bool = False,
    delimiter: str = DEFAULT_DELIMITER,
    index: int = DEFAULT_FIELD_INDEX,
    metrics_folder: str | None = None,
) -> StreamingQuery:
    """Count names per landed file, one file per batch, malformed lines dropped and reported.

    With ``publish`` every row also carries its JSON message body, stamped with the time the
    batch ran. Output goes to ``<output_folder>/batch_id=<n>``, written once even when a batch
    runs again; read it with :func:`keytally.sinks.folders.read_batches`.
    """
    lines = landing_text_stream(spark, landing_folder, max_files_per_trigger=1)
    names = _stamped(lines.select(name_field(F.col("line"), delimiter, index).alias("name")))
    handler = FileCountBatchHandler(
        output_folder, publish=publish, report=_reporters(spark, report, metrics_folder)
    )
    writer = names.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_location)
    return _trigger(writer, interval, available_now).start()


def start_landing_tail_job(
    spark: SparkSession,
    landing_folder: str,
    checkpoint_location: str,
    *,
    output_folder: str | None = None,
    prefix: str = DEFAULT_LOG_PREFIX,
    interval: str | int | _dt.timedelta | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Log every line of the landing folder as ``prefix + line``, to a text folder or the console."""
    lines = landing_text_stream(spark, landing_folder, max_files_per_trigger=1)
    logged = lines.select(log_line(F.col("line"), prefix).alias("value"))
    writer = logged.writeStream.option("checkpointLocation", checkpoint_location)
    if output_folder:
        writer = writer.format("text").option("path", output_folder)
    else:
        writer = writer.format("console").option("truncate", "false")
    return _trigger(writer, interval, available_now).start()


def start_batch_step_job(
    records: DataFrame,
    step: BatchStep,
    checkpoint_location: str,
    output_folder: str,
    *,
    interval: str | int | _dt.timedelta = DEFAULT_INTERVAL,
    available_now: bool = False,
    keep: tuple[str, ...] = (),
) -> StreamingQuery:
    """Run a caller's step on every micro-batch and write its result per batch.

    The step also gets the columns of ``records`` named in ``keep``.
    """
    decoded = records.select(
        *POSITION, "timestamp", decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), *keep
    )
    writer = _stamped(decoded).writeStream.foreachBatch(BatchStepHandler(step, output_folder))
    writer = writer.option("checkpointLocation", checkpoint_location)
    return _trigger(writer, interval, available_now).start()


def start_positions_job(
    commits: DataFrame,
    positions_root: str,
    checkpoint_location: str,
    *,
    interval: str | int | _dt.timedelta | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep a consumer-positions table current from a stream of offset commits.

    Each micro-batch of commits is merged into a new version of the table under
    ``positions_root`` (see :mod:`keytally.sinks.positions`). The merge keeps the latest
    valid commit per group and partition, so a batch that runs again stores the same table.
    """

    def merge(batch: DataFrame, _batch_id: int) -> None:
        store_commits(batch.sparkSession, positions_root, batch)

    writer = commits.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_location)
    return _trigger(writer, interval, available_now).start()


def start_totals_job(
    records: DataFrame,
    totals_root: str,
    checkpoint_location: str,
    *,
    interval: str | int | _dt.timedelta | None = DEFAULT_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep a table of running totals per name current from the record stream.

    Each micro-batch is counted by name and 30-second batch of the record timestamp and added
    once to the table under ``totals_root`` (see :mod:`keytally.sinks.totals`), even if it runs
    again. Malformed records are dropped.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        add_counts(batch_counts(with_names(batch), keep_batch_end=True), totals_root, batch_id)

    return _start_updates(records, add, checkpoint_location, interval, available_now)


def start_newest_job(
    records: DataFrame,
    newest_root: str,
    checkpoint_location: str,
    *,
    interval: str | int | _dt.timedelta | None = DEFAULT_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep a table with the newest message of every key current (see :mod:`keytally.sinks.newest`)."""

    def merge(batch: DataFrame, _batch_id: int) -> None:
        store_newest(batch.sparkSession, newest_root, batch)

    return _start_updates(records, merge, checkpoint_location, interval, available_now)


def start_archive_job(
    records: DataFrame,
    archive_root: str,
    checkpoint_location: str,
    *,
    interval: str | int | _dt.timedelta | None = DEFAULT_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Archive every record of a stream, headers included, by day (see :mod:`keytally.sinks.archive`)."""

    def add(batch: DataFrame, _batch_id: int) -> None:
        archive_records(batch, archive_root)

    return _start_updates(records, add, checkpoint_location, interval, available_now)


def _start_updates(records, update, checkpoint_location, interval, available_now) -> StreamingQuery:
    writer = records.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_location)
    return _trigger(writer, interval, available_now).start()


def stop_gracefully(query: StreamingQuery, timeout_seconds: float = 30.0, poll_seconds: float = 0.2) -> bool:
    """Stop a query between batches, waiting up to ``timeout_seconds`` for the running one.

    Returns whether the query was idle when stopped. A batch cut off by the timeout runs
    again from the checkpoint on the next start.
    """
    deadline = time.monotonic() + timeout_seconds
    idle = False
    while time.monotonic() < deadline:
        status = query.status
        if not status.get("isTriggerActive", False):
            idle = True
            break
        time.sleep(poll_seconds)
    query.stop()
    return idle
