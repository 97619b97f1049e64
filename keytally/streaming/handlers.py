"""Bodies of ``foreachBatch``: what the jobs do with each micro-batch.

Every handler receives a static DataFrame of one micro-batch that carries ``batch_time``,
added as ``current_timestamp()`` before ``foreachBatch``. Spark fixes that value when it
plans the batch and records it in the offset log, so a batch that runs again after a
failure gets the same stamp. Counts are computed once per batch into a small persisted
table that both the preview and the publisher read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.batches import stamp_text
from keytally.functions.json import count_message_json
from keytally.operators import messages as message_ops
from keytally.operators.batch_step import BatchStep
from keytally.operators.preview import DEFAULT_PREVIEW_SIZE, preview_text
from keytally.functions.text import malformed_reason
from keytally.operators.records import ON_MALFORMED_DROP, ON_MALFORMED_FAIL, POSITION
from keytally.session import input_width
from keytally.sinks import folders
from keytally.sinks import kafka as kafka_sink


@dataclass(frozen=True)
class BatchReport:
    """What one micro-batch read and dropped."""

    batch_id: int
    date_time: str | None
    records: int
    dropped: int


class MalformedRecordError(RuntimeError):
    """A batch held a record without a name field and the job was told to fail on it."""


Reporter = Callable[[BatchReport], None]


def _ignore(_: BatchReport) -> None:
    return None


def folder_reporter(spark, folder: str) -> Reporter:
    """A reporter that stores each batch's report as one row under ``folder``.

    Rows are ``date_time, records, dropped`` in ``<folder>/batch_id=<n>``, written once per
    batch like every batch folder (see :mod:`keytally.sinks.folders`).
    """

    def store(report: BatchReport) -> None:
        row = spark.createDataFrame(
            [(report.date_time, report.records, report.dropped)],
            "date_time string, records long, dropped long",
        )
        folders.write_batch(row, folder, report.batch_id)

    return store


@dataclass
class Publisher:
    """Where count messages go: a folder standing in for a topic, a topic, or both.

    ``topic`` blank or missing means nothing is sent to the message bus.
    """

    folder: str | None = None
    kafka_options: dict[str, str] | None = None
    keyless: bool = False
    file_format: str = "parquet"

    def publish(self, counts: DataFrame, batch_id: int) -> None:
        body = message_ops.keyed_messages(counts, keyless=self.keyless)
        if self.folder:
            folders.write_batch(body, self.folder, batch_id, self.file_format)
        if self.kafka_options:
            kafka_sink.publish(body, self.kafka_options)


def _check_policy(on_malformed: str) -> None:
    if on_malformed not in (ON_MALFORMED_FAIL, ON_MALFORMED_DROP):
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")


def _per_batch_counts(batch: DataFrame) -> DataFrame:
    """Counts per ``batch_time`` and name of one micro-batch, persisted for several reads.

    Spark runs micro-batches without adaptive execution, so a small batch would otherwise
    spread its few counts over every shuffle partition. The final aggregate is therefore
    coalesced to the batch's own input width (one task for a one-file batch, as many as the
    source has partitions for a wide one), never above the shuffle width.
    """
    grouped = batch.groupBy("batch_time", "name").agg(F.count(F.lit(1)).alias("total"))
    return grouped.coalesce(input_width(batch)).persist()


def _summarise(grouped: DataFrame):
    """Stamp, records and malformed records of a batch from its per-name counts."""
    return grouped.agg(
        F.max(stamp_text(F.unix_micros("batch_time"))).alias("date_time"),
        F.sum("total").alias("records"),
        F.sum(F.when(F.col("name").isNull(), F.col("total")).otherwise(F.lit(0))).alias("dropped"),
    ).first()


@dataclass
class CountBatchHandler:
    """Count names in a micro-batch, preview the largest counts, then publish them all.

    Input columns: ``batch_time`` and ``name`` (null for a malformed record), and with a
    ``quarantine_folder`` also the record's position and decoded ``value``.
    """

    on_malformed: str = ON_MALFORMED_FAIL
    preview_size: int = DEFAULT_PREVIEW_SIZE
    publisher: Publisher | None = None
    report: Reporter = _ignore
    printer: Callable[[str], None] = print
    quarantine_folder: str | None = None

    def __post_init__(self) -> None:
        _check_policy(self.on_malformed)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        grouped = _per_batch_counts(batch)
        try:
            summary = _summarise(grouped)
            records, dropped = int(summary.records or 0), int(summary.dropped or 0)
            if records == 0:
                self.report(BatchReport(batch_id, None, 0, 0))
                return
            if dropped and self.on_malformed == ON_MALFORMED_FAIL:
                raise MalformedRecordError(
                    f"batch {batch_id} holds {dropped} record(s) whose value has no name field"
                )
            if dropped and self.quarantine_folder:
                # A second read of the batch, made only when it holds malformed records.
                malformed = batch.where(F.col("name").isNull()).select(
                    *POSITION, "value", malformed_reason(F.col("value"), F.col("name")).alias("reason")
                )
                folders.write_batch(malformed, self.quarantine_folder, batch_id)
            end = F.unix_micros("batch_time")
            counts = grouped.where(F.col("name").isNotNull()).select(
                "name", "total", stamp_text(end).alias("date_time"), end.alias("batch_end")
            )
            if self.preview_size > 0:
                top = counts.orderBy(F.col("total").desc(), F.col("name").asc()).limit(self.preview_size + 1).collect()
                if top:
                    shown = [(r.name, r.total) for r in top[: self.preview_size]]
                    millis = top[0].batch_end // 1000
                    self.printer(preview_text(millis, shown, len(top) > self.preview_size))
            if self.publisher is not None:
                self.publisher.publish(counts, batch_id)
            self.report(BatchReport(batch_id, summary.date_time, records, dropped))
        finally:
            grouped.unpersist()


@dataclass
class FileCountBatchHandler:
    """Count names in one landed file's batch and write them, with message bodies if asked.

    Input columns: ``batch_time`` and ``name``. Output rows ``name, total`` (and ``value``
    when ``publish``) go to ``<folder>/batch_id=<n>``, written once even when the batch runs
    again; :func:`keytally.sinks.folders.read_batches` reads them back with ``batch_id``.
    """

    folder: str
    publish: bool = False
    report: Reporter = _ignore
    file_format: str = "parquet"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        grouped = _per_batch_counts(batch)
        try:
            summary = _summarise(grouped)
            records, dropped = int(summary.records or 0), int(summary.dropped or 0)
            counts = grouped.where(F.col("name").isNotNull())
            cols = ["name", "total"]
            if self.publish:
                stamp = stamp_text(F.unix_micros("batch_time"))
                cols.append(count_message_json("name", "total", stamp).alias("value"))
            folders.write_batch(counts.select(*cols), self.folder, batch_id, self.file_format)
            self.report(BatchReport(batch_id, summary.date_time, records, dropped))
        finally:
            grouped.unpersist()


@dataclass
class BatchStepHandler:
    """Run a caller's step on a micro-batch and write its result to the batch's subfolder.

    The step sees the decoded records plus ``batch_end`` and ``date_time`` (see
    :mod:`keytally.operators.batch_step`).
    """

    step: BatchStep
    folder: str
    file_format: str = "parquet"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        end = F.unix_micros("batch_time")
        prepared = batch.withColumn("batch_end", end).withColumn("date_time", stamp_text(end)).drop("batch_time")
        result = self.step(prepared).coalesce(input_width(batch))
        folders.write_batch(result, self.folder, batch_id, self.file_format)
