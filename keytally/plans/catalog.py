"""All named jobs over stored tables, for tools that pick a job by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keytally.plans import commits, landing, live_log, stored_log, upkeep

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "decode_records": stored_log.decode_records,
    "record_values": stored_log.record_values,
    "extract_names": stored_log.extract_names,
    "quarantine_malformed": stored_log.quarantine_malformed,
    "non_empty_messages": stored_log.non_empty_messages,
    "invalid_utf8_records": stored_log.invalid_utf8_records,
    "tail_topic": stored_log.tail_topic,
    "count_by_name": stored_log.count_by_name,
    "top_names": stored_log.top_names,
    "batch_counts": stored_log.batch_counts,
    "batch_counts_hourly": stored_log.batch_counts_hourly,
    "subscribed_topic_counts": stored_log.subscribed_topic_counts,
    "exactly_once_batch_counts": stored_log.exactly_once_batch_counts,
    "batch_drop_metrics": stored_log.batch_drop_metrics,
    "malformed_by_partition": stored_log.malformed_by_partition,
    "redelivered_copies": stored_log.redelivered_copies,
    "count_and_preview": stored_log.count_and_preview,
    "batch_preview_daily": stored_log.batch_preview_daily,
    "count_messages_json": stored_log.count_messages_json,
    "html_safe_count_messages": stored_log.html_safe_count_messages,
    "count_and_publish": stored_log.count_and_publish,
    "keyless_messages": stored_log.keyless_messages,
    "capped_backlog_batches": stored_log.capped_backlog_batches,
    "capped_backlog_partition_sizes": stored_log.capped_backlog_partition_sizes,
    "custom_batch_step": stored_log.custom_batch_step,
    "file_stream_counts": landing.file_stream_counts,
    "file_stream_publish": landing.file_stream_publish,
    "file_malformed_lines": landing.file_malformed_lines,
    "tail_landed_files": landing.tail_landed_files,
    "committed_positions": commits.committed_positions,
    "consumer_lag": commits.consumer_lag,
    "resume_from_commits": commits.resume_from_commits,
    "rewound_reads": commits.rewound_reads,
    "missing_offsets": stored_log.missing_offsets,
    "capture_hour_counts": stored_log.capture_hour_counts,
    "reuploaded_files": landing.reuploaded_files,
    "running_totals": upkeep.running_totals,
    "latest_per_key": upkeep.latest_per_key,
    "archive_topic": upkeep.archive_topic,
    "sightings_table": upkeep.sightings_table,
    "batch_step_results": live_log.batch_step_results,
}
