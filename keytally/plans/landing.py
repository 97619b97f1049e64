"""Jobs over a stored landing folder: its file listing and the lines of its files.

They are the backfill form of the file-stream jobs in :mod:`keytally.streaming.jobs`, which
read the folder as a text stream taking one new file per batch: file ``k`` in order of
modification time, then path, is batch ``k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytally.defaults import DEFAULT_LOG_PREFIX
from keytally.operators import landing
from keytally.plans import duckdb_sql as sql
from keytally.sources.tables import read_landed_files, read_landed_lines


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.file_batches(read_landed_files(spark, tables_dir))


def file_stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names per batch when the landing folder is read one file per batch."""
    return landing.file_batch_counts(_batches(spark, tables_dir), read_landed_lines(spark, tables_dir))


_FILE_BATCHES_CTE = """
batches AS (
  SELECT path, modified, row_number() OVER (ORDER BY modified, path) - 1 AS batch_id
  FROM landed_files
)"""

_FILE_COUNTS_CTE = f"""{_FILE_BATCHES_CTE.strip()},
counted AS (
  SELECT b.batch_id, b.modified, l.name, count(*) AS total
  FROM (SELECT path, {sql.name_field('line')} AS name FROM landed_lines) l
  JOIN batches b USING (path)
  WHERE l.name IS NOT NULL
  GROUP BY b.batch_id, b.modified, l.name
)"""

FILE_STREAM_COUNTS_SQL = f"""
WITH {_FILE_COUNTS_CTE}
SELECT batch_id, name, total FROM counted
"""


def file_stream_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message body published for every per-file batch count."""
    counted = landing.file_batch_counts(
        _batches(spark, tables_dir), read_landed_lines(spark, tables_dir), keep_modified=True
    )
    return landing.file_batch_messages(counted)


FILE_STREAM_PUBLISH_SQL = f"""
WITH {_FILE_COUNTS_CTE}
SELECT batch_id, name, total,
       {sql.count_json('name', 'total', sql.stamp_text('epoch_us(modified)'))} AS value
FROM counted
"""


def file_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, in batch order: its lines and how many were dropped as malformed."""
    return landing.file_line_stats(_batches(spark, tables_dir), read_landed_lines(spark, tables_dir))


FILE_MALFORMED_LINES_SQL = f"""
WITH {_FILE_BATCHES_CTE.strip()},
stats AS (
  SELECT path, count(*) AS lines,
         sum(CASE WHEN {sql.name_field('line')} IS NULL THEN 1 ELSE 0 END)::BIGINT AS malformed
  FROM landed_lines GROUP BY path
)
SELECT b.batch_id, b.path, coalesce(s.lines, 0)::BIGINT AS lines,
       coalesce(s.malformed, 0)::BIGINT AS malformed
FROM batches b LEFT JOIN stats s USING (path)
"""


def tail_landed_files(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_LOG_PREFIX) -> DataFrame:
    """Every line of every listed file as a log line ``kafka: <line>``."""
    return landing.landed_log_lines(
        read_landed_files(spark, tables_dir), read_landed_lines(spark, tables_dir), prefix
    )


TAIL_LANDED_FILES_SQL = """
SELECT path, line_number, 'kafka: ' || line AS log_line
FROM landed_lines WHERE path IN (SELECT path FROM landed_files)
"""


def reuploaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that repeat an earlier file's whole content, and the earliest file with it."""
    return landing.reuploaded_files(read_landed_files(spark, tables_dir), read_landed_lines(spark, tables_dir))


REUPLOADED_FILES_SQL = """
WITH contents AS (
  SELECT path, modified, count(*) AS lines, list({'n': line_number, 'line': line} ORDER BY line_number) AS content
  FROM landed_lines JOIN landed_files USING (path) GROUP BY path, modified
)
SELECT path, original, lines
FROM (SELECT path, lines, first_value(path) OVER (PARTITION BY content ORDER BY modified, path) AS original FROM contents)
WHERE path <> original
"""
