"""Jobs over a stored topic log, each a function of ``(spark, tables_dir)``.

A stored log is the backfill form of the live stream: the same record schema, and the same
steps as the streaming jobs in :mod:`keytally.streaming`. Batches are cut from the record
timestamp into intervals aligned to the UTC epoch, which is what the live job produces when
every record is read within the interval it was appended in.

Each job has a DuckDB query beside it that states what it returns; the tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.defaults import DEFAULT_INTERVAL, DEFAULT_LOG_PREFIX
from keytally.functions.batches import interval_micros, stamp_text
from keytally.functions.json import HTML_SAFE_ESCAPES
from keytally.operators import backlog, counts, messages, offsets, preview, records
from keytally.operators.batch_step import BatchStep, batch_summary
from keytally.plans import duckdb_sql as sql
from keytally.session import new_folder
from keytally.sources.tables import read_topic_records
from keytally.streaming.backlog import run_steps, store_batches

HOUR = "1 hour"
DAY = "1 day"

# The topics a subscription lists when it reads only the gate cameras.
GATE_TOPICS = ["gate-sightings"]

_US_30S = interval_micros(DEFAULT_INTERVAL)
_US_HOUR = interval_micros(HOUR)
_US_DAY = interval_micros(DAY)


def _named(spark: SparkSession, tables_dir: str, topics=None) -> DataFrame:
    return records.with_names(read_topic_records(spark, tables_dir, topics))


# --- decoding and selection -------------------------------------------------------------


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with key and value decoded from UTF-8, keeping its log position."""
    return records.decode_records(read_topic_records(spark, tables_dir))


DECODE_RECORDS_SQL = f"""
SELECT topic, "partition", "offset", {sql.decode_utf8('key')} AS key, {sql.decode_utf8('value')} AS value
FROM topic_records
"""


def record_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded value of every record."""
    return records.record_values(read_topic_records(spark, tables_dir))


RECORD_VALUES_SQL = f"SELECT {sql.decode_utf8('value')} AS value FROM topic_records"


def extract_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position and name field of every well-formed record."""
    return records.extract_names(read_topic_records(spark, tables_dir))


EXTRACT_NAMES_SQL = f"""
WITH {sql.NAMED_RECORDS_CTE.strip()}
SELECT topic, "partition", "offset", name FROM named WHERE name IS NOT NULL
"""


def quarantine_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records set aside because their value has no name field, with the reason."""
    return records.quarantine_malformed(read_topic_records(spark, tables_dir))


QUARANTINE_MALFORMED_SQL = f"""
WITH {sql.NAMED_RECORDS_CTE.strip()}
SELECT topic, "partition", "offset", text AS value,
       CASE WHEN text IS NULL THEN 'null_value' ELSE 'missing_field' END AS reason
FROM named WHERE name IS NULL
"""


def non_empty_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose decoded value is neither null nor empty, so it may be sent."""
    return records.non_empty_messages(read_topic_records(spark, tables_dir))


NON_EMPTY_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", value
FROM (SELECT topic, "partition", "offset", {sql.decode_utf8('value')} AS value FROM topic_records)
WHERE value <> ''
"""


def invalid_utf8_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose key or value bytes are not valid UTF-8, one row per bad column."""
    return records.invalid_utf8_records(read_topic_records(spark, tables_dir))


INVALID_UTF8_RECORDS_SQL = f"""
SELECT topic, "partition", "offset", 'key' AS field, {sql.decode_utf8('key')} AS text
FROM topic_records WHERE key IS NOT NULL AND try(decode(key)) IS NULL
UNION ALL
SELECT topic, "partition", "offset", 'value' AS field, {sql.decode_utf8('value')} AS text
FROM topic_records WHERE value IS NOT NULL AND try(decode(value)) IS NULL
"""


def tail_topic(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_LOG_PREFIX) -> DataFrame:
    """Every record of the subscribed topics as a log line ``kafka: <value>``."""
    return records.record_log_lines(read_topic_records(spark, tables_dir), prefix)


TAIL_TOPIC_SQL = f"""
SELECT topic, "partition", "offset", 'kafka: ' || coalesce({sql.decode_utf8('value')}, 'null') AS line
FROM topic_records
"""

# --- counts -------------------------------------------------------------------------------


def count_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed records per name over the whole log taken as one batch."""
    return counts.count_names(_named(spark, tables_dir))


COUNT_BY_NAME_SQL = f"""
WITH {sql.NAMED_RECORDS_CTE.strip()}
SELECT name, count(*) AS total FROM named WHERE name IS NOT NULL GROUP BY name
"""


def _batch_counts_sql(interval_us: int, where: str = "") -> str:
    return f"""
WITH {sql.NAMED_RECORDS_CTE.strip()}
SELECT name, count(*) AS total, {sql.stamp_text('batch_end')} AS date_time
FROM (SELECT name, {sql.batch_end_us('"timestamp"', interval_us)} AS batch_end FROM named
      WHERE name IS NOT NULL {where})
GROUP BY name, batch_end
"""


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count records per name in each 30-second batch, as count records with a stamp."""
    return counts.batch_counts(_named(spark, tables_dir), DEFAULT_INTERVAL)


BATCH_COUNTS_SQL = _batch_counts_sql(_US_30S)


def batch_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count records per name in each one-hour batch."""
    return counts.batch_counts(_named(spark, tables_dir), HOUR)


BATCH_COUNTS_HOURLY_SQL = _batch_counts_sql(_US_HOUR)


def subscribed_topic_counts(
    spark: SparkSession, tables_dir: str, topics: list[str] | None = None
) -> DataFrame:
    """30-second batch counts over a subscription, by default the gate topic only."""
    subscription = GATE_TOPICS if topics is None else topics
    return counts.batch_counts(_named(spark, tables_dir, subscription), DEFAULT_INTERVAL)


SUBSCRIBED_TOPIC_COUNTS_SQL = _batch_counts_sql(_US_30S, "AND topic IN ('gate-sightings')")


def exactly_once_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-second batch counts with redelivered copies of a record counted once."""
    keyed = counts.with_batch_end(_named(spark, tables_dir), DEFAULT_INTERVAL)
    distinct = counts.drop_redelivered(keyed, keep=["batch_end", "name"])
    per_batch = counts.count_names(distinct, by=["batch_end"])
    return per_batch.select("name", "total", stamp_text("batch_end").alias("date_time"))


EXACTLY_ONCE_BATCH_COUNTS_SQL = f"""
WITH {sql.NAMED_RECORDS_CTE.strip()}
SELECT name, count(*) AS total, {sql.stamp_text('batch_end')} AS date_time
FROM (SELECT DISTINCT topic, "partition", "offset", name,
             {sql.batch_end_us('"timestamp"', _US_30S)} AS batch_end
      FROM named WHERE name IS NOT NULL)
GROUP BY name, batch_end
"""


def batch_drop_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30-second batch: records read and records dropped as malformed."""
    return counts.batch_drop_metrics(_named(spark, tables_dir), DEFAULT_INTERVAL)


BATCH_DROP_METRICS_SQL = f"""
WITH {sql.NAMED_RECORDS_CTE.strip()}
SELECT {sql.stamp_text('batch_end')} AS date_time, count(*) AS records,
       sum(CASE WHEN name IS NULL THEN 1 ELSE 0 END)::BIGINT AS dropped
FROM (SELECT name, {sql.batch_end_us('"timestamp"', _US_30S)} AS batch_end FROM named)
GROUP BY batch_end
"""


def malformed_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records stored, malformed records, null values."""
    return counts.malformed_by_partition(_named(spark, tables_dir))


MALFORMED_BY_PARTITION_SQL = f"""
WITH {sql.NAMED_RECORDS_CTE.strip()}
SELECT topic, "partition", count(*) AS records,
       sum(CASE WHEN name IS NULL THEN 1 ELSE 0 END)::BIGINT AS malformed,
       sum(CASE WHEN text IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_values
FROM named GROUP BY topic, "partition"
"""

def redelivered_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows, distinct records and redelivered copies in the stored log."""
    return counts.redelivered_by_partition(read_topic_records(spark, tables_dir))


REDELIVERED_COPIES_SQL = """
SELECT topic, "partition", sum(n)::BIGINT AS records, count(*) AS distinct_records,
       (sum(n) - count(*))::BIGINT AS copies
FROM (SELECT topic, "partition", "offset", count(*) AS n FROM topic_records GROUP BY ALL)
GROUP BY topic, "partition"
"""

# --- previews -------------------------------------------------------------------------------


def _top_sql(interval_us: int) -> str:
    return f"""
WITH {sql.NAMED_RECORDS_CTE.strip()},
counted AS (
  SELECT name, count(*) AS total, batch_end
  FROM (SELECT name, {sql.batch_end_us('"timestamp"', interval_us)} AS batch_end FROM named
        WHERE name IS NOT NULL)
  GROUP BY name, batch_end
)
SELECT {sql.stamp_text('batch_end')} AS date_time, name, total
FROM (SELECT *, row_number() OVER (PARTITION BY batch_end ORDER BY total DESC, name ASC) AS rn
      FROM counted)
WHERE rn <= 10
"""


def _preview(spark: SparkSession, tables_dir: str, interval: str) -> DataFrame:
    keyed = counts.with_batch_end(_named(spark, tables_dir), interval)
    top = preview.top_per_batch(counts.count_names(keyed, by=["batch_end"]), ["batch_end"])
    return top.select(stamp_text("batch_end").alias("date_time"), "name", "total")


def count_and_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 30-second batch's ten largest name counts: the console preview of the count job."""
    return _preview(spark, tables_dir, DEFAULT_INTERVAL)


COUNT_AND_PREVIEW_SQL = _top_sql(_US_30S)


def batch_preview_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each one-day batch's ten largest name counts."""
    return _preview(spark, tables_dir, DAY)


BATCH_PREVIEW_DAILY_SQL = _top_sql(_US_DAY)


def top_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten names with the most well-formed records over the whole log, ranked from 1."""
    return preview.top_names(counts.count_names(_named(spark, tables_dir)))


TOP_NAMES_SQL = f"""
WITH {sql.NAMED_RECORDS_CTE.strip()}
SELECT CAST(row_number() OVER (ORDER BY total DESC, name ASC) AS INTEGER) AS rank, name, total
FROM (SELECT name, count(*) AS total FROM named WHERE name IS NOT NULL GROUP BY name)
ORDER BY total DESC, name ASC
LIMIT 10
"""

# --- messages -------------------------------------------------------------------------------


def _messages_sql(select: str) -> str:
    return f"""
WITH {sql.NAMED_RECORDS_CTE.strip()},
counted AS (
  SELECT name, count(*) AS total, batch_end, {sql.stamp_text('batch_end')} AS date_time
  FROM (SELECT name, {sql.batch_end_us('"timestamp"', _US_30S)} AS batch_end FROM named
        WHERE name IS NOT NULL)
  GROUP BY name, batch_end
)
SELECT {select} FROM counted
"""


def count_messages_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 30-second batch count with the JSON message body that is published for it."""
    per_batch = counts.batch_counts(_named(spark, tables_dir), DEFAULT_INTERVAL)
    return messages.with_message_body(per_batch)


COUNT_MESSAGES_JSON_SQL = _messages_sql(
    f"name, total, date_time, {sql.count_json('name', 'total', 'date_time')} AS value"
)


def html_safe_count_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 30-second batch count as a JSON body with HTML-sensitive characters escaped."""
    per_batch = counts.batch_counts(_named(spark, tables_dir), DEFAULT_INTERVAL)
    return messages.with_message_body(per_batch, html_safe=True).select("name", "date_time", "value")


_HTML_SAFE_VALUE = sql.count_json("name", "total", "date_time")
for _char, _escape in HTML_SAFE_ESCAPES:
    _literal = _char.replace("'", "''")
    _HTML_SAFE_VALUE = f"replace({_HTML_SAFE_VALUE}, '{_literal}', '{_escape}')"

HTML_SAFE_COUNT_MESSAGES_SQL = _messages_sql(f"name, date_time, {_HTML_SAFE_VALUE} AS value")


def count_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages the count job publishes: key is the batch end in epoch milliseconds."""
    per_batch = counts.batch_counts(_named(spark, tables_dir), DEFAULT_INTERVAL, keep_batch_end=True)
    return messages.keyed_messages(per_batch)


COUNT_AND_PUBLISH_SQL = _messages_sql(
    f"(batch_end // 1000)::VARCHAR AS key, {sql.count_json('name', 'total', 'date_time')} AS value"
)


def keyless_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages of the count job in the mode that sends them without a key."""
    per_batch = counts.batch_counts(_named(spark, tables_dir), DEFAULT_INTERVAL, keep_batch_end=True)
    return messages.keyed_messages(per_batch, keyless=True)


KEYLESS_MESSAGES_SQL = _messages_sql(
    f"NULL::VARCHAR AS key, {sql.count_json('name', 'total', 'date_time')} AS value"
)

# --- intake cap and custom steps -------------------------------------------------------------


def capped_backlog_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full backlog cut into batches of at most 3,000 records per partition, counted by name."""
    named = _named(spark, tables_dir)
    return backlog.capped_batch_counts(named, backlog.DEFAULT_BATCH_CAP)


CAPPED_BACKLOG_BATCHES_SQL = f"""
WITH {sql.NAMED_RECORDS_CTE.strip()}
SELECT batch_index, name, count(*) AS total
FROM (SELECT name,
             ((dense_rank() OVER (PARTITION BY topic, "partition" ORDER BY "offset")) - 1) // 3000
               AS batch_index
      FROM named)
WHERE name IS NOT NULL
GROUP BY batch_index, name
"""


def capped_backlog_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and topic partition of the capped backlog: distinct offsets and rows read."""
    return backlog.capped_partition_sizes(read_topic_records(spark, tables_dir), backlog.DEFAULT_BATCH_CAP)


CAPPED_BACKLOG_PARTITION_SIZES_SQL = """
SELECT batch_index, topic, "partition", count(DISTINCT "offset") AS offsets, count(*) AS records
FROM (SELECT topic, "partition", "offset",
             ((dense_rank() OVER (PARTITION BY topic, "partition" ORDER BY "offset")) - 1) // 3000
               AS batch_index
      FROM topic_records)
GROUP BY batch_index, topic, "partition"
"""


def custom_batch_step(
    spark: SparkSession, tables_dir: str, step: BatchStep = batch_summary, batch_cap: int | None = backlog.DEFAULT_BATCH_CAP
) -> DataFrame:
    """A caller's step run on every micro-batch of the backlog by itself, its result kept with the ``batch_index``.

    Batches are those of :func:`capped_backlog_batches`. The backfill form of
    :func:`keytally.plans.live_log.batch_step_results`: the step is called once per batch, but
    the batches of a group run side by side.
    """
    batches = store_batches(read_topic_records(spark, tables_dir), new_folder(spark, "batches"), batch_cap)
    return run_steps(spark, batches, step, new_folder(spark, "steps"))


CUSTOM_BATCH_STEP_SQL = """
SELECT batch_index, count(*) AS records, count(*) FILTER (value IS NULL) AS null_values,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM (SELECT value, "timestamp",
             ((dense_rank() OVER (PARTITION BY topic, "partition" ORDER BY "offset")) - 1) // 3000
               AS batch_index
      FROM topic_records)
GROUP BY batch_index
"""

# --- gaps and capture times ------------------------------------------------------------------


def missing_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs of offsets that the stored log lacks between a partition's first and last record."""
    return offsets.missing_offsets(read_topic_records(spark, tables_dir))


MISSING_OFFSETS_SQL = """
SELECT topic, "partition", previous + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - previous - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS previous
      FROM topic_records)
WHERE "offset" - previous > 1
"""


def capture_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings per name and hour of capture, and how many of them arrived in another hour."""
    return counts.capture_hour_counts(read_topic_records(spark, tables_dir))


CAPTURE_HOUR_COUNTS_SQL = f"""
WITH {sql.NAMED_RECORDS_CTE.strip()},
captured AS (
  SELECT DISTINCT topic, "partition", "offset", name, epoch_us("timestamp") // {_US_HOUR} AS arrival_hour,
         CASE WHEN regexp_full_match(split_part(text, ',', 1), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN epoch_us(try_cast(split_part(text, ',', 1) AS TIMESTAMP)) // {_US_HOUR} END AS capture_hour
  FROM named WHERE name IS NOT NULL
)
SELECT {sql.stamp_text(f'capture_hour * {_US_HOUR}')} AS capture_hour, name, count(*) AS total,
       count(*) FILTER (capture_hour <> arrival_hour) AS moved
FROM captured WHERE capture_hour IS NOT NULL GROUP BY ALL
"""
