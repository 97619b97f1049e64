"""Jobs over the consumer groups' offset-commit history and the stored topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytally.operators import counts, positions, records
from keytally.plans import duckdb_sql as sql
from keytally.sources.tables import read_offset_commits, read_topic_records

# Consumer group of the counting service.
COUNT_GROUP = "tally-consumer"


def committed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's current position per topic and partition, from its commit history."""
    return positions.latest_positions(read_offset_commits(spark, tables_dir))


_POSITIONS_CTE = """
positions AS (
  SELECT group_id, topic, "partition", committed_offset, commit_time
  FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY commit_time DESC, committed_offset DESC) AS rn
        FROM offset_commits WHERE committed_offset >= 0)
  WHERE rn = 1
)"""

COMMITTED_POSITIONS_SQL = f"""
WITH {_POSITIONS_CTE.strip()}
SELECT group_id, topic, "partition", committed_offset, commit_time AT TIME ZONE 'UTC' AS commit_time
FROM positions
"""


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every group and partition with a position, how far it trails the end of the log."""
    latest = positions.latest_positions(read_offset_commits(spark, tables_dir))
    ends = positions.end_offsets(read_topic_records(spark, tables_dir))
    return positions.consumer_lag(latest, ends)


CONSUMER_LAG_SQL = f"""
WITH {_POSITIONS_CTE.strip()},
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL)
SELECT p.group_id, p.topic, p."partition", p.committed_offset, e.end_offset,
       e.end_offset - p.committed_offset AS lag
FROM positions p LEFT JOIN ends e USING (topic, "partition")
"""


def resume_from_commits(spark: SparkSession, tables_dir: str, group_id: str = COUNT_GROUP) -> DataFrame:
    """What a restarted count job reads for one group, counted by name as one batch."""
    latest = positions.latest_positions(read_offset_commits(spark, tables_dir))
    start = positions.group_positions(latest, group_id)
    read = positions.records_from_positions(read_topic_records(spark, tables_dir), start)
    return counts.count_names(records.with_names(read))


RESUME_FROM_COMMITS_SQL = f"""
WITH {_POSITIONS_CTE.strip()},
{sql.NAMED_RECORDS_CTE.strip()}
SELECT n.name, count(*) AS total
FROM named n JOIN positions p
  ON p.group_id = '{COUNT_GROUP}' AND p.topic = n.topic AND p."partition" = n."partition"
 AND n."offset" >= p.committed_offset
WHERE n.name IS NOT NULL
GROUP BY n.name
"""


def rewound_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of the log that a group read again, and how many records lie in it."""
    return positions.rewound_reads(read_offset_commits(spark, tables_dir), read_topic_records(spark, tables_dir))


REWOUND_READS_SQL = """
WITH held AS (
  SELECT group_id, topic, "partition", commit_time, max(committed_offset) AS position
  FROM offset_commits WHERE committed_offset >= 0 GROUP BY ALL
),
moves AS (
  SELECT *, lag(position) OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_time) AS previous FROM held
)
SELECT m.group_id, m.topic, m."partition", m.commit_time AT TIME ZONE 'UTC' AS commit_time,
       m.position AS from_offset, m.previous AS to_offset, count(DISTINCT r."offset") AS records
FROM moves m LEFT JOIN topic_records r
  ON r.topic = m.topic AND r."partition" = m."partition" AND r."offset" >= m.position AND r."offset" < m.previous
WHERE m.position < m.previous GROUP BY ALL
"""
