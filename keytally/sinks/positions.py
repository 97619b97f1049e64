"""A stored table of consumer-group positions, kept current by merging new commits.

Each merge writes a complete new version (see :mod:`keytally.sinks.versions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keytally.operators.positions import latest_positions, merge_positions
from keytally.session import input_width
from keytally.sinks.versions import read_version, write_version

read_positions = read_version


def store_commits(spark: SparkSession, root: str, new_commits: DataFrame) -> int:
    """Merge commits into the positions table, replacing only older positions.

    Returns the version written. Merging is a maximum per group and partition, so storing
    the same commits twice, or batches of commits in any order, gives the same table.
    """
    current = read_positions(spark, root)
    merged = latest_positions(new_commits) if current is None else merge_positions(current, new_commits)
    # The table holds one row per group and partition, so the stored version's own file
    # count (a scan, known without running anything) is enough files for the next one.
    width = 1 if current is None else input_width(current)
    return write_version(merged.coalesce(width), root)
