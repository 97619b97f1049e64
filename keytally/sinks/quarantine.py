"""A quarantine table for records that have no name field."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keytally.operators.records import quarantine_malformed


def write_quarantine(records: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write every malformed record with its reason to ``path`` and return how many there were.

    ``path`` must not exist yet unless ``mode`` says otherwise (``"append"`` adds a run).
    The rows are counted while they are written, so the records are decoded once.
    """
    written = Observation()
    quarantine_malformed(records).observe(written, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return written.get["rows"]
