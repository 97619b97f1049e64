"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def input_width(df: DataFrame) -> int:
    """How many tasks a step over ``df`` is worth: its input partitions, at most the shuffle width.

    Micro-batches run without adaptive execution, so nothing else shrinks a shuffle of a
    small batch; this is the number a caller coalesces such results to. Pass a scan (a
    micro-batch or a table read): its partitions are known without running anything, while
    a plan with shuffles would have to run them first.
    """
    shuffle_width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(shuffle_width, df.rdd.getNumPartitions()))


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder where DataFrame checkpoints go.

    This is the session's ``spark.checkpoint.dir``, which on a cluster must name a folder
    that every executor shares. Only on a local master with nothing set does the library
    choose a folder of its own, a new one for this session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keytally-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the whole cluster"
    )


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path below the checkpoint folder that nothing else uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
