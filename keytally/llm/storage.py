"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from keytally.session import checkpoint_dir

#: Deletes a query's shuffle files when it ends, not when the driver happens to collect its garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    What follows starts from the written table, so a lost executor never sets off the steps
    before it again. ``DataFrame.checkpoint`` would serve too, but it runs its input twice.
    The shuffle files behind the table are of no further use and are freed at once, so that a
    job of many steps needs disk for one of them at a time.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
