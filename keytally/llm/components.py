"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``, both long) with its component's least node.

    Returns ``node``, ``component``. Edges are rewired to ever smaller neighbours until each
    component is a star around its least node: every node first hangs its larger neighbours
    on the least node it knows, then its smaller ones. The number of rounds grows with the
    logarithm of the graph, the edge table never grows, and each round starts from a written
    table. A node with very many edges costs one row per task to summarise; the summary is written
    before the join back to it, since adaptive execution splits only joins without an aggregate. Null ends are ignored; an empty table gives an
    empty result.
    """
    edges = stored(
        edges.where("a is not null and b is not null")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = edges.where("a > b")
    checksum = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")))
        larger = (
            edges.select(F.col("b").alias("a"), F.col("a").alias("v"))
            .join(least, "a")
            .select(F.col("v").alias("a"), F.least("m", "a").alias("b"))
        ).distinct()
        smaller = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(
            larger.join(smaller, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
            .where("a > b")
            .distinct()
        )
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == checksum:
            break
        checksum = state
    return nodes.join(edges.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )
