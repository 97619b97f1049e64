"""Clusters of vectors around centroids, found mostly from a compressed copy of the vectors.

Every component is also kept as the number of one of a few cells that its dimension is cut
into. For each dimension and cell, tables say how near to and how far from each centroid a
value in that cell can be; summed up over the cells of a vector they bound its distance to
every centroid. Only where the bounds of several centroids overlap are the full vector and
its true distances looked at, and only for those centroids.

All arithmetic is on integers, so the result doesn't depend on how Spark divides the work.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.storage import stored

CELL_BITS = 6
#: Components become whole numbers of this fraction of 1.
SCALE = 256
#: Larger components would make squared distances inexact.
LARGEST = 1 << 14
_ROWS = 2048


def _whole_vectors(vectors: DataFrame, column: str, dimensions: int) -> DataFrame:
    """``vec_id, components`` of the vectors that have every component, scaled to whole numbers."""
    usable = F.expr(
        f"size(`{column}`) = {dimensions} and forall(`{column}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.where(usable).select("vec_id", scaled.alias("components"))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _with_cells(batches: Iterator[pa.RecordBatch], low: np.ndarray, width: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = ((_matrix(batch.column("components"), len(low)) - low) // width).astype(np.uint8)
        coded = pa.Array.from_buffers(pa.binary(len(low)), len(batch), [None, pa.py_buffer(np.ascontiguousarray(cells))])
        yield pa.RecordBatch.from_arrays([*batch.columns, coded.cast(pa.binary())], ["vec_id", "components", "cells"])


def _bounds(centroids: np.ndarray, low: np.ndarray, width: np.ndarray, bits: int) -> np.ndarray:
    """Least and greatest squared distance by dimension, cell and centroid; the greatest come second."""
    first = low[:, None] + np.arange(1 << bits) * width[:, None]
    below = first[:, :, None] - centroids.T[:, None, :]
    above = -below - (width - 1)[:, None, None]
    nearest = np.maximum(np.maximum(below, above), 0)
    farthest = np.maximum(np.abs(below), np.abs(above))
    return np.concatenate([nearest**2, farthest**2], axis=2).astype(np.float64)


def _nearest(components: np.ndarray, cells: np.ndarray, centroids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector; of equally near ones the first."""
    k = len(centroids)
    found = np.zeros(len(cells), np.int64)
    for start in range(0, len(cells), _ROWS):
        part = cells[start : start + _ROWS]
        total = np.zeros((len(part), 2 * k))
        for dimension, table in enumerate(bounds):
            total += table[part[:, dimension]]
        possible = total[:, :k] <= total[:, k:].min(axis=1, keepdims=True)
        nearest = possible.argmax(axis=1)
        open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
        if len(open_rows):
            rows, numbers = np.nonzero(possible[open_rows])
            full = components[start + open_rows]
            distances = ((full[rows] - centroids[numbers]) ** 2).sum(axis=1)
            firsts = np.flatnonzero(np.diff(rows, prepend=-1))
            nearest[open_rows] = np.minimum.reduceat(distances * k + numbers, firsts) % k
        found[start : start + _ROWS] = nearest
    return found


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, bounds: np.ndarray):
    dimensions = centroids.shape[1]
    for batch in batches:
        if len(batch):
            components = _matrix(batch.column("components"), dimensions)
            cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(-1, dimensions)
            yield batch, components, _nearest(components, cells, centroids, bounds)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per centroid and task: how many vectors are nearest to it, and their sum."""
    k, dimensions = centroids.shape
    counts, sums = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
    for _, components, nearest in _assigned(batches, centroids, bounds):
        counts += np.bincount(nearest, minlength=k)
        np.add.at(sums, nearest, components)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(k)), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "n", "sums"]
    )


def _members(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch, components, nearest in _assigned(batches, centroids, bounds):
        distances = ((components - centroids[nearest]) ** 2).sum(axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(distances)], ["vec_id", "cluster", "distance"]
        )


def cluster_vectors(
    vectors: DataFrame,
    column: str = "embedding",
    dimensions: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    seed: int = 2,
    cell_bits: int = CELL_BITS,
) -> DataFrame:
    """Assign every vector of ``vectors`` (``vec_id`` and an array ``column``) to its nearest centroid.

    Vectors of another length, or with a null or non-finite component, are left out; other
    columns are ignored. The first centroids are the vectors with the least SHA-256 of
    ``<seed>:<vec_id>``, all of them if there are fewer than ``clusters``. In each round they
    move to the mean of their vectors, rounded down; one without vectors stays. Returns
    ``vec_id``, ``cluster``, ``distance`` (squared, in steps of 1/256), its sums over the cluster
    and over all vectors as ``cluster_inertia`` and ``inertia``, and the ``centroid``. Rows that
    repeat are vectors of their own; one without ``vec_id`` comes last among first centroids.
    A component beyond 16,384 either way is an error.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    whole = _whole_vectors(vectors, column, dimensions)
    each = [F.col("components")[i] for i in range(dimensions)]
    ends = whole.agg(*[F.min(x) for x in each], *[F.max(x) for x in each]).first()
    if ends[0] is None:
        schema = f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
        return spark.createDataFrame([], schema)
    low, high = np.array(ends[:dimensions], np.int64), np.array(ends[dimensions:], np.int64)
    if max(-low.min(), high.max()) > LARGEST * SCALE:
        raise ValueError(f"a component lies beyond {LARGEST}")
    width = (high - low) // (1 << cell_bits) + 1
    coded = stored(
        whole.mapInArrow(partial(_with_cells, low=low, width=width), f"vec_id {id_type}, components array<long>, cells binary")
    )

    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = coded.orderBy(mark.asc_nulls_last(), "components").select("components").limit(clusters).collect()
    centroids = np.array([row.components for row in first], np.int64)

    def pass_over(work, schema: str) -> DataFrame:
        bounds = _bounds(centroids, low, width, cell_bits)
        return coded.mapInArrow(partial(work, centroids=centroids, bounds=bounds), schema)

    for _ in range(rounds):
        sums = pass_over(_sums, "cluster long, n long, sums array<long>")
        totals = sums.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(dimensions)])
        centroids = centroids.copy()
        for cluster, n, *total in totals.collect():
            if n:
                centroids[cluster] = [x // n for x in total]

    members = stored(pass_over(_members, f"vec_id {id_type}, cluster int, distance long"))
    inertia = {row.cluster: row.total for row in members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(i, total, sum(inertia.values()), centroids[i].tolist()) for i, total in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return members.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
