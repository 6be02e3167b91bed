"""Clusters of vectors around moving centroids, in exact integers.

Components are scaled and rounded down to integers. Every vector carries its
dot product with each centroid, and a round adds to it only what the centroids'
changed components contribute. The squared distance follows from the product
and the two lengths, so nothing is rounded and results do not depend on how
rows are spread over tasks.

Vectors and products stay on the executors that hold them, in memory or on
their disks. Those of a lost executor are computed again from the input, by
the steps since the start, which need no other rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import kept, read_corpus
from .vectors import lists, matrix

#: Scaled components are smaller than this, so that distances fit into 64 bits.
LIMIT = 1 << 27

_STATE = "vec_id long, components array<long>, products array<long>, cluster int, distance long"
_NAMES = ["vec_id", "components", "products", "cluster", "distance"]


@dataclass
class Clusters:
    """``vectors`` has ``vec_id``, ``cluster`` and ``distance`` (squared) for
    each vector; ``centroids`` has their integer components."""

    vectors: DataFrame
    centroids: np.ndarray


def _scaled(length: int, scale: int, n_centroids: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), length))
            values = np.floor(matrix(batch.column(1), length).astype(np.float64) * scale)
            fits = (np.abs(values) < LIMIT).all(axis=1)  # neither NaN nor infinite
            values = values[fits].astype(np.int64)
            nothing = np.zeros(len(values), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(fits)), lists(values), lists(np.zeros((len(values), n_centroids), np.int64)),
                 pa.array(nothing.astype(np.int32)), pa.array(nothing)], _NAMES)

    return scaled


def _assigned(old: np.ndarray, new: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Vectors with their products and nearest centroids after a move from
    ``old`` to ``new``; of equally near ones the first."""
    changes = [(k, np.flatnonzero(new[k] - old[k])) for k in range(len(new))]
    lengths = (new * new).sum(axis=1)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, products = matrix(batch.column(1), new.shape[1]), matrix(batch.column(2), len(new)).copy()
            for k, changed in changes:
                if len(changed):
                    products[:, k] += vectors[:, changed] @ (new[k, changed] - old[k, changed])
            distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * products + lengths
            cluster = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), lists(products), pa.array(cluster.astype(np.int32)),
                 pa.array(distances[np.arange(len(cluster)), cluster])], _NAMES)

    return assigned


def _sums(n_centroids: int, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number and componentwise sum of this task's vectors in each cluster."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_centroids, length + 1), np.int64)
        for batch in batches:
            vectors, cluster = matrix(batch.column(0), length), batch.column(1).to_numpy()
            for k in range(n_centroids):
                own = vectors[cluster == k]
                total[k, 0] += len(own)
                total[k, 1:] += own.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_centroids, dtype=np.int32)), lists(total)], ["cluster", "sums"])

    return sums


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without
    vectors stays."""
    n, length = centroids.shape
    parts = state.select("components", "cluster").mapInArrow(_sums(n, length), "cluster int, sums array<long>")
    total = np.zeros((n, length + 1), np.int64)
    for r in parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("s")).collect():
        total[r.cluster, r.pos] = r.s
    filled = total[:, 0] > 0
    new = centroids.copy()
    new[filled] = total[filled, 1:] // total[filled, :1]
    return new


def cluster_vectors(vectors: DataFrame, n_clusters: int = 8, rounds: int = 10, seed: int = 3, length: int = 64,
                    scale: int = 1024, id_column: str = "vec_id", vector_column: str = "embedding") -> Clusters:
    """Clusters of the vectors with ``length`` finite components.

    Others are left out: null vectors, those of another length, with null, NaN
    or infinite components, or with components of 2**27 / ``scale`` and more.
    The centroids start as the vectors whose ids have the smallest hashes with
    the seed; ``rounds`` times, all vectors go to their nearest centroid and
    every centroid moves to the mean of its own. Repeated rows count as often
    as they come. Rows without an id take part, but no centroid starts at one
    while others are left. With fewer vectors than clusters there are fewer
    centroids. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    first = (rows.mapInArrow(_scaled(length, scale, n_clusters), _STATE)
             .select("components", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("hash"))
             .orderBy(F.col("hash").asc_nulls_last(), "components").limit(n_clusters).collect())
    centroids = np.array([r.components for r in first], np.int64).reshape(-1, length)
    state = rows.mapInArrow(_scaled(length, scale, len(centroids)), _STATE)
    if not len(centroids):
        return Clusters(state.select("vec_id", "cluster", "distance"), centroids)
    before, held = np.zeros_like(centroids), None
    for _ in range(rounds):
        state = state.mapInArrow(_assigned(before, centroids), _STATE).persist(StorageLevel.MEMORY_AND_DISK)
        before, centroids = centroids, _moved(state, centroids)
        if held is not None:
            held.unpersist()
        held = state
    assigned = kept(state.mapInArrow(_assigned(before, centroids), _STATE).select("vec_id", "cluster", "distance"))
    if held is not None:
        held.unpersist()
    return Clusters(assigned, centroids)


def cluster_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, squared distance and inertia of every vector of ``embeddings``,
    with a digest of its centroid."""
    found = cluster_vectors(read_corpus(spark, folder, "embeddings"))
    inertia = {r.cluster: r.s for r in found.vectors.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    about = [(k, inertia.get(k, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
             for k, c in enumerate(found.centroids)]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.vectors.join(F.broadcast(table), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
