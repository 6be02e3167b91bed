"""Links between vectors with a cosine of at least 0.95, found by an index of
reference points.

1. *Index.* A vector is described by its nearest reference points, in order.
   Reference points are vectors themselves: a sample whose size grows with the
   cube root of the table, without those that lie close to another.
2. *Balls.* Vectors with the same first reference points in the same order and
   close to their common mean form a ball, and all others one of their own. A
   ball is so narrow that all its vectors are linked. However many near copies
   a vector has, they make a few balls.
3. *Retrieval.* An inverted list holds the balls that have a vector with a
   certain set of three among its nearest reference points. Balls that meet in
   a list, so that three points are shared, are compared.
4. *Verification.* By the triangle inequality, the angle between two centres
   mostly tells that all vectors of two balls are linked, or none. Where it does
   not, the vectors of one are compared with the other's centre, and where that
   does not tell either, with its vectors.

Every link that is counted is certain. One is missed only if two vectors share
fewer than three of their nearest reference points; of vectors with a cosine of
just 0.95, about one pair in fifty does.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import kept, read_corpus
from .graph import components
from .vectors import doubles, lists

#: Linked vectors have this cosine at least.
LEAST = 0.95
#: Reference points for each unit of the cube root of the number of vectors.
POINTS = 16
#: Nearest reference points that describe a vector, and how many of them two
#: vectors must share to be compared.
NEAREST, SHARED = 7, 3
#: Rounding of angles, in radians.
_SLACK = 1e-7

_ANGLE = math.acos(LEAST)
_Batches = Iterator[pa.RecordBatch]


def _unit(values: np.ndarray) -> np.ndarray:
    """Vectors of length 1; those without a direction are NaN."""
    with np.errstate(all="ignore"):
        values = values / np.abs(values).max(axis=1, keepdims=True)
        return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip((a * b).sum(axis=1), -1, 1))


def _with_direction(width: int) -> Callable[[_Batches], _Batches]:
    def with_direction(batches: _Batches) -> _Batches:
        for batch in batches:
            good = np.isfinite(_unit(doubles(batch.column("vector"), width))).all(axis=1)
            yield batch.filter(pa.array(good))

    return with_direction


def reference_points(nodes: DataFrame, n_vectors: int, width: int) -> np.ndarray:
    """A sample of the vectors, chosen by hash, without those within half the
    linking angle of an earlier one."""
    wanted = math.ceil(POINTS * n_vectors ** (1 / 3))
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(wanted).select("vector").toArrow()
    found = np.zeros((0, width))
    for one in _unit(doubles(sample.column("vector").combine_chunks(), width)):
        if not len(found) or (found @ one).max() < math.cos(_ANGLE / 2):
            found = np.concatenate((found, one[None]))
    return found


def _described(points: np.ndarray) -> Callable[[_Batches], _Batches]:
    """Adds the nearest reference points in order, and the vector as doubles."""
    n = min(NEAREST, len(points))

    def described(batches: _Batches) -> _Batches:
        for batch in batches:
            unit = _unit(doubles(batch.column("vector"), points.shape[1]))
            likeness = unit @ points.T
            near = np.argpartition(-likeness, n - 1, axis=1)[:, :n]
            near = np.take_along_axis(near, np.argsort(-np.take_along_axis(likeness, near, 1), axis=1, kind="stable"), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], lists(near.astype(np.int32)), lists(unit)],
                                             ["node", "copies", "first_id", "near", "unit"])

    return described


def _placed(batches: _Batches) -> _Batches:
    """The ball of each vector: its cell if that has others and the vector lies
    close to their mean, else its own."""
    for batch in batches:
        width = len(batch.column("unit")[0]) if batch.num_rows else 1
        unit, centre = doubles(batch.column("unit"), width), _unit(doubles(batch.column("sums"), width))
        angle = _angles(unit, np.nan_to_num(centre))
        inside = np.isfinite(centre).all(axis=1) & (angle <= _ANGLE / 2 - _SLACK)
        node = batch.column("node").to_numpy()
        cell = np.where(inside, batch.column("cell").fill_null(0).to_numpy(zero_copy_only=False), node)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(x) for x in ("node", "copies", "first_id", "near", "unit")), pa.array(cell.astype(np.int64)),
             pa.array(np.where(inside, angle, 0.0)), lists(np.where(inside[:, None], centre, unit))],
            ["node", "copies", "first_id", "near", "unit", "ball", "angle", "centre"])


def _entries(batches: _Batches) -> _Batches:
    """List and ball for each set of nearest reference points, once a batch."""
    for batch in batches:
        if batch.num_rows:
            near = np.sort(doubles(batch.column("near"), len(batch.column("near")[0])).astype(np.int64), axis=1)
            sets = list(combinations(range(near.shape[1]), min(SHARED, near.shape[1])))
            lists_ = np.zeros((len(near), len(sets)), np.int64)
            for k, chosen in enumerate(sets):
                for i in chosen:
                    lists_[:, k] = (lists_[:, k] << 21) | near[:, i]
            found = np.unique(np.stack((lists_.reshape(-1), np.repeat(batch.column("ball").to_numpy(), len(sets)))), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["list", "ball"])


def _judged(exact: bool) -> Callable[[_Batches], _Batches]:
    """Pairs of centres whose balls are linked throughout or may have links:
    those of single vectors by their cosine, others by angle and radius."""
    def judged(batches: _Batches) -> _Batches:
        for batch in batches:
            if not batch.num_rows:
                continue
            width = len(batch.column("x")[0])
            x, y = doubles(batch.column("x"), width), doubles(batch.column("y"), width)
            reach = batch.column("reach").to_numpy()
            angle, single = _angles(x, y), reach == 0
            every = np.where(single, (x * y).sum(axis=1) >= LEAST, angle + reach <= _ANGLE - _SLACK)
            maybe = every | (~single & (angle - reach <= _ANGLE + _SLACK))
            chosen = pa.array(every if exact else maybe)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(chosen), batch.column("b").filter(chosen),
                                              pa.array(every).filter(chosen)], ["a", "b", "every"])

    return judged


_PAIRS = "a long, b long, every boolean"


def linked_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row.

    ``n_links`` counts the other rows with a cosine of at least 0.95, repeated
    rows included; ``component_id`` is the smallest id that links lead to. Null,
    empty and zero vectors and those with null, NaN or infinite components link
    with nothing. A vector shorter than others counts as if it ended in zeros.
    Rows without an id count as links and get the component of their vector,
    null if no linked row has an id. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.withColumn("node", F.xxhash64("vector"))
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 1)
    nodes = kept(rows.where("size(vector) > 0").groupBy("node")
                 .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"), F.first("vector").alias("vector"))
                 .mapInArrow(_with_direction(width), "node long, copies long, first_id long, vector array<double>"))
    n_vectors = nodes.count()
    if not n_vectors:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    points = reference_points(nodes, n_vectors, width)
    described = (nodes.mapInArrow(_described(points), "node long, copies long, first_id long, near array<int>, unit array<double>")
                 .withColumn("cell", F.xxhash64(F.slice("near", 1, SHARED))))
    sums = F.expr("array(" + ", ".join(f"sum(unit[{i}])" for i in range(width)) + ")")
    cells = described.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), sums.alias("sums")).where("n > 1").drop("n")
    placed = kept(described.join(cells, "cell", "left").mapInArrow(
        _placed, "node long, copies long, first_id long, near array<int>, unit array<double>, ball long, angle double, centre array<double>"))
    balls = kept(placed.groupBy("ball").agg(F.sum("copies").alias("size"), F.min("first_id").alias("first_id"), F.max("angle").alias("radius"),
                                            F.first("centre").alias("centre")))

    entries = placed.select("near", "ball").mapInArrow(_entries, "list long, ball long").repartition("list").distinct()
    met = (entries.select("list", F.col("ball").alias("a")).join(entries.select("list", F.col("ball").alias("b")), "list")
           .where("a < b").select("a", "b").distinct())
    centres = balls.select("ball", "radius", "centre")
    pairs = kept(met.join(centres.toDF("a", "radius_a", "x"), "a").join(centres.toDF("b", "radius_b", "y"), "b")
                 .select("a", "b", (F.col("radius_a") + F.col("radius_b")).alias("reach"), "x", "y").mapInArrow(_judged(False), _PAIRS))

    # Where the centres do not tell: vectors of one ball against the other's centre, then against its vectors.
    own = placed.select("ball", "node", "unit")
    halves = kept(pairs.where("not every").join(own.toDF("a", "node", "x"), "a").join(centres.toDF("b", "reach", "y"), "b")
                  .select(F.col("node").alias("a"), "b", "reach", "x", "y").mapInArrow(_judged(False), _PAIRS))
    single = (halves.where("not every").join(own.toDF("a_ball", "a", "x"), "a").join(own.toDF("b", "node", "y"), "b")
              .select("a", F.col("node").alias("b"), F.lit(0.0).alias("reach"), "x", "y").mapInArrow(_judged(True), _PAIRS))
    single = kept(single)

    size, copies = balls.select("ball", "size"), placed.select("node", "copies", "ball")
    whole, half = pairs.where("every").select("a", "b"), halves.where("every").select("a", "b")
    for_balls = (whole.join(size.toDF("b", "n"), "b").select(F.col("a").alias("ball"), "n")
                 .union(whole.join(size.toDF("a", "n"), "a").select("b", "n"))
                 .union(half.join(copies.toDF("a", "n", "own"), "a").select("b", "n"))
                 .groupBy("ball").agg(F.sum("n").alias("by_ball")))
    for_nodes = (half.join(size.toDF("b", "n"), "b").select(F.col("a").alias("node"), "n")
                 .union(single.join(copies.toDF("b", "n", "own"), "b").select("a", "n"))
                 .union(single.join(copies.toDF("a", "n", "own"), "a").select("b", "n"))
                 .groupBy("node").agg(F.sum("n").alias("by_node")))
    ball_of = placed.select("node", "ball")
    edges = (whole.union(half.join(ball_of.toDF("a", "x"), "a").select("x", "b"))
             .union(single.select("a", "b").join(ball_of.toDF("a", "x"), "a").join(ball_of.toDF("b", "y"), "b").select("x", "y")))
    groups = balls.select("ball", "size", "first_id").join(components(edges).toDF("ball", "component"), "ball", "left") \
        .withColumn("component", F.coalesce("component", "ball"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    about = groups.join(smallest, "component").join(for_balls, "ball", "left")
    about = (ball_of.join(about, "ball").join(for_nodes, "node", "left")
             .select("node", "component_id", (F.col("size") - 1 + F.coalesce("by_ball", F.lit(0)) + F.coalesce("by_node", F.lit(0))).alias("n_links")))
    return (rows.select("vec_id", "node").join(about, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.expr("if(n_links is null, vec_id, component_id)").alias("component_id")))


def linked_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector of ``embeddings``, and whether it is
    the one that stays of its component."""
    found = linked_vectors(read_corpus(spark, folder, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
