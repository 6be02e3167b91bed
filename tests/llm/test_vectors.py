"""Operators on vectors against plain Python. All vectors are made up here."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from leadspark.llm import centroids, vector_duplicates
from leadspark.llm.corpus import library_on_workers

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    base = rng.standard_normal((120, 64)) / 8
    table = [(i, v.tolist(), 1, "clash") for i, v in enumerate(base)]
    table += [(200 + i, (base[7] + rng.standard_normal(64) / 120).tolist(), None, None) for i in range(40)]
    table += [(300 + i, base[9].tolist(), 2, None) for i in range(5)]
    odd = [None, [], [0.0] * 64, [1.0] * 3, [None] + [1.0] * 63, [math.nan] * 64, [math.inf] + [0.5] * 63, [3e38] * 64]
    return table + [(400 + i, v, 0, None) for i, v in enumerate(odd)] + [table[3], (None, base[7].tolist(), 0, None)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    library_on_workers(spark)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_clusters_equal_plain_integers(spark, vectors, rows, tmp_path):
    whole = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
             if v is not None and len(v) == 64 and all(x is not None and abs(x) < 1e5 for x in v)]
    by_hash = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in whole if i is not None)
    centres = [v for _, v in by_hash[:8]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))

    for _ in range(10):
        groups = [[v for _, v in whole if nearest(v)[1] == k] for k in range(8)]
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    expected = sorted(((i or -1), nearest(v)[1], nearest(v)[0]) for i, v in whole)
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = centroids.cluster_vectors_job(spark, str(tmp_path)).collect()
    assert sorted(((r.vec_id or -1), r.cluster, r.distance) for r in found) == expected
    for r in found:
        assert r.cluster_inertia == sum(d for _, k, d in expected if k == r.cluster)
        assert r.inertia == sum(d for *_, d in expected)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_fewer_vectors_than_clusters_and_none(spark, vectors):
    few = centroids.cluster_vectors(vectors.where("vec_id < 3"))
    assert len(few.centroids) == 3 and {r.distance for r in few.vectors.collect()} == {0}
    none = centroids.cluster_vectors(vectors.where("vec_id >= 400"))
    assert [r.vec_id for r in none.vectors.collect()] == [402]
    assert centroids.cluster_vectors(vectors.limit(0)).vectors.count() == 0


def groups_of(links, ids):
    group = {i: i for i in ids}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_linked_vectors_equal_all_pairs(spark, vectors, rows):
    def unit(v):
        v = [float(np.float32(math.nan if x is None else x)) for x in (v or [])]
        n = math.sqrt(sum(x * x for x in v))
        return np.array([x / n for x in v] + [0.0] * (64 - len(v))) if 0 < n < math.inf else None

    units = [unit(v) for _, v, *_ in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a)
             if units[a] is not None and units[b] is not None and units[a] @ units[b] >= 0.95]
    group = groups_of(links, range(len(rows)))
    smallest = {}
    for k, (i, *_) in enumerate(rows):
        smallest[group[k]] = min(smallest.get(group[k], 999), 999 if i is None else i)
    expected = sorted((i if i is not None else -1, sum(k in x for x in links), smallest[group[k]]) for k, (i, *_) in enumerate(rows))
    found = vector_duplicates.linked_vectors(vectors).collect()
    assert sorted((r.vec_id if r.vec_id is not None else -1, r.n_links, r.component_id) for r in found) == expected


def test_no_vectors_to_link(spark, vectors):
    assert vector_duplicates.linked_vectors(vectors.limit(0)).count() == 0
    assert [tuple(r) for r in vector_duplicates.linked_vectors(vectors.where("vec_id in (400, 401)")).sort("vec_id").collect()] == [(400, 0, 400), (401, 0, 401)]


def test_links_at_the_threshold_are_found_and_none_below(spark):
    rng = np.random.default_rng(8)
    first = rng.standard_normal((3000, 64))
    first /= np.linalg.norm(first, axis=1)[:, None]
    other = rng.standard_normal(first.shape)
    other -= (other * first).sum(1)[:, None] * first
    other /= np.linalg.norm(other, axis=1)[:, None]
    likeness = np.repeat([0.9501, 0.9499], 1500)[:, None]
    second = likeness * first + np.sqrt(1 - likeness ** 2) * other
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate((first, second)))], "vec_id long, embedding array<double>")
    linked = [r.vec_id for r in vector_duplicates.linked_vectors(table).where("n_links > 0").collect()]
    assert all(i % 3000 < 1500 for i in linked) and len(linked) >= 0.95 * 3000
