"""Global ranks and running totals, with the value range split into many
buckets so that offsets across buckets are exercised."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from leadspark.operators import ranking


@pytest.fixture
def skewed(spark):
    rnd = random.Random(5)
    # A third of all rows share one value; the rest are spread with ties.
    values = [7.0] * 700 + [float(rnd.randint(0, 300)) for _ in range(1300)] + [rnd.random() for _ in range(100)]
    pdf = pd.DataFrame({"id": [f"c{i}" for i in range(len(values))], "v": values})
    return spark.createDataFrame(pdf), pdf


def test_average_rank_matches_pandas_across_buckets(spark, skewed, monkeypatch):
    df, pdf = skewed
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 17)
    got = ranking.with_average_rank(df, "v").select("id", "avg_rank", "n").toPandas()
    want = pdf.assign(r=pdf["v"].rank(method="average"))
    merged = got.merge(want, on="id")
    assert (merged["avg_rank"] == merged["r"]).all()
    assert merged["n"].iloc[0] == len(pdf)
    n = len(pdf)
    assert got["avg_rank"].sum() == n * (n + 1) / 2


def test_running_totals_descending(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 3)
    stats = spark.createDataFrame([(float(i), i % 3) for i in range(20)], "v double, c long")
    ran, n = ranking.running_totals(stats, "v", ["c"], descending=True, rows_per_bucket=3)
    got = sorted((r.v, r.cum_c, r._pos) for r in ran.collect())
    expect = {}
    total = 0
    for pos, i in enumerate(range(19, -1, -1), start=1):
        total += i % 3
        expect[float(i)] = (total, pos)
    assert n == 20
    assert all(expect[v] == (cum, pos) for v, cum, pos in got)


def test_positions_are_a_total_order(spark):
    df = spark.range(0, 500).select(F.col("id"), (F.col("id") % 7).alias("g")).repartition(5)
    out = ranking.with_positions(df, [F.col("g").desc(), F.col("id").asc()])
    got = [(r.g, r.id) for r in out.orderBy("position").collect()]
    assert got == sorted(((i % 7, i) for i in range(500)), key=lambda t: (-t[0], t[1]))
    assert sorted(r.position for r in out.collect()) == list(range(1, 501))
