"""Splits depend only on the seed and the customer id."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadspark.operators import training as T


def _people(spark, n=6000, positive_every=9):
    return spark.range(n).select(
        F.format_string("CUST%09d", F.col("id")).alias("customer_id"),
        (F.col("id") % positive_every == 0).cast("int").alias("label"))


def test_holdout_share_and_stability(spark):
    df = _people(spark)
    a = T.holdout_split(df)
    share = a.where(F.col("split") == "test").count() / df.count()
    assert abs(share - 0.2) <= 0.02
    b = T.holdout_split(df.repartition(7).orderBy(F.rand(3)))
    diff = a.alias("a").join(b.alias("b"), "customer_id").where(F.col("a.split") != F.col("b.split"))
    assert diff.count() == 0


def test_stratified_counts_and_folds(spark):
    df = _people(spark, 3001, 7)
    out = T.stratified_split(df).cache()
    for label in (0, 1):
        n = df.where(F.col("label") == label).count()
        test = out.where((F.col("label") == label) & (F.col("split") == "test")).count()
        assert test == round(0.25 * n)
        sizes = [r["count"] for r in out.where((F.col("label") == label) & (F.col("split") == "train"))
                 .groupBy("fold").count().collect()]
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1
    assert out.where((F.col("split") == "test") & F.col("fold").isNotNull()).count() == 0
    again = T.stratified_split(df.repartition(5))
    changed = out.alias("a").join(again.alias("b"), "customer_id").where(
        (F.col("a.split") != F.col("b.split")) | ~F.col("a.fold").eqNullSafe(F.col("b.fold")))
    assert changed.count() == 0


def test_class_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "label int")
    w = T.class_weights(df).first()
    assert (w.positives, w.negatives, w.pos_weight) == (1, 3, 3.0)
    assert (w.weight_0, w.weight_1) == (4 / 6, 2.0)
