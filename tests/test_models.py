"""Model fitting, persistence and calibration on small made-up data with a
planted signal. Fits here use few rounds so the tests stay quick."""

from __future__ import annotations

import random
import tempfile
from pyspark.sql import functions as F
from leadspark.operators import training as T
from leadspark.plans import models

QUICK = T.BoostingParams(rounds=8, depth=3, learning_rate=0.3)


def _rows(spark, n=800, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        visits = rnd.randint(0, 10)
        calc = rnd.randint(0, 3) if visits > 2 else 0
        label = int(rnd.random() < 0.05 + 0.08 * calc + 0.02 * visits)
        rows.append((f"CUST{i:09d}", [float(visits), float(calc), float(rnd.randint(0, 30)),
                                      float(rnd.random() < 0.1), float(rnd.randint(1, 29))], label))
    return spark.createDataFrame(rows, "customer_id string, features array<double>, label int")


def test_calibration_brings_mean_near_base_rate(spark):
    rows = T.assign_folds(_rows(spark, 1500, 8))
    calibrated = T.train_calibrated_intent(rows, QUICK)
    scored = calibrated.predict(rows)
    stats = scored.agg(F.avg("probability").alias("p"), F.avg("label").alias("y")).first()
    assert abs(stats.p - stats.y) <= 0.05
    importances = T.feature_importance(calibrated.trees[0])
    assert abs(sum(v for _, v in importances) - 1.0) < 1e-6


def test_scale_intent_bounds(spark):
    df = spark.createDataFrame([("a", 0.2), ("b", 0.4), ("c", 0.3)], "customer_id string, p double")
    got = {r.customer_id: r.intent_score for r in T.scale_intent(df, "p").collect()}
    assert got == {"a": 0.0, "b": 100.0, "c": 100.0 * (0.3 - 0.2) / (0.4 - 0.2)}
    flat = spark.createDataFrame([("a", 0.2), ("b", 0.2)], "customer_id string, p double")
    assert {r.intent_score for r in T.scale_intent(flat, "p").collect()} == {50.0}


def test_score_leads_accepts_a_model(spark):
    from helpers import prospects_df
    from leadspark.operators import leads as L
    rows = _rows(spark, 300, 5)
    model = T.train_intent(rows, QUICK)
    df = prospects_df(spark, [{"loan_page_visits": v, "loan_calculator_usage": v % 3}
                              for v in range(10)])
    scored = L.score_leads(df, model)
    assert scored.count() == 10
    assert set(df.columns) <= set(scored.columns) and "features" not in scored.columns
    assert scored.where((F.col("intent_score") <= 0) | (F.col("intent_score") > 100)).count() == 0


def test_equal_rows_are_fitted_once_with_their_weight(spark):
    rows = _rows(spark, 60)
    again = rows.unionByName(rows.where("customer_id < 'CUST000000010'")).withColumn("w", F.lit(2.0))
    found = T.weighted_rows(again, "w")
    assert found.count() == rows.select("features", "label").distinct().count()
    assert found.agg(F.sum("_rows")).first()[0] == 140 and T.weighted_rows(again).agg(F.sum("_rows")).first()[0] == 70


def test_trees_score_each_combination_of_features_once(spark, monkeypatch):
    few = T.assign_folds(_rows(spark, 40))
    rows = few.crossJoin(spark.range(5)).withColumn("customer_id", F.concat_ws("-", "customer_id", "id")).drop("id").persist()
    combinations, by_fold = few.select("features").distinct().count(), few.select("fold", "features").distinct().count()
    walked, plain = [], T.predict_proba
    monkeypatch.setattr(T, "predict_proba", lambda model, df, out="probability": walked.append(df.count()) or plain(model, df, out))
    model = T.train_calibrated_intent(rows, QUICK)
    assert sum(walked) == few.select("fold", "features", "label").distinct().count()
    walked.clear()
    unknown = rows.limit(1).withColumns({"customer_id": F.lit("unknown"), "features": F.lit(None).cast("array<double>")})
    everyone = rows.unionByName(unknown)
    found = {r.customer_id: r.p for r in model.predict(everyone, "p").collect()}
    assert walked == [combinations + 1] * 3
    walked.clear()
    held_out = {r.customer_id: r.p for r in model.predict_held_out(rows, "p").collect()}
    assert sum(walked) == by_fold
    assert found == {r.customer_id: r.p for r in model._predict(everyone, "p").collect()} and len(found) == 201
    assert held_out == {r.customer_id: r.p for r in model._predict_held_out(rows, "p").collect()} and len(held_out) == 200


def test_models_follow_a_replaced_snapshot(spark, tmp_path, monkeypatch):
    from helpers import prospects_df
    monkeypatch.setattr(T, "CALIBRATED_INTENT", QUICK)
    monkeypatch.setattr(T, "LIVE_INTENT", QUICK)
    found = []
    for column in ("loan_page_visits", "loan_calculator_usage"):
        rows = [{column: i % 9, "actually_took_loan": int(i % 9 > 4)} for i in range(90)]
        prospects_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/prospects.parquet")
        top = models.feature_importance_job(spark, str(tmp_path)).where("rank = 1").first()
        assert (top.feature, top.importance) == (column, 1.0)
        found.append({r.customer_id: round(r.probability, 3) for r in models.predict_intent_job(spark, str(tmp_path)).collect()})
    assert len(found[1]) == 90 and len(set(found[1].values())) > 1


def test_report_and_capacity_of_hand_worked_rows(spark):
    rows = [(0.9, 1, "test"), (0.8, 0, "test"), (0.7, 1, "test"), (0.2, 0, "test"), (0.1, 1, "train"), (0.1, 0, "train")]
    scored = spark.createDataFrame(rows, "score double, label int, split string")
    r = models.quality_report(scored, scored.where("split = 'test'")).first()
    assert (r.train_size, r.test_size, r.base_rate, r.auc, r.average_precision) == (2, 4, 0.5, 0.75, 0.8333)
    assert (r.confusion, r.accuracy, r.precision, r.recall, r.f1) == ([[1, 1], [0, 2]], 0.75, 0.6667, 1.0, 0.8)
    people = [(f"c{i}", int(i >= 20), 0.9 - i / 50, 1000 * i, 50_000, 0.5) for i in range(40)]
    features = spark.createDataFrame(people, "customer_id string, label int, foir double, disposable_income long, estimated_monthly_income long, income_regularity_score double")
    adjustment = {r.customer_id: r.adjustment for r in T.capacity_adjustment(features)[0].collect()}
    assert adjustment["c0"] < 40 < 60 < adjustment["c39"] and abs(adjustment["c19"] + adjustment["c20"] - 100) < 1
