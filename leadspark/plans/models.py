"""Model jobs: splits, intent and capacity models, metrics and reports."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round_exact
from ..operators import drift as D
from ..operators import evaluation as E
from ..operators import leads as L
from ..operators import scoring as S
from ..operators import training as T
from ..operators.prospects import intent_signal
from ..session import output_dir, run_dir, written
from ..sources.schemas import PROSPECTS
from ..sources.tables import write_table
from . import materialize as M
from .leads import ROW_SCORES_CTE, customer_ids, customers, later_customers, prospect_rows
from .materialize import input_version


def model_dir(spark: SparkSession, base: str, name: str) -> str:
    """Model folder for the current snapshot and settings. A replaced snapshot
    gets models of its own, as other inputs do."""
    settings = hashlib.sha1(repr((T.LIVE_INTENT, T.CALIBRATED_INTENT)).encode()).hexdigest()[:8]
    return output_dir(spark, "models", f"{input_version(spark, base, ['prospects'])}-{settings}", name)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def features_and_label(spark: SparkSession, base: str) -> DataFrame:
    """The intent features and conversion label, one row per customer."""
    return T.intent_features(prospect_rows(spark, base)).distinct()


def prior_and_label(spark: SparkSession, base: str) -> DataFrame:
    """The rule-based prior as a score, with the conversion label."""
    return S.conversion_prior(prospect_rows(spark, base)).select(
        "customer_id", F.col("prior").alias("score"),
        F.col("actually_took_loan").alias("label")).distinct()


# ---------------------------------------------------------------- splits and features

def intent_features_job(spark: SparkSession, base: str) -> DataFrame:
    """The five behaviour features and the label the intent model trains on."""
    return T.intent_features(prospect_rows(spark, base)).distinct()


def holdout_split_job(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 80/20 train/test side per customer."""
    return T.holdout_split(customer_ids(spark, base)).select("customer_id", "split")


def stratified_split_job(spark: SparkSession, base: str) -> DataFrame:
    """Label-stratified 75/25 split with three training folds."""
    df = customers(spark, base, F.col("actually_took_loan").alias("label"))
    return T.stratified_split(df).select("customer_id", "label", "split", "fold")


def class_weights_job(spark: SparkSession, base: str) -> DataFrame:
    """Positive weight and balanced class weights for training."""
    return T.class_weights(customers(spark, base, F.col("actually_took_loan").alias("label")))


def snapshot_drift_job(spark: SparkSession, base: str) -> DataFrame:
    """How far each numeric column of the later extract has moved, to decide
    whether the models still fit."""
    columns = D.numeric_columns(PROSPECTS)
    return D.snapshot_drift(customers(spark, base, *columns), later_customers(spark, base, *columns), columns)


# ---------------------------------------------------------------- live intent model

def train_intent_job(spark: SparkSession, base: str) -> DataFrame:
    """Fit the intent model on the train side, save it and report the
    holdout AUC."""
    rows = T.holdout_split(features_and_label(spark, base)).persist()
    train = rows.where(F.col("split") == "train")
    model = T.train_intent(train, T.LIVE_INTENT)
    path = model_dir(spark, base, "intent")
    model.write().overwrite().save(path)
    test = T.predict_proba(model, rows.where(F.col("split") == "test"))
    auc = E.roc_auc(test, "probability", "label").select("auc")
    counts = train.agg(F.count(F.lit(1)).cast("long").alias("train_rows"),
                       F.count_if(F.col("label") == 1).cast("long").alias("train_positives"))
    out = counts.crossJoin(auc).select("train_rows", "train_positives",
                                       F.col("auc").alias("holdout_auc"),
                                       F.lit(path).alias("model_path"))
    result = spark.createDataFrame(out.collect(), out.schema)
    rows.unpersist()
    return result


def _intent_model(spark: SparkSession, base: str) -> PipelineModel:
    path = model_dir(spark, base, "intent")
    if not _exists(spark, path):
        train_intent_job(spark, base)
    return PipelineModel.load(path)


def predict_intent_job(spark: SparkSession, base: str) -> DataFrame:
    """Positive-class probability of every customer from the saved model."""
    model = _intent_model(spark, base)
    return T.predict_proba(model, features_and_label(spark, base)).select("customer_id",
                                                                          "probability")


def train_and_score_leads_job(spark: SparkSession, base: str) -> DataFrame:
    """Train on a seeded 80% of customers, save the model, score everyone
    with its probabilities, write the scored table and the holdout metrics."""
    people = customers(spark, base)
    rows = T.holdout_split(T.intent_features(people)).persist()
    model = T.train_intent(rows.where(F.col("split") == "train"), T.LIVE_INTENT)
    model_path = model_dir(spark, base, "intent")
    model.write().overwrite().save(model_path)
    probs = T.predict_proba(model, rows).select("customer_id", "split", "label", "probability")
    probs = probs.persist()
    test = probs.where(F.col("split") == "test")
    metrics = E.roc_auc(test, "probability", "label").select("auc").crossJoin(
        E.classification_metrics(test, "probability", "label").select("precision", "recall"))
    write_table(metrics, run_dir(spark, "train_and_score_metrics"), fmt="json")
    with_p = people.join(probs.select("customer_id", F.col("probability").alias("intent_probability")),
                         "customer_id")
    scored = L.score_leads(with_p, F.col("intent_probability"))
    path = run_dir(spark, "train_and_score")
    write_table(scored, path, partition_by=["rag_status"])
    rows.unpersist()
    probs.unpersist()
    return spark.read.parquet(path).select(
        "customer_id", "intent_probability", "intent_score", "capacity_score", "propensity_score",
        "composite_score", "rag_status", "confidence_level")


# ---------------------------------------------------------------- calibrated intent model

def _split_features(spark: SparkSession, base: str) -> DataFrame:
    return T.stratified_split(features_and_label(spark, base))


def train_calibrated_intent_job(spark: SparkSession, base: str) -> DataFrame:
    """Calibrated intent model: folds of the train side, report on the test
    side, refit on all rows and save; also save the uncalibrated full-data
    model for importances. The three fits are independent, so they are
    submitted concurrently (seven boosted-tree fits in all)."""
    from concurrent.futures import ThreadPoolExecutor

    rows = _split_features(spark, base).persist()
    train = rows.where(F.col("split") == "train")
    everyone = T.assign_folds(rows.drop("split", "fold")).persist()
    with ThreadPoolExecutor(max_workers=3) as pool:
        on_train = pool.submit(T.train_calibrated_intent, train, T.CALIBRATED_INTENT)
        on_all = pool.submit(T.train_calibrated_intent, everyone, T.CALIBRATED_INTENT)
        full = pool.submit(T.train_intent, T.positive_weights(everyone), T.CALIBRATED_INTENT,
                           "_weight")
        calibrated, final, uncalibrated = on_train.result(), on_all.result(), full.result()
    final.save(model_dir(spark, base, "calibrated_intent"))
    uncalibrated.write().overwrite().save(model_dir(spark, base, "uncalibrated_intent"))
    test = calibrated.predict(rows.where(F.col("split") == "test")).persist()
    ran = E.ranked_scores(test, "probability", "label").persist()
    auc = E.roc_auc_from(ran).select(F.col("auc").alias("test_auc"))
    ap = E.average_precision_from(ran).select(
        F.col("average_precision").alias("test_average_precision"))
    means = test.agg(F.avg("probability").alias("mean_probability"),
                     F.avg(F.col("label").cast("double")).alias("base_rate"))
    report = auc.crossJoin(ap).crossJoin(means)
    result = spark.createDataFrame(report.collect(), report.schema)
    for df in (rows, test, everyone, ran):
        df.unpersist()
    return result


def feature_importance_job(spark: SparkSession, base: str) -> DataFrame:
    """Importances of the uncalibrated full-data model, descending."""
    path = model_dir(spark, base, "uncalibrated_intent")
    if _exists(spark, path):
        model = PipelineModel.load(path)
    else:
        rows = T.positive_weights(features_and_label(spark, base))
        model = T.train_intent(rows, T.CALIBRATED_INTENT, "_weight")
        model.write().overwrite().save(path)
    pairs = T.feature_importance(model)
    df = spark.createDataFrame(pairs, "feature string, raw double")
    ordered = df.orderBy(F.col("raw").desc(), F.col("feature"))
    from pyspark.sql import Window
    return ordered.select("feature", round_exact("raw", 4).alias("importance"),
                          F.row_number().over(Window.orderBy(F.col("raw").desc(), "feature"))
                          .cast("int").alias("rank"))


# ---------------------------------------------------------------- metrics of the prior

def confusion_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts of the rule-based prior at threshold 0.5."""
    return E.confusion_matrix(prior_and_label(spark, base), "score", "label")


def classification_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and accuracy of the prior at 0.5."""
    return E.classification_metrics(prior_and_label(spark, base), "score", "label")


def roc_auc_job(spark: SparkSession, base: str) -> DataFrame:
    """Exact AUC of the prior against the conversion label."""
    return E.roc_auc(prior_and_label(spark, base), "score", "label")


def average_precision_job(spark: SparkSession, base: str) -> DataFrame:
    """Average precision of the prior."""
    return E.average_precision(prior_and_label(spark, base), "score", "label")


def roc_curve_job(spark: SparkSession, base: str) -> DataFrame:
    """Thinned ROC curve of the prior."""
    return E.roc_curve(prior_and_label(spark, base), "score", "label")


def approx_roc_auc_job(spark: SparkSession, base: str) -> DataFrame:
    """AUC of the prior within a bounded error, from quantile buckets."""
    return E.approx_roc_auc(prior_and_label(spark, base), "score", "label")


def intent_sketch(spark: SparkSession, base: str, extract: str = "prospects") -> DataFrame:
    """The stored sketch of an extract's intent signals, made when the extract
    is first asked for."""
    return M.reuse_or_build(spark, base, f"intent_sketch_{extract}", [extract],
                            lambda: E.rank_sketch(extract_signals(spark, base, extract), "signal"))


def extract_signals(spark: SparkSession, base: str, extract: str = "prospects") -> DataFrame:
    """The intent signal of each customer of an extract."""
    rows = customers if extract == "prospects" else later_customers
    return rows(spark, base, intent_signal().alias("signal"))


def approx_intent_percentile_job(spark: SparkSession, base: str) -> DataFrame:
    """Intent percentile within half a point, from the extract's stored sketch."""
    return E.approx_percentile(extract_signals(spark, base), "signal", sketches=intent_sketch(spark, base)).select(
        "customer_id", "signal", "percentile")


def intent_percentile_over_extracts_job(spark: SparkSession, base: str) -> DataFrame:
    """Percentile of each customer of the later extract among the signals of
    both extracts, within half a point, so that a customer's standing does not
    jump with the make-up of one extract. Only the later extract is read once
    the earlier one has its sketch."""
    sketches = intent_sketch(spark, base).union(intent_sketch(spark, base, "prospects_later"))
    return E.approx_percentile(extract_signals(spark, base, "prospects_later"), "signal", sketches=sketches).select(
        "customer_id", "signal", "percentile")


def quality_report(scored: DataFrame, test: DataFrame) -> DataFrame:
    """One nested record of how well ``score`` tells the ``label`` on the test
    rows: sizes, metrics, confusion counts, ROC points and the base rate of all
    ``scored`` rows, which have a ``split``."""
    sizes = scored.agg(F.count_if(F.col("split") == "train").cast("long").alias("train_size"),
                       F.count_if(F.col("split") == "test").cast("long").alias("test_size"),
                       round_exact(F.avg(F.col("label").cast("double")), 4).alias("base_rate"))
    counts = E.confusion_counts(test, "score", "label")
    metrics = E.classification_metrics_from_counts(counts)
    ran = E.ranked_scores(test, "score", "label").persist()
    auc = E.roc_auc_from(ran).select(round_exact("auc", 4).alias("auc"))
    ap = E.average_precision_from(ran).select(
        round_exact("average_precision", 4).alias("average_precision"))
    curve = E.roc_curve_from(ran).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("point", "fpr", "tpr"))),
                    lambda p: F.struct(p["fpr"].alias("fpr"), p["tpr"].alias("tpr"))).alias("roc"))
    report = (sizes.crossJoin(auc).crossJoin(ap)
              .crossJoin(metrics.select(*[round_exact(c, 4).alias(c) for c in
                                          ("accuracy", "precision", "recall", "f1")]))
              .crossJoin(counts.select(F.array(F.array("tn", "fp"), F.array("fn", "tp"))
                                       .alias("confusion")))
              .crossJoin(curve))
    report = report.select("train_size", "test_size", "auc", "average_precision", "accuracy",
                           "precision", "recall", "f1", "confusion", "roc", "base_rate")
    result = scored.sparkSession.createDataFrame(report.collect(), report.schema)
    ran.unpersist()
    return result


def model_report_job(spark: SparkSession, base: str) -> DataFrame:
    """One nested record of model quality for the rule-based prior on the
    test side of the stratified split, also written as one JSON document."""
    scored = T.stratified_split(prior_and_label(spark, base)).persist()
    result = quality_report(scored, scored.where(F.col("split") == "test"))
    write_table(result.coalesce(1), run_dir(spark, "model_report"), fmt="json")
    scored.unpersist()
    return result


def calibrated_report(model: T.CalibratedIntent, rows: DataFrame) -> DataFrame:
    """The quality record of a calibrated intent model on the rows it was fitted
    on (``features``, ``label``, ``fold``), each scored by parts of the model that
    never saw it, so that all of them are test rows. It also has the lowest and
    highest probability and the mean importance of each feature."""
    held_out = model.predict_held_out(rows, "score").select("score", "label", F.lit("test").alias("split")).persist()
    parts = [dict(T.feature_importance(t)) for t in model.trees]
    importances = F.array(*[F.struct(F.lit(name).alias("feature"), F.lit(round(sum(p[name] for p in parts) / len(parts), 4)).alias("importance"))
                            for name in parts[0]])
    bounds = held_out.agg(F.min("score").alias("lowest"), F.max("score").alias("highest"))
    result = quality_report(held_out, held_out).crossJoin(bounds).withColumn("importances", importances)
    result = rows.sparkSession.createDataFrame(result.collect(), result.schema)
    held_out.unpersist()
    return result


# ---------------------------------------------------------------- capacity model and blends

def capacity_adjustment_job(spark: SparkSession, base: str) -> DataFrame:
    """Balanced logistic model of conversion on affordability; 0-100 adjustment."""
    from . import ledger
    people = customers(spark, base, "actually_took_loan")
    feats = ledger.monthly_features_job(spark, base).join(
        people.select("customer_id", F.col("actually_took_loan").alias("label")), "customer_id")
    scored, model = T.capacity_adjustment(feats)
    model.write().overwrite().save(model_dir(spark, base, "capacity_adjustment"))
    return scored


def scale_intent_job(spark: SparkSession, base: str) -> DataFrame:
    """The prior scaled to 0-100 between its population minimum and maximum."""
    prior = S.conversion_prior(prospect_rows(spark, base)).select("customer_id", "prior").distinct()
    return T.scale_intent(prior, "prior").select("customer_id", "intent_score", "lo", "hi")


def blended_capacity_job(spark: SparkSession, base: str) -> DataFrame:
    """Rule capacity blended with a model adjustment weighted 15%."""
    df = S.conversion_prior(S.capacity_score(prospect_rows(spark, base)))
    return df.select("customer_id",
                     T.blended_capacity(F.col("capacity_raw"), F.lit(100.0) * F.col("prior"))
                     .alias("blended_capacity")).distinct()




# ---------------------------------------------------------------- DuckDB statements
# DuckDB SQL over the tables registered as views. The score is the
# rule-based conversion prior and the label is the conversion outcome.

PRIOR_EXPR = """least(greatest(0.01::DOUBLE
    + ((CASE WHEN coalesce(loan_calculator_usage > 0, false) THEN 1.0 ELSE 0.0 END)::DOUBLE * 0.1::DOUBLE
       + (CASE WHEN coalesce(application_started_not_completed = 1, false) THEN 1.0 ELSE 0.0 END)::DOUBLE
         * 0.15::DOUBLE)
    + ((CASE WHEN coalesce(salary_hike_detected = 1, false) THEN 1.0 ELSE 0.0 END)::DOUBLE
       + (CASE WHEN coalesce(new_rent_payment = 1, false) THEN 1.0 ELSE 0.0 END)::DOUBLE
       + (CASE WHEN coalesce(marriage_indicators = 1, false) THEN 1.0 ELSE 0.0 END)::DOUBLE) * 0.05::DOUBLE
    + (CASE WHEN coalesce(credit_score > 750, false) THEN 1.0 ELSE 0.0 END)::DOUBLE * 0.02::DOUBLE
    + (CASE WHEN coalesce(credit_score < 600, false) THEN 1.0 ELSE 0.0 END)::DOUBLE * -0.1::DOUBLE,
    0.0), 1.0) + 0.0"""

PRIOR_CTE = """
s AS (
  SELECT customer_id, actually_took_loan AS label, """ + PRIOR_EXPR + """ AS score
  FROM (SELECT DISTINCT * FROM prospects)),
cm AS (
  SELECT count(*) FILTER (WHERE label IS DISTINCT FROM 1 AND score < 0.5)::BIGINT AS tn,
    count(*) FILTER (WHERE label IS DISTINCT FROM 1 AND score >= 0.5)::BIGINT AS fp,
    count(*) FILTER (WHERE label = 1 AND score < 0.5)::BIGINT AS fn,
    count(*) FILTER (WHERE label = 1 AND score >= 0.5)::BIGINT AS tp
  FROM s),
v AS (
  SELECT score, count(*)::BIGINT AS cnt, count(*) FILTER (WHERE label = 1)::BIGINT AS pos
  FROM s WHERE score IS NOT NULL GROUP BY score)
"""

INTENT_FEATURES_SQL = """
SELECT customer_id, [loan_page_visits::DOUBLE, loan_calculator_usage::DOUBLE,
  time_on_loan_pages::DOUBLE, application_started_not_completed::DOUBLE,
  last_visit_days_ago::DOUBLE] AS features, actually_took_loan::INTEGER AS label
FROM (SELECT DISTINCT * FROM prospects)"""

_NUMERIC = D.numeric_columns(PROSPECTS)
_LONG_FORM = (f"(SELECT {', '.join(f'{c}::DOUBLE AS {c}' for c in _NUMERIC)} FROM (SELECT DISTINCT * FROM {{}}))"
              f" UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(_NUMERIC)}))")

SNAPSHOT_DRIFT_SQL = f"""
WITH v AS (
  SELECT column_name, CASE WHEN NOT isnan(value) THEN value END AS value, 1 AS before, 0 AS after FROM {_LONG_FORM.format("prospects")}
  UNION ALL
  SELECT column_name, CASE WHEN NOT isnan(value) THEN value END, 0, 1 FROM {_LONG_FORM.format("prospects_later")}),
d AS (SELECT column_name, value, sum(before) AS before, sum(after) AS after FROM v GROUP BY ALL),
r AS (
  SELECT *, sum(before) OVER (PARTITION BY column_name ORDER BY value) - before / 2 AS c, sum(before) OVER (PARTITION BY column_name) AS n
  FROM d WHERE value IS NOT NULL),
b AS (
  SELECT column_name, greatest(ceil(10 * c / n), 1) AS bin, before, after FROM r
  UNION ALL SELECT column_name, 0, before, after FROM d WHERE value IS NULL),
s AS (SELECT column_name, bin, sum(before) AS before, sum(after) AS after FROM b GROUP BY ALL),
q AS (
  SELECT *, greatest(before / sum(before) OVER w, 0.0001) AS p, greatest(after / sum(after) OVER w, 0.0001) AS q
  FROM s WINDOW w AS (PARTITION BY column_name))
SELECT column_name, sum((q - p) * ln(q / p) ORDER BY bin)::DOUBLE AS drift, coalesce(sum(before) FILTER (bin = 0), 0)::BIGINT AS nulls_before,
  coalesce(sum(after) FILTER (bin = 0), 0)::BIGINT AS nulls_after
FROM q GROUP BY column_name"""

CLASS_WEIGHTS_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE actually_took_loan = 1)::BIGINT AS positives,
    count(*) FILTER (WHERE actually_took_loan != 1)::BIGINT AS negatives
  FROM (SELECT DISTINCT * FROM prospects))
SELECT positives, negatives,
  negatives::DOUBLE / greatest(positives, 1)::DOUBLE AS pos_weight,
  CASE WHEN negatives > 0 THEN (positives + negatives)::DOUBLE / (2.0 * negatives::DOUBLE) ELSE 0.0 END
    AS weight_0,
  CASE WHEN positives > 0 THEN (positives + negatives)::DOUBLE / (2.0 * positives::DOUBLE) ELSE 0.0 END
    AS weight_1
FROM c"""

CONFUSION_MATRIX_SQL = "WITH " + PRIOR_CTE + """
SELECT 0::INTEGER AS actual, 0::INTEGER AS predicted, tn AS count FROM cm
UNION ALL SELECT 0, 1, fp FROM cm UNION ALL SELECT 1, 0, fn FROM cm UNION ALL SELECT 1, 1, tp FROM cm"""

CLASSIFICATION_METRICS_SQL = "WITH " + PRIOR_CTE + """,
pr AS (
  SELECT *, coalesce(CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp)::DOUBLE END, 0.0) AS precision,
    coalesce(CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn)::DOUBLE END, 0.0) AS recall
  FROM cm)
SELECT precision, recall,
  coalesce(CASE WHEN precision + recall > 0 THEN 2.0 * precision * recall / (precision + recall) END, 0.0)
    AS f1,
  coalesce(CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn)::DOUBLE / (tp + tn + fp + fn)::DOUBLE END, 0.0)
    AS accuracy
FROM pr"""

ROC_AUC_SQL = "WITH " + PRIOR_CTE + """,
r AS (SELECT *, sum(cnt) OVER (ORDER BY score ROWS UNBOUNDED PRECEDING) - cnt AS before FROM v),
a AS (
  SELECT sum(pos * (2 * before + cnt + 1))::HUGEINT AS s2, sum(pos)::BIGINT AS p,
    (sum(cnt) - sum(pos))::BIGINT AS q FROM r)
SELECT CASE WHEN p > 0 AND q > 0 THEN (s2 - p::HUGEINT * (p + 1))::DOUBLE / (2.0 * p::DOUBLE * q::DOUBLE)
  END AS auc, coalesce(p, 0)::BIGINT AS positives, coalesce(q, 0)::BIGINT AS negatives
FROM a"""

AVERAGE_PRECISION_SQL = "WITH " + PRIOR_CTE + """,
r AS (
  SELECT *, sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_pos,
    sum(cnt) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_cnt,
    sum(pos) OVER () AS total_pos
  FROM v)
SELECT CASE WHEN max(total_pos) > 0 THEN coalesce(sum(pos::DOUBLE / total_pos::DOUBLE
    * (cum_pos::DOUBLE / cum_cnt::DOUBLE)) FILTER (WHERE pos > 0), 0.0) END AS average_precision
FROM r"""

ROC_CURVE_SQL = "WITH " + PRIOR_CTE + """,
r AS (
  SELECT *, cnt - pos AS neg,
    row_number() OVER (ORDER BY score DESC) AS pos_no,
    sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tps,
    sum(cnt - pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fps,
    lead(pos) OVER (ORDER BY score DESC) AS next_pos,
    lead(cnt - pos) OVER (ORDER BY score DESC) AS next_neg,
    sum(pos) OVER () AS total_pos, sum(cnt - pos) OVER () AS total_neg
  FROM v),
k AS (
  SELECT row_number() OVER (ORDER BY pos_no) AS idx, tps, fps, total_pos, total_neg FROM r
  WHERE pos_no = 1 OR next_pos IS NULL OR next_pos != pos OR next_neg != neg),
pts AS (
  SELECT idx, tps, fps, total_pos, total_neg FROM k
  UNION ALL SELECT 0, 0, 0, max(total_pos), max(total_neg) FROM k),
st AS (SELECT greatest(1, count(*) // 60) AS stride FROM pts)
SELECT (idx // stride)::INTEGER AS point,
  printf('%.4f', fps::DOUBLE / total_neg::DOUBLE)::DOUBLE + 0.0 AS fpr,
  printf('%.4f', tps::DOUBLE / total_pos::DOUBLE)::DOUBLE + 0.0 AS tpr
FROM pts, st WHERE idx % stride = 0"""

SCALE_INTENT_SQL = "WITH " + PRIOR_CTE + """,
b AS (SELECT min(score) AS lo, max(score) AS hi FROM s)
SELECT customer_id, CASE WHEN hi = lo THEN 50.0 ELSE 100.0 * (score - lo) / (hi - lo) END AS intent_score,
  lo, hi
FROM s, b"""

BLENDED_CAPACITY_SQL = "WITH " + ROW_SCORES_CTE + """,
pr AS (SELECT customer_id, capacity_raw, """ + PRIOR_EXPR + """ AS prior FROM s)
SELECT customer_id, least(greatest(0.85::DOUBLE * capacity_raw + 0.15::DOUBLE * (100.0::DOUBLE * prior),
  0.0), 100.0) AS blended_capacity
FROM pr"""
