"""Intent and capacity models with Spark MLlib, and the data splits they use.

Splits hash the seed with ``customer_id``, so a customer's side never
depends on row order or partitioning. Models are ``PipelineModel`` objects
(feature assembly plus estimator) saved with MLlib's own writer.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import clip
from ..policy import INTENT_FEATURES, LABEL
from ..session import written
from . import ranking
from .leads import uniform_draw


@dataclass(frozen=True)
class BoostingParams:
    """Boosted-tree settings. The defaults are the live intent model."""

    rounds: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    seed: int = 42
    row_sampling: float = 1.0
    feature_sampling: str = "all"
    checkpoint_interval: int = 10


LIVE_INTENT = BoostingParams()
CALIBRATED_INTENT = BoostingParams(rounds=250, depth=4, learning_rate=0.05,
                                   row_sampling=0.85, feature_sampling="0.85")


def features_column() -> Column:
    """The five behaviour features as an array of doubles."""
    return F.array(*[F.col(c).cast("double") for c in INTENT_FEATURES])


def intent_features(df: DataFrame) -> DataFrame:
    """The five behaviour features as an array of doubles, and the label."""
    return df.select("customer_id", features_column().alias("features"),
                     F.col(LABEL).cast("int").alias("label"))


def holdout_split(df: DataFrame, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` (train / test) from a hash of the seed and id."""
    return df.withColumn("split", F.when(uniform_draw(seed) < F.lit(test), F.lit("test"))
                         .otherwise(F.lit("train")))


def stratified_split(df: DataFrame, label: str = "label", test: float = 0.25, seed: int = 42,
                     folds: int = 3) -> DataFrame:
    """Add ``split`` and ``fold``: within each label exactly
    ``round(test * n)`` (half to even) customers are test, chosen by a hash
    of the seed and id; train rows get folds ``0..folds-1`` in turn.

    Positions within a label come from one range sort of the whole table,
    so no task holds a whole class.
    """
    keyed = df.withColumn("_u", uniform_draw(seed))
    order = [F.col(label).asc(), F.col("_u").asc(), F.col("customer_id").asc()]
    positioned = ranking.with_positions(keyed, order, "_gpos")
    per_label = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    smaller = F.sum("_n").over(Window.orderBy(label)
                               .rowsBetween(Window.unboundedPreceding, -1))
    # One row per label value: a handful of rows.
    per_label = per_label.select(label, "_n", F.coalesce(smaller, F.lit(0)).alias("_before"),
                                 F.rint(F.col("_n") * F.lit(test)).cast("long").alias("_n_test"))
    joined = positioned.join(F.broadcast(per_label), label)
    r = F.col("_gpos") - F.col("_before")
    is_test = r <= F.col("_n_test")
    return joined.withColumns({
        "split": F.when(is_test, F.lit("test")).otherwise(F.lit("train")),
        "fold": F.when(is_test, F.lit(None).cast("int"))
        .otherwise(((r - F.col("_n_test") - F.lit(1)) % F.lit(folds)).cast("int")),
    }).drop("_u", "_gpos", "_n", "_before", "_n_test")


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Positive weight ``neg / max(pos, 1)`` and balanced weights
    ``n / (2 * n_class)`` (0 for an empty class)."""
    counts = df.agg(F.count_if(F.col(label) == 1).cast("long").alias("positives"),
                    F.count_if(F.col(label) != 1).cast("long").alias("negatives"))
    n = (F.col("positives") + F.col("negatives")).cast("double")
    return counts.select(
        "positives", "negatives",
        (F.col("negatives").cast("double") / F.greatest(F.col("positives"), F.lit(1)).cast("double"))
        .alias("pos_weight"),
        F.when(F.col("negatives") > 0, n / (F.lit(2.0) * F.col("negatives").cast("double")))
        .otherwise(F.lit(0.0)).alias("weight_0"),
        F.when(F.col("positives") > 0, n / (F.lit(2.0) * F.col("positives").cast("double")))
        .otherwise(F.lit(0.0)).alias("weight_1"))


def _with_vector(df: DataFrame, n_features: int = len(INTENT_FEATURES)) -> DataFrame:
    cols = [F.col("features")[i].alias(f"_f{i}") for i in range(n_features)]
    return df.select("*", *cols)


def _assembler(n_features: int = len(INTENT_FEATURES)) -> VectorAssembler:
    return VectorAssembler(inputCols=[f"_f{i}" for i in range(n_features)], outputCol="_vec",
                           handleInvalid="keep")


def boosted_trees(params: BoostingParams, weight_col: str | None = None) -> Pipeline:
    gbt = GBTClassifier(featuresCol="_vec", labelCol="label", maxIter=params.rounds,
                        maxDepth=params.depth, stepSize=params.learning_rate, seed=params.seed,
                        subsamplingRate=params.row_sampling,
                        featureSubsetStrategy=params.feature_sampling,
                        checkpointInterval=params.checkpoint_interval,
                        predictionCol="_prediction")
    gbt = gbt.setProbabilityCol("_probability").setRawPredictionCol("_raw")
    if weight_col:
        gbt = gbt.setWeightCol(weight_col)
    return Pipeline(stages=[_assembler(), gbt])


def weighted_rows(rows: DataFrame, weight_col: str | None = None) -> DataFrame:
    """One row for each combination of features and label, weighing as much as
    all customers who have it. Every boosting round reads all its rows, and the
    combinations of five small counts grow far slower than the customers."""
    weight = F.lit(1.0) if weight_col is None else F.col(weight_col)
    return rows.groupBy("features", F.col("label").cast("double").alias("label")).agg(F.sum(weight).alias("_rows"))


def train_intent(train: DataFrame, params: BoostingParams = LIVE_INTENT,
                 weight_col: str | None = None) -> PipelineModel:
    """Fit boosted trees on ``features`` / ``label`` rows (cached for the fit)."""
    data = _sized(_with_vector(weighted_rows(train, weight_col)))
    try:
        return boosted_trees(params, "_rows").fit(data)
    finally:
        data.unpersist()


# Rows per training partition: each boosting round runs a few jobs over all
# partitions, so tiny partitions only add task overhead.
TRAIN_ROWS_PER_PARTITION = 500_000


def _sized(df: DataFrame) -> DataFrame:
    """Persist ``df`` with one partition per ``TRAIN_ROWS_PER_PARTITION``
    rows (from a count of the persisted data)."""
    cached = df.persist()
    rows = cached.count()
    wanted = max(1, -(-rows // TRAIN_ROWS_PER_PARTITION))
    if wanted >= cached.rdd.getNumPartitions():
        return cached
    resized = cached.repartition(wanted).persist()
    resized.count()
    cached.unpersist()
    return resized


def predict_proba(model: PipelineModel, df: DataFrame, out: str = "probability") -> DataFrame:
    """Add the positive-class probability ``out``."""
    scored = model.transform(_with_vector(df))
    return scored.withColumn(out, vector_to_array(F.col("_probability"))[1]) \
        .drop("_vec", "_probability", "_raw", "_prediction",
              *[f"_f{i}" for i in range(len(INTENT_FEATURES))])


def feature_importance(model: PipelineModel, names=INTENT_FEATURES) -> list[tuple[str, float]]:
    """Importances of the tree stage (they sum to 1)."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    return list(zip(names, values))


# ---------------------------------------------------------------- calibration

def _spread(df: DataFrame) -> DataFrame:
    """``df`` over all cores: few and short rows would share one task, but each
    of them takes a walk through hundreds of trees."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def score_once(rows: DataFrame, keys: list[str], score: Callable[[DataFrame], DataFrame], out: str) -> DataFrame:
    """Add the column ``out`` that ``score`` adds and that depends on ``keys``
    only. Each combination of them is scored once, however many rows have it."""
    scored = written(score(_spread(rows.select(*keys).distinct()))
                     .select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col(out).alias("_scored")))
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return rows.join(scored, same).withColumn(out, F.col("_scored")).drop("_scored", *[f"_key_{k}" for k in keys])


@dataclass
class CalibratedIntent:
    """Per fold: boosted trees fitted on the other folds and a one-feature
    logistic regression (Platt scaling) fitted on the held-out fold."""

    trees: list[PipelineModel]
    sigmoids: list[PipelineModel]

    def predict(self, df: DataFrame, out: str = "probability") -> DataFrame:
        """Mean of the folds' calibrated probabilities."""
        return score_once(df, ["features"], lambda distinct: self._predict(distinct, out), out)

    def _predict(self, df: DataFrame, out: str) -> DataFrame:
        scored = df
        for k, (tree, sig) in enumerate(zip(self.trees, self.sigmoids)):
            scored = predict_proba(tree, scored, "_raw_p")
            scored = _platt_apply(sig, scored, "_raw_p", f"_cal_p{k}").drop("_raw_p")
        mean = sum_cols([F.col(f"_cal_p{k}") for k in range(len(self.trees))]) / F.lit(
            float(len(self.trees)))
        return scored.withColumn(out, mean).drop(*[f"_cal_p{k}" for k in range(len(self.trees))])

    def predict_held_out(self, rows: DataFrame, out: str = "probability") -> DataFrame:
        """Probabilities for the rows that the model was fitted on, each from the
        parts that never saw it: the trees fitted without its ``fold``, calibrated
        by the other folds."""
        return score_once(rows, ["fold", "features"], lambda distinct: self._predict_held_out(distinct, out), out)

    def _predict_held_out(self, rows: DataFrame, out: str) -> DataFrame:
        parts = None
        for k, tree in enumerate(self.trees):
            part = predict_proba(tree, rows.where(F.col("fold") == k), "_raw_p")
            others = [j for j in range(len(self.trees)) if j != k]
            for j in others:
                part = _platt_apply(self.sigmoids[j], part, "_raw_p", f"_cal_p{j}")
            part = part.withColumn(out, sum_cols([F.col(f"_cal_p{j}") for j in others]) / F.lit(float(len(others)))) \
                .drop("_raw_p", *[f"_cal_p{j}" for j in others])
            parts = part if parts is None else parts.unionByName(part)
        return parts

    def save(self, path: str) -> None:
        for k, (tree, sig) in enumerate(zip(self.trees, self.sigmoids)):
            tree.write().overwrite().save(f"{path}/fold={k}/trees")
            sig.write().overwrite().save(f"{path}/fold={k}/sigmoid")


def sum_cols(cols) -> Column:
    total = None
    for c in cols:
        total = c if total is None else total + c
    return total


def _platt_fit(df: DataFrame, raw: str) -> PipelineModel:
    """``df`` has ``label`` and, as ``_rows``, the number of customers that a row stands for."""
    assembler = VectorAssembler(inputCols=[raw], outputCol="_pv")
    lr = LogisticRegression(featuresCol="_pv", labelCol="label", weightCol="_rows", maxIter=100,
                            probabilityCol="_pp", rawPredictionCol="_pr", predictionCol="_pl")
    data = df.withColumn("label", F.col("label").cast("double"))
    return Pipeline(stages=[assembler, lr]).fit(data)


def _platt_apply(model: PipelineModel, df: DataFrame, raw: str, out: str) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array(F.col("_pp"))[1]).drop("_pv", "_pp", "_pr", "_pl")


def positive_weights(df: DataFrame) -> DataFrame:
    """Add ``_weight``: negatives / max(positives, 1) for positives, else 1."""
    w = class_weights(df).select("pos_weight")
    return df.crossJoin(F.broadcast(w)).withColumn(
        "_weight", F.when(F.col("label") == 1, F.col("pos_weight")).otherwise(F.lit(1.0))
    ).drop("pos_weight")


def train_calibrated_intent(rows: DataFrame, params: BoostingParams = CALIBRATED_INTENT,
                            folds: int = 3, parallelism: int = 3) -> CalibratedIntent:
    """``rows`` has ``features``, ``label`` and ``fold``. Fold fits run as
    concurrent Spark jobs; each fit is itself distributed."""
    weighted = positive_weights(rows).persist()

    def fit_fold(k: int):
        tree = train_intent(weighted.where(F.col("fold") != k), params, "_weight")
        held = predict_proba(tree, _spread(weighted_rows(weighted.where(F.col("fold") == k))), "_raw_p")
        return tree, _platt_fit(held, "_raw_p")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fitted = list(pool.map(fit_fold, range(folds)))
    weighted.unpersist()
    return CalibratedIntent([t for t, _ in fitted], [s for _, s in fitted])


def assign_folds(df: DataFrame, folds: int = 3, seed: int = 42) -> DataFrame:
    """Stratified folds over all rows (no test side)."""
    return stratified_split(df, "label", 0.0, seed, folds)


# ---------------------------------------------------------------- capacity model

CAPACITY_FEATURES = ("foir", "disposable_lakh", "income_lakh", "income_regularity_score")


def capacity_adjustment(features: DataFrame, max_iter: int = 500) -> tuple[DataFrame, PipelineModel]:
    """Balanced logistic regression of the label on affordability features;
    returns ``adjustment`` = 100 * probability per customer and the model.

    Class weights are ``n / (2 * n_class)``; the L2 strength ``1/n`` over the
    weighted mean loss matches a unit-strength penalty on the summed loss.
    """
    prepared = features.select(
        "customer_id", F.col("label").cast("double").alias("label"), "foir",
        (F.col("disposable_income") / F.lit(100000.0)).alias("disposable_lakh"),
        (F.col("estimated_monthly_income") / F.lit(100000.0)).alias("income_lakh"),
        "income_regularity_score")
    weights = class_weights(prepared)
    weighted = prepared.crossJoin(F.broadcast(weights.select("weight_0", "weight_1"))) \
        .withColumn("_w", F.when(F.col("label") == 1, F.col("weight_1")).otherwise(F.col("weight_0"))) \
        .drop("weight_0", "weight_1").persist()
    n = weighted.count()
    lr = LogisticRegression(featuresCol="_cv", labelCol="label", weightCol="_w",
                            maxIter=max_iter, regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                            standardization=False, probabilityCol="_cp",
                            rawPredictionCol="_cr", predictionCol="_cl")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(CAPACITY_FEATURES), outputCol="_cv",
                                             handleInvalid="keep"), lr]).fit(weighted)
    scored = model.transform(weighted).select(
        "customer_id", (vector_to_array(F.col("_cp"))[1] * F.lit(100.0)).alias("adjustment"))
    weighted.unpersist()
    return scored, model


def scale_intent(df: DataFrame, p: str) -> DataFrame:
    """``100 * (p - lo) / (hi - lo)`` with the population bounds; 50 when
    all probabilities are equal. The bounds are a one-row aggregate."""
    bounds = df.agg(F.min(p).alias("lo"), F.max(p).alias("hi"))
    joined = df.crossJoin(F.broadcast(bounds))
    score = F.when(F.col("hi") == F.col("lo"), F.lit(50.0)).otherwise(
        F.lit(100.0) * (F.col(p) - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return joined.withColumn("intent_score", score)


def blended_capacity(rule: Column, adjustment: Column) -> Column:
    """Rule capacity blended with a model adjustment weighted 15%."""
    return clip(F.lit(0.85) * rule + F.lit(0.15) * adjustment, 0.0, 100.0)
