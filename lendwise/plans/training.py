"""Train job and model queries: fit, compare, save, reload and score.

Training data stays in Spark throughout: MLlib fits by distributed
aggregation (gradients or split statistics per partition), and scoring is a
plain projection of the fitted pipeline.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import domain, session
from lendwise.functions import scoring
from lendwise.operators import features, models, predictions, segments
from lendwise.plans import history as history_queries
from lendwise.plans import prepare
from lendwise.plans import served as served_queries
from lendwise.sources import tables


# --- served loans: train on a hashed split, score the test part ---------------------------------

def served_split(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Labelled, scorable served loans split 80/20 by (seed, id)."""
    loans = tables.served_loans(spark, base)
    rows = features.scorable(loans.filter(F.col(domain.LABEL).isNotNull()))
    parts = features.hash_split(rows)
    return parts.filter(F.col("split") == "train").drop("split"), parts.filter(F.col("split") == "test").drop("split")


def _train_and_score(spark: SparkSession, base: str, name: str) -> DataFrame:
    train, test = served_split(spark, base)
    model = models.fit(train, models.estimator(name))
    return models.predict(model, test, keep=("id", domain.LABEL)).select("id", "p_good", "prediction", domain.LABEL)


def train_logistic_regression(spark: SparkSession, base: str) -> DataFrame:
    """Plain logistic regression fitted on the training loans; scores of the test loans."""
    return _train_and_score(spark, base, "logistic_regression")


def train_decision_tree(spark: SparkSession, base: str) -> DataFrame:
    """Single classification tree (depth 5, 32 bins, Gini); scores of the test loans."""
    return _train_and_score(spark, base, "decision_tree")


def train_random_forest(spark: SparkSession, base: str) -> DataFrame:
    """Random forest of 20 bootstrapped depth-5 trees; scores of the test loans."""
    return _train_and_score(spark, base, "random_forest")


def train_boosted_trees(spark: SparkSession, base: str) -> DataFrame:
    """Gradient-boosted trees, 20 rounds of depth 5; scores of the test loans."""
    return _train_and_score(spark, base, "gradient_boosted_trees")


def save_and_reload_model(spark: SparkSession, base: str) -> DataFrame:
    """Save the fitted logistic pipeline (encoders included), reload it and score with both."""
    train, _ = served_split(spark, base)
    model = models.fit(train, models.logistic_regression())
    path = session.work_path(spark, "model")
    models.save(model, path)
    reloaded = models.load(path)
    loans = features.scorable(tables.served_loans(spark, base))
    before = models.predict(model, loans, keep=["*"]).withColumnRenamed("p_good", "p_good_before")
    before = before.select(*loans.columns, "p_good_before")
    after = models.predict(reloaded, before, keep=["id", "p_good_before"])
    return after.select("id", "p_good_before", F.col("p_good").alias("p_good_after"))


# --- curated history: the train job -------------------------------------------------------------

def prepared(spark: SparkSession, base: str) -> prepare.PrepareOutputs:
    return history_queries._prepare(spark, base)


def compare_models(train: DataFrame, test: DataFrame, fitted: dict, names=models.MODEL_NAMES) -> list[tuple[str, float]]:
    """ROC AUC of each classifier's raw score on ``test``; the models go to ``fitted`` by name.

    The loans are encoded once for all classifiers, and the encoded split is cached while fitting.
    """
    encoders = models.fit_encoders(train)
    train, test = (encoders.transform(features.scorable(part)).select("features", domain.LABEL).cache()
                   for part in (train, test))
    try:
        results = []
        for name in names:
            classifier = models.estimator(name).fit(train)
            fitted[name] = PipelineModel([*encoders.stages, classifier])
            scored = classifier.transform(test).select(domain.LABEL, vector_to_array("rawPrediction")[1].alias("score"))
            results.append((name, models.roc_auc(scored)))
        return results
    finally:
        train.unpersist()
        test.unpersist()


def train_and_compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Train job: four classifiers on the curated history, compared by AUC on a held-back fifth.

    The logistic model is saved with its encoders whatever the ranking.
    """
    out = prepared(spark, base)
    history = tables.read_parquet(spark, out.history)
    # Split by (seed, id): repeated exports of one loan stay on the same side.
    parts = features.hash_split(features.scorable(history.filter(F.col(domain.LABEL).isNotNull())))
    train = parts.filter(F.col("split") == "train").drop("split")
    test = parts.filter(F.col("split") == "test").drop("split")
    results = compare_models(train, test, fitted := {})
    models.save(fitted["logistic_regression"], session.work_path(spark, "logistic_model"))
    return spark.createDataFrame(results, "model string, auc double")


def fit_deployed_model(history: DataFrame):
    """The deployed logistic pipeline fitted on every history row."""
    return models.fit(history.filter(F.col(domain.LABEL).isNotNull()), models.logistic_regression())


def train_deployed_model(spark: SparkSession, base: str) -> DataFrame:
    """Fit the deployed model on all curated history, save it, and list its coefficients."""
    out = prepared(spark, base)
    history = tables.read_parquet(spark, out.history)
    model = fit_deployed_model(history)
    path = session.work_path(spark, "deployed_model")
    models.save(model, path)
    reloaded = models.load(path)
    # Reload check: the saved folder must predict exactly as the fitted model.
    gap = models.max_probability_gap(model, reloaded, history)
    if gap > 1e-12:
        raise RuntimeError(f"reloaded model differs from the fitted one by {gap}")
    return models.logistic_coefficients(spark, reloaded)


def score_holdout_loans(spark: SparkSession, base: str) -> DataFrame:
    """Score the 2018 holdout with the saved deployed model, loaded from its folder."""
    out = prepared(spark, base)
    path = session.work_path(spark, "deployed_model")
    models.save(fit_deployed_model(tables.read_parquet(spark, out.history)), path)
    model = models.load(path)
    holdout = tables.read_parquet(spark, out.holdout)
    return models.predict(model, holdout, keep=("id", domain.LABEL)).select(
        "id", "p_good", "prediction", domain.LABEL)


def score_curated_holdout_fixed_weights(spark: SparkSession, base: str) -> DataFrame:
    """Score the curated 2018 holdout with the deployed coefficients."""
    out = prepared(spark, base)
    weights = scoring.LinearWeights.from_table(tables.model_weights(spark, base))
    holdout = tables.read_parquet(spark, out.holdout)
    return served_queries.score_with_weights(holdout, weights, keep=("id", domain.LABEL)).select(
        "id", "p_good", "prediction", domain.LABEL)


def compare_segment_models(spark: SparkSession, history: DataFrame, holdout: DataFrame, path: str) -> DataFrame:
    """``region, n_history, n_holdout, segment_auc, common_auc``: a model for each region against one for all.

    The coefficients of the regions' models are stored at ``path``, a folder for each region.
    """
    known = features.scorable(history.filter(F.col(domain.LABEL).isNotNull()))
    tables.write_parquet(segments.fit_segments(known, "region").withColumnRenamed("segment", "region").coalesce(1), path,
                         partition_by=["region"])
    own = segments.segment_probability(tables.read_parquet(spark, path).withColumnRenamed("region", "segment"), "region")
    common = scoring.LinearWeights.from_table(models.logistic_coefficients(spark, fit_deployed_model(history))).probability()
    scores = F.explode(F.array(F.struct(F.lit("own").alias("model"), own.alias("p_good")),
                               F.struct(F.lit("common").alias("model"), common.alias("p_good"))))
    scored = features.scorable(holdout).select("region", domain.LABEL, scores.alias("by")).select("region", domain.LABEL, "by.*")
    areas = predictions.grouped_auc(scored, ["region", "model"]).groupBy("region").agg(
        F.max(F.when(F.col("model") == "own", F.col("auc"))).alias("segment_auc"),
        F.max(F.when(F.col("model") == "common", F.col("auc"))).alias("common_auc"))
    counts = history.groupBy("region").agg(F.count(F.lit(1)).alias("n_history")).join(
        holdout.groupBy("region").agg(F.count(F.lit(1)).alias("n_holdout")), "region", "left")
    return counts.join(areas, "region", "left").select(
        "region", "n_history", F.coalesce("n_holdout", F.lit(0)).alias("n_holdout"), "segment_auc", "common_auc")


def train_segment_models(spark: SparkSession, base: str) -> DataFrame:
    """A scoring model for each region, and how well it ranks later loans against the common model."""
    out = prepared(spark, base)
    return compare_segment_models(spark, tables.read_parquet(spark, out.history), tables.read_parquet(spark, out.holdout),
                                  session.work_path(spark, "segment_models"))
