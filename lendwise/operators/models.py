"""Model operators: the four classifiers, fitting with encoders, scoring and evaluation.

A model is always a ``PipelineModel`` holding the term encoder, the vector
assembler and the classifier, so the encoding fitted on training rows travels
with the classifier: scoring a loan alone or in any batch gives the same
probability, and a saved model reloads without refitting anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import domain
from lendwise.functions import scoring
from lendwise.operators import features

MODEL_NAMES = ("logistic_regression", "decision_tree", "random_forest", "gradient_boosted_trees")


def logistic_regression(label: str = domain.LABEL) -> LogisticRegression:
    """The deployed model: no regularisation, intercept, internal standardisation, 100 iterations."""
    return LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, tol=1e-6, regParam=0.0,
                              elasticNetParam=0.0, fitIntercept=True, standardization=True, threshold=0.5)


def decision_tree(label: str = domain.LABEL) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="features", labelCol=label, maxDepth=5, maxBins=32, impurity="gini")


def random_forest(label: str = domain.LABEL, seed: int = domain.SEED) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=20, maxDepth=5,
                                  bootstrap=True, impurity="gini", seed=seed)


def gradient_boosted_trees(label: str = domain.LABEL, seed: int = domain.SEED) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol=label, maxIter=20, maxDepth=5, stepSize=0.1,
                         lossType="logistic", seed=seed)


def estimator(name: str, label: str = domain.LABEL, seed: int = domain.SEED):
    return {
        "logistic_regression": lambda: logistic_regression(label),
        "decision_tree": lambda: decision_tree(label),
        "random_forest": lambda: random_forest(label, seed),
        "gradient_boosted_trees": lambda: gradient_boosted_trees(label, seed),
    }[name]()


def fit(train: DataFrame, classifier, numeric: Sequence[str] = domain.NUMERIC_FEATURES,
        term: str = domain.TERM_COLUMN) -> PipelineModel:
    """Fit term encoding, assembler and classifier together on the (scorable) training rows."""
    pipeline = Pipeline(stages=features.feature_stages(numeric, term) + [classifier])
    return pipeline.fit(features.scorable(train, numeric))


def fit_encoders(train: DataFrame, numeric: Sequence[str] = domain.NUMERIC_FEATURES,
                 term: str = domain.TERM_COLUMN) -> PipelineModel:
    """The term encoding and assembler of :func:`fit` alone, to be shared by several classifiers."""
    return Pipeline(stages=features.feature_stages(numeric, term)).fit(features.scorable(train, numeric))


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("id",), threshold: float = 0.5) -> DataFrame:
    """``keep`` columns plus ``p_good`` (probability of label 1), ``prediction`` and ``score``.

    ``score`` is the classifier's raw score for class 1, the ranking used for
    ROC AUC.
    """
    out = model.transform(features.scorable(df))
    p_good = vector_to_array("probability")[1]
    return out.select(*keep, p_good.alias("p_good"),
                      scoring.approve(p_good, threshold).alias("prediction"),
                      vector_to_array("rawPrediction")[1].alias("score"))


def roc_auc(scored: DataFrame, label: str = domain.LABEL, score: str = "score", num_bins: int = 0) -> float:
    """Exact area under the ROC curve of ``score``; ``num_bins`` above 0 approximates it by so many points."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                              metricName="areaUnderROC", numBins=num_bins)
    rows = scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))
    return float(evaluator.evaluate(rows))


def save(model: PipelineModel, path: str) -> None:
    """Save encoders and classifier as one model folder."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def max_probability_gap(first: PipelineModel, second: PipelineModel, df: DataFrame) -> float:
    """Largest |p_good| difference between two models over the scorable rows of ``df``.

    Both models score the same rows in one plan (the second runs on the first's
    output), so the check is one pass with no join.
    """
    rows = features.scorable(df)
    a = first.transform(rows).select(*rows.columns, vector_to_array("probability")[1].alias("__p1"))
    b = second.transform(a).select(F.abs(vector_to_array("probability")[1] - F.col("__p1")).alias("gap"))
    gap = b.agg(F.max("gap")).collect()[0][0]
    return 0.0 if gap is None else float(gap)


def logistic_coefficients(spark: SparkSession, model: PipelineModel,
                          numeric: Sequence[str] = domain.NUMERIC_FEATURES) -> DataFrame:
    """``feature, slot, weight`` rows of a fitted logistic pipeline, intercept first."""
    lr = model.stages[-1]
    coef = list(lr.coefficients.toArray())
    terms = features.term_labels(model)
    names = list(numeric) + [f"{scoring.TERM_PREFIX}{t}" for t in terms]
    rows = [(scoring.INTERCEPT, None, float(lr.intercept))]
    rows += [(names[i] if i < len(names) else f"slot_{i}", i, float(w)) for i, w in enumerate(coef)]
    return spark.createDataFrame(rows, "feature string, slot int, weight double")
