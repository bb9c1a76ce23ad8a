"""Retrain the scoring model and put it into use only if it ranks later loans better."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import domain, session
from lendwise.functions import scoring
from lendwise.operators import features, models, predictions
from lendwise.plans import training
from lendwise.sources import tables
from lendwise.sources.versions import VersionStore

CURRENT, CANDIDATE = "current", "candidate"


def deployed_weights(spark: SparkSession, registry: VersionStore, first: DataFrame) -> scoring.LinearWeights:
    """The coefficients of the model in use; those of ``first`` until one has been promoted."""
    version = registry.current()
    table = first if version is None else tables.read_parquet(spark, f"{registry.path(version)}/weights")
    return scoring.LinearWeights.from_table(table)


def compare(holdout: DataFrame, weights: dict[str, scoring.LinearWeights]) -> DataFrame:
    """``model, n_holdout, auc`` of each set of coefficients over the same loans, in one pass."""
    scores = F.explode(F.array(*[F.struct(F.lit(name).alias("model"), w.probability().alias("p_good"))
                                 for name, w in weights.items()]))
    scored = features.scorable(holdout).select(domain.LABEL, scores.alias("by")).select(domain.LABEL, "by.*")
    return predictions.grouped_auc(scored, ["model"]).select("model", (F.col("n_good") + F.col("n_bad")).alias("n_holdout"), "auc")


def retrain_and_promote(spark: SparkSession, history: DataFrame, holdout: DataFrame, registry: VersionStore,
                        first: DataFrame) -> DataFrame:
    """Fit a candidate on ``history``, store it, and put it into use if its area on ``holdout`` is strictly larger.

    The candidate is stored with its encoders and as a table of coefficients.  Returns one
    row for each of the two models; an empty holdout keeps the current one.
    """
    version = registry.new_version()
    model = training.fit_deployed_model(history)
    models.save(model, f"{registry.path(version)}/model")
    tables.write_parquet(models.logistic_coefficients(spark, model).coalesce(1), f"{registry.path(version)}/weights")
    candidate = scoring.LinearWeights.from_table(tables.read_parquet(spark, f"{registry.path(version)}/weights"))
    rows = compare(holdout, {CURRENT: deployed_weights(spark, registry, first), CANDIDATE: candidate}).collect()
    found = {r["model"]: (r["n_holdout"], r["auc"]) for r in rows}
    (n_current, old), (n_candidate, new) = (found.get(name, (0, None)) for name in (CURRENT, CANDIDATE))
    better = old is not None and new is not None and new > old
    if better:
        registry.use(version)
    return spark.createDataFrame([(CURRENT, n_current, old, not better), (CANDIDATE, n_candidate, new, better)],
                                 "model string, n_holdout long, auc double, deployed boolean")


def retrain_and_promote_model(spark: SparkSession, base: str) -> DataFrame:
    """The current model and one fitted on all history, compared on later loans; the better one is in use."""
    out = training.prepared(spark, base)
    return retrain_and_promote(spark, tables.read_parquet(spark, out.history), tables.read_parquet(spark, out.holdout),
                               VersionStore(spark, session.work_path(spark, "models")), tables.model_weights(spark, base))
