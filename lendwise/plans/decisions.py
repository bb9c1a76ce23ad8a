"""Look into the model's decisions: reasons, quality by day, a change of model, calibration."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import domain, session
from lendwise.functions import scoring
from lendwise.operators import features, models, predictions, requests
from lendwise.plans import training
from lendwise.sources import tables
from lendwise.streaming import jobs


def _weights(spark: SparkSession, base: str) -> scoring.LinearWeights:
    return scoring.LinearWeights.from_table(tables.model_weights(spark, base))


def _requested(spark: SparkSession, base: str) -> DataFrame:
    """``id, n_requests`` of every requested loan."""
    ids = requests.request_ids(requests.decode_requests(tables.loan_requests(spark, base)))
    return ids.groupBy("id").agg(F.count(F.lit(1)).alias("n_requests"))


def decline_reasons(loans: DataFrame, asked: DataFrame, weights: scoring.LinearWeights) -> DataFrame:
    """``loan_data_id, feature, contribution, position`` for each declined loan among those asked for.

    A contribution is what a feature adds to the loan's score less what it adds on average
    over all scorable loans; position 1 speaks most against the loan.
    """
    scorable, points = features.scorable(loans), weights.points()
    means = scorable.agg(*[F.avg(p).alias(name) for name, p in points.items()]).first()  # one number a feature
    reasons = F.array(*[F.struct(F.round(p - F.lit(means[name]), 9).alias("rank"), F.lit(name).alias("feature"),
                                 (p - F.lit(means[name])).alias("contribution")) for name, p in points.items()])
    declined = scorable.filter(scoring.approve(weights.probability()) == 0).join(asked, "id", "left_semi")
    return declined.select(F.col("id").alias("loan_data_id"), F.posexplode(F.sort_array(reasons)).alias("at", "reason")).select(
        "loan_data_id", "reason.feature", "reason.contribution", (F.col("at") + 1).alias("position"))


def explain_declined_requests(spark: SparkSession, base: str) -> DataFrame:
    """Why each requested loan that the deployed model declines scored below the average loan."""
    return decline_reasons(tables.served_loans(spark, base), _requested(spark, base), _weights(spark, base))


def daily_quality(report: DataFrame) -> DataFrame:
    """``day, n_good, n_bad, auc, precision, recall`` of the labelled rows of a scored-loan report."""
    rows = report.filter(F.col(domain.LABEL).isin(0, 1)).withColumn("day", requests.utc_day("run_start"))
    good, approved = F.col(domain.LABEL) == 1, F.col("prediction") == 1
    hits = rows.groupBy("day").agg(F.count_if(good & approved).alias("hits"), F.count_if(approved).alias("n_approved"))
    return predictions.grouped_auc(rows, ["day"]).join(hits, "day").select(
        "day", "n_good", "n_bad", "auc", F.try_divide("hits", "n_approved").alias("precision"),
        F.try_divide("hits", "n_good").alias("recall"))


def monitor_model_quality(spark: SparkSession, base: str) -> DataFrame:
    """How well the deployed model tells good from bad loans, for each day of scoring runs.

    The figures are stored by day: working out a day again replaces its own row only.
    """
    path = session.work_path(spark, "model_quality")
    tables.write_parquet(daily_quality(jobs.run_scoring(spark, base).report()).coalesce(1), path, "overwrite", ["day"])
    schema = "n_good long, n_bad long, auc double, precision double, recall double, day date"
    return spark.read.schema(schema).parquet(path).select("day", "n_good", "n_bad", "auc", "precision", "recall")


def compare_decisions(loans: DataFrame, asked: DataFrame, current: scoring.LinearWeights,
                      candidate: scoring.LinearWeights) -> DataFrame:
    """Both models' probabilities for each requested loan, and whether the candidate would decide differently."""
    both = features.scorable(loans).join(asked, "id").select(
        F.col("id").alias("loan_data_id"), "n_requests", current.probability().alias("current_p_good"),
        candidate.probability().alias("candidate_p_good"))
    old, new = scoring.approve("current_p_good"), scoring.approve("candidate_p_good")
    return both.withColumn("decision_change", F.when(new > old, "approved").when(new < old, "declined").otherwise("none"))


def preview_model_change(spark: SparkSession, base: str) -> DataFrame:
    """For which requested loans a model retrained on the loan history would decide differently."""
    path = session.work_path(spark, "candidate_model")
    models.save(training.fit_deployed_model(tables.read_parquet(spark, training.prepared(spark, base).history)), path)
    candidate = scoring.LinearWeights.from_table(models.logistic_coefficients(spark, models.load(path)))
    return compare_decisions(tables.served_loans(spark, base), _requested(spark, base), _weights(spark, base), candidate)


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel | None:
    """The never falling function of ``p_good`` nearest to the outcomes; None without rows.

    Rows of equal ``p_good`` are joined into one of their weight first.
    """
    per_score = scored.groupBy("p_good").agg(F.avg(F.col(domain.LABEL).cast("double")).alias("label"),
                                             F.count(F.lit(1)).cast("double").alias("weight"))
    if per_score.isEmpty():
        return None
    return IsotonicRegression(featuresCol="p_good", labelCol="label", weightCol="weight").fit(per_score)


def calibrate_repayment_probability(spark: SparkSession, base: str) -> DataFrame:
    """Later loans with the deployed model's probability corrected to the repayment rates of the history."""
    out, p_good = training.prepared(spark, base), _weights(spark, base).probability().alias("p_good")
    history, holdout = (features.scorable(tables.read_parquet(spark, path)).select("id", p_good, domain.LABEL)
                        for path in (out.history, out.holdout))
    if (model := fit_calibration(history)) is None:
        return holdout.select("id", "p_good", F.lit(None).cast("double").alias("p_repaid"), domain.LABEL)
    path = session.work_path(spark, "calibration")
    model.write().save(path)
    stored = IsotonicRegressionModel.load(path).setPredictionCol("p_repaid")
    return stored.transform(holdout).select("id", "p_good", "p_repaid", domain.LABEL)
