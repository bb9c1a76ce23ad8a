"""Operators on the prediction log and the scored-loan report built from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import domain
from lendwise.functions import parsing
from lendwise.operators import ranking

LOG_KEY = ("loan_data_id", "prediction", "created_at")


def typed_log(log: DataFrame) -> DataFrame:
    """The log with a long loan id (whole numbers only) and an int class."""
    return log.select(
        "pred_id",
        parsing.whole_number_id("loan_data_id").alias("loan_data_id"),
        parsing.prediction_class("prediction").alias("prediction"),
        "created_at",
    )


def collapse_retries(log: DataFrame) -> DataFrame:
    """Collapse rows a retried insert wrote twice: equal (loan id, class text, time), NULLs equal.

    Keeps the smallest ``pred_id`` and counts the copies.  Grouping treats
    NULLs as equal, which is the rule for retried rows.
    """
    return log.groupBy(*LOG_KEY).agg(F.min("pred_id").alias("pred_id"), F.count(F.lit(1)).alias("n_copies"))


def dedupe_log(log: DataFrame) -> DataFrame:
    """``pred_id, loan_data_id (long), prediction (int), created_at, n_copies`` per distinct prediction."""
    collapsed = collapse_retries(log)
    return collapsed.select(
        "pred_id",
        parsing.whole_number_id("loan_data_id").alias("loan_data_id"),
        parsing.prediction_class("prediction").alias("prediction"),
        "created_at",
        "n_copies",
    )


def latest_per_loan(log: DataFrame) -> DataFrame:
    """Most recent logged prediction per loan (ties by smallest ``pred_id``) and its run count."""
    rows = log.withColumn("__loan", parsing.whole_number_id("loan_data_id"))
    rows = rows.filter(F.col("__loan").isNotNull() & F.col("created_at").isNotNull())
    order = F.struct(F.col("created_at"), -F.col("pred_id"))
    latest = rows.groupBy("__loan").agg(
        F.max_by(F.struct("pred_id", "prediction", "created_at"), order).alias("__best"),
        F.count_distinct("created_at").alias("n_runs"),
    )
    return latest.select(
        F.col("__loan").alias("loan_data_id"),
        F.col("__best.pred_id").alias("pred_id"),
        parsing.prediction_class(F.col("__best.prediction")).alias("prediction"),
        F.col("__best.created_at").alias("created_at"),
        "n_runs",
    )


def scored_loan_report(log: DataFrame, loans: DataFrame) -> DataFrame:
    """Every log row whose whole-number loan id matches a served loan, with all loan columns."""
    typed = typed_log(log).withColumnRenamed("loan_data_id", "id")
    return typed.join(loans, "id").select(*loans.columns, "pred_id", "prediction", "created_at")


def without_retries(log: DataFrame) -> DataFrame:
    """Log rows with retried inserts counted once and unreadable predictions dropped."""
    return collapse_retries(log).filter(parsing.prediction_class("prediction").isNotNull())


def counted_report(log: DataFrame, loans: DataFrame) -> DataFrame:
    """Served loans with each class predicted for them and how often (``n_logged``).

    The log is counted per loan before the join, so a loan that holds a large
    share of the log brings one row per class to it.
    """
    counts = typed_log(log).groupBy(F.col("loan_data_id").alias("id"), "prediction").agg(F.count("*").alias("n_logged"))
    return counts.join(loans, "id").select(*loans.columns, "prediction", "n_logged")


def scoring_kpis(report: DataFrame, by: str, count: Column | None = None) -> DataFrame:
    """Predictions, approvals, approval rate and loan amounts per value of ``by`` (NULL its own group).

    A row stands for ``count`` predictions, by default for one.
    """
    n = F.lit(1) if count is None else count
    return (report.groupBy(by).agg(
        F.sum(n).alias("n_predictions"),
        F.sum(F.when(F.col("prediction") == 1, n).otherwise(0)).alias("n_approved"),
        F.sum(F.col("loan_amnt") * n).alias("total_loan_amnt"),
        F.sum(F.when(F.col("loan_amnt").isNotNull(), n)).alias("n_amounts"),
    ).select(by, "n_predictions", "n_approved",
             (F.col("n_approved") / F.col("n_predictions")).alias("approval_rate"),
             "total_loan_amnt", (F.col("total_loan_amnt") / F.col("n_amounts")).alias("avg_loan_amnt")))


def confusion_matrix(report: DataFrame) -> DataFrame:
    """How many predictions of a :func:`counted_report` fall on each (known outcome, class) pair that occurs."""
    rows = report.filter(F.col(domain.LABEL).isNotNull() & F.col("prediction").isNotNull())
    return rows.groupBy(domain.LABEL, "prediction").agg(F.sum("n_logged").alias("n_rows"))


def exact_auc(spark: SparkSession, scored: DataFrame, score: str, label: str = domain.LABEL,
              count: Column | None = None) -> DataFrame:
    """One row ``n_good, n_bad, auc``: the share of (good, bad) pairs ranked right, ties half.

    The area is computed without binning by MLlib's distributed ROC
    (identical scores form one point, so the trapezoid rule counts ties as one
    half).  AUC is NULL when either class is empty.  A row stands for ``count``
    scored loans, by default for one.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = scored.filter(F.col(label).isNotNull() & F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("__score"), F.col(label).cast("double").alias("__label"),
        (F.lit(1) if count is None else count).cast("double").alias("__count"))
    counts = rows.agg(F.sum(F.when(F.col("__label") == 1, F.col("__count"))).alias("n_good"),
                      F.sum(F.when(F.col("__label") == 0, F.col("__count"))).alias("n_bad")).collect()[0]
    n_good, n_bad = int(counts["n_good"] or 0), int(counts["n_bad"] or 0)
    auc = None
    if n_good > 0 and n_bad > 0:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="__score", labelCol="__label",
                                                  metricName="areaUnderROC", numBins=0, weightCol="__count")
        auc = float(evaluator.evaluate(rows))
    return spark.createDataFrame([(n_good, n_bad, auc)], "n_good long, n_bad long, auc double")


def grouped_auc(scored: DataFrame, by: Sequence[str], score: str = "p_good", label: str = domain.LABEL) -> DataFrame:
    """``by, n_good, n_bad, auc`` for all groups at once; an area is as in :func:`exact_auc`.

    Rows of equal score are counted first, and the counts are ranked in ranges, so neither a
    large group nor a frequent score fills one task.  ``by`` holds no NULL.
    """
    counts = (scored.filter(F.col(label).isNotNull() & F.col(score).isNotNull()).groupBy(*by, score)
              .agg(F.count_if(F.col(label) == 1).alias("good"), F.count_if(F.col(label) == 0).alias("bad")))
    ranked = ranking.totals_before(counts, by, score, ["bad"])
    won = F.sum(F.col("good").cast("double") * (F.col("before_bad") + F.col("bad") / 2))
    pairs = F.col("n_good").cast("double") * F.col("n_bad")
    return (ranked.groupBy(*by).agg(F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"), won.alias("won"))
            .select(*by, "n_good", "n_bad", F.when(pairs > 0, F.col("won") / pairs).alias("auc")))
