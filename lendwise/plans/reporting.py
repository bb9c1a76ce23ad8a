"""Reporting queries over the prediction log: repairs, the scored-loan report and KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import domain, session
from lendwise.operators import predictions
from lendwise.sources import tables


def scoring_run_latency(spark: SparkSession, base: str) -> DataFrame:
    """How long after its last message each scoring run wrote its output, against the five-minute limit.

    A retried run counts until its last write.  What cannot be known is NULL.
    """
    output = tables.read_table(spark, base, "run_output").select("run_start", "msg_offset", "written_at")
    sent = tables.read_table(spark, base, "loan_requests").select("msg_offset", "broker_ts")
    seconds = (F.unix_micros("written_at") - F.unix_micros("last_message_at")) / 1_000_000
    limit = domain.RUN_SECONDS
    return (output.join(sent, "msg_offset", "left").groupBy("run_start")
            .agg(F.max("broker_ts").alias("last_message_at"), F.max("written_at").alias("written_at"))
            .withColumn("latency_seconds", seconds)
            .withColumn("within_limit", F.col("latency_seconds") <= limit))


def _log(spark: SparkSession, base: str) -> DataFrame:
    return tables.score_log(spark, base)


def _loans(spark: SparkSession, base: str) -> DataFrame:
    return tables.served_loans(spark, base)


def dedupe_prediction_log(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite the log without rows that retried inserts wrote twice."""
    path = session.work_path(spark, "prediction_log")
    tables.write_parquet(predictions.dedupe_log(_log(spark, base)), path)
    return tables.read_parquet(spark, path)


def latest_prediction_per_loan(spark: SparkSession, base: str) -> DataFrame:
    """Current decision per loan: its most recent logged prediction."""
    return predictions.latest_per_loan(_log(spark, base))


def refresh_report(log: DataFrame, loans: DataFrame, path: str) -> None:
    """Recompute the scored-loan report fully and overwrite its table."""
    tables.write_parquet(predictions.scored_loan_report(log, loans), path, mode="overwrite")


def refresh_scored_loan_report(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the report table joining every logged prediction to its served loan."""
    path = session.work_path(spark, "scored_loan_report")
    refresh_report(_log(spark, base), _loans(spark, base), path)
    return tables.read_parquet(spark, path)


def _kpis(spark: SparkSession, base: str, by: str) -> DataFrame:
    report = predictions.counted_report(predictions.without_retries(_log(spark, base)), _loans(spark, base))
    return predictions.scoring_kpis(report, by, F.col("n_logged"))


def scoring_kpis_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard figures per region."""
    return _kpis(spark, base, "region")


def scoring_kpis_by_purpose(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard figures per loan purpose."""
    return _kpis(spark, base, "purpose")


def scoring_kpis_by_term(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard figures per loan term."""
    return _kpis(spark, base, "term")


def scoring_kpis_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard figures per scoring run (one ``created_at`` value)."""
    report = predictions.scored_loan_report(predictions.without_retries(_log(spark, base)), _loans(spark, base))
    return predictions.scoring_kpis(report, "created_at")


def prediction_confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Logged predictions against known outcomes, retries counted once."""
    report = predictions.counted_report(predictions.without_retries(_log(spark, base)), _loans(spark, base))
    return predictions.confusion_matrix(report)


def roc_auc_of_prediction_log(spark: SparkSession, base: str) -> DataFrame:
    """ROC AUC of the logged classes against known outcomes, retries counted each time."""
    report = predictions.counted_report(_log(spark, base), _loans(spark, base))
    return predictions.exact_auc(spark, report, "prediction", count=F.col("n_logged"))


# --- reference SQL (DuckDB dialect) over the log and served tables, for tests -------------------

_REPORT_WITHOUT_RETRIES = """
SELECT s.*, p.prediction
FROM served_loans s
JOIN (SELECT DISTINCT loan_data_id, CASE prediction WHEN '1.0' THEN 1 WHEN '0.0' THEN 0 END AS prediction,
             created_at
      FROM score_log
      WHERE prediction IN ('1.0', '0.0') AND NOT isnan(loan_data_id) AND loan_data_id = floor(loan_data_id)) p
  ON s.id = CAST(p.loan_data_id AS BIGINT)
"""


def _kpi_sql(by: str) -> str:
    return f"""
SELECT {by}, count(*) AS n_predictions, count(*) FILTER (WHERE prediction = 1) AS n_approved,
       (count(*) FILTER (WHERE prediction = 1)) / count(*) AS approval_rate,
       sum(loan_amnt) AS total_loan_amnt, avg(loan_amnt) AS avg_loan_amnt
FROM ({_REPORT_WITHOUT_RETRIES}) GROUP BY {by}
"""


SCORING_KPIS_BY_REGION_SQL = _kpi_sql("region")
SCORING_KPIS_BY_PURPOSE_SQL = _kpi_sql("purpose")
SCORING_KPIS_BY_TERM_SQL = _kpi_sql("term")

PREDICTION_CONFUSION_MATRIX_SQL = f"""
SELECT loan_describe_int, prediction, count(*) AS n_rows
FROM ({_REPORT_WITHOUT_RETRIES}) WHERE loan_describe_int IS NOT NULL
GROUP BY loan_describe_int, prediction
"""

_TYPED_LOG = """
SELECT pred_id, CASE WHEN NOT isnan(loan_data_id) AND loan_data_id = floor(loan_data_id)
                     THEN CAST(loan_data_id AS BIGINT) END AS loan_data_id,
       CASE prediction WHEN '1.0' THEN 1 WHEN '0.0' THEN 0 END AS prediction,
       CAST(created_at AS TIMESTAMP) AS created_at
FROM score_log
"""

DEDUPE_PREDICTION_LOG_SQL = """
SELECT min(pred_id) AS pred_id, CAST(loan_data_id AS BIGINT) AS loan_data_id,
       CAST(CASE prediction WHEN '1.0' THEN 1 WHEN '0.0' THEN 0 END AS INTEGER) AS prediction,
       CAST(created_at AS TIMESTAMP) AS created_at, count(*) AS n_copies
FROM score_log GROUP BY loan_data_id, prediction, created_at
"""

LATEST_PREDICTION_PER_LOAN_SQL = """
SELECT loan_data_id, pred_id, prediction, created_at, n_runs FROM (
  SELECT CAST(loan_data_id AS BIGINT) AS loan_data_id, pred_id,
         CAST(CASE prediction WHEN '1.0' THEN 1 WHEN '0.0' THEN 0 END AS INTEGER) AS prediction,
         CAST(created_at AS TIMESTAMP) AS created_at,
         count(DISTINCT created_at) OVER (PARTITION BY loan_data_id) AS n_runs,
         row_number() OVER (PARTITION BY loan_data_id ORDER BY created_at DESC, pred_id ASC) AS rn
  FROM score_log WHERE loan_data_id IS NOT NULL AND created_at IS NOT NULL)
WHERE rn = 1
"""

REFRESH_SCORED_LOAN_REPORT_SQL = f"""
SELECT s.*, l.pred_id, CAST(l.prediction AS INTEGER) AS prediction, l.created_at
FROM served_loans s JOIN ({_TYPED_LOG}) l ON s.id = l.loan_data_id
"""

SCORING_KPIS_BY_RUN_SQL = _kpi_sql("created_at").replace(
    "SELECT s.*, p.prediction", "SELECT s.*, p.prediction, CAST(p.created_at AS TIMESTAMP) AS created_at")

ROC_AUC_OF_PREDICTION_LOG_SQL = f"""
WITH scored AS (SELECT s.loan_describe_int AS y, l.prediction AS p
                FROM served_loans s JOIN ({_TYPED_LOG}) l ON s.id = l.loan_data_id
                WHERE l.prediction IS NOT NULL AND s.loan_describe_int IS NOT NULL),
per AS (SELECT p, count(*) FILTER (WHERE y = 1) AS g, count(*) FILTER (WHERE y = 0) AS b FROM scored GROUP BY p),
cum AS (SELECT p, g, b, coalesce(sum(b) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS below FROM per)
SELECT coalesce(sum(g), 0) AS n_good, coalesce(sum(b), 0) AS n_bad,
       CASE WHEN coalesce(sum(g), 0) = 0 OR coalesce(sum(b), 0) = 0 THEN NULL
            ELSE sum(g * (below + 0.5 * b)) / (sum(g) * sum(b)) END AS auc
FROM cum
"""
