"""Streaming jobs as queries over a feed folder: each runs its stream to completion.

Each function streams the request feed of ``base`` with a fresh checkpoint
under the session's checkpoint root, processes everything available
(``availableNow``), and returns the job's result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise import session
from lendwise.functions import scoring
from lendwise.operators import requests
from lendwise.sources import feed, serving, tables
from lendwise.streaming.monitoring import FeedConsumer, RequestVolumeJob
from lendwise.streaming.scoring import RequestScoringJob


def scoring_job(spark: SparkSession, base: str, out_dir: str | None = None, merge_hours: bool = False) -> RequestScoringJob:
    weights = scoring.LinearWeights.from_table(tables.model_weights(spark, base))
    return RequestScoringJob(spark, lambda: tables.served_loans(spark, base), weights,
                             out_dir or session.work_path(spark, "request_scoring"), merge_hours=merge_hours)


def run_scoring_stream(spark: SparkSession, base: str, feed_path: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> RequestScoringJob:
    """Score every available message of ``feed_path`` and stop; resumes from ``checkpoint``."""
    job = scoring_job(spark, base, out_dir)
    stream = feed.stream_parquet_feed(spark, feed_path, max_files_per_trigger)
    job.start(stream, checkpoint).awaitTermination()
    return job


def run_scoring(spark: SparkSession, base: str) -> RequestScoringJob:
    root = session.work_path(spark, "request_scoring")
    return run_scoring_stream(spark, base, tables.table_path(base, "loan_requests"), f"{root}/out",
                              f"{root}/checkpoint")


def score_request_runs(spark: SparkSession, base: str) -> DataFrame:
    """Scoring job: one prediction per (run, requested served loan) over the whole feed."""
    return run_scoring(spark, base).final_predictions()


def publish_and_score_requests(spark: SparkSession, base: str) -> DataFrame:
    """A whole scoring cycle: publish the complete requests to a feed of their own, then score that feed.

    The served loans are laid out by id first, so each batch opens only the files it needs.
    """
    root = session.work_path(spark, "scoring_cycle")
    serving.append(tables.served_loans(spark, base), f"{root}/loans")
    decoded = requests.decode_requests(tables.loan_requests(spark, base))
    feed.publish_files(requests.publishable_requests(decoded), f"{root}/feed")
    weights = scoring.LinearWeights.from_table(tables.model_weights(spark, base))
    job = RequestScoringJob(spark, lambda: serving.read(spark, f"{root}/loans"), weights, f"{root}/out")
    job.start(feed.stream_parquet_feed(spark, f"{root}/feed"), f"{root}/checkpoint").awaitTermination()
    return job.final_predictions()


def live_approval_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Running approvals per region, from the scoring stream's report."""
    return run_scoring(spark, base).live_approval_by_region()


def request_volume_by_window(spark: SparkSession, base: str) -> DataFrame:
    """Traffic per five-minute window of message time, computed by a stream over the feed."""
    root = session.work_path(spark, "request_volume")
    job = RequestVolumeJob(spark, f"{root}/out")
    stream = feed.stream_parquet_feed(spark, tables.table_path(base, "loan_requests"))
    job.start(stream, f"{root}/checkpoint").awaitTermination()
    return job.result()


def consume_new_requests(spark: SparkSession, base: str, invocations: int = 2) -> DataFrame:
    """Consume the feed in ``invocations`` stop-and-resume runs sharing one checkpoint.

    Every run takes what is available and stops; later runs resume from the
    saved position and find only what is new.
    """
    root = session.work_path(spark, "consumed_requests")
    consumer = FeedConsumer(spark, f"{root}/out")
    for _ in range(max(1, invocations)):
        stream = feed.stream_parquet_feed(spark, tables.table_path(base, "loan_requests"))
        consumer.start(stream, f"{root}/checkpoint").awaitTermination()
    return consumer.consumed()


def scoring_rejects_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Requested served loans the scoring stream could not score, per run, with the missing inputs."""
    job = run_scoring(spark, base)
    return job.rejects().select("run_start", "loan_data_id", "missing", "n_requests")


# --- reference SQL (DuckDB dialect) for the final results of the streams, for tests -------------

def _score_runs_sql() -> str:
    from lendwise.plans import feed as feed_queries
    from lendwise.plans import served as served_queries
    return feed_queries._DECODED_SQL + f""",
runs AS (SELECT time_bucket(INTERVAL '5 minutes', broker_ts) AS run_start, id, count(*) AS n_requests
         FROM ids GROUP BY 1, 2),
scored AS ({served_queries.SCORE_WITH_FIXED_WEIGHTS_SQL})"""


SCORE_REQUEST_RUNS_SQL = _score_runs_sql() + """
SELECT r.run_start, r.id AS loan_data_id, p.p_good, p.prediction, r.n_requests
FROM runs r JOIN scored p ON r.id = p.id"""

LIVE_APPROVAL_BY_REGION_SQL = _score_runs_sql() + """
SELECT s.region, count(*) AS n_scored, count(*) FILTER (WHERE p.prediction = 1) AS n_approved,
       (count(*) FILTER (WHERE p.prediction = 1)) / count(*) AS approval_rate
FROM runs r JOIN scored p ON r.id = p.id JOIN served_loans s ON s.id = r.id
GROUP BY s.region"""


def _volume_sql() -> str:
    from lendwise.plans import feed as feed_queries
    return feed_queries._CLASSIFIED_SQL + """,
w AS (SELECT time_bucket(INTERVAL '5 minutes', broker_ts) AS window_start, reason,
             CASE WHEN reason IS NULL THEN
                  CASE WHEN json_type(s, '$.id') IN ('BIGINT', 'UBIGINT')
                       THEN TRY_CAST(json_extract(s, '$.id') AS BIGINT) END END AS id
      FROM r)
SELECT window_start, count(*) AS n_messages, count(id) AS n_usable, count(DISTINCT id) AS n_distinct_ids,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_malformed
FROM w GROUP BY window_start"""


REQUEST_VOLUME_BY_WINDOW_SQL = _volume_sql()

CONSUME_NEW_REQUESTS_SQL = "SELECT msg_offset, timezone('UTC', broker_ts) AS broker_ts, value FROM loan_requests"


def _rejects_sql() -> str:
    from lendwise.plans import served as served_queries
    return _score_runs_sql() + f"""
SELECT r.run_start, r.id AS loan_data_id, {served_queries._MISSING_LIST} AS missing, r.n_requests
FROM runs r JOIN served_loans s ON r.id = s.id WHERE NOT ({served_queries._SCORABLE})"""


SCORING_REJECTS_BY_RUN_SQL = _rejects_sql()
