"""Batch queries over the loan-request feed: decoding, quality and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise import session
from lendwise.operators import requests
from lendwise.sources import feed, tables


def _decoded(spark: SparkSession, base: str) -> DataFrame:
    return requests.decode_requests(tables.loan_requests(spark, base))


def _ids(spark: SparkSession, base: str) -> DataFrame:
    return requests.request_ids(_decoded(spark, base))


def decode_loan_requests(spark: SparkSession, base: str) -> DataFrame:
    """Typed request records of every decodable message."""
    return _decoded(spark, base)


def quarantine_malformed_requests(spark: SparkSession, base: str) -> DataFrame:
    """Undecodable messages with their reason, written to their own quarantine table."""
    path = session.work_path(spark, "quarantine")
    tables.write_parquet(requests.quarantine_requests(tables.loan_requests(spark, base)), path)
    return tables.read_parquet(spark, path)


def requested_loan_ids(spark: SparkSession, base: str) -> DataFrame:
    """Usable requests: offset, time and requested loan id, repeats kept."""
    return _ids(spark, base)


def lookup_requested_loans(spark: SparkSession, base: str) -> DataFrame:
    """Served loans named by at least one request, the whole feed as one batch."""
    return requests.lookup_loans(tables.served_loans(spark, base), _ids(spark, base))


def unknown_requested_ids(spark: SparkSession, base: str) -> DataFrame:
    """Requested ids the serving table does not know, to trace bad producers."""
    return requests.unknown_ids(_ids(spark, base), tables.served_loans(spark, base)).select(
        "id", "n_requests", "first_offset", "first_broker_ts")


def publish_requests_json(spark: SparkSession, base: str) -> DataFrame:
    """Re-encode complete requests as compact JSON and publish them, keyless, to a file feed."""
    out = requests.publishable_requests(_decoded(spark, base))
    path = session.work_path(spark, "published_requests")
    feed.publish_files(out, path, mode="errorifexists")
    return tables.read_parquet(spark, path).select("msg_offset", F.col("value").cast(out.schema["value"].dataType).alias("value"))


def approx_distinct_requested_loans(spark: SparkSession, base: str, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of distinct requested loans per UTC day."""
    ids = _ids(spark, base)
    return (ids.groupBy(requests.utc_day("broker_ts").alias("day"))
            .agg(F.approx_count_distinct("id", rsd).alias("approx_distinct_ids")))


def requested_amount_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of requested amounts per purpose."""
    d = _decoded(spark, base).filter(F.col("loan_amnt").isNotNull())
    q = d.groupBy("purpose").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("loan_amnt", [0.5, 0.9], accuracy).alias("__q"))
    return q.select("purpose", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def hot_requested_loans(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested loan ids (ties by id): a top-k over per-id counts."""
    counts = _ids(spark, base).groupBy("id").agg(F.count(F.lit(1)).alias("n_requests"))
    top = counts.orderBy(F.desc("n_requests"), F.asc("id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_requests"), F.asc("id"))))
    return ranked.select("rank", "id", "n_requests")


def quarantine_reasons_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Undecodable messages per UTC day of message time and reason, to trace bad producers."""
    feed_rows = tables.loan_requests(spark, base)
    bad = requests.with_decoding(feed_rows).filter(F.col("reason").isNotNull())
    return (bad.groupBy(requests.utc_day("broker_ts").alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.min("msg_offset").alias("first_offset")))


# --- reference SQL (DuckDB dialect) over the feed, for tests ------------------------------------

_CLASSIFIED_SQL = """
WITH m AS (SELECT msg_offset, timezone('UTC', broker_ts) AS broker_ts, value, TRY(decode(value)) AS s
           FROM loan_requests),
r AS (SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                     WHEN octet_length(value) = 0 THEN 'empty'
                     WHEN s IS NULL THEN 'bad_utf8'
                     WHEN NOT json_valid(s) THEN 'bad_json'
                     WHEN json_type(s) <> 'OBJECT' THEN 'not_object' END AS reason
      FROM m)"""

_DECODED_SQL = _CLASSIFIED_SQL + """,
d AS (SELECT msg_offset, broker_ts,
             CASE WHEN json_type(s, '$.id') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract(s, '$.id') AS BIGINT) END AS id,
             CASE WHEN json_type(s, '$.loan_amnt') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract(s, '$.loan_amnt') AS BIGINT) END AS loan_amnt,
             CASE WHEN json_type(s, '$.purpose') = 'VARCHAR' THEN json_extract_string(s, '$.purpose') END AS purpose
      FROM r WHERE reason IS NULL),
ids AS (SELECT msg_offset, broker_ts, id FROM d WHERE id IS NOT NULL)"""

DECODE_LOAN_REQUESTS_SQL = _DECODED_SQL + "\nSELECT * FROM d"

QUARANTINE_MALFORMED_REQUESTS_SQL = _CLASSIFIED_SQL + "\nSELECT msg_offset, reason, value FROM r WHERE reason IS NOT NULL"

REQUESTED_LOAN_IDS_SQL = _DECODED_SQL + "\nSELECT * FROM ids"

LOOKUP_REQUESTED_LOANS_SQL = _DECODED_SQL + "\nSELECT * FROM served_loans WHERE id IN (SELECT id FROM ids)"

UNKNOWN_REQUESTED_IDS_SQL = _DECODED_SQL + """
SELECT id, count(*) AS n_requests, min(msg_offset) AS first_offset, min(broker_ts) AS first_broker_ts
FROM ids WHERE NOT EXISTS (SELECT 1 FROM served_loans s WHERE s.id = ids.id) GROUP BY id"""

HOT_REQUESTED_LOANS_SQL = _DECODED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, id) AS INTEGER) AS rank, id, n_requests
FROM (SELECT id, count(*) AS n_requests FROM ids GROUP BY id)
QUALIFY rank <= 10"""

QUARANTINE_REASONS_BY_DAY_SQL = _CLASSIFIED_SQL + """
SELECT CAST(broker_ts AS DATE) AS day, reason, count(*) AS n_messages, min(msg_offset) AS first_offset
FROM r WHERE reason IS NOT NULL GROUP BY 1, 2"""

PUBLISH_REQUESTS_JSON_SQL = _DECODED_SQL + """
SELECT msg_offset, CAST(json_object('id', id, 'loan_amnt', loan_amnt, 'purpose', purpose) AS VARCHAR) AS value
FROM d WHERE id IS NOT NULL AND loan_amnt IS NOT NULL AND purpose IS NOT NULL"""
