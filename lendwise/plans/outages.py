"""Find outages of the scoring service from its requests and what its runs wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise import domain, session
from lendwise.operators import requests
from lendwise.sources import tables


def served_slots(feed: DataFrame, output: DataFrame, seconds: int = domain.RUN_SECONDS) -> DataFrame:
    """``slot, n_messages, n_in_time, n_lost`` of each slot of ``seconds`` that holds a message.

    A message is served in time when a run wrote its output within ``seconds``, and lost
    when no run has a row for it.
    """
    first = output.groupBy("msg_offset").agg(F.min("written_at").alias("written_at"), F.lit(True).alias("handled"))
    in_time = F.unix_micros("written_at") - F.unix_micros("broker_ts") <= seconds * 1_000_000
    return (feed.select("msg_offset", "broker_ts").join(first, "msg_offset", "left")
            .groupBy(requests.run_start("broker_ts", seconds).alias("slot"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(in_time).alias("n_in_time"),
                 F.count_if(F.col("handled").isNull()).alias("n_lost")))


def outages(slots: DataFrame, seconds: int = domain.RUN_SECONDS) -> DataFrame:
    """One row for each longest series of slots that served fewer than half of their messages in time.

    The windows run over the slots, of which a year has about 100,000, not over messages.
    """
    down = 2 * F.col("n_in_time") < F.col("n_messages")
    working_before = F.count_if(~down).over(Window.orderBy("slot"))
    return (slots.withColumn("outage", working_before).filter(down).groupBy("outage").agg(
        F.min("slot").alias("started_at"), F.timestamp_seconds(F.unix_seconds(F.max("slot")) + seconds).alias("ended_at"),
        F.count(F.lit(1)).alias("n_slots"), F.sum("n_messages").alias("n_messages"), F.sum("n_lost").alias("n_lost"))
        .drop("outage"))


def detect_scoring_outages(spark: SparkSession, base: str) -> DataFrame:
    """One alert for each outage of the scoring service, written to a table of alerts."""
    path = session.work_path(spark, "outage_alerts")
    slots = served_slots(tables.read_table(spark, base, "loan_requests"), tables.read_table(spark, base, "run_output"))
    tables.write_parquet(outages(slots), path)
    return tables.read_parquet(spark, path)


# --- reference SQL (DuckDB dialect), for tests --------------------------------------------------

DETECT_SCORING_OUTAGES_SQL = """
WITH m AS (SELECT time_bucket(INTERVAL '5 minutes', timezone('UTC', broker_ts)) AS slot,
                  EXISTS (SELECT 1 FROM run_output o WHERE o.msg_offset = r.msg_offset) AS handled,
                  EXISTS (SELECT 1 FROM run_output o WHERE o.msg_offset = r.msg_offset
                          AND o.written_at <= r.broker_ts + INTERVAL '300 seconds') AS in_time FROM loan_requests r),
s AS (SELECT slot, count(*) AS n, count(*) FILTER (WHERE NOT handled) AS lost,
             2 * count(*) FILTER (WHERE in_time) < count(*) AS down FROM m GROUP BY slot),
g AS (SELECT *, count(*) FILTER (WHERE NOT down) OVER (ORDER BY slot) AS outage FROM s)
SELECT min(slot) AS started_at, max(slot) + INTERVAL '5 minutes' AS ended_at, count(*) AS n_slots,
       sum(n) AS n_messages, sum(lost) AS n_lost FROM g WHERE down GROUP BY outage
"""
