"""Operations feeds over the request stream: traffic per window and resumable consumption.

Both jobs follow the same replay-safe pattern as the scoring stream: each
micro-batch writes what it saw to a log partitioned by (day, batch) with
partition overwrites, then recomputes only the hours it touched.  A late
message re-opens its window instead of being dropped, however late it is, so
no event-time state has to be kept in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lendwise import domain
from lendwise.operators import requests
from lendwise.sources import tables

WINDOW_ID = "window_id"
WINDOW_HOUR = "window_hour"
WINDOW_DAY = "window_day"

MESSAGE_LOG_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("usable", T.BooleanType()),
    T.StructField("malformed", T.BooleanType()),
    T.StructField("id", T.LongType()),
    T.StructField(WINDOW_ID, T.LongType()),
    T.StructField(WINDOW_HOUR, T.LongType()),
    T.StructField(WINDOW_DAY, T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

WINDOW_SCHEMA = T.StructType([
    T.StructField("n_messages", T.LongType()),
    T.StructField("n_usable", T.LongType()),
    T.StructField("n_distinct_ids", T.LongType()),
    T.StructField("n_malformed", T.LongType()),
    T.StructField(WINDOW_ID, T.LongType()),
    T.StructField(WINDOW_HOUR, T.LongType()),
])


def _start(feed: DataFrame, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = feed.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


class RequestVolumeJob:
    """Messages, usable requests, distinct ids and malformed messages per five-minute window."""

    def __init__(self, spark: SparkSession, out_dir: str, window_seconds: int = domain.RUN_SECONDS):
        self.spark = spark
        self.root = out_dir.rstrip("/")
        self.window_seconds = window_seconds

    @property
    def log_path(self) -> str:
        return f"{self.root}/messages"

    @property
    def windows_path(self) -> str:
        return f"{self.root}/windows"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        d = requests.with_decoding(batch)
        log = d.select(
            "msg_offset",
            F.col("id").isNotNull().alias("usable"),
            F.col("reason").isNotNull().alias("malformed"),
            "id",
            (F.floor(F.unix_seconds("broker_ts") / self.window_seconds) * self.window_seconds).cast("long")
            .alias(WINDOW_ID),
            F.lit(batch_id).cast("long").alias("batch_id"),
        ).withColumns({
            WINDOW_HOUR: (F.floor(F.col(WINDOW_ID) / 3600) * 3600).cast("long"),
            WINDOW_DAY: (F.floor(F.col(WINDOW_ID) / 86400) * 86400).cast("long"),
        }).persist()
        try:
            # Written by the batch's own tasks (no shuffle), by day, each file sorted by hour.
            rows = log.sortWithinPartitions(WINDOW_DAY, WINDOW_HOUR)
            tables.overwrite_partitions(rows, self.log_path, [WINDOW_DAY, "batch_id"])
            hours = [r[WINDOW_HOUR] for r in log.select(WINDOW_HOUR).distinct().collect()]
        finally:
            log.unpersist()
        if hours:
            self.recompute(hours)

    def recompute(self, hours: list[int]) -> None:
        """Recompute every window of the given hours from the message log."""
        days = sorted({h - h % 86400 for h in hours})
        # Only the folders of these days are listed, however long the log has grown.
        log = (self.spark.read.schema(MESSAGE_LOG_SCHEMA).option("basePath", self.log_path)
               .parquet(*[f"{self.log_path}/{WINDOW_DAY}={day}" for day in days])
               .filter(F.col(WINDOW_HOUR).isin(*hours)))
        stats = log.groupBy(WINDOW_ID, WINDOW_HOUR).agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_if("usable").alias("n_usable"),
            F.count_distinct(F.when(F.col("usable"), F.col("id"))).alias("n_distinct_ids"),
            F.count_if("malformed").alias("n_malformed"),
        )
        # At most twelve windows per hour: one small file per hour.
        tables.overwrite_partitions(stats.select(*[f.name for f in WINDOW_SCHEMA.fields]).repartition(WINDOW_HOUR),
                                    self.windows_path, [WINDOW_HOUR])

    def result(self) -> DataFrame:
        w = tables.read_parquet_or_empty(self.spark, self.windows_path, WINDOW_SCHEMA)
        return w.select(F.timestamp_seconds(F.col(WINDOW_ID)).alias("window_start"),
                        "n_messages", "n_usable", "n_distinct_ids", "n_malformed")

    def start(self, feed: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return _start(feed, self.process_batch, checkpoint, trigger)


CONSUMED_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("batch_id", T.LongType()),
])


class FeedConsumer:
    """Hands over only new messages, resuming from the checkpointed position.

    The position is committed by Spark after :meth:`process_batch` returns, so
    a crash re-reads the batch (and the overwrite of its partition keeps one
    copy) instead of skipping it.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.path = out_dir.rstrip("/")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("msg_offset", "broker_ts", "value", F.lit(batch_id).cast("long").alias("batch_id"))
        tables.overwrite_partitions(rows, self.path, ["batch_id"])

    def start(self, feed: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return _start(feed, self.process_batch, checkpoint, trigger)

    def consumed(self) -> DataFrame:
        consumed = tables.read_parquet_or_empty(self.spark, self.path, CONSUMED_SCHEMA)
        return consumed.select("msg_offset", "broker_ts", "value")
