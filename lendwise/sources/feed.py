"""The loan-request message feed as a batch table or a stream.

The feed is a topic of JSON messages.  It can be read from Kafka (when the
Spark Kafka connector is on the classpath) or from Parquet files that hold the
same columns as the broker export: ``msg_offset, msg_partition, topic,
broker_ts, value``.  Both give a stream with those columns, so everything
downstream is source-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import domain, schemas

FEED_COLUMNS = ("msg_offset", "msg_partition", "topic", "broker_ts", "value")


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A folder to watch, plus a file-name filter when ``path`` names one file.

    The check goes through the Hadoop file system of the path, so it works the
    same for local, HDFS and object-store paths.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def stream_parquet_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed from Parquet files, oldest file first.

    ``path`` is a folder that receives feed files, or one feed file.
    """
    folder, name = _split_file(spark, path)
    reader = spark.readStream.schema(schemas.LOAN_REQUESTS).option("latestFirst", False)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_kafka_feed(spark: SparkSession, bootstrap_servers: str, topic: str = domain.REQUEST_TOPIC,
                      starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Stream the feed from Kafka, from the earliest offset when no checkpoint exists."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("topic"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value"),
    )


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = domain.REQUEST_TOPIC) -> None:
    """Publish a ``value`` column as keyless messages."""
    (messages.select(F.col("value").cast("binary").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())


def publish_files(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Publish messages to a file feed that :func:`stream_parquet_feed` can consume.

    ``msg_offset`` and ``value`` are required; a message without ``broker_ts`` is
    stamped with the time of publishing, as a broker would.
    """
    given = set(messages.columns)
    defaults = {"msg_partition": F.lit(0), "topic": F.lit(domain.REQUEST_TOPIC), "broker_ts": F.current_timestamp()}
    (messages.withColumns({name: value for name, value in defaults.items() if name not in given})
     .withColumn("value", F.col("value").cast("binary"))
     .select("msg_offset", "msg_partition", "topic", "broker_ts", "value").write.mode(mode).parquet(path))
