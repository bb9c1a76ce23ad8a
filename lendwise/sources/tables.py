"""Parquet, CSV and JDBC readers and writers.

Tables are read with declared schemas so that a job's plan does not depend on
file footers, and Catalyst can push filters and prune columns into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lendwise import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a Parquet file or folder, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, checked through its Hadoop file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders in ``path``, as the path given followed by their names; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [f"{path}/{f.getPath().getName()}" for f in found if f.isDirectory()]


def remove_folders(spark: SparkSession, paths: list[str]) -> None:
    """Remove folders; callers pass only those that they wrote themselves."""
    for path in paths:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an output table, or an empty frame of its schema when nothing has been written yet."""
    if path_exists(spark, path):
        return read_parquet(spark, path, schema)
    return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the known tables from ``base`` with its declared schema."""
    return read_parquet(spark, table_path(base, name), schemas.TABLES.get(name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrives in fewer splits than the session has cores.

    A large file written as a single row group is read by one task, and every
    operator after the scan would inherit that one partition.  When the scan
    already has at least one split per core (the normal case for a table of
    many files on a cluster) the frame is returned unchanged, so no shuffle
    is added at scale.  Use it before heavy per-row work (parsing, joins,
    writes), not before an aggregation, which partial aggregation already
    makes cheap on the scan's own tasks.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def loan_history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "loan_history")


def served_loans(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "served_loans")


def loan_requests(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "loan_requests"))


def score_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "score_log")


def model_weights(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_weights")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a table; the default mode refuses to replace an existing path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``, leaving all others untouched."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header line and no index column; fields with commas or quotes are quoted."""
    (df.write.mode(mode)
       .option("header", True)
       .option("escape", '"')
       .option("nullValue", "")
       .option("emptyValue", '""')
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV report with a declared schema (no inference pass)."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("nullValue", "")
            .option("emptyValue", "")
            .option("mode", "FAILFAST")
            .csv(path))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table; with a partition column the read is split into parallel range scans."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a database table; existing rows are never rewritten."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
