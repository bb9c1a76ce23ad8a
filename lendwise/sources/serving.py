"""The serving table, laid out so that a few loans are found without reading all of it.

Loans lie in folders by a hash of their id.  A batch of requests touches some of these
buckets, and only their files are opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise import domain, schemas
from lendwise.sources import tables

ID_BUCKET = "id_bucket"


def bucket_of(loan_id: Column) -> Column:
    return F.pmod(F.xxhash64(loan_id.cast("long")), F.lit(domain.ID_BUCKETS)).cast("int")


def append(loans: DataFrame, path: str) -> None:
    """Add loans to the serving table at ``path``; existing files stay as they are."""
    rows = loans.withColumn(ID_BUCKET, bucket_of(F.col("id"))).hint("rebalance", ID_BUCKET)
    tables.write_parquet(rows, path, mode="append", partition_by=[ID_BUCKET])


def read(spark: SparkSession, path: str) -> DataFrame:
    """All loans of a serving table, with their buckets."""
    return tables.read_parquet(spark, path, T.StructType([*schemas.SERVED_LOANS, T.StructField(ID_BUCKET, T.IntegerType())]))


def loans_for(loans: DataFrame, ids: DataFrame) -> DataFrame:
    """The loans among which those with the given ids (its only column) are; of a serving table only the touched buckets.

    A table without buckets is returned whole.  The bucket numbers pass through the driver,
    as many as there are buckets at most.
    """
    if ID_BUCKET not in loans.columns:
        return loans
    touched = ids.select(bucket_of(F.col(ids.columns[0])).alias("b")).distinct().collect()
    return loans.filter(F.col(ID_BUCKET).isin([r["b"] for r in touched])).drop(ID_BUCKET)
