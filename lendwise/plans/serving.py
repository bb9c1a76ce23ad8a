"""Loading curated loans into the serving table behind the scoring job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import domain, session
from lendwise.plans import history
from lendwise.sources import serving, tables


def with_new_ids(rows: DataFrame, first_id: int) -> DataFrame:
    """Give every row a fresh id at or above ``first_id``, distinct from each other.

    ``monotonically_increasing_id`` is unique per row and computed inside each
    task (partition index in the high bits), so no shuffle or single-task
    numbering is needed; ids are distinct but not consecutive.
    """
    return rows.withColumn("id", F.lit(first_id).cast("long") + F.monotonically_increasing_id())


def next_free_id(loans: DataFrame) -> int:
    """One more than the largest id in the serving table (1 for an empty table)."""
    top = loans.agg(F.max("id").alias("m")).collect()[0]["m"]
    return 1 if top is None else int(top) + 1


def bulk_load(spark: SparkSession, curated: DataFrame, serving_path: str) -> int:
    """Append curated loans to the serving table at ``serving_path`` with new ids; returns the first new id.

    Existing files are never rewritten: the load only adds files.  Repeated
    curated rows load as separate rows.
    """
    first = next_free_id(serving.read(spark, serving_path))
    payload = [c for c in domain.CURATED_COLUMNS if c != "id"]
    rows = with_new_ids(curated.select(*payload), first).select(*domain.CURATED_COLUMNS)
    serving.append(rows, serving_path)
    return first


def bulk_load_jdbc(curated: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append curated loans to a database table whose id column the database assigns."""
    payload = [c for c in domain.CURATED_COLUMNS if c != "id"]
    tables.append_jdbc(curated.select(*payload), url, table, properties)


def bulk_load_served_loans(spark: SparkSession, base: str) -> DataFrame:
    """Lay the served loans out as a serving table, append the freshly curated loans, and return all of it."""
    path = session.work_path(spark, "serving_table")
    serving.append(tables.served_loans(spark, base), path)
    bulk_load(spark, history.curate_loan_history(spark, base), path)
    return serving.read(spark, path).drop(serving.ID_BUCKET)
