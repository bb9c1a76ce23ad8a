"""Keep a lasting record of when each loan had which status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise import session
from lendwise.sources import tables
from lendwise.sources.versions import VersionStore

#: ``seen`` holds the times of the exports behind a period, so that a late export can split it.
PERIODS_SCHEMA = "id long, loan_status string, valid_from timestamp, valid_to timestamp, seen array<timestamp>"


def status_periods(exports: DataFrame) -> DataFrame:
    """The periods of equal status of each loan, from rows ``id, loan_status, extracted_at``.

    Copies of an export count once.  A loan has at most one row for each time the platform
    was exported, so its window stays small however often rows are repeated.
    """
    once = exports.groupBy("id", "extracted_at").agg(F.min("loan_status").alias("loan_status"))
    by_time = Window.partitionBy("id").orderBy("extracted_at")
    same = F.lag("loan_status").over(by_time).eqNullSafe(F.col("loan_status")) & (F.row_number().over(by_time) > 1)
    numbered = once.withColumn("new", F.when(same, 0).otherwise(1)).withColumn("period", F.sum("new").over(by_time))
    periods = numbered.groupBy("id", "period").agg(
        F.min("loan_status").alias("loan_status"), F.min("extracted_at").alias("valid_from"),
        F.sort_array(F.collect_list("extracted_at")).alias("seen"))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("period"))
    return periods.select("id", "loan_status", "valid_from", following.alias("valid_to"), "seen")


def read_periods(spark: SparkSession, store: VersionStore) -> DataFrame:
    """The stored periods; none before the first merge."""
    version = store.current()
    return spark.createDataFrame([], PERIODS_SCHEMA) if version is None else spark.read.schema(PERIODS_SCHEMA).parquet(store.path(version))


def merge_exports(spark: SparkSession, store: VersionStore, exports: DataFrame) -> None:
    """Merge a batch of exports into the stored periods.

    Only the loans of the batch are worked out again; the periods of the others are copied.
    The new table counts once it is complete, so a merge that was stopped can be repeated,
    as can one that had finished.
    """
    stored = read_periods(spark, store)
    batch = exports.select("id", "loan_status", "extracted_at")
    loans = batch.select("id").distinct()
    earlier = stored.join(loans, "id", "left_semi").select("id", "loan_status", F.explode("seen").alias("extracted_at"))
    version = store.new_version()
    tables.write_parquet(stored.join(loans, "id", "left_anti").unionByName(status_periods(earlier.unionByName(batch))),
                         store.path(version))
    store.use(version)


def maintain_status_history(spark: SparkSession, base: str) -> DataFrame:
    """The status periods of every loan: the exports up to the last day are merged first, then those of that day."""
    exports = tables.loan_history(spark, base)
    store = VersionStore(spark, session.work_path(spark, "status_periods"))
    last_day = exports.agg(F.date_trunc("day", F.max("extracted_at")).alias("day"))
    dated = exports.select("id", "loan_status", "extracted_at").join(F.broadcast(last_day))  # one row
    for batch in (F.col("extracted_at") < F.col("day"), F.col("extracted_at") >= F.col("day")):
        merge_exports(spark, store, dated.filter(batch))
    return read_periods(spark, store).select(
        "id", "loan_status", "valid_from", "valid_to", F.size("seen").cast("long").alias("n_exports"))


# --- reference SQL (DuckDB dialect), for tests --------------------------------------------------

MAINTAIN_STATUS_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT id, loan_status, timezone('UTC', extracted_at) AS t FROM loan_history),
c AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(loan_status) OVER w IS NOT DISTINCT FROM loan_status
                     THEN 0 ELSE 1 END AS starts FROM e WINDOW w AS (PARTITION BY id ORDER BY t)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY t) AS period FROM c),
p AS (SELECT id, period, min(loan_status) AS loan_status, min(t) AS valid_from, count(*) AS n_exports FROM n GROUP BY ALL)
SELECT id, loan_status, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY period) AS valid_to, n_exports FROM p
"""
