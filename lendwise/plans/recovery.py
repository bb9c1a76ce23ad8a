"""Find requests that failed scoring runs lost, and score their loans.

What a recovery did is one version in a store: the requests it took up and the predictions
it made.  Both count from the moment the version is put into use, so a crash at any point
leaves either all of a recovery or nothing, and the next one starts again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import session
from lendwise.functions import scoring
from lendwise.operators import features, requests
from lendwise.sources import tables
from lendwise.sources.versions import VersionStore

PREDICTIONS_SCHEMA = "loan_data_id long, n_lost long, first_requested_at timestamp, p_good double, prediction int"


def _parts(spark: SparkSession, store: VersionStore, name: str, schema: str) -> DataFrame:
    paths = [f"{store.path(version)}/{name}" for version in store.used()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def recovered_predictions(spark: SparkSession, store: VersionStore) -> DataFrame:
    """The predictions of all finished recoveries."""
    return _parts(spark, store, "predictions", PREDICTIONS_SCHEMA)


def recover(spark: SparkSession, ids: DataFrame, handled: DataFrame, loans: DataFrame, weights: scoring.LinearWeights,
            store: VersionStore) -> int:
    """Score the loans of all requests that no run and no earlier recovery handled; returns how many requests.

    ``ids`` are usable requests and ``handled`` the ``msg_offset`` of those that a run has
    handled.  A loan is scored once, with the number of its lost requests.  Requests of
    unknown or unscorable loans count as handled too, so they are not taken up again.
    """
    path = store.path(version := store.new_version())
    known = handled.select("msg_offset").unionByName(_parts(spark, store, "requests", "msg_offset long"))
    tables.write_parquet(ids.join(known, "msg_offset", "left_anti"), f"{path}/requests")
    lost = tables.read_parquet(spark, f"{path}/requests", ids.schema)
    if not (n_lost := lost.count()):
        return 0
    per_loan = lost.groupBy("id").agg(F.count(F.lit(1)).alias("n_lost"), F.min("broker_ts").alias("first_requested_at"))
    p_good = weights.probability()
    scored = features.scorable(loans.join(per_loan, "id")).select(
        F.col("id").alias("loan_data_id"), "n_lost", "first_requested_at", p_good.alias("p_good"),
        scoring.approve(p_good).alias("prediction"))
    tables.write_parquet(scored, f"{path}/predictions")
    store.use(version)
    return n_lost


def recover_lost_requests(spark: SparkSession, base: str) -> DataFrame:
    """Loans of requests that no scoring run handled, scored now; a second run finds nothing."""
    store = VersionStore(spark, session.work_path(spark, "recoveries"))
    ids = requests.request_ids(requests.decode_requests(tables.loan_requests(spark, base)))
    recover(spark, ids, tables.read_table(spark, base, "run_output"), tables.served_loans(spark, base),
            scoring.LinearWeights.from_table(tables.model_weights(spark, base)), store)
    return recovered_predictions(spark, store)
