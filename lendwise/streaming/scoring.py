"""The request-scoring stream: score requested loans once per five-minute run.

Design
------
The stream reads the request feed (Kafka or files) and hands every
micro-batch to :meth:`RequestScoringJob.process_batch`:

1. decode the batch; undecodable messages go to the ``quarantine`` table;
2. append the usable requests to the ``requests`` log, partitioned by day
   and batch, overwriting that batch's partitions (a replayed batch writes the
   same files again, never a second copy);
3. for the runs the batch touched, count the requests of each loan from the log,
   look the loans up in the serving table, route unscorable ones to ``rejects``
   and score the rest with the deployed coefficients into the ``report``: one
   row per (run, loan) with the loan's columns, its probability, class and
   request count, stamped with the time of writing.  The prediction table is read
   from it;
4. count the batch's runs per region into ``approvals``, a small table from which
   the running approvals are read.

The outputs are partitioned by the hour of the run and the batch that wrote it.
A batch writes its runs whole and never changes what another batch wrote; readers
take each run from the last batch that touched it.  So a late message replaces the
rows of its own run only, and the other runs keep the predictions that were made
with the weights of their time.

Many short batches leave many small files.  With ``merge_hours``, an hour is merged once
a later one has begun: its last rows are written again as if by a batch just after the
last one, which readers then prefer, so they find every prediction once at any moment.
The files behind it are removed by the next merge, when no reader uses them any more.

Because step 3 recomputes whole runs from the log, the result does not depend on
batch boundaries, on arrival order, or on how late a message arrives.  Spark
commits the stream offsets to the checkpoint only after ``process_batch`` returns,
so a crash replays the batch, and the partition overwrites make the replay harmless.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lendwise import domain
from lendwise.functions import parsing, scoring
from lendwise.operators import features, requests
from lendwise.sources import serving, tables

RUN_ID = "run_id"
RUN_HOUR = "run_hour"
RUN_DAY = "run_day"
BATCH = "batch_id"
#: Order of what is written: batch n counts as 2n, and a merge of everything up to it as 2n + 1.
WRITE = "write_id"

REQUEST_LOG_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField(RUN_ID, T.LongType()),
    T.StructField(RUN_HOUR, T.LongType()),
    T.StructField(RUN_DAY, T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


REJECTS_SCHEMA = T.StructType([
    T.StructField("loan_data_id", T.LongType()),
    T.StructField("missing", T.ArrayType(T.StringType())),
    T.StructField("n_requests", T.LongType()),
    T.StructField(RUN_ID, T.LongType()),
    T.StructField(RUN_HOUR, T.LongType()),
])

APPROVALS_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("n_scored", T.LongType()),
    T.StructField("n_approved", T.LongType()),
    T.StructField(RUN_ID, T.LongType()),
    T.StructField(RUN_HOUR, T.LongType()),
])


def _written_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema, T.StructField(WRITE, T.LongType())])


def _last_writes(rows: DataFrame) -> DataFrame:
    """The rows of each run's last write."""
    last = rows.groupBy(RUN_ID).agg(F.max(WRITE).alias(WRITE))
    return rows.join(last, [RUN_ID, WRITE], "left_semi")


def run_id(ts: str = "broker_ts", seconds: int = domain.RUN_SECONDS):
    """Epoch second at which the run holding ``ts`` starts (a time-zone-free value)."""
    return (F.floor(F.unix_seconds(F.col(ts)) / seconds) * seconds).cast("long")


def hour_of(epoch_seconds: str = RUN_ID):
    """Epoch second of the hour holding a run start: the partition value of the outputs."""
    return (F.floor(F.col(epoch_seconds) / 3600) * 3600).cast("long")


def day_of(epoch_seconds: str = RUN_ID):
    """Epoch second of the UTC day holding a run start: the partition value of the request log."""
    return (F.floor(F.col(epoch_seconds) / 86400) * 86400).cast("long")


@dataclass
class ScoringPaths:
    root: str

    def __getattr__(self, name: str) -> str:
        if name in ("requests", "quarantine", "rejects", "report", "approvals"):
            return f"{self.root.rstrip('/')}/{name}"
        raise AttributeError(name)


class RequestScoringJob:
    """Per-batch logic of the request-scoring stream (also usable on a static batch)."""

    def __init__(self, spark: SparkSession, open_loans: Callable[[], DataFrame],
                 weights: scoring.LinearWeights | Callable[[], scoring.LinearWeights], out_dir: str,
                 run_seconds: int = domain.RUN_SECONDS, merge_hours: bool = False):
        self.spark = spark
        self.open_loans = open_loans
        self.weights = weights
        self.paths = ScoringPaths(out_dir)
        self.run_seconds = run_seconds
        self.merge_hours = merge_hours
        # Hours written since their last merge, and folders that this job wrote and later merged.
        self._unmerged: set[int] = set()
        self._written: set[str] = set()
        self._replaced: list[str] = []

    @property
    def loans(self) -> DataFrame:
        """The serving table as it is now: a frame opened once would miss loans added later."""
        return self.open_loans()

    # -- the micro-batch ---------------------------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        decoded = requests.with_decoding(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            bad = decoded.filter(F.col("reason").isNotNull()).select("msg_offset", "reason", "value", "batch_id")
            tables.overwrite_partitions(bad, self.paths.quarantine, ["batch_id"])

            usable = (decoded.filter(F.col("id").isNotNull())
                      .select("msg_offset", "broker_ts", "id",
                              run_id("broker_ts", self.run_seconds).alias(RUN_ID), "batch_id")
                      .withColumns({RUN_HOUR: hour_of(RUN_ID), RUN_DAY: day_of(RUN_ID)}))
            # The log is partitioned by day and each task's file is sorted by hour, so a re-read
            # of some runs prunes by partition and then by row-group statistics.  The batch's own
            # tasks write it: no shuffle, and no day funnelled through one task.
            log_rows = usable.sortWithinPartitions(RUN_DAY, RUN_HOUR, RUN_ID)
            tables.overwrite_partitions(log_rows, self.paths.requests, [RUN_DAY, "batch_id"])

            # The days of one batch span its time range: one or two values in steady state.
            days = [r[RUN_DAY] for r in usable.select(RUN_DAY).distinct().collect()]
            if days:
                self.score_runs(days, batch_id)
            if self.merge_hours and self._unmerged:
                self.merge(self._unmerged - {max(self._unmerged)}, batch_id)
        finally:
            decoded.unpersist()

    # -- recompute the touched runs ----------------------------------------------------------
    def score_runs(self, days: list[int], batch_id: int) -> None:
        """Score all runs of which the batch brought a request; ``days`` are the days of these runs."""
        # Only the folders of these days are listed, however long the log has grown.
        log = (self.spark.read.schema(REQUEST_LOG_SCHEMA).option("basePath", self.paths.requests)
               .parquet(*[f"{self.paths.requests}/{RUN_DAY}={day}" for day in days]))
        touched = log.filter(F.col("batch_id") == batch_id).select(RUN_ID, RUN_HOUR).distinct().persist()
        per_run = (log.join(touched.select(RUN_ID), RUN_ID, "left_semi")
                   .groupBy(RUN_ID, RUN_HOUR, F.col("id").alias("loan_data_id")).agg(F.count(F.lit(1)).alias("n_requests")))
        loans = serving.loans_for(self.loans, per_run.select("loan_data_id"))
        matched = loans.join(per_run, loans["id"] == per_run["loan_data_id"], "inner").persist()
        try:
            # Asked for in every batch, so a model put into use meanwhile scores the next one.
            p = (self.weights() if callable(self.weights) else self.weights).probability()
            report = features.scorable(matched).select(
                *loans.columns, F.timestamp_seconds(F.col(RUN_ID)).alias("run_start"),
                p.alias("p_good"), scoring.approve(p).alias("prediction"), "n_requests",
                F.current_timestamp().alias("written_at"), RUN_ID, RUN_HOUR)
            approvals = report.groupBy(RUN_ID, RUN_HOUR, "region").agg(
                F.count(F.lit(1)).alias("n_scored"), F.count_if(F.col("prediction") == 1).alias("n_approved"))
            hours = [r[RUN_HOUR] for r in touched.select(RUN_HOUR).distinct().collect()]
            for rows, path in ((self._rejects(matched), self.paths.rejects), (report, self.paths.report),
                               (approvals, self.paths.approvals)):
                # A row without a loan stands for each run, so a run that now has no rows also replaces its old ones.
                self._write(rows.unionByName(touched, allowMissingColumns=True), path, hours, 2 * batch_id)
            self._unmerged |= set(hours)
        finally:
            matched.unpersist()
            touched.unpersist()

    def _write(self, rows: DataFrame, path: str, hours: list[int], number: int) -> None:
        rows = rows.withColumn(WRITE, F.lit(number).cast("long")).hint("rebalance", RUN_HOUR)
        tables.overwrite_partitions(rows, path, [RUN_HOUR, WRITE])
        self._written |= {f"{path}/{RUN_HOUR}={hour}/{WRITE}={number}" for hour in hours}

    # -- merging the files of finished hours -------------------------------------------------
    def merge(self, hours: set[int], batch_id: int) -> None:
        """Merge what batches up to ``batch_id`` wrote for these hours; repeated merges change nothing.

        All hours of a table are merged in one job, so a backlog of many hours takes few jobs.
        Only folders that this job wrote are removed.  What an earlier process left behind
        is merged as well, and readers ignore it from then on.
        """
        self.remove_replaced()
        number = 2 * batch_id + 1
        for path, schema in ((self.paths.report, self.report_schema()), (self.paths.rejects, REJECTS_SCHEMA),
                             (self.paths.approvals, APPROVALS_SCHEMA)):
            split, replaced = [], []
            for hour in sorted(hours):
                folders = tables.subfolders(self.spark, f"{path}/{RUN_HOUR}={hour}")
                last = max((int(f.rpartition("=")[2]) for f in folders), default=0)
                if last % 2 == 0 and len(folders) > 1:
                    split.append(hour)
                elif last % 2 == 0:
                    continue
                replaced += [f for f in folders if f in self._written and f != f"{path}/{RUN_HOUR}={hour}/{WRITE}={last | 1}"]
            if split:
                rows = (self.spark.read.schema(_written_schema(schema)).option("basePath", path)
                        .parquet(*[f"{path}/{RUN_HOUR}={hour}" for hour in split]))
                self._write(_last_writes(rows).select(*schema.names), path, split, number)
            self._replaced += replaced
        self._unmerged -= hours

    def remove_replaced(self) -> None:
        """Remove the folders whose rows have been merged elsewhere."""
        tables.remove_folders(self.spark, self._replaced)
        self._written -= set(self._replaced)
        self._replaced = []

    def _rejects(self, matched: DataFrame) -> DataFrame:
        """Requested loans that cannot be scored, with the missing inputs in slot order."""
        flagged = F.array(*[F.when(~parsing.present_number(F.col(c).cast("double")), F.lit(c))
                            for c in domain.NUMERIC_FEATURES])
        return (matched.filter(~features.scorable_condition())
                .select("loan_data_id", F.filter(flagged, lambda x: x.isNotNull()).alias("missing"), "n_requests",
                        RUN_ID, RUN_HOUR))

    # -- reading the outputs -----------------------------------------------------------------
    def _latest(self, path: str, schema: T.StructType, known: str | None = None) -> DataFrame:
        """An output's rows as the last batch that touched each run wrote them, those that stand for runs left out."""
        rows = _last_writes(tables.read_parquet_or_empty(self.spark, path, _written_schema(schema)))
        return rows.filter(F.col(known or schema.names[0]).isNotNull()).select(*schema.names)

    def report(self) -> DataFrame:
        """The scored-loan report: every prediction with its served loan's columns."""
        return self._latest(self.paths.report, self.report_schema(), "id")

    def report_schema(self) -> T.StructType:
        loan = [f for f in self.loans.schema.fields if f.name != serving.ID_BUCKET]
        return T.StructType(loan + [
            T.StructField("run_start", T.TimestampType()), T.StructField("p_good", T.DoubleType()),
            T.StructField("prediction", T.IntegerType()), T.StructField("n_requests", T.LongType()),
            T.StructField("written_at", T.TimestampType()),
            T.StructField(RUN_ID, T.LongType()), T.StructField(RUN_HOUR, T.LongType())])

    def predictions(self) -> DataFrame:
        """The prediction table: one row per (run_start, loan_data_id), read from the report."""
        return self.report().select("run_start", F.col("id").alias("loan_data_id"), "p_good", "prediction", "n_requests",
                                    "written_at", RUN_ID, RUN_HOUR)

    def rejects(self) -> DataFrame:
        """Requested loans that could not be scored: one row per (run, loan) with the missing inputs."""
        return self._latest(self.paths.rejects, REJECTS_SCHEMA).select(
            F.timestamp_seconds(F.col(RUN_ID)).alias("run_start"), "loan_data_id", "missing",
            "n_requests", RUN_ID, RUN_HOUR)

    def final_predictions(self) -> DataFrame:
        return self.predictions().drop("written_at", RUN_ID, RUN_HOUR)

    def live_approval_by_region(self) -> DataFrame:
        """Running approvals per region over every run so far (a loan counts once per run)."""
        counts = self._latest(self.paths.approvals, APPROVALS_SCHEMA, "n_scored")
        return (counts.groupBy("region").agg(F.sum("n_scored").alias("n_scored"), F.sum("n_approved").alias("n_approved"))
                .withColumn("approval_rate", F.col("n_approved") / F.col("n_scored")))

    # -- the stream --------------------------------------------------------------------------
    def start(self, feed: DataFrame, checkpoint: str, trigger: dict | None = None,
              query_name: str | None = None) -> StreamingQuery:
        """Start the stream; by default it processes what is available and stops.

        In production pass ``trigger={"processingTime": "5 minutes"}``.
        """
        writer = feed.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()
