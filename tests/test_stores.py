"""Stored versions, the serving table by id, recoveries, promotions and merged scoring hours."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendwise import schemas
from lendwise.functions import scoring
from lendwise.plans import later, promotion, recovery
from lendwise.plans import serving as serving_plan
from lendwise.sources import serving, tables
from lendwise.sources.versions import VersionStore
from lendwise.streaming import jobs
from lendwise.streaming.scoring import RequestScoringJob


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_later_exports_are_prepared_alike_in_parts(spark, data_dir, scratch):
    raw = tables.loan_history(spark, f"{data_dir}/odd")
    until = F.lit(later.FIRST_EXPORT_UNTIL)
    store = VersionStore(spark, f"{scratch}/store")
    with pytest.raises(FileNotFoundError):
        later.Preparation.load(spark, store)
    learned = later.learn(spark, raw.filter(F.col("extracted_at") < until), f"{scratch}/first")
    learned.save(spark, store)
    loaded = later.Preparation.load(spark, store)
    rest = raw.filter(F.col("extracted_at") >= until)
    whole = _rows(loaded.apply(rest))
    assert whole and whole == sorted(_rows(loaded.apply(rest.filter("id % 2 = 0"))) + _rows(loaded.apply(rest.filter("id % 2 = 1"))), key=repr)
    # The encoding follows from the first export's curated rows alone.
    curated = tables.read_parquet(spark, f"{scratch}/first/curated").collect()
    prior = sum(r.loan_describe_int for r in curated) / len(curated)
    purposes = {r.id: r.purpose for r in rest.collect()}
    for row in loaded.apply(rest).collect():
        labels = [r.loan_describe_int for r in curated if r.purpose == purposes[row.id]]
        assert row.purpose_encoded == pytest.approx((sum(labels) + 0.2 * prior) / (len(labels) + 0.2))
    # Made up: a purpose, a term and a flag that the first export never had.
    strange = loaded.apply(rest.withColumns({"purpose": F.lit("moon"), "term": F.lit("99 months")})).collect()
    assert len(strange) >= len(whole) and {(round(r.purpose_encoded, 12), r.term_index) for r in strange} == {(round(prior, 12), 2)}
    assert loaded.apply(rest.withColumn("hardship_flag", F.lit("?"))).count() == 0


def test_only_touched_buckets_are_read(spark, base, scratch):
    loans = tables.served_loans(spark, base)
    serving.append(loans, scratch)
    wanted = spark.createDataFrame([(5,), (9,), (5,)], "id long")
    near = serving.loans_for(serving.read(spark, scratch), wanted)
    scan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [id_bucket" in scan
    buckets = {r[0] for r in wanted.select(serving.bucket_of(F.col("id"))).collect()}
    assert {r[0] for r in near.select(serving.bucket_of(F.col("id"))).distinct().collect()} <= buckets
    assert _rows(near.join(wanted, "id", "left_semi")) == _rows(loans.join(wanted, "id", "left_semi"))
    assert serving.loans_for(loans, wanted) is loans


def test_bulk_load_appends_with_new_ids(spark, base):
    loaded = serving_plan.bulk_load_served_loans(spark, base)
    served = tables.served_loans(spark, base)
    n_served = served.count()
    assert loaded.select("id").distinct().count() == loaded.count()
    old = loaded.join(served.select("id"), "id", "left_semi")
    assert old.count() == n_served
    assert sorted(map(tuple, old.collect())) == sorted(map(tuple, served.collect()))
    max_old = served.agg(F.max("id")).collect()[0][0]
    assert loaded.filter(F.col("id") > max_old).count() == loaded.count() - n_served


def test_recovery_survives_a_stop_between_its_writes(spark, base, scratch):
    weights = scoring.LinearWeights.from_table(tables.model_weights(spark, base))
    loans = tables.served_loans(spark, base).dropna().limit(2)
    one, two = (r.id for r in loans.select("id").collect())
    at = dt.datetime(2026, 3, 2, 1)
    # Made-up requests: two of the first loan and one of an unknown one are lost.
    ids = spark.createDataFrame([(1, at, one), (2, at, two), (3, at + dt.timedelta(hours=1), one), (4, at, -1)],
                                "msg_offset long, broker_ts timestamp, id long")
    handled = spark.createDataFrame([(2,), (2,)], "msg_offset long")

    class Stopped(VersionStore):
        def use(self, version):
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        recovery.recover(spark, ids, handled, loans, weights, Stopped(spark, scratch))
    store = VersionStore(spark, scratch)
    assert recovery.recovered_predictions(spark, store).count() == 0
    assert recovery.recover(spark, ids, handled, loans, weights, store) == 3
    found = recovery.recovered_predictions(spark, store).collect()
    assert [(r.loan_data_id, r.n_lost, r.first_requested_at) for r in found] == [(one, 2, at)]
    assert recovery.recover(spark, ids, handled, loans, weights, store) == 0
    assert recovery.recovered_predictions(spark, store).count() == 1


def test_only_a_better_model_is_promoted(spark, data_dir, scratch):
    loans = tables.served_loans(spark, f"{data_dir}/sf0.01").dropna()
    registry = VersionStore(spark, scratch)
    first = tables.model_weights(spark, f"{data_dir}/sf0.01").withColumn("weight", F.lit(0.0))
    rounds = []
    for _ in range(2):
        rows = promotion.retrain_and_promote(spark, loans, loans, registry, first).collect()
        rounds.append({r.model: (r.n_holdout, r.auc, r.deployed) for r in rows})
    n = loans.count()
    assert rounds[0]["current"] == (n, 0.5, False) and rounds[0]["candidate"][2]
    # The same model again is no better, so the one in use stays.
    assert rounds[1]["current"][1:] == (pytest.approx(rounds[0]["candidate"][1]), True) and not rounds[1]["candidate"][2]
    assert len(registry.used()) == 1
    assert promotion.deployed_weights(spark, registry, first).intercept != 0


def test_merged_hours_read_the_same(spark, base, scratch):
    loan = tables.served_loans(spark, base).dropna().limit(1).withColumn("id", F.lit(1).cast("long"))
    weights = scoring.LinearWeights.from_table(tables.model_weights(spark, base))
    job = RequestScoringJob(spark, lambda: loan, lambda: weights, scratch, merge_hours=True)

    def batch(number, *minutes):
        # Made-up requests for the one loan.
        rows = [(100 * number + i, 0, "loan_requests", dt.datetime(2026, 3, 2) + dt.timedelta(minutes=m), b'{"id": 1}')
                for i, m in enumerate(minutes)]
        job.process_batch(spark.createDataFrame(rows, schemas.LOAN_REQUESTS), number)
        return sorted((r.run_start.hour * 60 + r.run_start.minute, r.n_requests) for r in job.predictions().collect())

    def folders(hour):
        return tables.subfolders(spark, f"{scratch}/report/run_hour={int(dt.datetime(2026, 3, 2, hour, tzinfo=dt.UTC).timestamp())}")

    assert batch(0, 1) == [(0, 1)]
    assert batch(1, 6, 7) == [(0, 1), (5, 2)] and len(folders(0)) == 2
    # A later hour begins: the first is merged, and its old files go with the next merge.
    assert batch(2, 61) == [(0, 1), (5, 2), (60, 1)] and len(folders(0)) == 3
    assert batch(3, 66, 2) == [(0, 2), (5, 2), (60, 1), (65, 1)]  # a late request re-opens the merged hour
    job.remove_replaced()
    assert len(folders(0)) == 1 and len(folders(1)) == 2
    before = _rows(job.predictions())
    job.merge({int(f.rpartition("=")[2]) for f in tables.subfolders(spark, f"{scratch}/report")}, 3)
    assert _rows(job.predictions()) == before
    job.remove_replaced()
    assert len(folders(1)) == 1 and _rows(job.predictions()) == before
    assert [(r.n_scored, r.n_approved + 0) for r in job.live_approval_by_region().collect()][0][0] == 4
    assert all(r.written_at is not None for r in job.predictions().collect())


def test_many_hours_are_merged_in_one_write_a_table(spark, base, scratch, monkeypatch):
    loan = tables.served_loans(spark, base).dropna().limit(1).withColumn("id", F.lit(1).cast("long"))
    weights = scoring.LinearWeights.from_table(tables.model_weights(spark, base))
    job = RequestScoringJob(spark, lambda: loan, lambda: weights, scratch)
    for number in range(2):
        # Made-up requests for the one loan, in each of three hours.
        rows = [(10 * number + h, 0, "loan_requests", dt.datetime(2026, 3, 2, h, 10 * number), b'{"id": 1}') for h in range(3)]
        job.process_batch(spark.createDataFrame(rows, schemas.LOAN_REQUESTS), number)
    before, written, write = _rows(job.predictions()), [], job._write
    monkeypatch.setattr(job, "_write", lambda rows, path, *rest: (written.append(path), write(rows, path, *rest)))
    job.merge(set(job._unmerged), 1)
    assert len(before) == 6 and _rows(job.predictions()) == before
    assert sorted(written) == sorted([job.paths.report, job.paths.rejects, job.paths.approvals])
    job.remove_replaced()
    assert _rows(job.predictions()) == before
    assert all(len(tables.subfolders(spark, hour)) == 1 for hour in tables.subfolders(spark, job.paths.report))


def test_whole_cycle_scores_what_it_published(spark, base):
    cycle = {(r.run_start, r.loan_data_id): r for r in jobs.publish_and_score_requests(spark, base).collect()}
    direct = {(r.run_start, r.loan_data_id): r for r in jobs.score_request_runs(spark, base).collect()}
    assert cycle and cycle.keys() <= direct.keys()
    for key, row in cycle.items():
        assert (row.p_good, row.prediction) == (direct[key].p_good, direct[key].prediction)
        assert row.n_requests <= direct[key].n_requests
