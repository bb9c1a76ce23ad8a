import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from lendwise.operators import predictions


def brute_auc(pairs):
    good = [s for s, y in pairs if y == 1]
    bad = [s for s, y in pairs if y == 0]
    if not good or not bad:
        return None
    wins = sum(1.0 if g > b else 0.5 if g == b else 0.0 for g, b in itertools.product(good, bad))
    return wins / (len(good) * len(bad))


def test_exact_auc_matches_brute_force(spark):
    rnd = random.Random(7)
    pairs = [(round(rnd.random(), 2), rnd.randint(0, 1)) for _ in range(300)] + [(0.5, None), (None, 1)]
    df = spark.createDataFrame(pairs, "s double, loan_describe_int int")
    row = predictions.exact_auc(spark, df, "s").collect()[0]
    clean = [(s, y) for s, y in pairs if s is not None and y is not None]
    assert abs(row.auc - brute_auc(clean)) < 1e-12
    assert row.n_good == sum(1 for _, y in clean if y == 1)


def test_exact_auc_null_when_one_class(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "s double, loan_describe_int int")
    assert predictions.exact_auc(spark, df, "s").collect()[0].auc is None


def _log(spark):
    t1, t2 = dt.datetime(2026, 3, 2, 0, 5), dt.datetime(2026, 3, 2, 0, 10)
    # Made-up log rows: a retried insert (pred 2), a NULL time, a fractional id and a NULL class.
    rows = [(1, 7.0, "1.0", t1), (2, 7.0, "1.0", t1), (3, 7.0, "0.0", t2), (4, 8.0, None, t2),
            (5, None, "1.0", t1), (6, 8.5, "1.0", t2), (7, 8.0, "1.0", None)]
    return spark.createDataFrame(rows, "pred_id long, loan_data_id double, prediction string, created_at timestamp")


def test_dedupe_keeps_smallest_and_counts(spark):
    out = {r.pred_id: (r.loan_data_id, r.prediction, r.n_copies) for r in predictions.dedupe_log(_log(spark)).collect()}
    assert out[1] == (7, 1, 2) and 2 not in out
    assert sum(v[2] for v in out.values()) == 7


def test_latest_per_loan(spark):
    out = {r.loan_data_id: (r.pred_id, r.prediction, r.n_runs) for r in predictions.latest_per_loan(_log(spark)).collect()}
    assert out[7] == (3, 0, 2)


def test_report_matches_whole_ids_only(spark):
    loans = spark.createDataFrame([(7, "west", 100.0), (8, None, None)], "id long, region string, loan_amnt double")
    report = predictions.scored_loan_report(_log(spark), loans).collect()
    assert sorted(r.pred_id for r in report) == [1, 2, 3, 4, 7]
    kpis = {r.region: (r.n_predictions, r.n_approved) for r in
            predictions.scoring_kpis(
                predictions.counted_report(predictions.without_retries(_log(spark)), loans), "region", F.col("n_logged")).collect()}
    assert kpis == {"west": (2, 1), None: (1, 1)}


def test_run_latency_counts_until_the_last_write(spark, scratch):
    from datetime import datetime, timedelta

    from lendwise.plans import reporting

    start = datetime(2026, 3, 2)
    at = lambda seconds: start + timedelta(seconds=seconds)
    spark.createDataFrame([(1, start, 1, at(200)), (2, start, 2, at(700.5)), (3, at(300), 9, at(400)), (4, at(600), 1, None)],
                          "output_id long, run_start timestamp, msg_offset long, written_at timestamp").write.parquet(f"{scratch}/run_output.parquet")
    spark.createDataFrame([(1, 0, "t", at(10), b""), (2, 0, "t", at(100), b"")],
                          "msg_offset long, msg_partition int, topic string, broker_ts timestamp, value binary").write.parquet(f"{scratch}/loan_requests.parquet")
    found = [(r.latency_seconds, r.within_limit) for r in reporting.scoring_run_latency(spark, scratch).orderBy("run_start").collect()]
    assert found == [(600.5, False), (None, None), (None, None)]


def test_fractional_loan_id_is_no_loan(spark):
    log = spark.sql("select * from values (1L, 8.5D, '1', timestamp'2024-01-01'), (2L, 8D, '0', timestamp'2024-01-01') "
                    "as log(pred_id, loan_data_id, prediction, created_at)")
    assert [(r.loan_data_id, r.pred_id) for r in predictions.latest_per_loan(log).collect()] == [(8, 2)]
    assert {r.pred_id: r.loan_data_id for r in predictions.dedupe_log(log).collect()} == {1: None, 2: 8}


def test_loan_with_a_third_of_the_log(spark):
    # Made-up log: loan 1 is approved 30 times and refused 10 times, 80 other loans approved once each.
    start = dt.datetime(2026, 3, 2)
    rows = [(i, 1.0, "1.0" if i < 30 else "0.0", start + dt.timedelta(minutes=5 * i)) for i in range(40)]
    rows += [(100 + i, 100.0 + i, "1.0", start) for i in range(80)]
    log = spark.createDataFrame(rows, "pred_id long, loan_data_id double, prediction string, created_at timestamp")
    loans = spark.createDataFrame([(1, "west", 10.0, 1)] + [(100 + i, "west", 40.0 if i % 2 else None, 0) for i in range(80)],
                                  "id long, region string, loan_amnt double, loan_describe_int int")
    report = predictions.counted_report(predictions.without_retries(log), loans)
    assert report.count() == 82
    kpis = predictions.scoring_kpis(report, "region", F.col("n_logged")).collect()
    assert [tuple(r) for r in kpis] == [("west", 120, 110, 110 / 120, 2000.0, 25.0)]
    assert {tuple(r) for r in predictions.confusion_matrix(report).collect()} == {(1, 1, 30), (1, 0, 10), (0, 1, 80)}
    auc = predictions.exact_auc(spark, report, "prediction", count=F.col("n_logged")).first()
    assert (auc.n_good, auc.n_bad) == (40, 80) and abs(auc.auc - 0.375) < 1e-12
